"""Batch scoring of sequence-model windows.

Windows are the 48-tick normalised OHLCV samples of ``sequence_windows``; each is keyed
by the tick it precedes and labelled with that tick's ATR barrier outcome (class form:
0 hold, 1 buy, 2 sell).  The model is supplied as a function from a batch of windows
(numpy, ``n x 48 x 5``) to class logits (``n x 3``) and runs through
``predict_batch_udf`` on Arrow batches; softmax, argmax and cross-entropy are Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.jobs.tick_features import ohlcv_series
from tidemark.operators import features as FE
from tidemark.operators import labels as LB
from tidemark.operators.validation import signal_to_class

STEPS, FIELDS = 48, 5


def momentum_logits(windows: np.ndarray) -> np.ndarray:
    """Stand-in supplied model: logits from the window's last normalised close change
    (rising favours buy, falling favours sell).  Any trained network with the same
    input and output shapes can take its place."""
    move = windows[:, -1, 3] - windows[:, -2, 3]
    return np.stack([np.zeros_like(move), 50.0 * move, -50.0 * move], axis=1)


def score_windows(windows: DataFrame, predict: Callable[[np.ndarray], np.ndarray], batch_size: int = 1024) -> DataFrame:
    """Add ``prob`` (softmax of the model's logits), ``pred_class`` and, where
    ``label_class`` is present, ``correct`` and ``loss`` (cross-entropy)."""

    def make_predict_fn():
        def fn(flat):
            x = np.asarray(flat, dtype="float32").reshape(-1, STEPS, FIELDS)
            return np.asarray(predict(x), dtype="float32")

        return fn

    udf = predict_batch_udf(
        make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
        input_tensor_shapes=[[STEPS * FIELDS]],
    )
    flat = F.flatten(F.col("window"))
    s = windows.withColumn("_logits", udf(flat))
    mx = F.array_max("_logits")
    ex = F.transform("_logits", lambda v: F.exp(v.cast("double") - mx))
    total = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
    s = s.withColumn("prob", F.transform(ex, lambda v: v / total))
    s = s.withColumn("pred_class", (F.array_position("prob", F.array_max("prob")) - 1).cast("int"))
    p_true = F.element_at("prob", F.col("label_class") + 1)
    return s.select(
        "*",
        (F.col("pred_class") == F.col("label_class")).alias("correct"),
        (-F.log(F.greatest(p_true, F.lit(1e-12)))).alias("loss"),
    ).drop("_logits")


def sequence_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every 48-tick window with the supplied model: class probabilities, predicted
    class, whether it matches the tick's barrier label, and the cross-entropy loss."""
    s = ohlcv_series(spark, data_dir)
    # Labels come first: a window is fifty times as large as its tick, too much to join.
    labelled = LB.atr_barriers(s).select(*s.columns, signal_to_class(F.col("label")).alias("label_class"))
    return score_windows(FE.sequence_windows(labelled), momentum_logits).select(
        "tick_id", "symbol", "label_class", "prob", "pred_class", "correct", "loss"
    )


def sequence_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the supplied model does on the windows of each instrument, and of all (a null
    symbol): windows with a label, accuracy and mean cross-entropy."""
    scored = sequence_scoring(spark, data_dir).where("label_class IS NOT NULL")
    return scored.rollup("symbol").agg(
        F.count(F.lit(1)).alias("windows"), F.avg(F.col("correct").cast("int")).alias("accuracy"), F.avg("loss").alias("cross_entropy")
    )
