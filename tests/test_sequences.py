"""Scores of sequence windows by a supplied model."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.jobs import sequences

from conftest import data_dir


def test_scores_of_windows(spark):
    """Probabilities, choice and loss follow from the model's outputs."""
    draw = np.random.default_rng(4)
    windows = draw.random((30, sequences.STEPS, sequences.FIELDS)).astype("float32")
    rows = spark.createDataFrame([(i, i % 3, w.tolist()) for i, w in enumerate(windows)], "id int, label_class int, window array<array<float>>")
    got = sequences.score_windows(rows, lambda x: 9 * x[:, 0, :3]).orderBy("id").toPandas()
    raw = np.exp(9 * windows[:, 0, :3].astype(float))
    prob = raw / raw.sum(axis=1, keepdims=True)
    assert np.allclose(np.stack(got["prob"]), prob, atol=1e-5)
    assert (got["pred_class"] == prob.argmax(axis=1)).all()
    assert np.allclose(got["loss"], -np.log(prob[np.arange(30), np.arange(30) % 3]), atol=1e-4)


def test_accuracy(spark):
    """By instrument, and over all windows in the row without a symbol."""
    scored = sequences.sequence_scoring(spark, data_dir("sf0.001")).toPandas().dropna(subset=["label_class"])
    got = {x.symbol: x for x in sequences.sequence_accuracy(spark, data_dir("sf0.001")).collect()}
    assert got.keys() == {None, *scored["symbol"]}
    for symbol, x in got.items():
        part = scored[scored["symbol"] == symbol] if symbol else scored
        assert x.windows == len(part)
        assert (x.accuracy, x.cross_entropy) == pytest.approx((part["correct"].mean(), part["loss"].mean()))
