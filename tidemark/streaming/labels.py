"""Barrier labels emitted continuously from a trade-print stream.

Released prints get per-instrument row numbers that continue across batches.  Each
batch labels the events whose outcome became known with it (a barrier touched, or 12
later rows present) from the kept tail of earlier rows plus the new rows: the tail is
long enough (``TAIL`` rows) for the exponentially weighted volatility to forget its
start to 1e-20 and for the 48-row breakout window, so the labels equal those computed
over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import labels as LB
from tidemark.plans.series import IDX, index_series, warmup_rows
from tidemark.streaming.feed import read_state, write_state

NUM_BARS = 12
TAIL = warmup_rows(1.0 - 2.0 / 31) + 48 + NUM_BARS + 1
TAIL_ROWS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("gidx", T.LongType()),
        T.StructField("tick_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
    ]
)
LABEL_COLUMNS = ["tick_id", "symbol", "t0", "t1", "end_tick_id", "target_vol", "label"]


class BarrierLabeller:
    """``foreachBatch`` handler: label breakout events once their outcome is known.

    State per batch id is the tail of each instrument's kept ticks (at most ``TAIL``
    rows with their running row numbers), so a batch reads state bounded by
    ``TAIL`` x instruments, never the whole history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tail_path = f"{self.root}/tail"
        self.sink = f"{self.root}/labels"

    def advance(self, released: DataFrame, prev: int | None) -> tuple[DataFrame, DataFrame]:
        """The labels known once ``released`` follows batch ``prev``, and the tail then kept."""
        tail = None if prev is None else read_state(self.spark, self.tail_path, TAIL_ROWS, prev)
        new = index_series(released.select("symbol", "tick_id", "ts", "close"), "symbol", ["ts", "tick_id"], idx="_i")
        if tail is not None:
            counts = tail.groupBy("symbol").agg((F.max("gidx") + 1).alias("_n"))
        else:
            counts = self.spark.createDataFrame([], "symbol string, _n long")
        new = new.join(counts, "symbol", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
        new = new.withColumn("gidx", F.col("_n") + F.col("_i")).checkpoint(eager=True)
        touched = new.select("symbol", "_n").distinct()
        rows = new.select("symbol", "gidx", "tick_id", "ts", "close")
        if tail is not None:
            rows = tail.join(touched.select("symbol"), "symbol").unionByName(rows)
            untouched = tail.join(touched.select("symbol"), "symbol", "left_anti")
        else:
            untouched = None
        rows = rows.checkpoint(eager=True)
        last = rows.groupBy("symbol").agg(F.max("gidx").alias("_last"))
        keep = rows.join(last, "symbol").filter(F.col("gidx") > F.col("_last") - TAIL).drop("_last")
        state = keep if untouched is None else keep.unionByName(untouched)
        series = rows.withColumn(IDX, F.col("gidx"))
        labels = LB.triple_barrier(series, "tick_id", num_bars=NUM_BARS, with_steps=True)
        lab = labels.join(touched, "symbol").join(last, "symbol")
        known_now = (F.col("_hit_step") > 0) | (F.col("_last") - F.col("_gidx") >= NUM_BARS)
        prev_last = F.col("_n") - 1
        known_before = (F.col("_gidx") <= prev_last) & (
            ((F.col("_hit_step") > 0) & (F.col("_gidx") + F.col("_hit_step") <= prev_last))
            | (prev_last - F.col("_gidx") >= NUM_BARS)
        )
        emit = lab.filter(known_now & ~known_before)
        return emit.select(*LABEL_COLUMNS), state

    def __call__(self, released: DataFrame, batch_id: int, prev: int | None) -> None:
        labels, tail = self.advance(released, prev)
        write_state(tail, self.tail_path, batch_id)
        write_state(labels, self.sink, batch_id)


__all__ = ["BarrierLabeller", "TAIL"]
