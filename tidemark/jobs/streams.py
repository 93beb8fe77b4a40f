"""Streaming jobs over the trade-print feed: dollar bars and barrier labels.

The tick table is read as a file stream (``readStream``) and processed in micro-batches
with ``foreachBatch``; each job keeps its state (largest event time, buffered prints,
open bars or history tail) and its sink under one folder per input, with the stream's
own checkpoint beside them, so a rerun resumes instead of starting over.  When the
stream is exhausted (``availableNow``), what the prints still held back would give is added
to the result but not to the state: the stream may go on later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import present
from tidemark.jobs.bars import explicit_thresholds
from tidemark.session import ensure_checkpoint_dir, output_dir
from tidemark.sources import tables
from tidemark.streaming.bars import BarBuilder
from tidemark.streaming.feed import OrderedFeed
from tidemark.streaming.labels import BarrierLabeller


def tick_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The tick table(s) of ``data_dir``, each a file or a folder of files, as a stream.

    A batch takes all files that are there and puts their prints in order of arrival, since the
    files of one table can be in any order.  ``files_per_batch`` is for files that came one after
    the other.
    """
    stream = spark.readStream.schema(tables.TICKS)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{data_dir.rstrip('/')}/ticks*.parquet")


def _run(spark: SparkSession, stream: DataFrame, root: str, feed: OrderedFeed) -> None:
    ensure_checkpoint_dir(spark)
    query = (
        stream.writeStream.foreachBatch(feed.process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_dollar_bars(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Dollar bars built continuously from the tick feed for instruments with an explicit
    threshold, tolerating ten minutes of lateness; returns every closed bar."""
    root = output_dir(spark, "stream_dollar_bars", data_dir)
    thr = explicit_thresholds(tables.instruments(spark, data_dir))

    def valid(batch: DataFrame) -> DataFrame:
        ok = (
            F.col("ts").isNotNull() & present("close") & present("volume") & (F.col("close") > 0) & (F.col("volume") >= 0)
        )
        return batch.filter(ok).join(thr.select("symbol"), "symbol", "left_semi")

    def with_value(prints: DataFrame) -> DataFrame:
        return prints.withColumn("dv", F.col("close") * F.col("volume"))

    builder = BarBuilder(spark, root, thr)

    def handler(released: DataFrame, batch_id: int, prev) -> None:
        builder(with_value(released), batch_id, prev)

    feed = OrderedFeed(spark, f"{root}/feed", valid, ["tick_id", "symbol", "ts", "close", "volume"], handler)
    _run(spark, tick_stream(spark, data_dir, files_per_batch), root, feed)
    held, last = feed.pending(tables.TICKS)
    rest, _ = builder.advance(with_value(held), last)
    return spark.read.schema(rest.schema).parquet(builder.sink).select(rest.columns).union(rest)


def stream_barrier_labels(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Barrier labels of breakout ticks emitted as the tick feed streams in, each once its
    outcome is known; returns every emitted label."""
    root = output_dir(spark, "stream_barrier_labels", data_dir)

    def valid(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("ts").isNotNull() & present("close") & (F.col("close") > 0))

    def arrivals(batch: DataFrame) -> DataFrame:
        # Every print with an event time counts toward the largest time seen.
        return batch.filter(F.col("ts").isNotNull())

    labeller = BarrierLabeller(spark, root)
    feed = OrderedFeed(
        spark, f"{root}/feed", valid, ["tick_id", "symbol", "ts", "close"], labeller, arrivals=arrivals
    )
    _run(spark, tick_stream(spark, data_dir, files_per_batch), root, feed)
    held, last = feed.pending(tables.TICKS)
    rest, _ = labeller.advance(held, last)
    return spark.read.schema(rest.schema).parquet(labeller.sink).select(rest.columns).union(rest)
