"""Event-time ordering of a trade-print stream with a lateness bound.

Trade prints arrive in ``(recv_ts, tick_id)`` order but must be processed per
instrument in ``(ts, tick_id)`` order.  A print is dropped as late when its ``ts`` is
more than ``lateness`` before the largest ``ts`` of the prints that arrived before it
(over all instruments); a repeated tick_id counts once.  Every print kept later has
``ts >= (largest ts so far) - lateness``, so prints older than that watermark can be
released in order: nothing kept can still arrive before them.

``OrderedFeed.process`` runs inside ``foreachBatch``: the arrival-order running maximum
is a distributed running aggregate (chunk carries, no single-partition window), and the
state (largest ts, buffered prints) is written per batch id under ``state_root``, so a
retried batch rereads the previous version and rewrites its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.series import index_series, running

META = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_ts", T.TimestampNTZType())])


class OrderedFeed:
    """Late-tick filter, de-duplication and watermark release for a stream of prints.

    ``valid`` selects the prints that are kept; ``arrivals`` (default: the same) selects
    the prints whose event time counts toward the largest time seen.  ``columns`` are
    the columns kept in the buffer and handed to ``handler(released, batch_id, previous
    batch_id)``, which keeps its own state versioned by batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        valid: Callable[[DataFrame], DataFrame],
        columns: list[str],
        handler: Callable[[DataFrame, int, int | None], None],
        lateness_seconds: int = 600,
        arrivals: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.valid = valid
        # Prints whose event time counts toward the largest time seen (default: the kept ones).
        self.arrivals = arrivals
        self.columns = columns
        self.handler = handler
        self.lateness = lateness_seconds
        # An empty first state, unless there is one: reads then fail only for real reasons.
        spark.createDataFrame([], META).write.mode("ignore").parquet(f"{self.root}/meta")

    # State ----------------------------------------------------------------------------

    def _previous(self, batch_id: int | None) -> tuple[int | None, object]:
        """The last batch before ``batch_id`` (of all, if None) and its largest time."""
        meta = self.spark.read.schema(META).parquet(f"{self.root}/meta")
        if batch_id is not None:
            meta = meta.filter(F.col("batch_id") < batch_id)
        prev = meta.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return (prev[0]["batch_id"], prev[0]["max_ts"]) if prev else (None, None)

    def _buffer(self, prev: int | None, schema: T.StructType) -> DataFrame:
        if prev is None:
            return self.spark.createDataFrame([], schema)
        return read_state(self.spark, f"{self.root}/buffer", schema, prev)

    # Batches --------------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev, max_ts = self._previous(batch_id)
        if self.arrivals is None:
            rows = self.valid(batch).withColumn("_keep", F.lit(True))
        else:
            keep_ids = self.valid(batch).select("tick_id").distinct().withColumn("_keep", F.lit(True))
            rows = self.arrivals(batch).join(keep_ids, "tick_id", "left").withColumn(
                "_keep", F.coalesce(F.col("_keep"), F.lit(False))
            )
        rows = rows.select(*self.columns, "recv_ts", "_keep")
        schema = T.StructType([f for f in rows.schema.fields if f.name in self.columns])
        buffer = self._buffer(prev, schema)
        state_max = F.lit(max_ts).cast("timestamp_ntz")
        ordered = index_series(rows, None, ["recv_ts", "tick_id"], idx="idx")
        ordered = running(ordered, [], {"_seen": ("max", "ts")})
        prior = F.greatest(F.col("_seen"), state_max)
        late = F.col("ts") < prior - F.make_dt_interval(secs=F.lit(self.lateness))
        kept = ordered.filter(F.col("_keep") & ~late).select(*self.columns)
        pool = buffer.unionByName(kept).dropDuplicates(["tick_id"]).checkpoint(eager=True)
        new_max = rows.agg(F.max("ts")).collect()[0][0]
        if max_ts is not None and (new_max is None or max_ts > new_max):
            new_max = max_ts
        self._release(pool, new_max, batch_id, prev)

    def pending(self, schema: T.StructType) -> tuple[DataFrame, int | None]:
        """The prints still held back after the last batch, and its id.  What a handler makes
        of them is provisional: the state stays as it is, so a later run continues from it."""
        prev, _ = self._previous(None)
        return self._buffer(prev, T.StructType([f for f in schema.fields if f.name in self.columns])), prev

    def _release(self, pool: DataFrame, new_max, batch_id: int, prev: int | None) -> None:
        if new_max is None:  # no print with a time so far: nothing is kept either
            released, held = pool, pool
        else:
            mark = F.lit(new_max).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(self.lateness))
            released, held = pool.filter(F.col("ts") < mark), pool.filter(F.col("ts") >= mark)
        self.handler(released, batch_id, prev)
        write_state(held, f"{self.root}/buffer", batch_id)
        write_state(self.spark.createDataFrame([(new_max,)], T.StructType([META["max_ts"]])), f"{self.root}/meta", batch_id)


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows; a retried batch replaces its own and no others."""
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
    tagged.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_state(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    tagged = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(tagged).parquet(path).filter(F.col("batch_id") == batch_id).drop("batch_id")
