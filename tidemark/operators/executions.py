"""Signals filled at real trade prints after they were written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.series import IDX, index_series, running

KEY = "symbol"


def _marks(rows: DataFrame, at: str, rank: int, row_id: str, value: Column) -> DataFrame:
    return rows.select(KEY, F.col(at).alias("at"), F.lit(rank).alias("rank"), F.col(row_id).alias("id"), value.alias("tick"))


def executions(signals: DataFrame, ticks: DataFrame, cost: float = 0.0) -> DataFrame:
    """What each signal saw, and the ticks that fill and close it.

    ``signals`` has score_id, symbol, signal, scored_at and t1; ``ticks`` is a series of ticks
    with ``idx``, recv_ts and close.  ``seen_price`` is the last price that had arrived when the
    signal was written.  The first later tick fills it, and the first tick after that from t1 on
    closes it.  What has no such tick is NULL.

    Signals are put in order with the ticks, and the running count of ticks is the ``idx`` of the
    next one.  So every search is a running total over chunks and an equality join, and an
    instrument with many ticks and signals is spread over many tasks.
    """
    tick = F.struct("ts", "tick_id", "close")
    none = F.lit(None).cast(ticks.select(tick.alias("t")).schema["t"].dataType)
    order = ["at", "rank", "id"]

    arrived = _marks(ticks.where(F.col("recv_ts").isNotNull()), "recv_ts", 0, "tick_id", tick)
    arrived = arrived.unionByName(_marks(signals, "scored_at", 1, "score_id", none))
    seen = running(index_series(arrived, KEY, order), KEY, {"seen": ("max", "tick")}).where("rank = 1")
    seen = seen.select(F.col("id").alias("score_id"), F.col("seen.close").alias("seen_price"))

    # At equal times, a tick comes before a signal written then, and after an end t1.
    timed = _marks(ticks, "ts", 1, "tick_id", tick)
    timed = timed.unionByName(_marks(signals, "scored_at", 2, "score_id", none))
    timed = timed.unionByName(_marks(signals.where(F.col("t1").isNotNull()), "t1", 0, "score_id", none))
    passed = running(index_series(timed, KEY, order), KEY, {"ticks": ("count", "tick")}).where("rank != 1")
    places = passed.groupBy(F.col("id").alias("score_id")).agg(
        F.max(F.when(F.col("rank") == 2, F.col("ticks"))).alias("fill"), F.max(F.when(F.col("rank") == 0, F.col("ticks"))).alias("exit")
    )
    places = places.withColumn("exit", F.when(F.col("exit").isNotNull(), F.greatest("exit", F.col("fill") + 1)))

    out = signals.join(seen, "score_id", "left").join(places, "score_id", "left")
    for side in ("fill", "exit"):
        prints = ticks.select(
            KEY, F.col(IDX).alias(side), F.col("tick_id").alias(f"{side}_tick_id"), F.col("ts").alias(f"{side}_ts"), F.col("close").alias(f"{side}_price")
        )
        out = out.join(prints, [KEY, side], "left")
    return out.select(
        "score_id", KEY, "signal", "seen_price", "fill_tick_id", "fill_ts", "fill_price", "exit_tick_id", "exit_ts", "exit_price",
        (F.col("signal") * (F.col("fill_price") / F.col("seen_price") - 1)).alias("slippage"),
        (F.col("signal") * (F.col("exit_price") / F.col("fill_price") - 1) - 2 * cost).alias("net_return"),
    )
