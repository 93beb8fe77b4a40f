"""Non-overlapping trades: a signal opens a trade only when no trade is open, and the
trade closes at its barrier exit (at most ``max_hold`` rows later).

The selection is sequential, but a trade never spans more than ``max_hold`` rows, so
what a chunk of rows does depends only on how many of its first rows are still blocked
by a trade from the previous chunk (0 .. max_hold).  Three passes keep every instrument
spread over many tasks: per chunk, the outgoing blocked count for each incoming one;
per instrument, a sequential pass over those small summaries; per chunk again, the
replay that emits the trades.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.series import CHUNK, IDX, chunk_rows, with_lags

KEY = "symbol"


def _walk(sig: np.ndarray, exit_off: np.ndarray, start: int):
    """Entries chosen from row ``start`` on: list of (entry, exit) row positions."""
    n = len(sig)
    out = []
    i = start
    while i < n:
        if sig[i] != 0:
            x = i + int(exit_off[i])
            out.append((i, x))
            i = x + 1
        else:
            i += 1
    return out


def _summary(pdf: pd.DataFrame, max_hold: int) -> pd.DataFrame:
    pdf = pdf.sort_values(IDX, kind="stable")
    sig = pdf["signal"].fillna(0).to_numpy()
    off = pdf["exit_off"].to_numpy()
    n = len(sig)
    rows = []
    for k in range(max_hold + 1):
        trades = _walk(sig, off, k)
        blocked = max(0, trades[-1][1] + 1 - n) if trades else max(0, k - n)
        rows.append((pdf[KEY].iloc[0], int(pdf[CHUNK].iloc[0]), k, blocked))
    return pd.DataFrame(rows, columns=[KEY, CHUNK, "blocked_in", "blocked_out"])


def _chain(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values([CHUNK, "blocked_in"])
    table = {(int(c), int(k)): int(o) for c, k, o in zip(pdf[CHUNK], pdf["blocked_in"], pdf["blocked_out"])}
    out = []
    blocked = 0
    for c in sorted({int(c) for c in pdf[CHUNK]}):
        out.append((pdf[KEY].iloc[0], c, blocked))
        blocked = table[(c, blocked)]
    return pd.DataFrame(out, columns=[KEY, CHUNK, "blocked_in"])


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(IDX, kind="stable").reset_index(drop=True)
    sig = pdf["signal"].fillna(0).to_numpy()
    off = pdf["exit_off"].to_numpy()
    trades = _walk(sig, off, int(pdf["blocked_in"].iloc[0]))
    idx = pdf[IDX].to_numpy()
    return pd.DataFrame(
        {
            KEY: pd.Series([pdf[KEY].iloc[0]] * len(trades), dtype="object"),
            "entry_idx": pd.Series([int(idx[e]) for e, _ in trades], dtype="int64"),
            "exit_idx": pd.Series([int(idx[e]) + int(off[e]) for e, _ in trades], dtype="int64"),
            "side": pd.Series([int(sig[e]) for e, _ in trades], dtype="int32"),
        }
    )


def exclusive_trades(series: DataFrame, max_hold: int = 12, key: str = KEY) -> DataFrame:
    """Trades from an indexed series with ``signal`` (-1/0/1), ``close`` and ``exit_off``
    (rows from a row to its barrier exit, at most ``max_hold``).  Returns one row per
    trade: entry and exit positions and times, side and return side*(exit/entry - 1)."""
    size = max(chunk_rows(series), max_hold + 1)
    s = series.select(
        F.col(key).alias(KEY), IDX, "signal", "exit_off", F.floor(F.col(IDX) / F.lit(size)).cast("long").alias(CHUNK)
    )
    summary_schema = T.StructType(
        [T.StructField(KEY, T.StringType()), T.StructField(CHUNK, T.LongType()),
         T.StructField("blocked_in", T.LongType()), T.StructField("blocked_out", T.LongType())]
    )
    summaries = s.groupBy(KEY, CHUNK).applyInPandas(lambda p: _summary(p, max_hold), summary_schema)
    chain_schema = T.StructType(
        [T.StructField(KEY, T.StringType()), T.StructField(CHUNK, T.LongType()), T.StructField("blocked_in", T.LongType())]
    )
    carries = summaries.groupBy(KEY).applyInPandas(_chain, chain_schema)
    trade_schema = T.StructType(
        [T.StructField(KEY, T.StringType()), T.StructField("entry_idx", T.LongType()),
         T.StructField("exit_idx", T.LongType()), T.StructField("side", T.IntegerType())]
    )
    trades = s.join(carries, [KEY, CHUNK]).groupBy(KEY, CHUNK).applyInPandas(_replay, trade_schema)
    px = series.select(F.col(key).alias(KEY), IDX, "ts", "close")
    entry = px.select(KEY, F.col(IDX).alias("entry_idx"), F.col("ts").alias("entry_ts"), F.col("close").alias("entry_px"))
    exit_ = px.select(KEY, F.col(IDX).alias("exit_idx"), F.col("ts").alias("exit_ts"), F.col("close").alias("exit_px"))
    t = trades.join(entry, [KEY, "entry_idx"]).join(exit_, [KEY, "exit_idx"])
    t = t.withColumn("ret", F.col("side") * (F.col("exit_px") / F.col("entry_px") - 1.0))
    if key != KEY:
        t = t.withColumnRenamed(KEY, key)
    return t


def held_returns(series: DataFrame, trades: DataFrame, key: str = KEY) -> DataFrame:
    """The series with the ``side`` of the trade open since the row before (0: none), its return
    ``bar_return`` since then, and on exits ``trade_return``, that of the whole trade."""
    rows = F.explode(F.sequence(F.col("entry_idx") + 1, F.col("exit_idx"))).alias(IDX)
    held = trades.where("exit_idx > entry_idx").select(key, rows, "side", F.col("exit_idx").alias("_exit"), F.col("ret").alias("_ret"))
    s = with_lags(series, key, {"_before": ("close", 1)}).join(held, [key, IDX], "left")
    change = F.coalesce(F.col("side") * (F.col("close") / F.col("_before") - 1), F.lit(0.0))
    s = s.withColumns({"bar_return": change, "trade_return": F.when(F.col(IDX) == F.col("_exit"), F.col("_ret"))})
    return s.fillna(0, ["side"]).drop("_before", "_exit", "_ret")


def trade_summary(trades: DataFrame, key: str = KEY) -> DataFrame:
    """Count, win rate, profit factor (infinite without losses) and compounded return."""
    return trades.groupBy(key).agg(
        F.count(F.lit(1)).alias("trades"),
        (F.count_if(F.col("ret") > 0) / F.count(F.lit(1))).alias("win_rate"),
        F.when(F.sum(F.when(F.col("ret") < 0, -F.col("ret"))) > 0,
               F.coalesce(F.sum(F.when(F.col("ret") > 0, F.col("ret"))), F.lit(0.0))
               / F.sum(F.when(F.col("ret") < 0, -F.col("ret")))).otherwise(F.lit(float("inf"))).alias("profit_factor"),
        (F.exp(F.sum(F.log1p("ret"))) - 1.0).alias("total_return"),
    )
