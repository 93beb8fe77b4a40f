"""Dollar bars: thresholds per instrument and bar building over ordered ticks.

A bar accumulates the dollar volume ``close * volume`` of its ticks and closes on the
first tick that brings it to the threshold; the next bar opens at that tick with zero
volume.  The first tick of an instrument only opens bar 0 (its volume is not counted),
and bar 0's high and low come from the ticks added to it.  The reset makes every
boundary depend on the previous one, so bars are built in three passes that never put
an instrument's ticks into one task:

1. per ``(symbol, chunk)`` of consecutive ticks, a pandas kernel summarises how the
   chunk maps the dollar amount already in the open bar to the amount left open at its
   end.  That amount only decides which tick closes the open bar.  From there on bars
   follow each other the same way whatever came before, and soon meet, so most closing
   ticks lead to the same few ends: the summary has one row for each different end.
2. the summaries stream through in order, an instrument in one task, which holds only the
   current amount.  This yields each chunk's incoming amount and number of bars before it.
3. per ``(symbol, chunk)`` again, the ticks are replayed from the incoming amount and
   tagged with their bar; bars are then ordinary aggregates by ``(symbol, bar_idx)``.

Bars that start and close in one chunk are summed tick by tick in double precision, exactly
as a single loop would.  Only the amount that a bar carries over the edge of a chunk is
rounded once instead of at every tick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import present
from tidemark.plans.series import CHUNK, IDX, held_rows, index_series

KEY = "symbol"


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that can carry dollar volume: ts, close and volume present, close > 0,
    volume >= 0; one row per tick_id; ``dv = close * volume``."""
    t = ticks.filter(
        F.col("ts").isNotNull()
        & present("close")
        & present("volume")
        & (F.col("close") > 0)
        & (F.col("volume") >= 0)
        & F.col("symbol").isNotNull()
    ).select("tick_id", "symbol", "ts", "recv_ts", "close", "volume")
    return t.dropDuplicates(["tick_id"]).withColumn("dv", F.col("close") * F.col("volume"))


def bar_threshold(valid: DataFrame, instruments: DataFrame | None) -> DataFrame:
    """Per symbol: n_ticks, total_dv, mean_dv and the threshold with its source:
    the instrument's explicit value, else total_dv / desired_num_bars, else 1.5 * mean_dv."""
    a = valid.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_ticks"), F.sum("dv").alias("total_dv"))
    a = a.withColumn("mean_dv", F.col("total_dv") / F.col("n_ticks"))
    if instruments is not None:
        a = a.join(instruments.select(KEY, "dollar_threshold", "desired_num_bars"), KEY, "left")
    else:
        a = a.withColumn("dollar_threshold", F.lit(None).cast("double")).withColumn(
            "desired_num_bars", F.lit(None).cast("long")
        )
    explicit = F.col("dollar_threshold").isNotNull()
    by_count = F.col("desired_num_bars").isNotNull()
    thr = (
        F.when(explicit, F.col("dollar_threshold"))
        .when(by_count, F.col("total_dv") / F.col("desired_num_bars").cast("double"))
        .otherwise(1.5 * F.col("mean_dv"))
    )
    src = F.when(explicit, "explicit").when(by_count, "bar_count").otherwise("mean")
    return a.select(KEY, F.col("n_ticks").cast("long"), "total_dv", "mean_dv", thr.alias("threshold"), src.alias("source"))


# Pass 1: chunk summaries -------------------------------------------------------------


def _closing_ticks(dv: np.ndarray, total: np.ndarray, thr: float) -> np.ndarray:
    """For a bar that opens empty before each tick: the position of the tick that closes it,
    or ``len(dv)``.  ``total`` holds the sums of ``dv`` before each position.

    Differences of the sums decide, except where they are so near the threshold that adding
    up tick by tick could round to the other side.  Those few bars are added up.
    """
    n = len(dv)
    starts = np.arange(n)
    # Sums of such multiples have no rounding errors.
    exact = total[-1] < 2.0**43 and not (dv % 2.0**-10).any()
    slack = 0.0 if exact else n * 2.0**-52 * thr
    closes = np.maximum(np.searchsorted(total[1:], total[:-1] + (thr - slack)), starts)
    if slack:
        surely = np.maximum(np.searchsorted(total[1:], total[:-1] + (thr + slack)), starts)
        for j in np.flatnonzero(closes != surely):
            reached = np.add.accumulate(dv[j : surely[j] + 1]) >= thr
            closes[j] = j + reached.argmax() if reached.any() else surely[j]
    return closes


def _summarise(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row for each different end of a chunk: the open bar closes between the ticks
    ``first`` and ``last`` if it and ``reach`` make up the threshold, which leaves ``amount``
    open after ``closed`` bars.  If it doesn't close, ``amount`` is added to it."""
    pdf = pdf.sort_values(IDX, kind="stable")
    dv = pdf["dv"].to_numpy(dtype="float64").copy()
    n, thr, chunk = len(dv), float(pdf["threshold"].iloc[0]), int(pdf[CHUNK].iloc[0])
    total = np.concatenate([[0], np.cumsum(dv, dtype=np.longdouble)])
    closing = _closing_ticks(dv, total, thr).tolist()
    # Where the last bar opens, and the bars closed until then, for a bar opening at each tick.
    opened, closed = list(range(n + 1)), [0] * (n + 1)
    for j in range(n - 1, -1, -1):
        if closing[j] < n:
            opened[j], closed[j] = opened[closing[j] + 1], closed[closing[j] + 1] + 1
    if chunk == 0:
        # The amount at the start is known, so there is one end.
        skip, acc0 = int(pdf["_fresh"].iloc[0]), float(pdf["_acc0"].iloc[0])
        acc = np.add.accumulate(np.concatenate([[acc0], dv[skip:]]))
        hit = np.flatnonzero(acc[1:] >= thr)
        first = last = np.array([hit[0] + skip if len(hit) else n])
        rest = acc[-1] - acc0
    else:
        ticks = np.arange(min(closing[0], n - 1) + 1)
        after = np.array([opened, closed])[:, ticks + 1]
        new = np.flatnonzero((after[:, 1:] != after[:, :-1]).any(axis=0)) + 1
        first, last = np.concatenate([[0], new]), np.concatenate([new - 1, ticks[-1:]])
        if closing[0] == n:
            first, last = np.append(first, n), np.append(last, n)
        rest = total[n]
    reach = total[np.minimum(last + 1, n)].astype("float64")
    reach[-1] = np.inf
    stays = last == n
    begin = np.minimum(last + 1, n)
    amount = np.where(stays, rest, total[n] - total[np.array(opened)[begin]]).astype("float64")
    return pd.DataFrame(
        {
            KEY: pdf[KEY].iloc[0], CHUNK: chunk, "first": first, "last": last, "reach": reach, "amount": amount,
            "closed": np.where(stays, 0, np.array(closed)[begin] + 1), "threshold": thr,
            "_acc0": float(pdf["_acc0"].iloc[0]), "_bars0": int(pdf["_bars0"].iloc[0]),
        }
    )


SUMMARY = (
    f"{KEY} string, {CHUNK} long, first long, last long, reach double, amount double, closed long, "
    "threshold double, _acc0 double, _bars0 long"
)


# Pass 2: chain the chunks of each symbol ---------------------------------------------


def _chain_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each chunk's incoming amount, bars before it, and the ticks between which its first close
    lies, from summaries in order of symbol, chunk and tick."""
    done, carry, bars = (None, None), 0.0, 0
    for pdf in batches:
        out = []
        for (symbol, chunk), ends in pdf.groupby([KEY, CHUNK], sort=False):
            if (symbol, chunk) == done:
                continue
            if symbol != done[0]:
                carry, bars = float(ends["_acc0"].iloc[0]), int(ends["_bars0"].iloc[0])
            fits = ~(ends["reach"] < ends["threshold"] - carry).to_numpy()
            if not fits.any():
                continue  # its end is in the next batch
            end = ends.iloc[int(fits.argmax())]
            out.append((symbol, chunk, carry, bars, end["first"], end["last"]))
            carry = end["amount"] if end["closed"] else carry + end["amount"]
            bars += int(end["closed"])
            done = (symbol, chunk)
        yield pd.DataFrame(out, columns=[KEY, CHUNK, "carry_in", "bars_before", "first", "last"])


CARRY = f"{KEY} string, {CHUNK} long, carry_in double, bars_before long, first long, last long"


# Pass 3: tag ticks with bars -----------------------------------------------------------


def _tag(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(IDX, kind="stable").reset_index(drop=True)
    dv = pdf["dv"].to_numpy(dtype="float64")
    idx = pdf[IDX].to_numpy()
    thr = float(pdf["threshold"].iloc[0])
    acc = float(pdf["carry_in"].iloc[0])
    bar = int(pdf["bars_before"].iloc[0])
    first, last = int(pdf["first"].iloc[0]), int(pdf["last"].iloc[0])
    fresh = bool(pdf["_fresh"].iloc[0])
    n = len(dv)
    bar_no = np.zeros(n, dtype="int64")
    closes = np.zeros(n, dtype=bool)
    bar_dv = np.zeros(n, dtype="float64")
    for j in range(n):
        bar_no[j] = bar
        if idx[j] == 0 and fresh:
            bar_dv[j] = 0.0
            continue
        acc = acc + dv[j]
        bar_dv[j] = acc
        if j == last or (j >= first and acc >= thr):
            closes[j] = True
            bar += 1
            acc = 0.0
            first, last = 0, n
    return pd.DataFrame(
        {
            KEY: pdf[KEY],
            "tick_id": pdf["tick_id"],
            IDX: idx,
            "bar_idx": bar_no,
            "closes": closes,
            "bar_dv": bar_dv,
            "ts": pdf["ts"],
            "close": pdf["close"],
            "volume": pdf["volume"],
            "_fresh": pdf["_fresh"],
        }
    )


TAGS = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("tick_id", T.LongType()),
        T.StructField(IDX, T.LongType()),
        T.StructField("bar_idx", T.LongType()),
        T.StructField("closes", T.BooleanType()),
        T.StructField("bar_dv", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("_fresh", T.BooleanType()),
    ]
)


def tag_bars(series: DataFrame) -> DataFrame:
    """Tag each tick of an indexed series (``symbol``, ``idx``, ``dv``, ``threshold``, the
    starting state ``_fresh``, ``_acc0``, ``_bars0`` and ``ts``, ``close``, ``volume``) with
    the bar it adds to (``bar_idx``), whether it closes it and the bar's dollar volume
    after it (``bar_dv``); the tick fields are passed through."""
    size = held_rows(series)
    s = series.withColumn(CHUNK, F.floor(F.col(IDX) / F.lit(size)).cast("long"))
    narrow = s.select(
        KEY, CHUNK, IDX, "tick_id", "dv", "threshold", "_fresh", "_acc0", "_bars0", "ts", "close", "volume"
    )
    summaries = narrow.groupBy(KEY, CHUNK).applyInPandas(_summarise, SUMMARY)
    in_order = summaries.repartition(KEY).sortWithinPartitions(KEY, CHUNK, "first")
    carries = in_order.mapInPandas(_chain_chunks, CARRY)
    tagged_in = narrow.join(carries, [KEY, CHUNK])
    return tagged_in.groupBy(KEY, CHUNK).applyInPandas(_tag, TAGS)


STATE = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("bars_closed", T.LongType()),
        T.StructField("acc", T.DoubleType()),
        T.StructField("open_ts", T.TimestampNTZType()),
        T.StructField("open_px", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("last_tick_id", T.LongType()),
    ]
)
"""Per-symbol state of an interrupted bar build: the open bar (index, dollar amount,
stamp, open, high, low, volume, last added time) and the last tick taken, in
``(ts, tick_id)`` order."""


def build_bars(
    valid: DataFrame, thresholds: DataFrame, state: DataFrame | None = None, with_ticks: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Dollar bars over ``valid`` ticks, continuing from ``state`` where given.

    Returns ``(bars, new_state)``: every bar touched by these ticks (closed ones and the
    symbol's open bar, flagged ``is_partial``) and the state after the last tick.  A
    symbol without state starts fresh: its first tick only opens bar 0.  ``with_ticks`` adds
    to each bar the ticks that opened it and were added last, and the number added.
    """
    s = valid.join(thresholds.select(KEY, "threshold"), KEY)
    if state is None:
        state = valid.sparkSession.createDataFrame([], STATE)
    st = state.select(
        KEY,
        F.lit(False).alias("_fresh"),
        F.col("acc").alias("_acc0"),
        F.col("bars_closed").alias("_bars0"),
    )
    s = s.join(st, KEY, "left").select(
        *[c for c in s.columns],
        F.coalesce(F.col("_fresh"), F.lit(True)).alias("_fresh"),
        F.coalesce(F.col("_acc0"), F.lit(0.0)).alias("_acc0"),
        F.coalesce(F.col("_bars0"), F.lit(0)).cast("long").alias("_bars0"),
    )
    s = index_series(s, KEY, ["ts", "tick_id"])
    # The replay passes the tick fields through, so no join back to the ticks is needed.
    t = tag_bars(s)
    first_open = F.col("_fresh") & (F.col(IDX) == 0)
    null_d, null_t = F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz")
    adds = F.struct(
        "bar_idx", F.lit(1).alias("_kind"), F.col(IDX).alias("_ord"), F.col("ts").alias("_stamp"),
        null_d.alias("_open"), F.col("close").alias("_hi"), F.col("close").alias("_lo"), "volume",
        F.col("bar_dv").alias("_dv"), F.col("ts").alias("_end"), F.col("closes").alias("_closes"),
        F.col("close").alias("_last"), F.col("tick_id").alias("_tick"),
    )
    opens = F.struct(
        F.when(first_open, F.col("bar_idx")).otherwise(F.col("bar_idx") + 1).alias("bar_idx"),
        F.lit(0).alias("_kind"), F.lit(-2).cast("long").alias("_ord"), F.col("ts").alias("_stamp"),
        F.col("close").alias("_open"),
        F.when(first_open, null_d).otherwise(F.col("close")).alias("_hi"),
        F.when(first_open, null_d).otherwise(F.col("close")).alias("_lo"),
        F.lit(0.0).alias("volume"), null_d.alias("_dv"), null_t.alias("_end"), F.lit(False).alias("_closes"),
        null_d.alias("_last"), F.col("tick_id").alias("_tick"),
    )
    # One pass over the ticks: the first only opens a bar, and one that closes a bar opens the next.
    ticks = t.select(KEY, F.inline(F.when(first_open, F.array(opens)).when(F.col("closes"), F.array(adds, opens)).otherwise(F.array(adds))))
    carried = state.select(
        KEY, F.col("bars_closed").alias("bar_idx"), F.lit(0).alias("_kind"), F.lit(-1).cast("long").alias("_ord"),
        F.col("open_ts").alias("_stamp"), F.col("open_px").alias("_open"), F.col("high").alias("_hi"),
        F.col("low").alias("_lo"), "volume", F.col("acc").alias("_dv"), F.col("end_ts").alias("_end"),
        F.lit(False).alias("_closes"), null_d.alias("_last"), F.lit(None).cast("long").alias("_tick"),
    )
    b = ticks.unionByName(carried).groupBy(KEY, "bar_idx").agg(
        F.min_by("_stamp", "_kind").alias("ts"),
        F.min_by("_open", "_kind").alias("open"),
        F.max("_hi").alias("_h"),
        F.min("_lo").alias("_l"),
        F.sum("volume").alias("volume"),
        F.max_by("_dv", F.when(F.col("_dv").isNotNull(), F.col("_ord"))).alias("dollar_volume"),
        F.max_by("_end", F.when(F.col("_end").isNotNull(), F.col("_ord"))).alias("end_ts"),
        F.max(F.col("_closes").cast("int")).alias("_closed"),
        F.max_by("_last", F.when(F.col("_kind") == 1, F.col("_ord"))).alias("_lastpx"),
        F.min_by("_tick", "_kind").alias("open_tick"),
        F.max_by("_tick", F.when(F.col("_kind") == 1, F.col("_ord"))).alias("last_tick"),
        F.count_if(F.col("_kind") == 1).alias("added"),
    )
    closed = F.col("_closed") == 1
    later = F.col("bar_idx") > 0
    bars = b.select(
        KEY,
        "bar_idx",
        "ts",
        "end_ts",
        "open",
        F.col("_h").alias("high"),
        F.col("_l").alias("low"),
        F.when(closed, F.col("_lastpx")).when(later, F.col("open")).otherwise(F.lit(0.0)).alias("close"),
        "volume",
        F.coalesce(F.col("dollar_volume"), F.lit(0.0)).alias("dollar_volume"),
        (~closed).alias("is_partial"),
        *(["open_tick", "last_tick", "added"] if with_ticks else []),
    ).checkpoint()  # both results read the bars
    last_tick = s.groupBy(KEY).agg(F.max_by(F.struct("ts", "tick_id"), IDX).alias("_lt"))
    open_bar = bars.filter("is_partial").select(
        KEY,
        F.col("bar_idx").alias("bars_closed"),
        F.col("dollar_volume").alias("acc"),
        F.col("ts").alias("open_ts"),
        F.col("open").alias("open_px"),
        "high",
        "low",
        "volume",
        "end_ts",
    )
    touched = open_bar.join(last_tick, KEY, "left").select(
        *open_bar.columns, F.col("_lt.ts").alias("last_ts"), F.col("_lt.tick_id").alias("last_tick_id")
    )
    untouched = state.join(touched.select(KEY), KEY, "left_anti")
    new_state = touched.unionByName(untouched.select(*[f.name for f in STATE.fields]))
    return bars, new_state


def dollar_bars(valid: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Dollar bars per symbol from valid ticks and a ``(symbol, threshold)`` table.

    Returns symbol, bar_idx, ts (stamp: time of the opening tick), end_ts (time of the
    last added tick), open, high, low, close, volume, dollar_volume and is_partial.
    A trailing unclosed bar is returned only if it has dollar volume, with close equal
    to its open, or 0 when no bar closed before it.
    """
    bars, _ = build_bars(valid, thresholds)
    return bars.filter(~F.col("is_partial") | (F.col("dollar_volume") > 0))


def restated(live: DataFrame, new: DataFrame) -> DataFrame:
    """The bars of ``live`` that ``new`` doesn't have (``change`` removed), and those of ``new``
    that ``live`` doesn't have (added).

    Both are from ``build_bars`` with ticks, and ``live`` knows only some of the ticks of ``new``.
    Bars are the same if the same tick opened them, the same one was added last and as many were
    added, whatever their number is; bar 0 is only like another bar 0.
    """
    same = [KEY, "open_tick", "last_tick", "added", "_first"]
    live, new = (x.withColumn("_first", F.col("bar_idx") == 0) for x in (live, new))
    gone = live.join(new.select(same), same, "left_anti").withColumn("change", F.lit("removed"))
    come = new.join(live.select(same), same, "left_anti").withColumn("change", F.lit("added"))
    return gone.unionByName(come).drop(*same[1:])
