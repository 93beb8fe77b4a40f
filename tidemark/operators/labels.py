"""Event labels: volatility breakouts, triple-barrier and ATR-barrier outcomes, and the
barrier and probability-threshold grids.

The forward path of an event (the next ``num_bars`` rows of its series) is a bounded
forward window frame per ``(symbol, chunk)`` with halo rows from the next chunk, so the
first barrier touch is an array expression over at most ``num_bars`` elements, never a
range join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import div
from tidemark.operators import features, indicators
from tidemark.plans.series import IDX, chunked_windows, index_series, running

KEY = "symbol"


def _first_touch(path: Column, upper: Column, lower: Column) -> Column:
    """First element of ``path`` (structs with ``close``) at or past either level; the
    upper level is tested first on each row."""
    return F.get(F.filter(path, lambda p: (p["close"] >= upper) | (p["close"] <= lower)), 0)


def triple_barrier(
    series: DataFrame,
    id_col: str,
    pt: float = 2.0,
    sl: float = 2.0,
    num_bars: int = 12,
    short: int = 12,
    long: int = 48,
    span: int = 30,
    key: str = KEY,
    with_steps: bool = False,
    returns: str | None = None,
    every_row: bool = False,
) -> DataFrame:
    """Label each volatility-breakout row by the first of profit, stop or time barrier.

    ``series`` has ``key``, dense ``idx``, ``id_col``, ``ts`` and a positive ``close``.
    Volatility is the span-``span`` exponentially weighted deviation of
    ln(close/previous close), or of the column ``returns`` if rows before some of these are
    missing; events without volatility are skipped.  With ``every_row`` all rows are events.  Returns one row per
    labelled event: ``id_col``, ``key``, t0, t1, ``end_<id_col>``, target_vol, label;
    ``with_steps`` adds the event's ``_gidx`` (its ``idx``), ``_hit_step`` (1-based step of
    the touching row, 0 if none) and ``_path_len``.
    """
    def backward(h, w):
        prev = F.lag("close").over(w)
        if returns:
            h = h.withColumns({"log_return": F.col(returns), "_r": F.col(returns)})
        else:
            h = h.withColumn("log_return", F.log("close") - F.log(prev)).withColumn("_r", F.log(div(F.col("close"), prev)))
        vols = []
        for n in (short, long):
            f = w.rowsBetween(-(n - 1), 0)
            vols.append(F.when(F.count("log_return").over(f) == n, F.stddev_samp("log_return").over(f)))
        h = h.withColumn("_up", F.coalesce(vols[0] > vols[1], F.lit(False)))
        if every_row:
            return h.withColumn("is_event", F.lit(True)).drop("_up")
        return h.withColumn("is_event", F.col("_up") & ~F.coalesce(F.lag("_up").over(w), F.lit(False))).drop("_up")

    # Returns, both volatility windows and the breakout flag in one window pass.
    s = chunked_windows(series, key, backward, before=long + 1)
    s = features.ewm_volatility(s, span, col="_r", out="target_vol", key=key)
    end_col = f"end_{id_col}"

    def forward(h, w):
        path = F.collect_list(F.struct("close", "ts", F.col(id_col).alias("id"))).over(w.rowsBetween(1, num_bars))
        return h.withColumn("_path", path)

    s = chunked_windows(s, key, forward, after=num_bars)
    s = s.filter(F.col("is_event") & F.col("target_vol").isNotNull() & (F.col("target_vol") != 0))
    upper = F.col("close") * (1 + pt * F.col("target_vol"))
    lower = F.col("close") * (1 - sl * F.col("target_vol"))
    hit = _first_touch(F.col("_path"), upper, lower)
    last = F.element_at(F.col("_path"), -1)
    s = s.withColumn("_hit", hit).withColumn("_last", F.when(F.size("_path") > 0, last))
    label = F.when(F.col("_hit").isNull(), F.lit(0)).when(F.col("_hit")["close"] >= upper, F.lit(1)).otherwise(F.lit(-1))
    end = F.coalesce(F.col("_hit"), F.col("_last"))
    extra = []
    if with_steps:
        touched = F.transform(F.col("_path"), lambda p: (p["close"] >= upper) | (p["close"] <= lower))
        extra = [
            F.col("idx").alias("_gidx"),
            F.array_position(touched, True).alias("_hit_step"),
            F.size("_path").alias("_path_len"),
        ]
    return s.select(
        id_col,
        key,
        F.col("ts").alias("t0"),
        F.coalesce(end["ts"], F.col("ts")).alias("t1"),
        F.coalesce(end["id"], F.col(id_col)).alias(end_col),
        "target_vol",
        label.cast("int").alias("label"),
        *extra,
    )


def atr_barriers(
    series: DataFrame,
    pt: float = 2.5,
    sl: float = 1.5,
    time_limit: int = 12,
    atr_period: int = 24,
    key: str = KEY,
) -> DataFrame:
    """Label every row by the first touch of close +- factor * Wilder ATR within
    ``time_limit`` rows: adds atr, pt_level, sl_level, label and vb_ts (the touching
    row's time, else the time-out row's)."""
    s = indicators.wilder_atr(series, atr_period, key=key)
    s = with_forward_path(s, time_limit, key)
    return label_atr_path(s, F.lit(pt), F.lit(sl))


def with_forward_path(series: DataFrame, steps: int, key: str = KEY) -> DataFrame:
    def forward(h, w):
        return h.withColumn("_path", F.collect_list(F.struct("close", "ts")).over(w.rowsBetween(1, steps)))

    return chunked_windows(series, key, forward, after=steps)


def label_atr_path(s: DataFrame, pt: Column, sl: Column) -> DataFrame:
    upper = F.col("close") + pt * F.col("atr")
    lower = F.col("close") - sl * F.col("atr")
    hit = _first_touch(F.col("_path"), upper, lower)
    last_ts = F.when(F.size("_path") > 0, F.element_at(F.col("_path"), -1)["ts"]).otherwise(F.col("ts"))
    s = s.withColumn("pt_level", upper).withColumn("sl_level", lower).withColumn("_hit", hit)
    label = F.when(F.col("_hit").isNull(), F.lit(0)).when(F.col("_hit")["close"] >= F.col("pt_level"), F.lit(1)).otherwise(F.lit(-1))
    return s.withColumn("label", label.cast("int")).withColumn(
        "vb_ts", F.coalesce(F.col("_hit")["ts"], last_ts)
    ).drop("_hit")


def grid(first: tuple[float, float], second: tuple[float, float], n: int = 20) -> list[tuple[float, float]]:
    """Cells of an n x n grid of evenly spaced values (ends included), first-major."""
    a = np.linspace(first[0], first[1], n)
    b = np.linspace(second[0], second[1], n)
    return [(float(x), float(y)) for x in a for y in b]


def best_and_worst(totals: DataFrame, a: str, b: str, key: str = KEY) -> DataFrame:
    """Mark each key's largest and smallest ``total_return``; ties go to the first cell in
    ``a``-major, ``b``-minor order."""
    w_best = Window.partitionBy(key).orderBy(F.col("total_return").desc(), F.col(a), F.col(b))
    w_worst = Window.partitionBy(key).orderBy(F.col("total_return").asc(), F.col(a), F.col(b))
    return totals.select(
        key,
        a,
        b,
        "total_return",
        (F.row_number().over(w_best) == 1).alias("is_best"),
        (F.row_number().over(w_worst) == 1).alias("is_worst"),
    )


def _grid_chunk(pdf, signal_fn):
    """Per cell, for one chunk of rows in order: the last non-zero signal, the sum of r
    over rows whose position comes from before the chunk (up to and including the first
    row with a non-zero signal), and the sum of position * r over the later rows."""
    import pandas as pd

    pdf = pdf.sort_values(IDX, kind="stable")
    signals = signal_fn(pdf).T
    r = np.nan_to_num(pdf["r"].to_numpy(dtype="float64", na_value=np.nan), nan=0.0)
    cells, n = signals.shape
    total = np.cumsum(r)
    last, head, within = np.empty((3, cells))
    # A few cells at a time, so that what one pass touches stays in the cache.
    for start in range(0, cells, 8):
        part = np.nan_to_num(np.ascontiguousarray(signals[start : start + 8]), nan=0.0)
        traded = part != 0
        # The position after each row comes from the last non-zero signal; before any there is none.
        row = np.arange(part.size).reshape(part.shape)
        held = part.take(np.maximum.accumulate(np.where(traded, row, row[:, :1]), axis=1)).astype("float64")
        own = slice(start, start + len(part))
        gained = np.zeros(part.shape)
        gained[:, 1:] = held[:, :-1] * r[1:]
        within[own] = gained.cumsum(axis=1)[:, -1]  # row by row, so that sums don't depend on how many cells there are
        last[own] = np.where(held[:, -1] != 0, held[:, -1], np.nan)
        head[own] = total[np.where(traded.any(axis=1), traded.argmax(axis=1), n - 1)]
    return pd.DataFrame(
        {
            KEY: pdf[KEY].iloc[0],
            "_chunk": pdf["_chunk"].iloc[0],
            "cell": np.arange(cells, dtype="int64"),
            "last_signal": last,
            "head_r": head,
            "within": within,
        }
    )


def threshold_signals(buys: Sequence[float], sells: Sequence[float]):
    """Numpy signals of every (buy, sell) cell, buy-major, from ``_pb`` and ``_ps`` (the
    buy and sell probabilities): 1 if P(buy) > buy, else -1 if P(sell) > sell, else 0;
    a missing probability gives no signal."""
    bs = np.asarray(buys, dtype="float64")[None, :, None]
    ss = np.asarray(sells, dtype="float64")[None, None, :]

    def fn(pdf):
        pb = pdf["_pb"].to_numpy(dtype="float64", na_value=np.nan)[:, None, None]
        ps = pdf["_ps"].to_numpy(dtype="float64", na_value=np.nan)[:, None, None]
        with np.errstate(invalid="ignore"):
            buy = (pb > bs) | (np.isnan(pb) & False)
            sig = np.where(np.isnan(pb), 0.0, np.where(buy, 1.0, np.where(ps > ss, -1.0, 0.0)))
            sig = np.where(~np.isnan(pb) & ~buy & np.isnan(ps), 0.0, sig)
        return np.broadcast_to(sig, (len(pdf), len(buys), len(sells))).reshape(len(pdf), -1)

    return fn


def grid_total_returns(
    rows: DataFrame,
    cells: Sequence[tuple[float, float]],
    a: str,
    b: str,
    signal_fn: Callable,
    key: str = KEY,
    chunk: int = 20_000,
) -> DataFrame:
    """Trade each cell's signals as held positions and return, per key and cell,
    total_return = exp(sum of position * r) - 1 over rows with a position and a return.

    ``rows`` carries ``key``, a dense ``idx``, the log return ``r`` (NULL on the first
    row) and columns named ``_...``, from which ``signal_fn`` finds the signals of all
    rows of a chunk: an array with one column per cell, in ``cells`` order.  The position
    carried into a chunk is the last non-zero signal of earlier chunks, a window over one
    row per chunk.
    """
    schema = T.StructType(
        [
            T.StructField(KEY, T.StringType()),
            T.StructField("_chunk", T.LongType()),
            T.StructField("cell", T.LongType()),
            T.StructField("last_signal", T.DoubleType()),
            T.StructField("head_r", T.DoubleType()),
            T.StructField("within", T.DoubleType()),
        ]
    )
    inputs = [c for c in rows.columns if c.startswith("_")]
    x = rows.select(
        F.col(key).alias(KEY), IDX, "r", *inputs, F.floor(F.col(IDX) / F.lit(chunk)).cast("long").alias("_chunk")
    )
    parts = x.groupBy(KEY, "_chunk").applyInPandas(lambda pdf: _grid_chunk(pdf, signal_fn), schema)
    w = Window.partitionBy(KEY, "cell").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_carry", F.last("last_signal", ignorenulls=True).over(w))
    totals = parts.groupBy(KEY, "cell").agg(
        F.expm1(F.sum(F.coalesce(F.col("_carry"), F.lit(0.0)) * F.col("head_r") + F.col("within"))).alias("total_return")
    )
    cell_arr = F.array(*[F.struct(F.lit(i).cast("long").alias("cell"), F.lit(u).alias(a), F.lit(v).alias(b)) for i, (u, v) in enumerate(cells)])
    out = totals.select(KEY, "cell", "total_return").join(
        F.broadcast(rows.sparkSession.range(1).select(F.inline(cell_arr))), "cell"
    )
    if key != KEY:
        out = out.withColumnRenamed(KEY, key)
    return best_and_worst(out, a, b, key)


def with_next_closes(series: DataFrame, steps: int, key: str = KEY) -> DataFrame:
    """Add ``_next_1`` to ``_next_{steps}``: the closes of the following rows, NULL after the last."""

    def forward(h, w):
        return h.select("*", *[F.lead("close", n).over(w).alias(f"_next_{n}") for n in range(1, steps + 1)])

    return chunked_windows(series, key, forward, after=steps)


def barrier_signals(pts: Sequence[float], sls: Sequence[float], steps: int):
    """Numpy labels of every (profit factor, stop factor) cell, profit-major, from ``_close``,
    ``_atr`` and the ``_next_...`` closes: 1 if a close at or beyond ``pts`` ATRs above comes first,
    -1 if one at or beyond ``sls`` ATRs below does, else 0.

    How many steps pass before a level is reached follows from the highest (lowest) close until
    each step, so 20 + 20 passes over the path replace 400."""

    def fn(pdf):
        close, atr = (pdf[c].to_numpy(dtype="float64") for c in ("_close", "_atr"))
        path = np.stack([pdf[f"_next_{n}"].to_numpy(dtype="float64", na_value=np.nan) for n in range(1, steps + 1)])
        top, bottom = np.fmax.accumulate(path), np.fmin.accumulate(path)
        up = np.stack([(~(top >= close + p * atr)).sum(axis=0, dtype="int8") for p in pts])
        down = np.stack([(~(bottom <= close - q * atr)).sum(axis=0, dtype="int8") for q in sls])
        up, down = up[:, None], down[None]
        label = ((up <= down) & (up < steps)).astype("int8") - (down < up)
        return label.reshape(-1, len(pdf)).T

    return fn


def settled(scored: DataFrame, candles: DataFrame, num_bars: int = 12) -> DataFrame:
    """``scored`` with the labels of rows that had none, where their outcome is final by now.

    A row's candle is the last one at or before ``bar_ts``.  Its barrier label is final once a
    close has reached a barrier or ``num_bars`` later candles exist, so later candles never change
    it.  ``settled`` tells which rows took one; all others keep ``label`` and ``t1``.
    """
    series = candles.withColumn(IDX, F.col("bar_idx"))
    found = triple_barrier(series, "bar_idx", num_bars=num_bars, with_steps=True, every_row=True)
    found = found.where((F.col("_hit_step") > 0) | (F.col("_path_len") >= num_bars))
    found = found.select(KEY, F.col("bar_idx").alias("_candle"), F.col("label").alias("_label"), F.col("t1").alias("_t1"))
    # The running count of candles numbers each row's candle.
    marks = candles.select(KEY, F.col("ts").alias("at"), F.lit(0).alias("rank"), F.col("bar_idx").alias("id"), F.lit(1).alias("one"))
    unknown = scored.where(F.col("label").isNull())
    marks = marks.unionByName(unknown.select(KEY, F.col("bar_ts").alias("at"), F.lit(1).alias("rank"), F.col("score_id").alias("id"), F.lit(None).cast("int").alias("one")))
    counted = running(index_series(marks, KEY, ["at", "rank", "id"]), KEY, {"_count": ("count", "one")}).where("rank = 1")
    places = counted.select(F.col("id").alias("score_id"), (F.col("_count") - 1).alias("_candle"))
    out = scored.join(places, "score_id", "left").join(found, [KEY, "_candle"], "left")
    new = F.col("_label").isNotNull()
    out = out.withColumns({"label": F.coalesce("label", "_label").cast("int"), "t1": F.when(new, F.col("_t1")).otherwise(F.col("t1")), "settled": new})
    return out.select(*scored.columns, "settled")
