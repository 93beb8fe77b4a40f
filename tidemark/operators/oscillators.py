"""Indicators made of exponential averages, rolling windows and forward fills.

Each takes an OHLCV series with ``symbol`` and ``idx`` and returns it with further columns.  All
averages continue exactly over chunks of a long series, also after any number of equal prices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import div
from tidemark.functions.recurrences import Past, quotient, true_range
from tidemark.plans.series import IDX, chunked_windows, ffill, running, settle_chunks, smooth

KEY = "symbol"


def _span(n: int) -> float:
    return 2.0 / (n + 1)


def _last(w: Window, n: int) -> Window:
    return w.rowsBetween(1 - n, 0)


def _true_range(w: Window) -> Column:
    """The range of a row and the close before it; NULL on the first row."""
    previous = F.lag("close").over(w)
    return F.when(previous.isNotNull(), F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - previous), F.abs(F.col("low") - previous)))


def _without(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_o_")])


def rsi(series: DataFrame, n: int = 14, key=KEY) -> DataFrame:
    """``rsi``: Wilder relative strength index; undefined values forward filled, else 50."""

    def moves(h, w):
        move = F.col("close") - F.lag("close").over(w)
        return h.withColumns({"_o_gain": F.greatest(move, F.lit(0.0) * move), "_o_loss": F.greatest(-move, F.lit(0.0) * move)})

    s = smooth(chunked_windows(series, key, moves, before=1), key, {"_o_up": ("_o_gain", 1 / n), "_o_down": ("_o_loss", 1 / n)})
    up, down = F.col("_o_up"), F.col("_o_down")
    value = F.when((down == 0) & (up > 0), F.lit(100.0)).when(down != 0, 100 - 100 / (1 + up / F.nullif(down, F.lit(0.0))))
    return ffill(_without(s.withColumn("rsi", value)), key, {"rsi": 50.0})


def tsi(series: DataFrame, slow: int = 25, fast: int = 13, key=KEY) -> DataFrame:
    """``tsi``: true strength index from double-smoothed momentum; forward filled, else 0."""

    def moves(h, w):
        move = F.col("close") - F.lag("close").over(w)
        return h.withColumns({"_o_m": move, "_o_a": F.abs(move)})

    s = smooth(chunked_windows(series, key, moves, before=1), key, {f"_o_{x}1": (f"_o_{x}", _span(slow)) for x in "ma"})
    s = smooth(s, key, {f"_o_{x}2": (f"_o_{x}1", _span(fast)) for x in "ma"})
    s = s.withColumn("tsi", div(100 * F.col("_o_m2"), F.col("_o_a2")))
    return ffill(_without(s), key, {"tsi": 0.0})


def adx(series: DataFrame, n: int = 14, key=KEY) -> DataFrame:
    """``adx, adx_pos, adx_neg``: average directional index and its two directions, Wilder
    smoothing; undefined values forward filled, else 0."""

    def kernel(pdf, state):
        past = Past(pdf[IDX].to_numpy() + 1, state)
        high, low, close = (pdf[x].to_numpy(dtype="float64") for x in ("high", "low", "close"))
        up, down = high - past.shifted(high, 2)[0], past.shifted(low, 2)[0] - low
        moves = [np.where(past.rows > 1, np.where((x > y) & (x > 0), x, 0.0), np.nan) for x, y in ((up, down), (down, up))]
        span = past.average(true_range(high, low, past.shifted(close, 2)[0]), 1 / n)
        pos, neg = (past.filled(quotient(100 * past.average(x, 1 / n), span), 0.0) for x in moves)
        # The average starts on the second row; an undefined value there counts as 0.
        index = past.filled(quotient(100 * np.abs(pos - neg), pos + neg), 0.0)
        index = past.average(np.where(past.rows > 1, index, np.nan), 1 / n)
        return {"adx": np.where(past.rows > 1, index, 0.0), "adx_pos": pos, "adx_neg": neg}, past.state

    fields = [T.StructField(x, T.DoubleType()) for x in ("adx", "adx_pos", "adx_neg")]
    return settle_chunks(series, key, kernel, fields, reads=["high", "low", "close"], tolerance=1e-12)


def trend_averages(series: DataFrame, key=KEY) -> DataFrame:
    """Simple and exponential averages of close over 12 and 26 rows, the vortex indicator (14),
    mass index (9, 25), detrended price (20) and awesome oscillator (5, 34)."""
    names = ["sma_fast", "sma_slow", "ema_fast", "ema_slow", "vortex_ind_pos", "vortex_ind_neg", "vortex_ind_diff", "mass_index", "dpo", "ao"]

    def kernel(pdf, state):
        past = Past(pdf[IDX].to_numpy() + 1, state)
        high, low, close = (pdf[x].to_numpy(dtype="float64") for x in ("high", "low", "close"))
        out = {"sma_fast": past.mean(close, 12), "sma_slow": past.mean(close, 26)}
        out |= {"ema_fast": past.average(close, _span(12)), "ema_slow": past.average(close, _span(26))}
        ranges = true_range(high, low, past.shifted(close, 2)[0])
        plus, minus = np.abs(high - past.shifted(low, 2)[0]), np.abs(low - past.shifted(high, 2)[0])
        # The first row adds to no sum and takes no value of its own.
        total, plus, minus = (sum(past.shifted(np.where(past.rows > 1, x, 0.0), 14, 0.0)) for x in (ranges, plus, minus))
        for name, x in (("pos", plus), ("neg", minus)):
            out[f"vortex_ind_{name}"] = past.filled(np.where(past.rows > 1, quotient(x, total), np.nan), 1.0)
        out["vortex_ind_diff"] = out["vortex_ind_pos"] - out["vortex_ind_neg"]
        once = past.average(high - low, _span(9))
        twice = past.average(once, _span(9))
        out["mass_index"] = sum(past.shifted(np.where(twice != 0, quotient(once, twice), 0.0), 25, 0.0))
        before = past.shifted(close, 12)[0]
        out["dpo"] = np.where(past.rows > 11, before - past.mean(close, 20), 0.0)
        middle = (high + low) / 2
        out["ao"] = past.mean(middle, 5) - past.mean(middle, 34)
        return out, past.state

    fields = [T.StructField(x, T.DoubleType()) for x in names]
    return settle_chunks(series, key, kernel, fields, reads=["high", "low", "close"], tolerance=1e-12)


def volume_pressure(series: DataFrame, key=KEY) -> DataFrame:
    """Force index ``fi`` (13), ease of movement ``em`` and its average over 14 rows, volume-price
    trend ``vpt`` and negative volume index ``nvi``."""

    def moves(h, w):
        close, high, low, volume = (F.lag(x).over(w) for x in ("close", "high", "low", "volume"))
        moved = (F.col("high") - high) + (F.col("low") - low)
        growth = div(F.col("close"), close)
        return h.withColumns({
            "_o_force": (F.col("close") - close) * F.col("volume"),
            "em": 1e8 * div(moved * (F.col("high") - F.col("low")), 2 * F.col("volume")),
            "_o_trend": F.col("volume") * (growth - 1),
            "_o_growth": F.when(F.col("volume") < volume, growth),
        })

    s = smooth(chunked_windows(series, key, moves, before=1), key, {"fi": ("_o_force", 1 / 7)}).fillna(0.0, ["fi"])
    s = running(ffill(s, key, {"em": 0.0}), key, {"vpt": ("sum", "_o_trend"), "nvi": ("product", "_o_growth")})
    s = chunked_windows(s, key, lambda h, w: h.withColumn("sma_em", F.avg("em").over(_last(w, 14))), before=14)
    return _without(s.withColumn("nvi", 1000 * F.col("nvi")))


def cycle_oscillators(series: DataFrame, key=KEY) -> DataFrame:
    """Know-sure-thing, Schaff trend cycle, stochastic RSI, and percentage oscillators of price and
    volume, each with its signal lines.  Undefined values are forward filled, else 0.

    They build on each other in many steps, so that one pass over a chunk finds them all."""
    names = ["kst", "kst_sig", "kst_diff", "stc", "rsi", "stoch_rsi", "stoch_rsi_k", "stoch_rsi_d"]
    names += [f"{x}{part}" for x in ("ppo", "pvo") for part in ("", "_signal", "_hist")]

    def kernel(pdf, state):
        past = Past(pdf[IDX].to_numpy() + 1, state)
        close, volume = (pdf[x].to_numpy(dtype="float64") for x in ("close", "volume"))
        out = {}
        changes = []
        for n, rows in ((10, 10), (15, 10), (20, 10), (30, 15)):
            before = past.shifted(close, n + 1)[0]
            change = np.where(np.isnan(before), 0.0, quotient(100 * (close - before), before))
            changes.append(past.mean(past.filled(change, 0.0), rows))
        out["kst"] = sum(i * x for i, x in enumerate(changes, 1))
        out["kst_sig"] = past.mean(out["kst"], 9)
        out["kst_diff"] = out["kst"] - out["kst_sig"]
        cycle = past.average(close, _span(23)) - past.average(close, _span(50))
        for _ in range(2):
            cycle = past.average(past.filled(100 * past.place(cycle, 10), 0.0), _span(3))
        out["stc"] = cycle
        move = close - past.shifted(close, 2)[0]
        up, down = (past.average(np.maximum(x, 0.0), 1 / 14) for x in (move, -move))
        strength = np.where((down == 0) & (up > 0), 100.0, 100 - 100 / (1 + quotient(up, down)))
        out["rsi"] = past.filled(strength, 50.0)
        out["stoch_rsi"] = past.filled(past.place(out["rsi"], 14), 0.0)
        out["stoch_rsi_k"] = past.mean(out["stoch_rsi"], 3)
        out["stoch_rsi_d"] = past.mean(out["stoch_rsi_k"], 3)
        for name, x in (("ppo", close), ("pvo", volume)):
            fast, slow = past.average(x, _span(12)), past.average(x, _span(26))
            out[name] = past.filled(quotient(100 * (fast - slow), slow), 0.0)
            out[f"{name}_signal"] = past.average(out[name], _span(9))
            out[f"{name}_hist"] = out[name] - out[f"{name}_signal"]
        return out, past.state

    fields = [T.StructField(x, T.DoubleType()) for x in names]
    return settle_chunks(series, key, kernel, fields, reads=["close", "volume"], tolerance=1e-12)


def range_and_returns(series: DataFrame, n: int = 10, key=KEY) -> DataFrame:
    """Average true range ``atr`` over ``n`` rows (0 before row n - 1), ulcer index ``ui`` (14), and
    simple, logarithmic and cumulative returns in percent."""
    first = series.groupBy(key).agg(F.min_by("close", IDX).alias("_o_close0"))

    def moves(h, w):
        previous, top = F.lag("close").over(w), F.max("close").over(_last(w, 14))
        growth = F.when(F.col(IDX) == 0, F.lit(1.0)).otherwise(div(F.col("close"), previous))
        tr = F.coalesce(_true_range(w), F.col("high") - F.col("low"))
        h = h.withColumns({
            "_o_tr": tr,
            "_o_q": div(100 * (F.col("close") - top), top),
            "dr": 100 * (growth - 1),
            "dlr": F.when(growth > 0, 100 * F.log(F.when(growth > 0, growth))),
        })
        # The average starts on row n - 1 with the plain mean of the rows so far.
        return h.withColumn("_o_tr", F.when(F.col(IDX) == n - 1, F.avg("_o_tr").over(_last(w, n))).when(F.col(IDX) >= n, F.col("_o_tr")))

    s = chunked_windows(series, key, moves, before=14 + n).join(first, key)
    s = s.withColumn("cr", 100 * (div(F.col("close"), F.col("_o_close0")) - 1))
    s = ffill(smooth(s, key, {"atr": ("_o_tr", 1 / n)}), key, {x: 0.0 for x in ("_o_q", "dr", "dlr", "cr")})
    s = chunked_windows(s, key, lambda h, w: h.withColumn("ui", F.sqrt(F.avg(F.col("_o_q") ** 2).over(_last(w, 14)))), before=14)
    return _without(s.fillna(0.0, ["atr"]))
