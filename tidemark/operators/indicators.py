"""Technical indicators over ordered per-instrument OHLCV series.

Each function takes a series with ``symbol``, ``idx`` (dense per-symbol ordinal) and
the open, high, low, close and volume columns, and returns it with the indicator's
columns added.  Windows count rows and start with partial windows.  Values that are
undefined (a zero denominator) take the last defined earlier value of the symbol, else a
neutral default, so every row has a value.

Bounded windows are built-in window functions per ``(symbol, chunk)``; true
recurrences (Wilder and exponential smoothing, KAMA) run as Arrow-batched pandas per
chunk with enough warm-up rows for the recurrence to forget its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import recurrences
from tidemark.functions.columns import div
from tidemark.plans.series import HOME, IDX, chunked_windows, ffill, running, scan_chunks, settle_chunks, warmup_rows

KEY = "symbol"


def _frame(w, n: int):
    return w.rowsBetween(-(n - 1), 0)


def _clv() -> Column:
    """Close location value; 0 on a bar with high == low."""
    return F.when(F.col("high") == F.col("low"), F.lit(0.0)).otherwise(div((F.col("close") - F.col("low")) - (F.col("high") - F.col("close")), F.col("high") - F.col("low")))


def _typical() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / 3.0


def adi(series: DataFrame, key=KEY) -> DataFrame:
    """Accumulation/distribution index: running sum of clv * volume."""
    return running(series, key, {"adi": ("sum", _clv() * F.col("volume"))})


def obv(series: DataFrame, key=KEY) -> DataFrame:
    """On-balance volume: running sum of -volume on a falling close, else +volume."""

    def build(h, w):
        prev = F.lag("close").over(w)
        return h.withColumn("_obv_x", F.when(prev.isNotNull() & (F.col("close") < prev), -F.col("volume")).otherwise(F.col("volume")))

    s = chunked_windows(series, key, build, before=1)
    return running(s, key, {"obv": ("sum", "_obv_x")}).drop("_obv_x")


def cmf(series: DataFrame, n: int = 20, key=KEY) -> DataFrame:
    """Chaikin money flow: sum(clv*volume)/sum(volume) over n rows."""

    def build(h, w):
        f = _frame(w, n)
        return h.withColumn("cmf", div(F.sum(_clv() * F.col("volume")).over(f), F.sum(F.col("volume")).over(f)))

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"cmf": 0.0})


def vwap(series: DataFrame, n: int = 14, key=KEY) -> DataFrame:
    """Volume-weighted average typical price over n rows."""

    def build(h, w):
        f = _frame(w, n)
        return h.withColumn("vwap", div(F.sum(_typical() * F.col("volume")).over(f), F.sum(F.col("volume")).over(f)))

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"vwap": 0.0})


def mfi(series: DataFrame, n: int = 14, key=KEY) -> DataFrame:
    """Money flow index from rising and falling typical-price money flow over n rows."""

    def build(h, w):
        tp = _typical()
        prev = F.lag(tp).over(w)
        h = h.withColumn("_pos", F.when(tp > prev, tp * F.col("volume")).otherwise(F.lit(0.0))).withColumn(
            "_neg", F.when(tp < prev, tp * F.col("volume")).otherwise(F.lit(0.0))
        )
        f = _frame(w, n)
        p, q = F.sum("_pos").over(f), F.sum("_neg").over(f)
        val = F.when((q == 0) & (p > 0), F.lit(100.0)).otherwise(
            F.lit(100.0) - div(F.lit(100.0), F.lit(1.0) + div(p, q))
        )
        return h.withColumn("mfi", val).drop("_pos", "_neg")

    return ffill(chunked_windows(series, key, build, before=n), key, {"mfi": 50.0})


def bollinger(series: DataFrame, n: int = 20, k: float = 2.0, key=KEY) -> DataFrame:
    """Bollinger bands: mean +- k population standard deviations, width, position, flags."""

    def build(h, w):
        f = _frame(w, n)
        h = h.withColumn("bbm", F.avg(F.col("close")).over(f)).withColumn("_s", F.stddev_pop(F.col("close")).over(f))
        h = h.withColumn("bbh", F.col("bbm") + k * F.col("_s")).withColumn("bbl", F.col("bbm") - k * F.col("_s"))
        return h.select(
            "*",
            (100.0 * div(F.col("bbh") - F.col("bbl"), F.col("bbm"))).alias("bbw"),
            div(F.col("close") - F.col("bbl"), F.col("bbh") - F.col("bbl")).alias("bbp"),
            F.when(F.col("close") > F.col("bbh"), 1.0).otherwise(0.0).alias("bbhi"),
            F.when(F.col("close") < F.col("bbl"), 1.0).otherwise(0.0).alias("bbli"),
        ).drop("_s")

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"bbp": 0.0})


def keltner(series: DataFrame, n: int = 10, key=KEY) -> DataFrame:
    """Keltner channel from means of typical, (4H-2L+C)/3 and (-2H+4L+C)/3 over n rows."""

    def build(h, w):
        f = _frame(w, n)
        h = h.select(
            "*",
            F.avg(_typical()).over(f).alias("kcc"),
            F.avg((4 * F.col("high") - 2 * F.col("low") + F.col("close")) / 3.0).over(f).alias("kch"),
            F.avg((-2 * F.col("high") + 4 * F.col("low") + F.col("close")) / 3.0).over(f).alias("kcl"),
        )
        return h.select(
            "*",
            (100.0 * div(F.col("kch") - F.col("kcl"), F.col("kcc"))).alias("kcw"),
            div(F.col("close") - F.col("kcl"), F.col("kch") - F.col("kcl")).alias("kcp"),
            F.when(F.col("close") > F.col("kch"), 1.0).otherwise(0.0).alias("kchi"),
            F.when(F.col("close") < F.col("kcl"), 1.0).otherwise(0.0).alias("kcli"),
        )

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"kcp": 0.0})


def donchian(series: DataFrame, n: int = 20, key=KEY) -> DataFrame:
    """Donchian channel: lowest low, highest high, middle, width and position over n rows."""

    def build(h, w):
        f = _frame(w, n)
        h = h.select("*", F.min(F.col("low")).over(f).alias("dcl"), F.max(F.col("high")).over(f).alias("dch"), F.avg(F.col("close")).over(f).alias("_mc"))
        return h.select(
            "*",
            ((F.col("dch") + F.col("dcl")) / 2.0).alias("dcm"),
            (100.0 * div(F.col("dch") - F.col("dcl"), F.col("_mc"))).alias("dcw"),
            div(F.col("close") - F.col("dcl"), F.col("dch") - F.col("dcl")).alias("dcp"),
        ).drop("_mc")

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"dcp": 0.0})


def stochastic(series: DataFrame, n: int = 14, signal: int = 3, key=KEY) -> DataFrame:
    """Stochastic oscillator over n rows and its mean over ``signal`` rows."""

    def build(h, w):
        f = _frame(w, n)
        hh, ll = F.max(F.col("high")).over(f), F.min(F.col("low")).over(f)
        return h.withColumn("stoch", 100.0 * div(F.col("close") - ll, hh - ll))

    s = ffill(chunked_windows(series, key, build, before=n - 1), key, {"stoch": 50.0})

    def build_sig(h, w):
        return h.withColumn("stoch_signal", F.avg("stoch").over(_frame(w, signal)))

    return chunked_windows(s, key, build_sig, before=signal - 1)


def williams_r(series: DataFrame, n: int = 14, key=KEY) -> DataFrame:
    """Williams %R over n rows."""

    def build(h, w):
        f = _frame(w, n)
        hh, ll = F.max(F.col("high")).over(f), F.min(F.col("low")).over(f)
        return h.withColumn("wr", -100.0 * div(hh - F.col("close"), hh - ll))

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"wr": -50.0})


def rate_of_change(series: DataFrame, n: int = 12, key=KEY) -> DataFrame:
    """Percent change of close over n rows; 0.0 before row n."""

    def build(h, w):
        prev = F.lag("close", n).over(w)
        return h.withColumn("roc", F.when(F.col(IDX) >= n, 100.0 * (div(F.col("close"), prev) - 1.0)).otherwise(F.lit(0.0)))

    return chunked_windows(series, key, build, before=n)


def cci(series: DataFrame, n: int = 20, c: float = 0.015, key=KEY) -> DataFrame:
    """Commodity channel index: (tp - mean tp) / (c * mean absolute deviation) over n rows."""

    def build(h, w):
        f = _frame(w, n)
        h = h.withColumn("_tp", _typical())
        hist = F.collect_list("_tp").over(f)
        m = F.avg("_tp").over(f)
        h = h.withColumn("_m", m).withColumn("_hist", hist)
        mad = F.aggregate("_hist", F.lit(0.0), lambda a, x: a + F.abs(x - F.col("_m"))) / F.size("_hist")
        return h.withColumn("cci", div(F.col("_tp") - F.col("_m"), c * mad)).drop("_tp", "_m", "_hist")

    return ffill(chunked_windows(series, key, build, before=n - 1), key, {"cci": 0.0})


def aroon(series: DataFrame, n: int = 25, key=KEY) -> DataFrame:
    """Aroon up/down from how many rows back the oldest highest high / lowest low lies
    within the row and the n rows before it."""

    def build(h, w):
        f = w.rowsBetween(-n, 0)
        hi, lo = F.collect_list(F.col("high")).over(f), F.collect_list(F.col("low")).over(f)
        h = h.withColumn("_hi", hi).withColumn("_lo", lo)
        a_hi = F.size("_hi") - F.array_position("_hi", F.array_max("_hi"))
        a_lo = F.size("_lo") - F.array_position("_lo", F.array_min("_lo"))
        up = (100.0 / n) * (F.lit(n) - a_hi)
        down = (100.0 / n) * (F.lit(n) - a_lo)
        return h.select("*", up.alias("aroon_up"), down.alias("aroon_down")).withColumn(
            "aroon_ind", F.col("aroon_up") - F.col("aroon_down")
        ).drop("_hi", "_lo")

    return chunked_windows(series, key, build, before=n)


def ichimoku(series: DataFrame, conv: int = 9, base: int = 26, span: int = 52, shift: int = 26, key=KEY) -> DataFrame:
    """Ichimoku conversion and base lines, leading spans and their shifted copies."""

    def mid(w, n):
        f = _frame(w, n)
        return (F.max(F.col("high")).over(f) + F.min(F.col("low")).over(f)) / 2.0

    def build(h, w):
        h = h.select("*", mid(w, conv).alias("conv"), mid(w, base).alias("base"), mid(w, span).alias("span_b"))
        h = h.withColumn("span_a", (F.col("conv") + F.col("base")) / 2.0)
        return h.select(
            "*",
            F.coalesce(F.lag("span_a", shift).over(w), F.lit(0.0)).alias("visual_a"),
            F.coalesce(F.lag("span_b", shift).over(w), F.lit(0.0)).alias("visual_b"),
        )

    return chunked_windows(series, key, build, before=span - 1 + shift)


def ultimate(series: DataFrame, windows=(7, 14, 28), weights=(4.0, 2.0, 1.0), key=KEY) -> DataFrame:
    """Ultimate oscillator from buying pressure over three windows."""

    def build(h, w):
        pc = F.lag("close").over(w)
        h = h.withColumn("_bp", F.col("close") - F.least(F.col("low"), pc)).withColumn("_tr", F.greatest(F.col("high"), pc) - F.least(F.col("low"), pc))
        rs = [div(F.sum("_bp").over(_frame(w, n)), F.sum("_tr").over(_frame(w, n))) for n in windows]
        num = sum((wt * r for wt, r in zip(weights, rs)), F.lit(0.0))
        return h.withColumn("uo", 100.0 * num / float(sum(weights))).drop("_bp", "_tr")

    return ffill(chunked_windows(series, key, build, before=max(windows)), key, {"uo": 50.0})


# Recurrences ---------------------------------------------------------------------------


def _scan(series: DataFrame, key, inputs: list[str], outs: list[str], fn, decay: float) -> DataFrame:
    fields = [T.StructField(o, T.DoubleType()) for o in outs]

    def kernel(pdf):
        arrays = [pdf[c].to_numpy(dtype="float64") for c in inputs]
        res = fn(*arrays, pdf[IDX].to_numpy())
        if not isinstance(res, tuple):
            res = (res,)
        return dict(zip(outs, res))

    # The series' columns ride through the Arrow batches, so no join back is needed.
    return scan_chunks(series, key, kernel, fields, before=warmup_rows(decay), pass_through=series.columns)


def macd(series: DataFrame, fast: int = 12, slow: int = 26, sign: int = 9, key=KEY) -> DataFrame:
    """MACD line, signal and histogram from exponential averages seeded on the first row."""

    def fn(close, idx):
        return recurrences.macd(close, fast, slow, sign)

    return _scan(series, key, ["close"], ["macd", "macd_signal", "macd_diff"], fn, 1.0 - 2.0 / (slow + 1))


def trix(series: DataFrame, n: int = 15, key=KEY) -> DataFrame:
    """Percent change of a triple exponential average of close."""

    def fn(close, idx):
        return recurrences.trix(close, n)

    return _scan(series, key, ["close"], ["trix"], fn, 1.0 - 2.0 / (n + 1))


def kama(series: DataFrame, window: int = 10, fast: int = 2, slow: int = 30, key=KEY) -> DataFrame:
    """Kaufman adaptive moving average of close."""

    def fn(close, idx):
        return recurrences.kama(close, idx, window, fast, slow)

    slowest = (2.0 / (slow + 1)) ** 2
    return _scan(series, key, ["close"], ["kama"], fn, 1.0 - slowest)


def wilder_atr(series: DataFrame, n: int = 14, key=KEY) -> DataFrame:
    """True range (0 on the first row) and Wilder ATR with a zero warm-up before row n-1."""

    def fn(high, low, close, idx):
        return recurrences.wilder_atr(high, low, close, idx, n)

    return _scan(series, key, ["high", "low", "close"], ["tr", "atr"], fn, 1.0 - 1.0 / n)


def parabolic_sar(series: DataFrame, step: float = 0.02, cap: float = 0.2, key=KEY) -> DataFrame:
    """Parabolic stop-and-reverse: ``psar_up`` / ``psar_down`` (the stop while the trend
    is up / down, NULL otherwise) and flags on the rows where each trend starts.  A trend
    can last through any number of equal prices, so each chunk continues from the exact
    state of the one before it."""
    names = ["psar_up", "psar_down", "psar_up_start", "psar_down_start"]

    def kernel(pdf, state):
        high, low = (pdf[x].to_numpy(dtype="float64") for x in ("high", "low"))
        found, state = recurrences.continued_psar(high, low, state, int((~pdf[HOME]).sum()), step, cap)
        return dict(zip(names, found, strict=True)), state

    return settle_chunks(series, key, kernel, [T.StructField(x, T.DoubleType()) for x in names], before=2)
