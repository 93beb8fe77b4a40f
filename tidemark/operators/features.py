"""Per-instrument window features of an ordered series: returns, lags, volatility,
fractional differences, wavelets and sequence-model windows.

Every operator takes a series with ``symbol`` and a dense per-symbol ordinal ``idx``
(see ``tidemark.plans.series.index_series``) and adds columns.  Bounded windows run
per ``(symbol, chunk)`` with halo rows, recurrences per chunk with a warm-up, so a
hot instrument is spread over many tasks.
"""

from __future__ import annotations

from itertools import accumulate, count, takewhile
from operator import mul

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions import recurrences
from tidemark.plans.series import CHUNK, HOME, IDX, chunked_windows, halo, held_rows, scan_chunks, warmup_rows

KEY = "symbol"


def log_returns(series: DataFrame, price: str = "close", out: str = "log_return", key=KEY) -> DataFrame:
    """``ln(price) - ln(previous price)`` of the same key; NULL on the first row."""

    def build(h, w):
        return h.withColumn(out, F.log(price) - F.log(F.lag(price).over(w)))

    return chunked_windows(series, key, build, before=1)


def lag_features(series: DataFrame, cols: Sequence[str], lags: Sequence[int] = (1, 2, 3), key=KEY) -> DataFrame:
    """``{col}_lag_{n}``: the value ``n`` rows earlier in the key, NULL where there is none."""

    def build(h, w):
        return h.select("*", *[F.lag(c, n).over(w).alias(f"{c}_lag_{n}") for c in cols for n in lags])

    return chunked_windows(series, key, build, before=max(lags))


def rolling_volatility(
    series: DataFrame, windows: Sequence[int] = (12, 48), col: str = "log_return", key=KEY
) -> DataFrame:
    """``vol_{n}``: sample standard deviation of ``col`` over the row and ``n-1`` before it,
    NULL unless all ``n`` rows have a value."""

    def build(h, w):
        outs = []
        for n in windows:
            f = w.rowsBetween(-(n - 1), 0)
            outs.append(
                F.when(F.count(col).over(f) == n, F.stddev_samp(col).over(f)).alias(f"vol_{n}")
            )
        return h.select("*", *outs)

    return chunked_windows(series, key, build, before=max(windows) - 1)


def ewm_volatility(series: DataFrame, span: int = 30, col: str = "log_return", out: str = "ewm_vol", key=KEY) -> DataFrame:
    """Bias-corrected exponentially weighted standard deviation (pandas ``ewm(span).std()``).

    Each chunk warms up over enough earlier rows for the weights of older rows to fall
    below 1e-20 of the newest.
    """
    decay = 1.0 - 2.0 / (span + 1)
    before = warmup_rows(decay)

    def kernel(pdf):
        return {out: recurrences.ewm_std(pdf[col].to_numpy(dtype="float64", na_value=float("nan")), span)}

    return scan_chunks(
        series, key, kernel, [T.StructField(out, T.DoubleType())], before=before, pass_through=series.columns
    )


def frac_diff_weights(d: float = 0.4, threshold: float = 1e-4) -> list[float]:
    """Coefficients of the power series of (1 - x)^d, newest row first, up to the first that
    is smaller than ``threshold``.  The ratio of coefficient k to the one before is
    (k - 1 - d) / k."""
    ratios = ((k - 1 - d) / k for k in count(1))
    return list(takewhile(lambda w: abs(w) >= threshold, accumulate(ratios, mul, initial=1.0)))


def frac_diff(series: DataFrame, d: float = 0.4, threshold: float = 1e-4, col: str = "close", out: str | None = None, key=KEY) -> DataFrame:
    """Fixed-width fractionally differenced ``col``: sum of wk * x(i-k) over the weights.

    Rows before the window is full get 0.0 (kept, not dropped, so later steps see them).
    """
    out = out or f"{col}_ffd"
    w = frac_diff_weights(d, threshold)
    width = len(w)
    oldest_first = F.array(*[F.lit(v) for v in reversed(w)])

    def build(h, win):
        hist = F.collect_list(col).over(win.rowsBetween(-(width - 1), 0))
        dot = F.aggregate(
            F.zip_with(hist, oldest_first, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
        )
        return h.withColumn(out, F.when(F.col(IDX) >= width - 1, dot).otherwise(F.lit(0.0)))

    return chunked_windows(series, key, build, before=width - 1)


# Daubechies-4 (eight-tap) low-pass decomposition filter coefficients (Daubechies 1988).
DB4_LO = [
    -0.010597401785069032,
    0.0328830116668852,
    0.030841381835560764,
    -0.18703481171909309,
    -0.027983769416859854,
    0.6308807679298589,
    0.7148465705529157,
    0.2303778133088965,
]
DB4_HI = [(-1) ** (j + 1) * DB4_LO[7 - j] for j in range(8)]


def trailing_wavelets(series: DataFrame, cols: Sequence[str], key=KEY) -> DataFrame:
    """``{col}_cA`` and ``{col}_cD``: the db4 filters over each row and the seven before it.

    Unlike ``wavelet_features`` this reads no later row and gives every row a value of its own;
    the first seven rows of a key get NULL.
    """

    def build(h, w):
        def filtered(c, taps):
            return sum((F.lag(c, j).over(w) * tap for j, tap in enumerate(taps)), F.lit(0.0))

        return h.select("*", *[filtered(c, taps).alias(f"{c}_{name}") for c in cols for name, taps in (("cA", DB4_LO), ("cD", DB4_HI))])

    return chunked_windows(series, key, build, before=7)


def wavelet_features(series: DataFrame, cols: Sequence[str] = ("close",), key=KEY) -> DataFrame:
    """``{col}_cA`` and ``{col}_cD``: one-level db4 DWT with symmetric edges, coefficient k placed
    on row k.

    Coefficient k lands on row k (rows past the last coefficient repeat it), although it
    reads the series up to row 2k+1, so this feature looks ahead.  Symbols
    with fewer than 8 rows get NULL.
    """
    names = [f"{c}_{part}" for c in cols for part in ("cA", "cD")]
    counts = series.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))  # one row for each instrument
    s = series.join(F.broadcast(counts), key)
    # Extended series: position p + 6 for p in -6 .. N+6, edges mirrored.
    n = F.col("_n")
    i = F.col(IDX)
    positions = F.array(
        i + 6,
        F.when(i <= 5, -i - 1 + 6),
        F.when(i >= n - 7, 2 * n - 1 - i + 6),
    )
    ext = s.select(key, F.explode(F.filter(positions, lambda p: p.isNotNull())).alias("_p"), *cols)

    def build(h, w):
        # x at positions p, p-1, .., p-7: tap j multiplies x[p - j].
        def filtered(c, taps):
            return sum((F.lag(c, j).over(w) * tap for j, tap in enumerate(taps)), F.lit(0.0))

        return h.select("*", *[filtered(c, taps).alias(f"{c}_{part}") for c in cols for part, taps in (("cA", DB4_LO), ("cD", DB4_HI))])

    coeffs = chunked_windows(ext, key, build, before=7, idx="_p")
    # Extended position _p is p + 6, and coefficient k sits at p = 2k + 1.
    coeffs = coeffs.filter((F.col("_p") >= 7) & ((F.col("_p") - 7) % 2 == 0)).select(
        key, ((F.col("_p") - 7) / 2).cast("long").alias("_k"), *names
    )
    big_k = F.floor((F.col("_n") + 7) / 2).cast("long")
    target = s.withColumn("_k", F.least(F.col(IDX), big_k - 1))
    out = target.join(coeffs, [key, "_k"], "left")
    short = F.col("_n") < 8
    return out.select(*series.columns, *[F.when(~short, F.col(c)).alias(c) for c in names])


# A window takes about 2 KB while it is scaled.
WINDOWS_AT_ONCE = 5_000


def sequence_windows(
    series: DataFrame, cols: Sequence[str] = ("open", "high", "low", "close", "volume"), steps: int = 48, key=KEY
) -> DataFrame:
    """For each row j >= steps: rows j-steps .. j-1 as ``window`` (array of per-row arrays),
    each value scaled as x/(first + 1e-8) - 1 against the window's first row, non-finite to 0,
    as 32-bit floats."""

    schema = T.StructType([*series.schema.fields, T.StructField("window", T.ArrayType(T.ArrayType(T.FloatType())))])
    names, arrow = series.columns, to_arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(IDX)
        x = np.stack([table[c].to_numpy().astype(float) for c in cols], axis=1)
        ends = np.flatnonzero(table[HOME].to_numpy() & (table[IDX].to_numpy() >= steps))
        parts = [arrow.empty_table()]
        for start in range(0, len(ends), WINDOWS_AT_ONCE):
            at = ends[start : start + WINDOWS_AT_ONCE]
            rows = sliding_window_view(x, steps, axis=0)[at - steps].swapaxes(1, 2)
            with np.errstate(all="ignore"):
                scaled = rows / (rows[:, :1] + 1e-8) - 1
                flat = pa.array(np.where(np.isfinite(scaled), scaled, 0).astype("float32").ravel())
            for size in (len(cols), steps):
                flat = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, size, dtype="int32"), flat)
            parts.append(table.take(at).select(names).append_column("window", flat).cast(arrow))
        return pa.concat_tables(parts)

    return halo(series, before=steps, size=held_rows(series)).groupBy(key, CHUNK).applyInArrow(run, schema)


def breakout_flags(series: DataFrame, short: int = 12, long: int = 48, key=KEY, price: str = "close") -> DataFrame:
    """``is_event``: short volatility of ``ln(price) - ln(previous price)`` rises above
    long volatility on this row (it was not above on the previous row; missing volatility
    counts as not above).  Returns, both windows and the flag take one window pass."""

    def build(h, w):
        h = h.withColumn("_lr", F.log(price) - F.log(F.lag(price).over(w)))
        vols = []
        for n in (short, long):
            f = w.rowsBetween(-(n - 1), 0)
            vols.append(F.when(F.count("_lr").over(f) == n, F.stddev_samp("_lr").over(f)))
        h = h.withColumn("_up", F.coalesce(vols[0] > vols[1], F.lit(False)))
        return h.withColumn("is_event", F.col("_up") & ~F.coalesce(F.lag("_up").over(w), F.lit(False))).drop(
            "_up", "_lr"
        )

    return chunked_windows(series, key, build, before=long + 1)


def approx_quantiles(
    values: DataFrame, col: str, probs: Sequence[float], key=KEY, accuracy: int = 10000
) -> DataFrame:
    """Per key, approximate quantiles of ``col`` (rank error at most 1/accuracy of the count)
    with the exact count; a bounded sketch per key, so a hot key never collects its rows."""
    agg = values.groupBy(key).agg(
        F.percentile_approx(col, list(probs), accuracy).alias("_qs"), F.count(col).alias("n")
    )
    return agg.filter(F.col("n") >= 1).select(
        key,
        F.posexplode(F.col("_qs")).alias("_i", "value"),
        "n",
    ).select(
        key,
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("q"),
        "value",
        "n",
    )


__all__ = [
    "log_returns",
    "lag_features",
    "rolling_volatility",
    "ewm_volatility",
    "frac_diff",
    "frac_diff_weights",
    "wavelet_features",
    "sequence_windows",
    "breakout_flags",
    "approx_quantiles",
]
