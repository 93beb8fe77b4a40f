"""Validation, parsing, de-duplication and filling of raw market rows.

Everything here is a projection, a filter, a de-duplication on a key or a grouped
aggregate; forward and backward fills use the chunked carry of
``tidemark.plans.series.ffill`` so an instrument of any length is filled in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import finite, present
from tidemark.plans.series import IDX, ffill, index_series

PRICES = ("open", "high", "low", "close")
OHLCV = ("open", "high", "low", "close", "volume")

# Quarantine rules for trade prints, checked in this order.
TICK_RULES = ("missing_field", "non_positive_price", "negative_volume", "high_below_low")


def tick_rule(prefix: str = "") -> Column:
    """The first validation rule a trade print breaks, or NULL for a clean print."""
    def c(n: str) -> Column:
        return F.col(prefix + n)

    missing = F.col(prefix + "ts").isNull()
    for n in OHLCV:
        missing = missing | ~present(c(n))
    non_pos = F.lit(False)
    for n in PRICES:
        non_pos = non_pos | (c(n) <= 0)
    return (
        F.when(missing, F.lit(TICK_RULES[0]))
        .when(non_pos, F.lit(TICK_RULES[1]))
        .when(c("volume") < 0, F.lit(TICK_RULES[2]))
        .when(c("high") < c("low"), F.lit(TICK_RULES[3]))
    )


def validate_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick_id (rows sharing a tick_id are copies) with its broken ``rule``."""
    return ticks.dropDuplicates(["tick_id"]).withColumn("rule", tick_rule())


# Candle text ----------------------------------------------------------------------------

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with a T for the blank or without seconds; else NULL."""
    norm = F.regexp_replace(text, "T", " ")
    norm = F.when(F.length(norm) == 16, F.concat(norm, F.lit(":00"))).otherwise(norm)
    # A wall-clock parse that never passes through the session time zone, so a
    # daylight-saving gap cannot move or drop a candle; invalid dates give NULL.
    parsed = norm.try_cast("timestamp_ntz")
    return F.when(text.rlike(DATE_PATTERN), parsed)


def parse_number(text: Column) -> Column:
    """Decimal text, trimmed, thousands commas removed; anything else (empty, nan, -,
    #N/A, ...) NULL."""
    t = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), ",", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def parse_candles(lines: DataFrame) -> DataFrame:
    """Typed candles: ``ts`` and the five numbers parsed, original line kept."""
    return lines.select(
        "line_id",
        "file_name",
        "split",
        "symbol",
        "date",
        parse_timestamp(F.col("date")).alias("ts"),
        *[parse_number(F.col(c)).alias(c) for c in OHLCV],
    )


def dedupe_candles(parsed: DataFrame) -> DataFrame:
    """One candle per (split, symbol, ts, five numbers), NULL equal to NULL, keeping the
    smallest line_id; ``copies`` counts the lines it stands for."""
    keys = ["split", "symbol", "ts", *OHLCV]
    return parsed.groupBy(*keys).agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies"))


def order_candles(candles: DataFrame) -> DataFrame:
    """``bar_idx``: 0-based rank within (split, symbol) by ts, then line_id."""
    return index_series(candles, ["split", "symbol"], ["ts", "line_id"], idx="bar_idx")


# Fills ----------------------------------------------------------------------------------


def fill_non_finite(series: DataFrame, cols: Sequence[str], key: str = "symbol") -> DataFrame:
    """Missing (NULL, NaN, infinite) values take the last earlier finite value of the key,
    and leading gaps the key's first finite value; a key with none keeps NULL."""
    s = series.select(*[c for c in series.columns if c not in cols], *[F.when(finite(c), F.col(c)).alias(c) for c in cols])
    s = ffill(s, key, {c: None for c in cols})
    firsts = series.groupBy(key).agg(
        *[F.min_by(F.col(c), F.when(finite(c), F.col(IDX))).alias(f"_first_{c}") for c in cols]
    )
    out = s.join(firsts, key, "left")
    return out.select(
        *[c for c in series.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col(f"_first_{c}")).alias(c) for c in cols],
    )


def drop_incomplete(df: DataFrame, drop: Sequence[str]) -> DataFrame:
    """Remove ``drop`` columns, then every row with a NULL or NaN in what is left."""
    left = df.drop(*drop)
    # One condition for each column: Spark's optimizer takes exponential time over a single one that
    # names many calculated columns, as ``na.drop`` makes it.
    for name, kind in left.dtypes:
        left = left.where(present(name) if kind in ("double", "float") else F.col(name).isNotNull())
    return left


# Profiles -------------------------------------------------------------------------------


def feed_quality(ticks: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per symbol and day of ts: rows delivered, distinct ticks, repeats, bad ticks, late
    ticks and the largest delay."""
    t = ticks.filter(F.col("ts").isNotNull())
    # Wall-clock difference of two zone-less timestamps, independent of the session zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("recv_ts"))
    per_tick = t.groupBy("symbol", F.to_date("ts").alias("day"), "tick_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(tick_rule().isNotNull()).alias("_bad"),
        F.max(delay / 1e6).alias("_delay"),
    )
    return per_tick.groupBy("symbol", "day").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("ticks"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeats"),
        F.count_if("_bad").alias("bad"),
        F.count_if(F.col("_delay") > late_seconds).alias("late"),
        F.max("_delay").alias("max_delay_s"),
    )


def monthly_volume(ticks: DataFrame) -> DataFrame:
    """Volume per symbol and calendar month (stamped at month end), every month from the
    first to the last, empty months 0."""
    t = ticks.filter(F.col("ts").isNotNull()).dropDuplicates(["tick_id"])
    vol = F.when(present("volume"), F.col("volume"))
    m = t.groupBy("symbol", F.last_day("ts").alias("month_end")).agg(F.sum(vol).alias("volume"))
    span = m.groupBy("symbol").agg(F.min("month_end").alias("_a"), F.max("month_end").alias("_b"))
    months = span.select(
        "symbol",
        F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    ).select("symbol", F.last_day("_m").alias("month_end"))
    return months.join(m, ["symbol", "month_end"], "left").select(
        "symbol", "month_end", F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str], key: str = "symbol") -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` per key over rows where both
    are present; NULL with fewer than two such rows or a constant column."""
    clean = df.select(key, *[F.when(present(c), F.col(c)).alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [
                F.count_if(both).alias(f"_n_{a}_{b}"),
                F.regr_sxy(F.col(a), F.col(b)).alias(f"_sxy_{a}_{b}"),
                F.regr_sxx(F.col(a), F.col(b)).alias(f"_sxx_{a}_{b}"),
                F.regr_syy(F.col(a), F.col(b)).alias(f"_syy_{a}_{b}"),
            ]
    agg = clean.groupBy(key).agg(*aggs)
    cells = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            n, sxy = F.col(f"_n_{x}_{y}"), F.col(f"_sxy_{x}_{y}")
            sxx, syy = F.col(f"_sxx_{x}_{y}"), F.col(f"_syy_{x}_{y}")
            ok = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
            if a == b:
                r = F.when(ok, F.lit(1.0))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
    return agg.select(key, F.inline(F.array(*cells)))


def describe(df: DataFrame, cols: Sequence[str], key: str = "symbol") -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation at q*(n-1)) and max
    of each column per key.  Quartiles come from a distributed sort: each value's rank
    within (key, column), then the two neighbouring ranks per quartile, so no group is
    collected in one task."""
    long = df.select(
        key, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("_x")
    ).select(key, "_x.column_name", "_x.v")
    long = long.filter(present("v"))
    stats = long.groupBy(key, "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    ranked = index_series(long, [key, "column_name"], ["v"], idx="_rank")
    wanted = stats.select(
        key,
        "column_name",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(q).alias("q"), (F.lit(q) * (F.col("n") - 1)).alias("_pos"))
                    for q in (0.25, 0.5, 0.75)
                ]
            )
        ).alias("_w"),
    ).select(key, "column_name", "_w.q", "_w._pos")
    wanted = wanted.select(
        "*", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))).alias("_r")
    ).withColumn("_rank", F.col("_r").cast("long")).drop("_r")
    picked = wanted.join(ranked, [key, "column_name", "_rank"])
    quart = picked.groupBy(key, "column_name", "q", "_pos").agg(
        F.min_by("v", "_rank").alias("_lo"), F.max_by("v", "_rank").alias("_hi")
    )
    quart = quart.withColumn("_val", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos")))
    wide = quart.groupBy(key, "column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("_val"))
    wide = wide.toDF(key, "column_name", "p25", "p50", "p75")
    names = F.array(*[F.lit(c) for c in cols])
    every = df.select(key).distinct().select(key, F.explode(names).alias("column_name"))
    out = every.join(stats, [key, "column_name"], "left").join(wide, [key, "column_name"], "left")
    return out.select(
        key, "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


__all__ = [
    "TICK_RULES",
    "tick_rule",
    "validate_ticks",
    "parse_timestamp",
    "parse_number",
    "parse_candles",
    "dedupe_candles",
    "order_candles",
    "fill_non_finite",
    "drop_incomplete",
    "feed_quality",
    "monthly_volume",
    "correlation_matrix",
    "describe",
]
