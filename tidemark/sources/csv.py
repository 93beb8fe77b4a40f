"""Readers of headed OHLCV CSV files.

Files are read with an explicit all-text schema (so a malformed file cannot change
types), numbers and dates are parsed with the same rules as landed candle lines, and
column names are matched in any case.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.cleaning import OHLCV, parse_number, parse_timestamp


def normalize_ohlcv(df: DataFrame) -> DataFrame:
    """Rename open, high, low, close and volume matched in any case to lower case;
    raise if one is missing."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in OHLCV if c not in by_lower]
    if missing:
        raise ValueError(f"missing price or volume columns: {missing}")
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) if c.lower() in OHLCV else F.col(f"`{c}`") for c in df.columns])


def read_ohlcv_csv(spark: SparkSession, path: str, time_col: str = "date", symbol: str | None = None) -> DataFrame:
    """A headed CSV of candles as typed rows: ``ts`` parsed from ``time_col``, the five
    numbers parsed as decimals (unparsable text becomes NULL), rows without a time
    dropped.  ``symbol`` tags the rows when the file holds one instrument."""
    header = spark.read.option("header", True).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = normalize_ohlcv(spark.read.schema(schema).option("header", True).csv(path))
    cols = {c.lower(): c for c in raw.columns}
    if time_col.lower() not in cols:
        raise ValueError(f"missing time column {time_col!r}")
    out = raw.select(
        parse_timestamp(F.col(f"`{cols[time_col.lower()]}`")).alias("ts"),
        *[parse_number(F.col(c)).alias(c) for c in OHLCV],
    ).filter(F.col("ts").isNotNull())
    if symbol is not None:
        out = out.withColumn("symbol", F.lit(symbol))
    return out


def read_splits(spark: SparkSession, paths: Mapping[str, str], time_col: str = "date", symbol: str | None = None) -> DataFrame:
    """Several file sets (for example train, val and test) as one table with ``split``."""
    parts = [read_ohlcv_csv(spark, p, time_col, symbol).withColumn("split", F.lit(name)) for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
