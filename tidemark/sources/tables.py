"""Explicit schemas and readers for the market tables.

Every reader names its schema, so a changed or corrupted file fails at read
time instead of silently changing types, and Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("recv_ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("dollar_threshold", T.DoubleType()),
        T.StructField("desired_num_bars", T.LongType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("description", T.StringType()),
    ]
)

CANDLE_ROWS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)

LABELED_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("t0", T.TimestampNTZType()),
        T.StructField("t1", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("target_vol", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("signal", T.IntegerType()),
    ]
)

SCORED_BARS = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("pred", T.IntegerType()),
        T.StructField("prob", T.ArrayType(T.DoubleType())),
        T.StructField("meta_prob", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("t1", T.TimestampNTZType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("pt", T.DoubleType()),
        T.StructField("sl", T.DoubleType()),
        T.StructField("num_bars", T.IntegerType()),
        T.StructField("atr_period", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("capital", T.DoubleType()),
        T.StructField("risk_fraction", T.DoubleType()),
        T.StructField("long_only", T.BooleanType()),
        T.StructField("train_size", T.DoubleType()),
        T.StructField("n_splits", T.IntegerType()),
        T.StructField("n_trials", T.IntegerType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("desired_num_bars", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("confidence_levels", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "ticks": TICKS,
    "instruments": INSTRUMENTS,
    "candle_rows": CANDLE_ROWS,
    "labeled_events": LABELED_EVENTS,
    "scored_bars": SCORED_BARS,
    "run_configs": RUN_CONFIGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one market table from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def candle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_rows")


def labeled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_events")


def scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_bars")


def run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_configs")
