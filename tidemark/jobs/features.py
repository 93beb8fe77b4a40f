"""Per-bar feature and training tables built from ticks.

``feature_table`` is the per-bar model input chain on dollar bars: the 86
indicators, log returns, the fractionally differenced close, wavelet coefficients of
four columns, lags of four columns, then the price and volume fields dropped and every
incomplete row removed.  ``training_set`` labels volatility breakouts on those rows with
triple barriers and joins uniqueness weights and bar fields.  Both tables are
checkpointed, as each feeds several later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.bars import dollar_bars
from tidemark.operators import bars as B
from tidemark.operators import features as FE
from tidemark.operators import labels as LB
from tidemark.operators import technical as TA
from tidemark.operators.cleaning import drop_incomplete
from tidemark.operators.strategy import uniqueness_weights
from tidemark.plans.series import index_series
from tidemark.sources import tables

KEYS = ["symbol", "bar_idx", "ts"]
BAR_FIELDS = ["open", "high", "low", "close", "volume"]
WAVELET_COLUMNS = ["close", "volume", "momentum_rsi", "trend_macd_diff"]
LAG_COLUMNS = ["log_returns", "close_ffd", "momentum_rsi", "volatility_bbw"]
# Columns that are never model inputs: keys, labels, weights, bar fields and times.
NON_FEATURES = {"symbol", "bar_idx", "ts", "end_ts", "is_partial", "idx", "t0", "t1", "label", "weight",
                "end_bar_idx", "open", "high", "low", "close", "volume", "vb_ts"}


def bars_series(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = dollar_bars(spark, data_dir)
    return bars.withColumn("idx", F.col("bar_idx")).checkpoint(eager=True)


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dollar bar with the 86 indicator columns of the five families appended."""
    s = bars_series(spark, data_dir)
    return TA.all_indicators(s).drop("idx")


def feature_rows(bars: DataFrame, causal: bool = False) -> DataFrame:
    """The feature table over an indexed bar series (``symbol``, ``idx`` = bar_idx).

    Returns, fractional difference, wavelets and lags are derived from a narrow projection of
    the recurrence-based indicators and joined to them.  Only then do the many windowed
    indicators widen the rows, so the wide table isn't shuffled.  With ``causal``, wavelets read
    earlier rows only, as all other features do.
    """
    s = TA.recurrent_indicators(bars).checkpoint(eager=True)
    narrow = s.select("symbol", "idx", *WAVELET_COLUMNS)
    derived = FE.log_returns(narrow.select("symbol", "idx", "close", "momentum_rsi"), out="log_returns")
    derived = FE.frac_diff(derived, col="close", out="close_ffd").drop("close")
    derived = FE.lag_features(derived, [c for c in LAG_COLUMNS if c in derived.columns]).drop("momentum_rsi")
    waves = (FE.trailing_wavelets if causal else FE.wavelet_features)(narrow, WAVELET_COLUMNS).drop(*WAVELET_COLUMNS)
    s = s.join(derived, ["symbol", "idx"]).join(waves, ["symbol", "idx"])
    s = TA.windowed_indicators(s, lagged=["volatility_bbw"])
    s = s.select(
        *bars.columns, *TA.ALL, "log_returns", "close_ffd", *[f"{c}_lag_{n}" for c in LAG_COLUMNS for n in (1, 2, 3)],
        *[f"{c}_{part}" for c in WAVELET_COLUMNS for part in ("cA", "cD")],
    ).drop("end_ts", "is_partial")
    return drop_incomplete(s, BAR_FIELDS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bar model features from ticks: dollar bars, indicators, returns, fractional
    difference, wavelets and lags, complete rows only."""
    return feature_rows(bars_series(spark, data_dir)).drop("idx")


def causal_bars(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Closed dollar bars, stamped with the time they closed, of the instruments with a threshold
    of their own: the other thresholds depend on all ticks, later ones too."""
    thresholds = instruments.where(F.col("dollar_threshold").isNotNull()).select("symbol", F.col("dollar_threshold").alias("threshold"))
    bars = B.dollar_bars(B.valid_ticks(ticks), thresholds).where(~F.col("is_partial"))
    return bars.withColumns({"ts": F.col("end_ts"), "idx": F.col("bar_idx")})


def causal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of closed bars that never change when later ticks come in, for scoring new
    bars and for tests on past ones."""
    bars = causal_bars(tables.ticks(spark, data_dir), tables.instruments(spark, data_dir)).checkpoint()
    return feature_rows(bars, causal=True).drop("idx")


def select_features(table: DataFrame, names: list[str] | None = None) -> list[str]:
    """Model inputs of a feature or training table: every column but keys, labels,
    weights, bar fields and timestamps; when scoring, the training list."""
    if names is not None:
        missing = [n for n in names if n not in table.columns]
        if missing:
            raise ValueError(f"feature columns missing at scoring time: {missing}")
        return list(names)
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    return [f.name for f in table.schema.fields if f.name not in NON_FEATURES and f.dataType.simpleString() in numeric]


def training_rows(bars: DataFrame, features: DataFrame, pt: float = 2.0, sl: float = 2.0, num_bars: int = 12) -> DataFrame:
    """Breakout events on the bars that kept complete features, labelled by triple
    barriers, weighted by average uniqueness, joined to their features and bar fields."""
    # Returns are those of the whole series: the first bars that kept their features have one too.
    kept = bars.join(features.select("symbol", "bar_idx", "log_returns"), ["symbol", "bar_idx"]).drop("idx")
    series = index_series(kept, "symbol", ["bar_idx"])
    labels = LB.triple_barrier(series, "bar_idx", pt=pt, sl=sl, num_bars=num_bars, returns="log_returns").checkpoint()
    weights = uniqueness_weights(labels.select("symbol", "bar_idx", "t0", "t1"), ["symbol"]).select(
        "symbol", "bar_idx", "weight"
    )
    # Few bars are events.  A short list of them for each stretch of bars picks their wide features
    # where they are, so that those of all other bars aren't shuffled.
    stretch = F.floor(F.col("bar_idx") / 1000).alias("_stretch")
    events = labels.groupBy("symbol", stretch).agg(F.collect_set("bar_idx").alias("_events"))
    features = features.select("*", stretch).join(F.broadcast(events), ["symbol", "_stretch"])
    features = features.where(F.array_contains("_events", F.col("bar_idx"))).drop("_stretch", "_events")
    out = (
        labels.join(features, ["symbol", "bar_idx"])
        .join(weights, ["symbol", "bar_idx"], "left")
        .join(kept.select("symbol", "bar_idx", *BAR_FIELDS), ["symbol", "bar_idx"], "left")
    )
    return out


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled breakout bar: features, label, label end, uniqueness weight,
    bar fields and target volatility."""
    bars = bars_series(spark, data_dir)
    feats = feature_rows(bars).drop("idx").checkpoint(eager=True)
    return training_rows(bars, feats)
