"""Plan shape: no row-at-a-time Python UDFs, and every window that runs along an
ordered series is partitioned by chunk as well as by instrument."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import bars as BJ
from tidemark.jobs import events as E
from tidemark.jobs import features as FT
from tidemark.jobs import tick_features as T
from tidemark.jobs.sequences import sequence_scoring
from tidemark.operators.bars import tag_bars
from tidemark.operators.technical import all_indicators
from tidemark.plans.series import smooth

from conftest import data_dir

JOBS = [T.rsi, T.bollinger_bands, T.frac_diff, T.wavelet_features, T.breakout_events, T.sequence_windows,
        BJ.triple_barrier_labels, BJ.dollar_bars, E.position_returns, E.uniqueness_weights]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_windows_are_chunked(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    along = [s for s in re.findall(r"windowspecdefinition\(([^)]*)\)", plan) if re.search(r"\bidx#\d+L? ASC", s)]
    for spec in along:
        assert "_chunk#" in spec, spec
    if job in (T.bollinger_bands, T.frac_diff, T.breakout_events, E.position_returns):
        assert along, "expected windows along the series"


def test_windows_are_not_joined(spark):
    """Windows are far larger than their ticks, so that nothing after them moves rows."""
    plan = plan_text(sequence_scoring(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan[: plan.index("FlatMapGroupsInArrow")]


def test_averages_hold_bounded_chunks(spark):
    """However long a series is, a Python task holds only a part of it."""
    series = spark.range(250_000).select(F.lit("A").alias("symbol"), F.col("id").alias("idx"), F.lit(1.0).alias("x"))
    assert "/ 100000.0" in plan_text(smooth(series, "symbol", {"y": ("x", 0.1)}))


@pytest.mark.parametrize("job", [T.cycle_oscillators, T.trend_averages, T.average_directional_index])
def test_stacked_indicators_move_ticks_once(spark, job):
    """These build on each other in many steps, but ticks aren't dealt out for each."""
    assert plan_text(job(spark, data_dir("sf0.001"))).count("Exchange") <= 4


def test_wide_indicator_rows_stay_where_they_are(spark):
    """Rows grow from 5 to 86 columns, so that nothing after that deals them out again."""
    series = spark.range(300).selectExpr("'A' AS symbol", "id AS idx", "1D AS open", "id + 2D AS high", "id + 1D AS low", "id + 1.5D AS close", "1D AS volume")
    plan = plan_text(all_indicators(series))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_features_of_events_are_shuffled(spark):
    plan = plan_text(FT.training_set(spark, data_dir("sf0.001")))
    assert "array_contains(_events" in plan


def test_recurrences_hold_bounded_chunks(spark):
    plan = plan_text(T.wilder_atr(spark, data_dir("sf0.001")))
    assert "/ 100000.0" in plan and "/ 1000000.0" not in plan


def test_bars_hold_bounded_chunks(spark):
    ticks = spark.range(9).selectExpr(
        "'A' AS symbol", "id AS idx", "id AS tick_id", "1D AS dv", "1D AS threshold", "true AS _fresh", "0D AS _acc0", "0L AS _bars0",
        "TIMESTAMP_NTZ '2025-03-03' AS ts", "1D AS close", "1D AS volume",
    )
    plan = plan_text(tag_bars(ticks))
    assert "/ 100000.0" in plan and "/ 1000000.0" not in plan
