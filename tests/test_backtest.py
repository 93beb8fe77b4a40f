"""The event backtest chain against DuckDB statements of its definitions."""

from __future__ import annotations

import pytest

from tidemark.jobs import events as E

from conftest import assert_same, data_dir, duck

CASES = [
    ("compound_equity", E.compound_equity, E.COMPOUND_EQUITY_SQL, ["event_id"]),
    ("daily_equity", E.daily_equity, E.DAILY_EQUITY_SQL, ["symbol", "day"]),
    ("daily_positions", E.daily_positions, E.DAILY_POSITIONS_SQL, ["symbol", "day"]),
    ("drawdown", E.drawdown, E.DRAWDOWN_SQL, ["symbol", "day"]),
    ("equity_kpis", E.equity_kpis, E.EQUITY_KPIS_SQL, ["symbol"]),
    ("buy_and_hold", E.buy_and_hold, E.BUY_AND_HOLD_SQL, ["symbol", "day"]),
    ("return_ratios", E.return_ratios, E.RETURN_RATIOS_SQL, ["symbol"]),
    ("trade_stats", E.trade_stats, E.TRADE_STATS_SQL, ["symbol"]),
    ("backtest_summary", E.backtest_summary, E.BACKTEST_SUMMARY_SQL, ["symbol"]),
]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_backtest_matches_sql(spark, folder, name, job, sql, key):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, key, rel=1e-7, abs_=1e-9)
