"""Profiles, candle parsing, quantile sketches, grids and dataset round trips against
numpy or pandas versions of their definitions."""

from __future__ import annotations

import re
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tidemark.jobs import bars as BJ
from tidemark.jobs import events as E
from tidemark.jobs import tick_features as T
from tidemark.operators import labels

from conftest import data_dir
from test_formulas import barrier_loop, tick_frame

COLS = ["open", "high", "low", "close", "volume"]


def distinct_ticks(folder):
    return pd.read_parquet(f"{data_dir(folder)}/ticks.parquet").drop_duplicates("tick_id")


def parse_number(text):
    s = text.strip().replace(",", "")
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s) else None


def parse_date(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?", text)
    if not m:
        return None
    try:
        return pd.Timestamp(f"{m.group(1)} {m.group(2)}{m.group(3) or ':00'}")
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_return_quantiles_rank_error(spark, folder):
    frame = tick_frame(folder, ["close"], positive_close=True)
    got = T.approx_return_quantiles(spark, data_dir(folder)).toPandas()
    for sym, g in frame.groupby("symbol"):
        c = g["close"].to_numpy()
        r = np.sort(np.log(c[1:] / c[:-1]))
        n = len(r)
        rows = got[got["symbol"] == sym]
        if n == 0:
            assert rows.empty
            continue
        assert (rows["n"] == n).all() and len(rows) == 7
        for q, value in zip(rows["q"], rows["value"]):
            # Logarithms may differ in the last bit between engines.
            eps = 1e-12 * max(abs(value), 1e-300)
            lo = np.searchsorted(r, value - eps, side="left") + 1
            hi = np.searchsorted(r, value + eps, side="right")
            assert hi >= lo, "value is one of the returns"
            target = q * n
            assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * n + 1 or lo <= target <= hi


def test_config_sweep_first_set_equals_kpis(spark):
    d = data_dir("sf0.1")
    sweep = E.config_sweep_backtest(spark, d).toPandas()
    kpis = E.equity_kpis(spark, d).toPandas().set_index("symbol").sort_index()
    first = sweep[sweep["config_id"] == 1].drop(columns="config_id").set_index("symbol").sort_index()
    assert list(first.index) == list(kpis.index)
    for c in kpis.columns:
        assert np.allclose(first[c].astype(float), kpis[c].astype(float), equal_nan=True), c
    assert sweep["config_id"].nunique() == 6


def test_write_event_dataset_round_trip(spark):
    d = data_dir("odd")
    original = pd.read_parquet(f"{d}/labeled_events.parquet").sort_values("event_id").reset_index(drop=True)
    for _ in range(2):
        back = E.write_event_dataset(spark, d).toPandas().sort_values("event_id").reset_index(drop=True)
    assert list(back.columns) == list(original.columns)
    pd.testing.assert_frame_equal(back, original, check_dtype=False)


def grid_total(closes, signals):
    r = np.log(closes[1:] / closes[:-1])
    pos, total = None, 0.0
    for i in range(1, len(closes)):
        if signals[i - 1] != 0 and not pd.isna(signals[i - 1]):
            pos = signals[i - 1]
        if pos is not None:
            total += pos * r[i - 1]
    return np.expm1(total)


def test_barrier_grid_brute_force(spark):
    folder = "sf0.001"
    got = BJ.barrier_grid(spark, data_dir(folder)).toPandas()
    frame = tick_frame(folder, ["high", "low", "close"])
    sym = frame["symbol"].value_counts().index[-1]
    g = frame[frame["symbol"] == sym].reset_index(drop=True)
    mine = got[got["symbol"] == sym].set_index(["pt", "sl"])
    assert len(mine) == 400 and mine["is_best"].sum() == 1 and mine["is_worst"].sum() == 1
    for pt, sl in [(1.5, 1.0), (4.0, 4.0), (np.linspace(1.5, 4, 20)[7], np.linspace(1, 4, 20)[11])]:
        labels, _ = barrier_loop(g, pt, sl)
        want = grid_total(g["close"].to_numpy(), labels)
        assert np.isclose(mine.loc[(pt, sl), "total_return"], want, rtol=1e-9, atol=1e-12)


def test_barrier_grid_needs_little_time_and_memory():
    """A chunk of 20,000 rows is traded in 400 cells, a few at a time."""
    draw, n = np.random.default_rng(1), 20_000
    r = draw.normal(0, 1e-3, n + 12)
    close = 100 * np.exp(np.cumsum(r))
    rows = pd.DataFrame(
        {"symbol": "A", "idx": np.arange(n), "_chunk": 0, "r": r[:n], "_close": close[:n], "_atr": 0.1}
        | {f"_next_{k}": close[k : n + k] for k in range(1, 13)}
    )
    factors = np.linspace(1, 4, 20)
    start = time.process_time()
    tracemalloc.start()
    found = labels._grid_chunk(rows, labels.barrier_signals(factors, factors, 12))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 400 and most < 60e6 and time.process_time() - start < 1.5


def test_threshold_grid_brute_force(spark):
    folder = "sf0.01"
    d = data_dir(folder)
    got = BJ.threshold_grid(spark, d).toPandas()
    scores = pd.read_parquet(f"{d}/scored_bars.parquet").drop_duplicates("score_id")
    scores = scores[scores["prob"].notna()]
    ticks = tick_frame(folder, ["close"], positive_close=True)
    sym = scores["symbol"].value_counts().index[0]
    s = scores[scores["symbol"] == sym].sort_values(["bar_ts", "score_id"])
    t = ticks[ticks["symbol"] == sym]
    s = pd.merge_asof(
        s.sort_values("bar_ts", kind="stable"), t[["ts", "close"]], left_on="bar_ts", right_on="ts"
    )
    s = s[s["close"].notna()].sort_values(["bar_ts", "score_id"]).reset_index(drop=True)
    mine = got[got["symbol"] == sym].set_index(["buy", "sell"])
    assert len(mine) == 400
    for buy, sell in [(0.1, 0.1), (0.9, 0.9), (np.linspace(0.1, 0.9, 20)[5], np.linspace(0.1, 0.9, 20)[13])]:
        sig = [1 if p[1] > buy else (-1 if p[2] > sell else 0) for p in s["prob"]]
        want = grid_total(s["close"].to_numpy(), sig)
        assert np.isclose(mine.loc[(buy, sell), "total_return"], want, rtol=1e-9, atol=1e-12)
