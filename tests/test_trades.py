"""Non-overlapping trade selection against a sequential loop, in one chunk and in many."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.jobs import bars as BJ
from tidemark.plans.series import CHUNK_CONF

from conftest import data_dir
from test_formulas import atr_loop, tick_frame


def loop_trades(g):
    """The return of each trade; and for every row the side held, what it earned there, and the
    return of a trade that ends there."""
    h, lo, c = g["high"].tolist(), g["low"].tolist(), g["close"].tolist()
    _, atr = atr_loop(h, lo, c, 24)
    n = len(c)
    sig, off = [], []
    for i in range(n):
        up, dn = c[i] + 2.5 * atr[i], c[i] - 1.5 * atr[i]
        lab, k = 0, min(12, n - 1 - i)
        for j in range(i + 1, min(i + 12, n - 1) + 1):
            if c[j] >= up:
                lab, k = 1, j - i
                break
            if c[j] <= dn:
                lab, k = -1, j - i
                break
        sig.append(lab)
        off.append(k)
    rets, i, bars = [], 0, [(0, 0.0, None)] * n
    while i < n:
        if sig[i] != 0:
            x = i + off[i]
            rets.append(sig[i] * (c[x] / c[i] - 1))
            for j in range(i + 1, x + 1):
                bars[j] = (sig[i], sig[i] * (c[j] / c[j - 1] - 1), rets[-1] if j == x else None)
            i = x + 1
        else:
            i += 1
    return rets, bars


@pytest.mark.parametrize("chunk", [None, "40"])
def test_exclusive_trades_match_loop(spark, chunk):
    folder = "sf0.001"
    if chunk:
        spark.conf.set(CHUNK_CONF, chunk)
    try:
        got = BJ.exclusive_trades(spark, data_dir(folder)).toPandas().set_index("symbol")
    finally:
        spark.conf.unset(CHUNK_CONF)
    frame = tick_frame(folder, ["high", "low", "close"])
    for sym, g in frame.groupby("symbol"):
        rets, _ = loop_trades(g.reset_index(drop=True))
        if not rets:
            assert sym not in got.index
            continue
        row = got.loc[sym]
        assert row["trades"] == len(rets)
        assert np.isclose(row["total_return"], np.prod([1 + r for r in rets]) - 1, rtol=1e-9, atol=1e-12)
        assert np.isclose(row["win_rate"], np.mean([r > 0 for r in rets]))


@pytest.mark.parametrize("chunk", [None, "40"])
def test_returns_of_each_tick(spark, chunk):
    folder = "sf0.001"
    if chunk:
        spark.conf.set(CHUNK_CONF, chunk)
    try:
        got = BJ.exclusive_trade_returns(spark, data_dir(folder)).toPandas().set_index("tick_id")
    finally:
        spark.conf.unset(CHUNK_CONF)
    frame = tick_frame(folder, ["high", "low", "close"])
    assert len(got) == len(frame)
    for _, g in frame.groupby("symbol"):
        _, bars = loop_trades(g.reset_index(drop=True))
        mine = got.loc[g["tick_id"]]
        want = np.array(bars, dtype=float)
        assert np.allclose(mine[["side", "bar_return", "trade_return"]].astype(float), want, atol=1e-12, equal_nan=True)
