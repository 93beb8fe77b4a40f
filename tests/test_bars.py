"""Dollar bars against a plain tick-by-tick loop, thresholds against SQL, and the resume
law: two runs with a persisted open bar equal one run over the kept ticks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.jobs import bars as BJ
from tidemark.operators.bars import dollar_bars
from tidemark.operators.bars import valid_ticks as valid
from tidemark.plans.series import CHUNK_CONF

from tidemark.jobs.bars import build_dollar_bars

from conftest import data_dir, duck



def valid_ticks(folder: str) -> pd.DataFrame:
    t = pd.read_parquet(f"{data_dir(folder)}/ticks.parquet")
    t = t[t["ts"].notna() & t["close"].notna() & t["volume"].notna() & (t["close"] > 0) & (t["volume"] >= 0)]
    return t.drop_duplicates("tick_id")


def loop_bars(ticks: pd.DataFrame, thresholds: dict, closed_only: bool = False) -> pd.DataFrame:
    out = []
    for sym, g in ticks.sort_values(["symbol", "ts", "tick_id"]).groupby("symbol"):
        if sym not in thresholds:
            continue
        thr = thresholds[sym]
        bar, bi, closed_any = None, 0, False
        for j, r in enumerate(g.itertuples()):
            if j == 0:
                bar = dict(ts=r.ts, open=r.close, high=None, low=None, volume=0.0, dv=0.0, end=None)
                continue
            bar["volume"] += r.volume
            bar["dv"] += r.close * r.volume
            bar["high"] = r.close if bar["high"] is None else max(bar["high"], r.close)
            bar["low"] = r.close if bar["low"] is None else min(bar["low"], r.close)
            bar["end"] = r.ts
            if bar["dv"] >= thr:
                out.append((sym, bi, bar["ts"], bar["end"], bar["open"], bar["high"], bar["low"], r.close,
                            bar["volume"], bar["dv"], False))
                bi, closed_any = bi + 1, True
                bar = dict(ts=r.ts, open=r.close, high=r.close, low=r.close, volume=0.0, dv=0.0, end=None)
        if not closed_only and bar is not None and bar["dv"] > 0:
            out.append((sym, bi, bar["ts"], bar["end"], bar["open"], bar["high"], bar["low"],
                        bar["open"] if closed_any else 0.0, bar["volume"], bar["dv"], True))
    cols = ["symbol", "bar_idx", "ts", "end_ts", "open", "high", "low", "close", "volume", "dollar_volume", "is_partial"]
    return pd.DataFrame(out, columns=cols)


def same_bars(got: pd.DataFrame, want: pd.DataFrame):
    cols = [c for c in want.columns if c in got.columns]
    got = got.sort_values(["symbol", "bar_idx"]).reset_index(drop=True)[cols]
    want = want.sort_values(["symbol", "bar_idx"]).reset_index(drop=True)[cols]
    assert len(got) == len(want)
    for c in cols:
        if got[c].dtype.kind == "f":
            assert np.allclose(got[c], want[c], rtol=1e-12, atol=0), c
        else:
            assert (got[c].astype(str) == want[c].astype(str)).all(), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bar_threshold_matches_sql(spark, folder):
    from conftest import assert_same

    d = data_dir(folder)
    assert_same(BJ.bar_threshold(spark, d), duck(d), BJ.BAR_THRESHOLD_SQL, ["symbol"])


@pytest.mark.parametrize("folder,chunk", [("sf0.001", None), ("odd", "50")])
def test_dollar_bars_match_loop(spark, folder, chunk):
    d = data_dir(folder)
    thr = dict(BJ.bar_threshold(spark, d).select("symbol", "threshold").toPandas().values)
    if chunk:
        spark.conf.set(CHUNK_CONF, chunk)
    try:
        got = BJ.dollar_bars(spark, d).toPandas()
    finally:
        spark.conf.unset(CHUNK_CONF)
    same_bars(got, loop_bars(valid_ticks(folder), thr))


@pytest.mark.parametrize("ticks_per_bar", [3, 70])
def test_bars_over_many_chunks_match_loop(spark, ticks_per_bar):
    """Chunks of 20 ticks: with 70 ticks a bar, every bar spans three chunks or more."""
    rng = np.random.default_rng(5)
    n = 900
    t = pd.DataFrame({
        "tick_id": np.arange(n), "symbol": np.where(np.arange(n) % 3 == 0, "A", "B"),
        "ts": pd.Timestamp("2025-01-01") + pd.to_timedelta(np.arange(n) // 2, unit="s"),
        "close": rng.uniform(9, 11, n), "volume": np.where(rng.random(n) < 0.2, 0.0, rng.exponential(1.0, n)),
    })
    threshold = 8.0 * ticks_per_bar
    df = spark.createDataFrame(t).withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn("recv_ts", F.col("ts"))
    thresholds = spark.createDataFrame([("A", threshold), ("B", threshold)], "symbol string, threshold double")
    spark.conf.set(CHUNK_CONF, "20")
    try:
        got = dollar_bars(valid(df), thresholds).toPandas()
    finally:
        spark.conf.unset(CHUNK_CONF)
    want = loop_bars(t, {"A": threshold, "B": threshold})
    assert len(want) > 6
    same_bars(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resume_equals_one_run_over_kept_ticks(spark, folder):
    d = data_dir(folder)
    inst = pd.read_parquet(f"{d}/instruments.parquet")
    thr = dict(inst.loc[inst["dollar_threshold"].notna(), ["symbol", "dollar_threshold"]].values)
    v = valid_ticks(folder)
    v = v[v["symbol"].isin(thr)]
    cut = pd.Timestamp(BJ.RESUME_AT)
    run1, run2 = v[v["recv_ts"] < cut], v[v["recv_ts"] >= cut]
    last = run1.sort_values(["ts", "tick_id"]).groupby("symbol").tail(1).set_index("symbol")
    keep = []
    for r in run2.itertuples():
        if r.symbol in last.index:
            lt = last.loc[r.symbol]
            if (r.ts, r.tick_id) <= (lt.ts, lt.tick_id):
                continue
        keep.append(r.Index)
    kept = pd.concat([run1, run2.loc[keep]])
    want = loop_bars(kept, thr, closed_only=True)
    got = BJ.resume_dollar_bars(spark, d).toPandas()
    same_bars(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dollar_bars_match_sql(spark, folder):
    from conftest import assert_same

    d = data_dir(folder)
    assert_same(BJ.dollar_bars(spark, d), duck(d), BJ.DOLLAR_BARS_SQL, ["symbol", "bar_idx"], rel=1e-12, abs_=0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resume_matches_sql(spark, folder):
    from conftest import assert_same

    d = data_dir(folder)
    assert_same(BJ.resume_dollar_bars(spark, d), duck(d), BJ.RESUME_DOLLAR_BARS_SQL, ["symbol", "bar_idx"], rel=1e-12, abs_=0)


def test_stream_bars_match_sql(spark):
    from conftest import assert_same

    from tidemark.jobs import streams

    d = data_dir("sf0.001")
    assert_same(streams.stream_dollar_bars(spark, d), duck(d), BJ.STREAM_DOLLAR_BARS_SQL, ["symbol", "bar_idx"], rel=1e-12, abs_=0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_breakout_hit_rate_matches_sql(spark, folder):
    from conftest import assert_same

    d = data_dir(folder)
    assert_same(BJ.breakout_hit_rate(spark, d), duck(d), BJ.BREAKOUT_HIT_RATE_SQL, ["symbol", "label"], rel=1e-9)


def test_numeric_codes_stay_text(spark, tmp_path):
    """Codes such as 0700 come back as written, and a second input leaves the first result."""
    results = {}
    for code in ("0700", "0005"):
        for name in ("ticks", "instruments"):
            table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").where("symbol = 'AURX.XF'")
            table.withColumn("symbol", F.lit(code)).write.parquet(f"{tmp_path}/{code}/{name}.parquet")
        results[code] = build_dollar_bars(spark, str(tmp_path / code))
    for code, bars in results.items():
        assert {x["symbol"] for x in bars.select("symbol").distinct().collect()} == {code}
