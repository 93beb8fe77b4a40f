"""Streaming jobs equal their definition over the kept ticks, whether the feed arrives
in one micro-batch or in several files in arrival order."""

from __future__ import annotations

import shutil
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tidemark.jobs import streams as ST
from tidemark.jobs.events import write_event_dataset

from conftest import data_dir
from test_bars import loop_bars, same_bars
from test_formulas import ewm_loop

LATE = pd.Timedelta(minutes=10)


def kept_ticks(ticks: pd.DataFrame, keep=None) -> pd.DataFrame:
    """Drop ticks whose ts is more than ten minutes before the largest ts of earlier
    arrivals (arrival order recv_ts, tick_id), then repeated tick_ids; ``keep`` selects the
    ticks retained, all arrivals counting toward the largest ts."""
    t = ticks.sort_values(["recv_ts", "tick_id"], kind="stable").reset_index(drop=True)
    prior = t["ts"].cummax().shift(1)
    late = prior.notna() & (t["ts"] < prior - LATE)
    mask = ~late.to_numpy()
    if keep is not None:
        mask &= keep(t).to_numpy()
    return t[mask].drop_duplicates("tick_id")


def split_feed(folder: str, parts: int) -> str:
    """Copy the tick table into ``parts`` files in arrival order (made up for the test
    from the real rows)."""
    out = tempfile.mkdtemp(prefix="feed-")
    t = pd.read_parquet(f"{data_dir(folder)}/ticks.parquet").sort_values(["recv_ts", "tick_id"], kind="stable")
    for i, chunk in enumerate(np.array_split(t, parts)):
        chunk.to_parquet(os.path.join(out, f"ticks-{i:03d}.parquet"), index=False)
    inst = pd.read_parquet(f"{data_dir(folder)}/instruments.parquet")
    inst.to_parquet(os.path.join(out, "instruments.parquet"), index=False)
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_dollar_bars(spark, parts):
    folder = "sf0.001"
    d = data_dir(folder) if parts == 1 else split_feed(folder, parts)
    t = pd.read_parquet(f"{data_dir(folder)}/ticks.parquet")
    inst = pd.read_parquet(f"{data_dir(folder)}/instruments.parquet")
    thr = dict(inst.loc[inst["dollar_threshold"].notna(), ["symbol", "dollar_threshold"]].values)
    t = t[t["ts"].notna() & t["close"].notna() & t["volume"].notna() & (t["close"] > 0) & (t["volume"] >= 0)]
    t = t[t["symbol"].isin(thr)]
    want = loop_bars(kept_ticks(t), thr, closed_only=True)
    got = ST.stream_dollar_bars(spark, d, files_per_batch=1).toPandas()
    same_bars(got, want)


def label_loop(kept: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for _, g in kept.sort_values(["symbol", "ts", "tick_id"]).groupby("symbol"):
        g = g.reset_index(drop=True)
        c = g["close"].to_numpy()
        r_diff = np.concatenate([[np.nan], np.log(c[1:]) - np.log(c[:-1])])
        r_ratio = np.concatenate([[np.nan], np.log(c[1:] / c[:-1])])
        v12 = pd.Series(r_diff).rolling(12).std().to_numpy()
        v48 = pd.Series(r_diff).rolling(48).std().to_numpy()
        up = ~np.isnan(v12) & ~np.isnan(v48) & (np.nan_to_num(v12) > np.nan_to_num(v48))
        vol = ewm_loop(r_ratio)
        n = len(c)
        for i in range(n):
            if not up[i] or (i > 0 and up[i - 1]) or np.isnan(vol[i]) or vol[i] == 0:
                continue
            hi, lo = c[i] * (1 + 2 * vol[i]), c[i] * (1 - 2 * vol[i])
            lab, end = 0, None
            for j in range(i + 1, min(i + 12, n - 1) + 1):
                if c[j] >= hi:
                    lab, end = 1, j
                    break
                if c[j] <= lo:
                    lab, end = -1, j
                    break
            if end is None:
                if n - 1 - i < 12:
                    continue
                end = i + 12
            rows.append((g.loc[i, "tick_id"], lab, g.loc[end, "tick_id"]))
    return pd.DataFrame(rows, columns=["tick_id", "label", "end_tick_id"])


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_barrier_labels(spark, parts):
    folder = "sf0.001"
    d = data_dir(folder) if parts == 1 else split_feed(folder, parts)
    t = pd.read_parquet(f"{data_dir(folder)}/ticks.parquet")
    t = t[t["ts"].notna()]
    kept = kept_ticks(t, lambda x: x["close"].notna() & (x["close"] > 0))
    want = label_loop(kept).sort_values("tick_id").reset_index(drop=True)
    got = ST.stream_barrier_labels(spark, d, files_per_batch=1).toPandas().sort_values("tick_id").reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["tick_id"].to_numpy() == want["tick_id"].to_numpy()).all()
    assert (got["label"].to_numpy() == want["label"].to_numpy()).all()
    assert (got["end_tick_id"].to_numpy() == want["end_tick_id"].to_numpy()).all()


def test_stream_labels_match_sql(spark):
    from conftest import assert_same, duck

    from tidemark.jobs import tick_features as T

    d = data_dir("sf0.001")
    assert_same(ST.stream_barrier_labels(spark, d), duck(d), T.STREAM_BARRIER_LABELS_SQL, ["tick_id"], rel=1e-6)


def test_continued_stream(spark, tmp_path):
    """Half of the feed, an idle rerun, then the rest give the bars and labels of one run."""
    source = data_dir("sf0.001")
    ticks = pd.read_parquet(f"{source}/ticks.parquet").sort_values(["recv_ts", "tick_id"])
    shutil.copy(f"{source}/instruments.parquet", tmp_path)
    half = len(ticks) // 2
    ticks.iloc[:half].to_parquet(tmp_path / "ticks-0.parquet", coerce_timestamps="us")
    for _ in range(2):
        ST.stream_dollar_bars(spark, str(tmp_path)).count()
        ST.stream_barrier_labels(spark, str(tmp_path)).count()
    ticks.iloc[half:].to_parquet(tmp_path / "ticks-1.parquet", coerce_timestamps="us")
    for job, key in ((ST.stream_dollar_bars, ["symbol", "bar_idx"]), (ST.stream_barrier_labels, ["tick_id"])):
        got, want = (job(spark, x).toPandas().sort_values(key, ignore_index=True) for x in (str(tmp_path), source))
        pd.testing.assert_frame_equal(got, want)


@pytest.mark.parametrize("job, key", [(ST.stream_dollar_bars, ["symbol", "bar_idx"]), (ST.stream_barrier_labels, ["tick_id"])])
def test_stream_of_a_table_in_a_folder(spark, tmp_path, job, key):
    """A table written as several files gives the same rows, also if they aren't in order of arrival."""
    source = data_dir("sf0.001")
    ticks = pd.read_parquet(f"{source}/ticks.parquet").sort_values(["recv_ts", "tick_id"])
    shutil.copy(f"{source}/instruments.parquet", tmp_path)
    (tmp_path / "ticks.parquet").mkdir()
    for i, part in enumerate((ticks.iloc[len(ticks) // 2 :], ticks.iloc[: len(ticks) // 2])):
        part.to_parquet(tmp_path / "ticks.parquet" / f"part-{i}.parquet", coerce_timestamps="us")
    got, want = (job(spark, x).toPandas().sort_values(key, ignore_index=True) for x in (str(tmp_path), source))
    assert len(got)
    pd.testing.assert_frame_equal(got, want)


def test_dataset_replaced_after_stream(spark, tmp_path):
    """A stream leaves the session's way of overwriting partitions alone."""
    ST.stream_dollar_bars(spark, data_dir("sf0.001")).count()
    for rows in (300, 7):
        events = pq.read_table(f"{data_dir('sf0.001')}/labeled_events.parquet")
        pq.write_table(events.slice(0, rows), tmp_path / "labeled_events.parquet")
        assert write_event_dataset(spark, str(tmp_path)).count() == rows
