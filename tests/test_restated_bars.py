"""Bars that late ticks change: against a direct loop, and the laws of replacing the table."""

from __future__ import annotations

import pandas as pd
import pytest

from tidemark.jobs import bars as BJ
from tidemark.session import output_dir
from tidemark.sources import versions

from conftest import data_dir

VALUES = ["symbol", "ts", "end_ts", "open", "high", "low", "close", "volume", "dollar_volume", "is_partial"]


def bars_loop(ticks: pd.DataFrame, threshold: float) -> dict:
    """Number of each bar by its opening tick, its added ticks and whether it is bar 0."""
    found, opener, added, dollars = {}, None, [], 0.0
    for tick, amount in zip(ticks["tick_id"], ticks["close"] * ticks["volume"]):
        if opener is None:
            opener = tick
            continue
        added.append(tick)
        dollars += amount
        if dollars >= threshold:
            found[opener, tuple(added), not found] = len(found)
            opener, added, dollars = tick, [], 0.0
    if dollars > 0:
        found[opener, tuple(added), not found] = len(found)
    return found


def rows(df: pd.DataFrame) -> list[str]:
    return sorted(map(str, df[VALUES].itertuples(index=False, name=None)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_bars(spark, folder):
    d = data_dir(folder)
    changes = BJ.restate_dollar_bars(spark, d).toPandas()
    thresholds = dict(BJ.bar_threshold(spark, d).select("symbol", "threshold").collect())
    ticks = pd.read_parquet(f"{d}/ticks.parquet").drop_duplicates("tick_id")
    ticks = ticks[ticks["ts"].notna() & (ticks["close"] > 0) & (ticks["volume"] >= 0)].sort_values(["symbol", "ts", "tick_id"])
    in_time = ticks["recv_ts"] - ticks["ts"] <= pd.Timedelta(seconds=60)
    want = set()
    for symbol, own in ticks.groupby("symbol"):
        live, new = (bars_loop(x, thresholds[symbol]) for x in (own[in_time.loc[own.index]], own))
        want |= {(symbol, "removed", live[x]) for x in live.keys() - new.keys()}
        want |= {(symbol, "added", new[x]) for x in new.keys() - live.keys()}
        assert in_time.loc[own.index].sum() < len(own) or not {x for x in want if x[0] == symbol}
    assert want and set(changes[["symbol", "change", "bar_idx"]].itertuples(index=False, name=None)) == want

    # What was live, without the removed bars and with the added ones, is what is live now.
    path = output_dir(spark, "live_dollar_bars", d)
    last, before = spark.read.parquet(f"{path}/published").toPandas().sort_values("published", ascending=False)["version"].iloc[:2]
    old = rows(spark.read.parquet(f"{path}/{before}").toPandas())
    for x in rows(changes[changes["change"] == "removed"]):
        old.remove(x)
    now = versions.live(spark, path).toPandas()
    assert sorted(old + rows(changes[changes["change"] == "added"])) == rows(now)
    assert rows(now) == rows(BJ.dollar_bars(spark, d).toPandas())


def test_unfinished_versions_stay_unseen(spark, tmp_path):
    path = str(tmp_path)
    assert versions.live(spark, path) is None
    one = spark.createDataFrame([("007", 1)], "symbol string, n int")
    assert versions.publish(one, path, "symbol").collect() == one.collect()
    spark.createDataFrame([("B", 2)], one.schema).write.parquet(f"{path}/unfinished")
    assert versions.live(spark, path).collect() == one.collect()
    assert versions.publish(one.limit(0), path, "symbol").count() == 0
