"""Outcomes written into the scoring log, against a direct loop over the candles."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tidemark.jobs import bars as BJ
from tidemark.jobs import scores as S
from tidemark.operators.bars import valid_ticks
from tidemark.operators.labels import settled
from tidemark.sources import tables

from conftest import data_dir


def test_settled_scores_match_loop(spark):
    d = data_dir("sf0.001")
    log = tables.scored_bars(spark, d).dropDuplicates(["score_id"]).toPandas().set_index("score_id")
    candles = BJ.time_candles(valid_ticks(tables.ticks(spark, d))).checkpoint()
    series = {k: g.sort_values("bar_idx") for k, g in candles.toPandas().groupby("symbol")}
    got_df = S.settle_scores(spark, d)
    got = got_df.toPandas().set_index("score_id")
    assert got.index.is_unique and set(got.index) == set(log.index)
    for score_id, row in log.iterrows():
        want = (row["label"], row["t1"], False)
        c = series.get(row["symbol"])
        if pd.isna(row["label"]) and c is not None and (c["ts"] <= row["bar_ts"]).any():
            i = int((c["ts"] <= row["bar_ts"]).sum()) - 1
            close, ts = c["close"].to_numpy(), c["ts"].to_numpy()
            vol = pd.Series(np.log(close[1 : i + 1] / close[:i])).ewm(span=30).std()
            vol = vol.iloc[-1] if len(vol) else np.nan
            if vol > 0:
                ahead = range(i + 1, min(i + 13, len(close)))
                up, down = close[i] * (1 + 2 * vol), close[i] * (1 - 2 * vol)
                hit = next((j for j in ahead if close[j] >= up or close[j] <= down), None)
                if hit is not None:
                    want = (1 if close[hit] >= up else -1, ts[hit], True)
                elif len(ahead) == 12:
                    want = (0, ts[i + 12], True)
        have = got.loc[score_id]
        assert have["settled"] == want[2], score_id
        for a, b in zip((have["label"], have["t1"]), want, strict=False):
            assert (pd.isna(a) and pd.isna(b)) or a == b, score_id
    assert got["settled"].any()
    again = settled(got_df.drop("settled"), candles).toPandas().set_index("score_id").loc[got.index]
    assert not again["settled"].any() and again["label"].equals(got["label"])
