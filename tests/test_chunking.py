"""Ordered per-instrument work gives the same rows whether an instrument fits in one
chunk or is cut into many small ones (as a very active instrument is at scale)."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.jobs import bars as BJ
from tidemark.jobs import events as E
from tidemark.jobs import features as FT
from tidemark.jobs import tick_features as T
from tidemark.plans.series import CHUNK_CONF

from conftest import data_dir

JOBS = [
    ("rsi", T.rsi, ["tick_id"]),
    ("kama", T.kama, ["tick_id"]),
    ("parabolic_sar", T.parabolic_sar, ["tick_id"]),
    ("wilder_atr", T.wilder_atr, ["tick_id"]),
    ("frac_diff", T.frac_diff, ["tick_id"]),
    ("on_balance_volume", T.on_balance_volume, ["tick_id"]),
    ("stochastic_oscillator", T.stochastic_oscillator, ["tick_id"]),
    ("wavelet_features", T.wavelet_features, ["tick_id"]),
    ("ichimoku", T.ichimoku, ["tick_id"]),
    ("triple_barrier_labels", BJ.triple_barrier_labels, ["tick_id"]),
    ("dollar_bars", BJ.dollar_bars, ["symbol", "bar_idx"]),
    ("feature_table", FT.feature_table, ["symbol", "bar_idx"]),
    ("position_returns", E.position_returns, ["event_id"]),
    ("compound_equity", E.compound_equity, ["event_id"]),
    ("uniqueness_weights", E.uniqueness_weights, ["event_id"]),
]


def frame(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


@pytest.mark.parametrize("name,job,key", JOBS, ids=[j[0] for j in JOBS])
def test_small_chunks_equal_one_chunk(spark, name, job, key):
    d = data_dir("sf0.001")
    whole = frame(job(spark, d), key)
    spark.conf.set(CHUNK_CONF, "40")
    try:
        cut = frame(job(spark, d), key)
    finally:
        spark.conf.unset(CHUNK_CONF)
    assert list(whole.columns) == list(cut.columns)
    assert len(whole) == len(cut)
    for c in whole.columns:
        a, b = whole[c], cut[c]
        if a.dtype.kind == "f":
            assert np.allclose(a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (a.astype(str) == b.astype(str)).all(), c
