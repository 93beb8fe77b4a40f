"""CSV readers: a round trip of candle lines written as headed CSV files."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.sources.csv import normalize_ohlcv, read_ohlcv_csv, read_splits

from conftest import data_dir
from test_profiles import parse_date, parse_number


def write_files(folder: str) -> dict:
    """Headed CSV files of the real candle lines, one per file set, with the price
    columns in upper case (the mixed case is made up for the test)."""
    lines = pd.read_parquet(f"{data_dir(folder)}/candle_rows.parquet")
    out = tempfile.mkdtemp(prefix="csv-")
    paths = {}
    for split, g in lines.groupby("split"):
        p = os.path.join(out, f"{split}.csv")
        g[["date", "open", "high", "low", "close", "volume"]].rename(columns={"open": "Open", "close": "CLOSE"}).to_csv(p, index=False)
        paths[split] = p
    return paths, lines


def test_read_splits_round_trip(spark):
    paths, lines = write_files("odd")
    got = read_splits(spark, paths).toPandas()
    want = lines.copy()
    want["ts"] = want["date"].map(lambda s: parse_date(s) if isinstance(s, str) else None)
    want = want[want["ts"].notna()]
    assert len(got) == len(want)
    for c in ["open", "high", "low", "close", "volume"]:
        w = np.sort(np.array([parse_number(v) if isinstance(v, str) else None for v in want[c]], dtype=float))
        g = np.sort(got[c].to_numpy(dtype=float))
        assert np.allclose(g, w, equal_nan=True), c
    assert set(got["split"]) == set(paths)


def test_normalize_requires_all_fields(spark):
    df = spark.range(1).select(F.lit(1.0).alias("Open"), F.lit(1.0).alias("HIGH"))
    with pytest.raises(ValueError):
        normalize_ohlcv(df)
    paths, _ = write_files("sf0.001")
    assert read_ohlcv_csv(spark, paths["train"], symbol="X").columns == ["ts", "open", "high", "low", "close", "volume", "symbol"]
