"""Shared fixtures: one local Spark session, DuckDB views over the test tables, and a
comparison of a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from tidemark.session import local_session

TABLES = ["ticks", "instruments", "candle_rows", "labeled_events", "scored_bars", "run_configs"]


def data_dir(name: str) -> str:
    """A folder of test tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session("tidemark-tests", shuffle_partitions=8)
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows(pdf: pd.DataFrame, cols, key) -> dict:
    out = {}
    for rec in pdf[cols].itertuples(index=False):
        d = {c: _norm(v) for c, v in zip(cols, rec)}
        k = tuple(str(d[c]) for c in key)
        out.setdefault(k, []).append(d)
    return out


def assert_same(spark_df, con, sql: str, key, rel: float = 1e-9, abs_: float = 1e-9, min_rows: int = 0):
    """The Spark result and the DuckDB statement give the same rows (per key, columns by
    name, doubles within tolerance)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    assert len(got) >= min_rows
    g, w = rows(got, cols, key), rows(want, cols, key)
    assert g.keys() == w.keys()
    bad = []
    for k in w:
        for a, b in zip(sorted(g[k], key=str), sorted(w[k], key=str)):
            for c in cols:
                if not _close(a[c], b[c], rel, abs_):
                    bad.append((k, c, a[c], b[c]))
    assert not bad, bad[:10]
