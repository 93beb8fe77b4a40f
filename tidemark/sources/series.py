"""Tick series: trade prints validated, de-duplicated and numbered per instrument."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import all_present
from tidemark.plans.series import index_series

OHLCV = ["open", "high", "low", "close", "volume"]
CLOSE_ONLY = ["close"]
HLC = ["high", "low", "close"]


def tick_series(
    ticks: DataFrame,
    fields: Sequence[str] = OHLCV,
    positive_close: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per tick_id with ``ts`` and ``fields`` present (non-null, not NaN).

    Rows repeat only as exact copies of one tick_id, so de-duplicating on
    ``(symbol, ts, tick_id)`` keeps each tick once.  Rows are numbered per symbol in
    ``(ts, tick_id)`` order as ``idx`` (0-based).
    """
    cond = F.col("ts").isNotNull() & all_present(*fields)
    if positive_close:
        cond = cond & (F.col("close") > 0)
    cols = list(dict.fromkeys(["tick_id", "symbol", "ts", *fields, *extra]))
    df = ticks.filter(cond & F.col("symbol").isNotNull() & F.col("tick_id").isNotNull()).select(*cols)
    return index_series(df, "symbol", ["ts", "tick_id"], dedupe=True)
