"""Dollar bars built continuously from a trade-print stream.

Released prints (see ``feed.OrderedFeed``) extend each instrument's open bar, whose state
is a table versioned by batch id; closed bars are appended to the sink, one partition per
batch id, so a retried batch overwrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as B
from tidemark.streaming.feed import read_state, write_state

CLOSED_BAR_COLUMNS = ["symbol", "bar_idx", "ts", "open", "high", "low", "close", "volume", "dollar_volume"]


class BarBuilder:
    """``foreachBatch`` handler: extend open bars with released prints, append closed bars."""

    def __init__(self, spark: SparkSession, root: str, thresholds: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.thresholds = thresholds
        self.sink = f"{self.root}/bars"

    def advance(self, released: DataFrame, prev: int | None) -> tuple[DataFrame, DataFrame]:
        """The bars that ``released`` closes after batch ``prev``, and the bars then open."""
        state = None if prev is None else read_state(self.spark, f"{self.root}/open_bars", B.STATE, prev)
        bars, new_state = B.build_bars(released, self.thresholds, state)
        return bars.filter(~F.col("is_partial")).select(*CLOSED_BAR_COLUMNS), new_state

    def __call__(self, released: DataFrame, batch_id: int, prev: int | None) -> None:
        closed, new_state = self.advance(released, prev)
        write_state(closed, self.sink, batch_id)
        write_state(new_state, f"{self.root}/open_bars", batch_id)
