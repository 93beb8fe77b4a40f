"""Verdicts on URLs from a list of canonical hosts and paths, behind a blocked Bloom filter."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower

WORDS = 8  # 64-bit words of a filter block; a key sets one bit in each
KEYS_PER_BLOCK = 32
MOST_BLOCKS = 1 << 20  # 64 MB


class BlockedBloom:
    """A Bloom filter in blocks of one cache line: a key's bits all lie in one block.

    Blocks are filled by an aggregate and collected: 64 MB at most, however long the list.
    A list too long for that only lets more keys pass that aren't on it.
    """

    def __init__(self, keys: DataFrame, *columns: str):
        hashes = keys.select(*self._hashes(*columns)).distinct()
        self.size = min(MOST_BLOCKS, hashes.count() // KEYS_PER_BLOCK + 1)
        bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftright(bits, {6 * i}) & 63 as int))")).alias(f"w{i}") for i in range(WORDS)]
        filled = hashes.groupBy(F.pmod("spot", F.lit(self.size)).alias("block")).agg(*bits).toPandas()
        blocks = np.zeros((self.size, WORDS), np.int64)
        blocks[filled["block"].to_numpy(np.int64)] = filled.drop(columns="block").to_numpy(np.int64)
        self.blocks = keys.sparkSession.sparkContext.broadcast(blocks)

    @staticmethod
    def _hashes(*columns: str) -> list[Column]:
        return [F.xxhash64(*columns).alias("spot"), F.xxhash64(F.lit(1), *columns).alias("bits")]

    def may_hold(self, *columns: str) -> Column:
        """False only for keys that aren't in the filter."""
        shared, size = self.blocks, self.size

        @F.pandas_udf("boolean")
        def test(spot: pd.Series, bits: pd.Series) -> pd.Series:
            words = shared.value[np.mod(spot.to_numpy(), size)]
            places = (bits.to_numpy()[:, None] >> (6 * np.arange(WORDS))) & 63
            return pd.Series(((words >> places) & 1).all(axis=1))

        return test(*self._hashes(*columns))


def host_and_path(url: str) -> list[Column]:
    """``host``, A-Z lower-cased, and ``path`` of a URL: what stands after the first ``://``
    up to ``/``, ``?``, ``#`` or the end, and from there up to ``?``, ``#`` or the end.
    Both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return [ascii_lower(F.regexp_extract(known, parts, 1)).alias("host"), F.regexp_extract(known, parts, 2).alias("path")]


def url_verdicts(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` lists ``host, path, verdict``.  A rule fits its host and all subdomains, if the
    URL's path starts with the rule's.  The longest that fits decides; of equally long ones
    the longer host, then ``block`` before ``allow``.  ``rule`` is its host and path, null if
    none fits; the verdict is then ``otherwise``.  Null and malformed URLs have an empty host
    and path and fit no rule; rules without a host, path or verdict are ignored.

    Each distinct URL is looked up once, under the host suffixes and path beginnings that
    have the number of labels and the length of some rule.  The filter discards nearly all
    those keys where they arise, and a join with the list removes its false positives.
    """
    pages = pages.select(F.col(id).alias("page_id"), *host_and_path(url))
    rules = rules.select(ascii_lower(F.col("host")).alias("host"), "path", "verdict").where("host != '' and path is not null and verdict is not null")
    labels = F.size(F.split("host", r"\."))
    # Shapes are few: host names have at most 127 labels, and rules share path lengths.
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("size")).distinct().collect()
    listed = BlockedBloom(rules, "host", "path")

    urls = pages.where("host != ''").select("host", "path").distinct()
    keys = [F.when((labels >= x["labels"]) & (F.length("path") >= x["size"]), _key(x["labels"], x["size"])) for x in shapes]
    none = F.lit(None).cast("struct<host:string,path:string>")
    keys = urls.select("host", "path", F.explode(F.array_compact(F.array(none, *keys))).alias("key"))
    keys = keys.select("host", "path", F.col("key.host").alias("rule_host"), F.col("key.path").alias("rule_path"))
    hits = keys.where(listed.may_hold("rule_host", "rule_path"))
    hits = hits.join(rules.toDF("rule_host", "rule_path", "verdict"), ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"), F.col("verdict"))
    best = hits.groupBy("host", "path").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), rank).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def _key(labels: int, size: int) -> Column:
    return F.struct(F.substring_index("host", ".", -labels).alias("host"), F.substring("path", 1, size).alias("path"))
