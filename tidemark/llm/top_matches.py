"""The best matches of each query by inner product, exactly, with the MaxScore method.

Dimensions are terms: the rows with a component other than zero are the term's postings.  A
block of rows knows the largest share of a score that each term of a query can give.  Terms
whose shares together can't reach the query's twentieth-best score so far are not essential: a
row found only there is out.  The essential postings are traversed, and rows found there are
looked up in the other terms while they can still get into the best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

SHARD, BLOCK, QUERIES = 16384, 4096, 1024


class Postings:
    """An inverted index over the rows of a matrix of whole numbers."""

    def __init__(self, weights: np.ndarray):
        self.size = len(weights)
        self.rows = [np.flatnonzero(x) for x in weights.T]
        self.weights = [x[rows] for x, rows in zip(weights.T, self.rows, strict=True)]
        self.columns = np.ascontiguousarray(weights.T)
        self.most, self.least = (getattr(weights, x)(axis=0, initial=0) for x in ("max", "min"))

    def competitive(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may score ``least`` or more, and the scores of all that do."""
        shares = np.maximum(query * self.most, query * self.least)
        terms = np.argsort(-shares, kind="stable")
        terms = terms[query[terms] != 0]
        rest = np.append(np.cumsum(shares[terms][::-1])[::-1], 0)
        essential = int(np.searchsorted(-rest, -least, "right"))  # from there on, rest < least
        scores = np.zeros(self.size, np.int64)
        found = np.full(self.size, essential > len(terms))  # a score of zero needs no term
        for term in terms[:essential]:
            scores[self.rows[term]] += query[term] * self.weights[term]
            found[self.rows[term]] = True
        rows = np.flatnonzero(found)
        scores = scores[rows]
        for term, ahead in zip(terms[essential:], rest[essential:], strict=False):
            able = scores + ahead >= least
            rows, scores = rows[able], scores[able]
            scores += query[term] * self.columns[term][rows]
        able = scores >= least
        return rows[able], scores[able]


def _search(table: pa.Table, k: int) -> pa.Table:
    """The best ``k`` rows of a shard for each query of the group.  Blocks and the rows in them are
    in order of id, those without one last: among equal scores the first one found goes first."""
    table = table.take(pc.sort_indices(table, [("id", "ascending"), ("row", "ascending")], null_placement="at_end")).combine_chunks()
    sizes = pc.list_value_length(table["v"]).to_numpy()
    weights = np.zeros((len(table), sizes.max()), np.int64)
    weights[np.arange(weights.shape[1]) < sizes[:, None]] = pc.list_flatten(table["v"]).to_numpy()
    asks, rows = (table[x].to_numpy() for x in ("asks", "row"))
    shard = np.flatnonzero(~asks)
    blocks = [(part, Postings(weights[part])) for part in np.array_split(shard, math.ceil(len(shard) / BLOCK))] if len(shard) else []
    asked, matches, values = [], [], []
    for query in np.flatnonzero(asks):
        best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), -math.inf
        for part, postings in blocks:
            found, score = postings.competitive(weights[query], least)
            other = rows[part[found]] != rows[query]
            best, scores = np.append(best, part[found[other]]), np.append(scores, score[other])
            order = np.argsort(-scores, kind="stable")[:k]
            best, scores = best[order], scores[order]
            least = scores[-1] if len(best) == k else least
        asked.append(np.full(len(best), query))
        matches.append(best)
        values.append(scores)
    asked, matches, values = (np.concatenate([np.empty(0, np.int64), *x]) for x in (asked, matches, values))
    return pa.table({"query": rows[asked], "query_id": table["id"].take(asked), "row": rows[matches], "id": table["id"].take(matches), "score": values})


def top_matches(vectors: DataFrame, asks: Column, id: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``asks`` holds, the ``k`` other rows
    with the largest inner product (all, if fewer), and of equal ones those with the smaller id.

    Vectors are arrays of whole numbers, whose products must fit 64 bits; a shorter one ends in
    zeros.  Null vectors, and those that hold null, take no part.  Rows that repeat an id are
    rows of their own: each is a match, and each gets matches.  Rows without an id match too, and
    come last among equal scores.

    Rows are dealt into shards and queries into groups, and a task searches one shard for one
    group, so that its memory is bounded; the shards' best rows are merged for each query.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.coalesce(asks, F.lit(False)).alias("asks"), F.col(id).alias("id"), F.col(vector).cast("array<bigint>").alias("v"))
    rows = rows.where(F.forall("v", lambda x: x.isNotNull())).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = max(1, math.ceil(total / SHARD)), max(1, math.ceil(asking / QUERIES))

    def dealt(own: str, parts: int, other: str, others: int) -> list[Column]:
        return [F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    fields = ("id", "v", "row")
    pairs = rows.select(F.lit(False).alias("asks"), *fields, *dealt("shard", shards, "lot", groups))
    pairs = pairs.unionByName(rows.where("asks").select("asks", *fields, *dealt("lot", groups, "shard", shards)))
    kind = rows.schema["id"].dataType.simpleString()
    found = pairs.groupBy("shard", "lot").applyInArrow(lambda x: _search(x, k), f"query bigint, query_id {kind}, row bigint, id {kind}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
