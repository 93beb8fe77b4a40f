"""Near-duplicate vectors by spherical-cap filters with structured product codes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.llm.text import list_column
from tidemark.session import ensure_checkpoint_dir

TILE = 1024
BLOCKS = 2


class CapFilters:
    """Filter directions that are all combinations of ``size`` random unit vectors for each
    of ``BLOCKS`` parts of the dimensions.

    A vector falls into every cap whose direction's inner product with it is at least
    ``height``.  The product structure finds those without trying each direction: partial
    sums that can't reach the height any more are given up block by block.
    """

    def __init__(self, dimensions: int, size: int, share: float, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.size = size
        self.parts = np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))
        codes = [draw.normal(size=(size, len(part))) for part in self.parts]
        self.codes = [x / np.linalg.norm(x, axis=1, keepdims=True) / math.sqrt(len(codes)) for x in codes]
        self.height = NormalDist().inv_cdf(1 - share) / math.sqrt(dimensions)

    def decode(self, vectors: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every cap that holds one of the unit ``vectors``, by row.

        Caps are uneven: where fewer than ``least`` hold a vector, all are widened until
        enough do.  Its neighbours lie in the same thin region and see the same wide caps."""
        rows, filters = np.empty(0, np.int64), np.empty(0, np.int64)
        thin, height = np.arange(len(vectors)), self.height
        while len(thin):
            row, code = self._reach(vectors[thin], height)
            count = np.bincount(row, minlength=len(thin))
            enough = (count >= least) | (height < -1)
            rows = np.concatenate([rows, thin[row[enough[row]]]])
            filters = np.concatenate([filters, code[enough[row]]])
            thin, height = thin[~enough], height - 0.1 * abs(self.height) - 0.01
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def _reach(self, vectors: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
        scores = [vectors[:, part] @ code.T for part, code in zip(self.parts, self.codes, strict=True)]
        best = [x.max(axis=1) for x in scores]
        rows, filters, sums = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for i, score in enumerate(scores):
            ahead = sum((x[rows] for x in best[i + 1 :]), np.zeros(len(rows)))
            reach = sums[:, None] + score[rows]
            kept, code = np.nonzero(reach + ahead[:, None] >= height)
            rows, filters, sums = rows[kept], filters[kept] * self.size + code, reach[kept, code]
        return rows, filters


def linked_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.98,
    caps: int = 24,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two vectors are linked if their labels are equal and not null and their cosine, in
    double precision, is at least ``cosine``.  Vectors that are null or zero, or hold null
    or non-finite components, are linked with nothing, nor are those without an id.
    ``component_id`` is the smallest id that links reach; ``kept`` marks it.  Every row
    counts as a vector, also one that repeats an id.

    A vector falls into about ``caps`` caps, more than two thirds of which a linked vector
    shares, so a pair without a common cap is rarer than one in a million.  Equal vectors
    are one row with a count.  A cap's members are compared in tiles of about ``TILE`` by
    matrix products, which return counts and the least reachable member, not pairs; a pair
    counts only in the first cap that both are in.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    classes = rows.where("v is not null").groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = classes.withColumn("dimensions", F.size("v")).checkpoint()

    found = None
    shapes = classes.groupBy("label", "dimensions").count().groupBy("dimensions").agg(F.max("count").alias("most")).collect()
    for shape in shapes:  # vectors have one length, or a few
        part = _tile_links(classes.where(F.col("dimensions") == shape["dimensions"]), shape["dimensions"], shape["most"], cosine, caps)
        found = part if found is None else found.union(part)
    if found is None:
        found = classes.select("first", F.lit(0).cast("bigint").alias("links"), F.col("first").alias("least"))
    found = found.checkpoint()
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    reached = components(found.select("first", "least"), "first", "least").withColumnRenamed("node", "first")
    classes = classes.join(links, "first", "left").join(reached, "first", "left")
    of_class = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    classes = classes.select(F.col("label").alias("of"), F.col("v").alias("of_v"), of_class, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(classes, (F.col("v") == F.col("of_v")) & (F.col("label") == F.col("of")), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _tile_links(classes: DataFrame, dimensions: int, most: int, cosine: float, caps: int) -> DataFrame:
    """``first, links, least`` for members of tiles: how many rows they are linked with, each
    pair in one tile only, and the smallest id that those links reach in the tile."""
    # Caps of a few hundred vectors of a label each, and as many as bring every vector into
    # ``caps`` of them.
    share = min(0.05, max(1e-9, 256 / most))
    filters = CapFilters(dimensions, math.ceil((caps / share) ** (1 / BLOCKS)), share)
    kind = classes.schema["first"].dataType.simpleString()
    members = classes.select("label", "first", "copies", "v")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                v = part.column("v").flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
                row, cap = filters.decode(v / np.linalg.norm(v, axis=1, keepdims=True), caps // 2)
                lists = np.split(cap, np.flatnonzero(np.diff(row)) + 1)
                yield pa.RecordBatch.from_arrays([*part.columns, list_column(lists, np.int64)], names=[*part.schema.names, "caps"])

    label, vector = (classes.schema[x].dataType.simpleString() for x in ("label", "v"))
    members = members.mapInArrow(decode, f"label {label}, first {kind}, copies bigint, v {vector}, caps array<bigint>").checkpoint()
    spread = members.withColumn("cap", F.explode("caps"))
    loads = spread.groupBy("label", "cap").count().where("count > 1")
    loads = loads.select("label", "cap", F.ceil(F.col("count") / TILE).cast("int").alias("cuts"))
    spread = spread.join(loads, ["label", "cap"]).withColumn("cut", F.pmod(F.xxhash64("first"), F.col("cuts")).cast("int"))
    # A member of cut x meets cut y in the tile of the two: once for each other cut.
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    spread = spread.withColumn("low", F.least("cut", "other")).withColumn("high", F.greatest("cut", "other"))
    return spread.groupBy("label", "cap", "low", "high").applyInPandas(
        lambda key, tile: _link(key, tile, cosine), f"first {kind}, links bigint, least {kind}"
    )


def _link(key: tuple, tile: pd.DataFrame, cosine: float) -> pd.DataFrame:
    _, cap, low, high = key
    tile = tile.sort_values("first", ignore_index=True)
    v = np.stack(tile["v"]).astype(np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= cosine
    np.fill_diagonal(near, False)
    if low != high:  # pairs within a cut belong to the tile of that cut with itself
        cut = tile["cut"].to_numpy()
        near &= cut[:, None] != cut
    earlier = [x[x < cap] for x in tile["caps"]]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(tile), len(names)), np.float32)
    held[np.repeat(np.arange(len(tile)), [len(x) for x in earlier]), column] = 1
    counted = near & (held @ held.T == 0)
    least = np.arange(len(tile))
    while True:
        reached = np.minimum(least, np.where(near, least, len(tile)).min(axis=1))
        if (reached == least).all():
            break
        least = reached
    first = tile["first"]
    out = pd.DataFrame({"first": first, "links": counted @ tile["copies"].to_numpy(), "least": first.to_numpy()[least]})
    return out[(out["links"] > 0) | (out["least"] != out["first"])]
