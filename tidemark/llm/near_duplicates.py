"""Near-duplicate documents by b-bit MinHash.

Of each document's 125 shingle minima only the low byte is kept, so a signature packs into
125 bytes.  Up to five bytes in a row make a band key, fewer for low thresholds; documents
that share a band key are candidates.  The share of equal bytes, corrected for bytes that agree by chance,
estimates the similarity and discards most candidates, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.graph import components
from tidemark.llm.text import list_column, map_texts, mixed, spaced_words, window_hashes, word_hashes
from tidemark.session import ensure_checkpoint_dir

MINIMA, ROWS = 125, 5
LEADERS = 4
_draw = np.random.default_rng(8)
_FACTORS = _draw.integers(0, 2**32, (MINIMA, 1), np.uint32) | np.uint32(1)
_OFFSETS = _draw.integers(0, 2**32, (MINIMA, 1), np.uint32)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; fewer words make one run."""
    return np.unique(window_hashes(word_hashes(spaced_words(text)), width))


def signature(shingles: np.ndarray) -> bytes:
    """The low byte of the smallest value that each of the hash functions gives the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 4096):
        least = np.minimum(least, (values[start : start + 4096] * _FACTORS + _OFFSETS).min(axis=1))
    # The smallest values share their high bits, and in a product the low bits depend on few
    # bits of the shingle; mixing makes every bit of the kept byte depend on the whole minimum.
    return mixed(least.astype(np.uint64)).astype(np.uint8).tobytes()


@F.pandas_udf(DoubleType())
def estimated_similarity(one: pd.Series, other: pd.Series) -> pd.Series:
    """Jaccard similarity that packed signatures suggest: the share of equal bytes, less the
    1 in 256 that agree by chance."""
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, MINIMA) for x in (one, other))
    return pd.Series(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents``.

    Two documents are linked if their shingle sets share at least ``percent`` hundredths of
    their union.  ``component_id`` is the smallest id that links reach; ``kept`` marks it.
    Null, empty and blank texts have no shingles and no links.  Rows that repeat an id are
    one document in the links.  A row without an id is linked with nothing and kept.

    Equal sets are one class from the start, so exact copies cost one row each.  In a band's
    bucket every class is first compared with up to four leaders, those that share the most
    buckets with others: variants of one text are all closest to its least edited forms, so
    most links meet there.  The classes that these links leave apart from others in a bucket are
    then joined on their rarest shingles.  Variants that are too far from their common form to
    be linked with it have more shingles of their own than a linked pair can differ by, so they
    meet only if they share some of these, however many variants there are.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def sign(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        sets = [shingle_set(x, width) for x in rows["text"]]
        yield {
            "id": rows["id"],
            "n": [len(x) for x in sets],
            "same": [_fingerprint(x) if len(x) else None for x in sets],
            "bytes": [signature(x) if len(x) else None for x in sets],
        }

    id_type = docs.schema["id"].dataType.simpleString()
    signed = map_texts(docs, "text", sign, f"id {id_type}, n bigint, same binary, bytes binary").checkpoint()
    classes = signed.where("n > 0 and id is not null").groupBy("same")
    classes = classes.agg(F.min("id").alias("first"), F.first("bytes").alias("bytes"), F.first("n").alias("n")).checkpoint()
    members = _members(classes, percent / 100)

    def sets(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        yield {"id": rows["id"], "shingles": list_column([shingle_set(x, width).view(np.int64) for x in rows["text"]], np.int64)}

    named = members.select(F.col("first").alias("id")).distinct()
    full = map_texts(docs.join(named, "id", "left_semi"), "text", sets, f"id {id_type}, shingles array<bigint>").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose signatures, and then whose full shingle sets, are similar enough."""
        signs = classes.select("first", "bytes")
        pairs = pairs.join(signs.toDF("a", "of_a"), "a").join(signs.toDF("b", "of_b"), "b")
        pairs = pairs.where(_similar(percent / 100)).select("a", "b").checkpoint()
        both = pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
        both = both.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
        return both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b")

    reached = components(linked(_leader_pairs(members)), "a", "b").withColumnRenamed("node", "first")
    classes = classes.join(reached, "first", "left").withColumn("component", F.coalesce("component", "first")).checkpoint()
    links = linked(_separate_pairs(members, classes, full, percent))
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("first").alias(end), F.col("component").alias(f"of_{end}")), end)
    joined = components(links, "of_a", "of_b").toDF("component", "joined")
    classes = classes.join(joined, "component", "left").select("same", F.coalesce("joined", "component").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.join(classes, "same", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _fingerprint(shingles: np.ndarray) -> bytes:
    return np.array([len(shingles), shingles.sum(), mixed(shingles).sum()], np.uint64).tobytes()


def _members(classes: DataFrame, least: float) -> DataFrame:
    """``band, key, first, size``: the classes in each bucket that holds more than one.

    Bands are as long as they can be while fewer than one in a million pairs with a
    similarity of ``least`` share none.
    """
    size = max((x for x in range(1, ROWS + 1) if (1 - least**x) ** (MINIMA // x) < 1e-6), default=1)
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(MINIMA // size - 1)), lambda i: F.substring("bytes", i * size + 1, F.lit(size))))
    rows = classes.select("first", band.alias("band", "key"))
    shared = rows.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(shared, ["band", "key"]).checkpoint()


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each class and the leaders of its buckets."""
    known = members.groupBy("first").agg(F.sum("size").alias("known"))
    part = F.pmod(F.xxhash64("first"), F.lit(LEADERS))
    leaders = members.join(known, "first").groupBy("band", "key", part.alias("part")).agg(F.max(F.struct("known", "first"))["first"].alias("leader"))
    pairs = members.join(leaders, ["band", "key"]).where(F.col("first") != F.col("leader"))
    return pairs.select(F.least("first", "leader").alias("a"), F.greatest("first", "leader").alias("b")).distinct()


def _stepped(size: Column) -> Column:
    """A size rounded down to its first six binary digits."""
    digits = F.greatest(F.lit(0), F.length(F.bin(size)) - 6)
    return size - size % F.pow(F.lit(2), digits).cast("bigint")


def _separate_pairs(members: DataFrame, classes: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` in different components that share a bucket and can be similar enough.

    Two sets of sizes m and n that are linked share at least s = percent * (m + n) / (100 +
    percent) shingles.  With the shingles of each set ordered from rare to frequent, the first
    one that they share is therefore among the first m - s + 1 of one and n - s + 1 of the
    other.  Each set gives these under a key of shingle and size of the smaller set, once as
    the smaller and, for each size that it can meet, as the larger.  A frequent shingle comes so
    early only in sets that hardly differ from each other, which the leaders have linked: where
    all sets of a key are in one component they are left out, and else only those outside its
    largest component look for others.
    """
    rows = members.join(classes.select("first", "component"), "first")
    mixed_buckets = rows.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = rows.join(mixed_buckets, ["band", "key"], "left_semi").select("first").distinct()
    apart = apart.join(classes.select("first", "component", "n"), "first").checkpoint()
    shingles = full.withColumnRenamed("id", "first").join(apart, "first", "left_semi").select("first", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = shingles.join(shared, "shingle").groupBy("first").agg(F.array_sort(F.collect_set(F.struct("sets", "shingle"))).alias("ranked"))
    ranked = apart.join(ranked, "first")

    def places(smaller: str) -> Column:
        """How many shingles the set gives for partners of size ``smaller``."""
        return F.expr(f"n - ceil({percent} * (n + {smaller}) / {100 + percent}) + 1").cast("int")

    # Shingles that no other set has come first; they take places but meet nothing.
    fields = ["first", "component", "n"]
    listed = F.posexplode(F.slice("ranked", F.lit(1), F.greatest(F.lit(0), F.col("places") - F.col("n").cast("int") + F.size("ranked")))).alias("i", "x")
    sizes = F.array_distinct(F.transform(F.sequence(F.ceil(F.col("n") * percent / 100), "n"), _stepped))
    one = ranked.withColumns({"least": _stepped(F.col("n")), "places": places("n"), "larger": F.lit(False)})
    two = ranked.withColumn("least", F.explode(sizes)).withColumns({"places": places("least"), "larger": F.lit(True)})
    given = one.unionByName(two).select(*fields, "least", "larger", (F.col("n") - F.size("ranked")).alias("own"), listed)
    given = given.select(*fields, "least", "larger", (F.col("own") + F.col("i") + 1).alias("place"), F.col("x.shingle").alias("shingle")).checkpoint()

    key = ["shingle", "least"]
    most = given.groupBy(*key, "component").agg(F.count("*").alias("rows")).groupBy(key)
    most = most.agg(F.sum("rows").alias("all"), F.max(F.struct("rows", "component")).alias("most")).where("all > most.rows")
    given = given.join(most.select(*key, F.col("most.component").alias("most")), key)
    sides = [x.select(*key, *[F.col(y).alias(f"{y}_{side}") for y in (*fields, "larger", "place")]) for x, side in ((given.where("component != most"), "a"), (given, "b"))]
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    enough = room * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    pairs = sides[0].join(sides[1], key).where(enough & F.expr("component_a != component_b and larger_a != larger_b"))
    return pairs.select(F.least("first_a", "first_b").alias("a"), F.greatest("first_a", "first_b").alias("b")).distinct()


def _similar(least: float) -> Column:
    """Whether the signatures ``of_a`` and ``of_b`` allow a similarity of ``least``: the
    estimate is at most six standard deviations below it."""
    return estimated_similarity(F.col("of_a"), F.col("of_b")) >= least - 6 * (least * (1 - least) / MINIMA) ** 0.5
