"""Benchmark passages in documents, found with a distributed positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import list_column, map_texts, plain_words, word_hashes
from tidemark.session import ensure_checkpoint_dir

# Slots of the bitmap that picks words to post: 128 KB, whatever the benchmark's size.
SLOT_BITS = 20
CELLS = 1 << 22


def build_index(documents: DataFrame, terms: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of the ``term`` hashes in ``terms``: ``block, term, at, ids, sizes``.

    Documents are indexed in blocks of at most 1000.  A block's words are numbered from one
    document to the next with a gap between them, and ``at`` lists the numbers of one term.
    The row with term 0 holds the block's document ids and their numbers of words instead.
    Words are picked by a bitmap of fixed size and then by a join with ``terms``, so nothing
    that grows with the benchmark is sent to every task.
    """
    slots = terms.select(F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")).distinct().collect()
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[[x.slot for x in slots]] = True
    packed = np.packbits(wanted)

    def post(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        words = [word_hashes(plain_words(x)) for x in rows["text"]]
        sizes = [len(x) for x in words]
        flat = np.concatenate(words)
        at = np.arange(len(flat)) + np.repeat(np.arange(len(sizes)), sizes)
        picked = np.unpackbits(packed)[(flat >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] == 1
        flat, at = flat[picked], at[picked]
        order = np.argsort(flat, kind="stable")
        found, first = np.unique(flat[order], return_index=True)
        postings = np.split(at[order], first[1:]) if len(found) else []
        none = [None] * len(found)
        yield {
            "block": [rows["piece"]] * (1 + len(found)),
            "term": np.concatenate([np.zeros(1, np.int64), found.view(np.int64)]),
            "at": list_column([np.empty(0), *postings], np.int32),
            "ids": [rows["id"], *none],
            "sizes": [sizes, *none],
        }

    kind = documents.schema[id].dataType.simpleString()
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    index = map_texts(docs, "text", post, f"block bigint, term bigint, at array<int>, ids array<{kind}>, sizes array<bigint>")
    return index.join(terms.select("term").union(terms.sparkSession.range(1).select(F.lit(0))).distinct(), "term", "left_semi")


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    near: int = 10,
) -> DataFrame:
    """``doc_id, n_words, n_hit, starts, ends, items, near_items`` for each document row.

    A window is ``width`` consecutive words of an item, or the whole of a shorter item.
    ``starts`` and ``ends`` bound the runs of document words inside any occurrence of a
    window, ``n_hit`` counts those words, and ``items`` lists the ids of items with such an
    occurrence.  ``near_items`` lists those that have none, but a window of which at least
    ``near`` words, of ``width``, stand in their places, the rarest among them.

    Null and empty texts have no words and match nothing, on either side; an item without an
    id marks words and isn't listed; repeated items count once and repeated document rows
    are judged alike.

    Postings lists are intersected by block of documents.  Only blocks that hold the rarest
    term of one of an item's windows are compared with it; there the lists of its words,
    shifted by their places in the item, meet from the rarest on.
    """
    ensure_checkpoint_dir(documents.sparkSession)

    def read(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        yield {"id": rows["id"], "words": list_column([word_hashes(plain_words(x)).view(np.int64) for x in rows["text"]], np.int64)}

    item_kind = benchmark.schema[item].dataType.simpleString()
    items = benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text"))
    items = map_texts(items, "text", read, f"id {item_kind}, words array<bigint>").where(F.size("words") > 0)
    items = items.distinct().withColumn("item", F.xxhash64("id", "words")).checkpoint()
    places = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("place", "term"))
    index = build_index(documents, places.select("term").distinct(), id, text).checkpoint()

    counts = index.groupBy("term").agg(F.sum(F.size("at")).alias("count"))
    window = Window.partitionBy("item").orderBy("place").rowsBetween(1 - width, 0)
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term")).over(window)["term"]
    anchors = places.join(counts, "term", "left").select("item", "place", "n", rarest.alias("term"))
    anchors = anchors.where(F.col("place") + 1 >= F.least("n", F.lit(width))).select("item", "term").distinct()
    postings = index.where("ids is null")
    pairs = postings.select("block", "term").join(anchors, "term").select("block", "item").distinct().checkpoint()
    needed = pairs.join(places.select("item", "term").distinct(), "item").select("block", "term").distinct()
    postings = postings.join(needed, ["block", "term"], "left_semi").unionByName(index.where("ids is not null"))

    kind = documents.schema[id].dataType.simpleString()
    result = f"doc_id {kind}, n_words bigint, n_hit bigint, starts array<bigint>, ends array<bigint>, items array<{item_kind}>, near_items array<{item_kind}>"
    tests = pairs.join(items, "item").select(F.col("block").alias("in_block"), "id", "words")
    return postings.groupBy("block").cogroup(tests.groupBy("in_block")).applyInPandas(lambda a, b: _match_block(a, b, width, near), result)


def _match_block(index: pd.DataFrame, items: pd.DataFrame, width: int, near: int) -> pd.DataFrame:
    """Match the items with one block of documents."""
    held = index["ids"].notna()
    ids, sizes = index.loc[held, "ids"].iloc[0], index.loc[held, "sizes"].iloc[0]
    bounds = np.concatenate([[0], np.cumsum(np.asarray(sizes) + 1)])
    postings = dict(zip(index.loc[~held, "term"], index.loc[~held, "at"], strict=True))
    edge = np.zeros(bounds[-1] + 1, np.int64)
    exact, close = [set() for _ in ids], [set() for _ in ids]
    for name, words in zip(items["id"], items["words"], strict=True):
        run = min(width, len(words))
        enough = run if run < width else min(near, width)
        for starts, hits in _window_hits([postings.get(x, ()) for x in words], run, enough):
            full = starts[hits == run]
            np.add.at(edge, full, 1)
            np.add.at(edge, full + run, -1)
            if not pd.isna(name):
                for found, least in ((exact, run), (close, enough)):
                    for doc in np.unique(np.searchsorted(bounds, starts[hits >= least].clip(0), "right") - 1):
                        if doc < len(ids):
                            found[doc].add(name)
    inside = np.cumsum(edge) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    first, last = turns[::2], turns[1::2]
    doc = np.searchsorted(bounds, first, "right") - 1
    runs = [(first[doc == i] - bounds[i], last[doc == i] - bounds[i]) if len(first) else ((), ()) for i in range(len(ids))]
    return pd.DataFrame(
        {
            "doc_id": pd.Series(list(ids), dtype=object),
            "n_words": sizes,
            "n_hit": [int(np.sum(b) - np.sum(a)) for a, b in runs],
            "starts": [list(a) for a, _ in runs],
            "ends": [list(b) for _, b in runs],
            "items": [sorted(x) for x in exact],
            "near_items": [sorted(y - x) for x, y in zip(exact, close, strict=True)],
        }
    )


def _window_hits(lists: list[np.ndarray], run: int, enough: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows of ``run`` words may start in the block, with how many of their words
    stand in place; ``lists`` has the postings of each word of the item.  Windows of which the
    block has fewer than ``enough`` words are left out; the others start where their rarest
    word suggests."""
    lengths = np.array([len(x) for x in lists])
    windows = np.lib.stride_tricks.sliding_window_view(np.where(lengths > 0, lengths, np.iinfo(np.int64).max), run)
    likely = np.flatnonzero((windows < np.iinfo(np.int64).max).sum(axis=1) >= enough)
    anchors = np.unique(likely + windows[likely].argmin(axis=1))
    shifts = np.unique(np.concatenate([np.empty(0, np.int64), *(np.asarray(lists[i], np.int64) - i for i in anchors)]))
    step = max(1, CELLS // len(lists))
    for part in (shifts[i : i + step] for i in range(0, len(shifts), step)):
        held = np.zeros((len(lists) + 1, len(part)), np.int32)
        for place in np.flatnonzero(lengths):
            held[place + 1] = np.isin(part + place, lists[place], assume_unique=True)
        np.cumsum(held, axis=0, out=held)
        inside = held[run:] - held[:-run]
        place, column = np.nonzero(inside)
        yield part[column] + place, inside[place, column]
