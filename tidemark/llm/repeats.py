"""Stretches of text that repeat the same words over and over, found by string synchronising
sets.

At each scale, a power of two, the set holds positions that only the next words select: equal
words select equal positions.  Each stretch with a long period therefore has two selected
positions one period apart with equal words behind them, and neighbouring positions with equal
words propose the period.  Within regions of much shorter period nothing is selected, which
keeps the sets small; those regions were found at smaller scales, and the shortest periods by
comparing the words with themselves, shifted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import map_texts, mixed, window_hashes, word_hashes

FIRST = 8  # the smallest scale; periods below twice as much are found directly
COPIES = 3
UNSELECTED = np.uint64(2**64 - 1)
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def streaks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return depth[:-1].cumsum() > 0


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def selected(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set: positions from which the next ``scale`` words, or the ``scale``
    words after those, come first in a random order among all in between.  ``names`` number the
    different runs of ``scale`` words; those with a period of a third or less don't count."""
    order = mixed(names.astype(np.uint64))
    start, end, period = runs[(COPIES * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)].T
    order[covered(start, end - scale + 1, len(order))] = UNSELECTED
    least = least_ahead(order, scale + 1)
    first = (least == order[: len(least)]) | (least == order[scale:])
    return np.flatnonzero(first & (least != UNSELECTED))


def agreement(names: list[np.ndarray], one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from positions ``one < other`` on (``step`` 1), or before them
    (``step`` -1).  ``names[k]`` number the different runs of ``2**k`` words."""
    done = np.zeros(len(one), np.int64)
    for k in reversed(range(len(names))):
        equal = np.ones(len(one), bool)
        while equal.any():
            shift = done if step > 0 else -done - (1 << k)
            equal = (one + shift >= 0) & (other + shift < len(names[k]))
            equal[equal] = names[k][(one + shift)[equal]] == names[k][(other + shift)[equal]]
            done[equal] += 1 << k
    return done


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, end, period`` of every run in a sequence of word numbers: a stretch of at least
    ``COPIES`` periods, and of at least ``FIRST`` words, that can't be extended.  ``longest`` is
    a bound on its length."""
    runs = [np.empty((0, 3), np.int64)]
    for period in range(1, min(2 * FIRST, len(words))):
        start, end = streaks(words[period:] == words[:-period])
        long = end - start + period >= max(COPIES * period, FIRST)
        runs.append(np.column_stack([start, end + period, np.full(len(start), period)])[long])
    names, scale = [words], 1
    while 2 * COPIES * scale <= longest and 4 * scale <= len(words):
        if scale >= FIRST:
            chosen = selected(names[-1], scale, np.concatenate(runs))
        pairs = names[-1][:-scale].astype(np.int64) * len(words) + names[-1][scale:]
        names.append(np.unique(pairs, return_inverse=True)[1])
        # Contexts of three scales tell periods from two to three scales, of four the rest.
        for shift in (scale, 2 * scale) if scale >= FIRST else ():
            at = chosen[chosen + shift < len(names[-1])]
            context = names[-1][at] * len(words) + names[-1][at + shift]
            order = np.argsort(context, kind="stable")
            at, context = at[order], context[order]
            period = np.diff(at)
            near = (np.diff(context) == 0) & (period >= shift + scale) & (period < shift + 2 * scale)
            at, period = at[:-1][near], period[near]
            start = at - agreement(names, at, at + period, -1)
            end = at + period + agreement(names, at, at + period, 1)
            runs.append(np.unique(np.column_stack([start, end, period])[end - start >= COPIES * period], axis=0))
        scale *= 2
    runs = np.concatenate(runs)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch with a period also has its multiples; the smallest is its own.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def text_runs(texts: list[np.ndarray], shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, end, period`` of every run of at least ``shortest`` words in several texts, given
    as word hashes, and the number of the text that holds it.

    Every word of a run lies in a few words that occur again in the same text, so only such
    regions are searched, all of them together, each ended by a number of its own."""
    none = np.empty((0, 3), np.int64), np.empty(0, np.int64)
    width = shortest // COPIES
    sizes = np.array([len(x) for x in texts])
    words, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
    if len(words) < shortest:
        return none
    windows = mixed(window_hashes(words, width) ^ mixed(text[: len(words) - width + 1].astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(windows)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.searchsorted(repeated, windows)
    again = at < len(repeated)
    again[again] = repeated[at[again]] == windows[again]
    again &= text[: len(windows)] == text[width - 1 :]
    again = np.flatnonzero(again)
    inside = covered(again, again + width, len(words))
    edge = np.concatenate([[True], text[1:] != text[:-1], [True]])
    start = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    start, end = start[end - start >= shortest], end[end - start >= shortest]
    if not len(start):
        return none
    length = end - start + 1
    offset = np.cumsum(length) - length
    place = np.arange(length.sum()) + np.repeat(start - offset, length)
    numbers = np.unique(words[np.minimum(place, len(words) - 1)], return_inverse=True)[1]
    numbers[offset + length - 1] = numbers.max() + 1 + np.arange(len(length))
    numbers = np.unique(numbers, return_inverse=True)[1]
    runs = find_runs(numbers, length.max() - 1)
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    region = np.searchsorted(offset, runs[:, 0], "right") - 1
    held = text[start[region]]
    runs[:, :2] += (start[region] - offset[region] - (np.cumsum(sizes) - sizes)[held])[:, None]
    return runs, held


def repeated_stretches(documents: DataFrame, id: str = "doc_id", text: str = "text", shortest: int = 24) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``documents``.

    Words are separated by ASCII white space and compared as they are.  A run is a stretch of at
    least ``shortest`` words (24 or more) and three times its smallest period, which no
    neighbouring word continues; ``runs`` lists ``start, length, period`` by start and period.
    ``collapsed`` is the text without the words that only repeat: all that lie in a run behind its
    first period.  Its words are joined by one blank.  Null is an empty text.
    """
    if shortest < COPIES * FIRST:
        raise ValueError(f"runs have at least {COPIES * FIRST} words")

    def search(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        words = [(x or b"").split() for x in rows["text"]]
        sizes = [len(x) for x in words]
        runs, text = text_runs([word_hashes(x) for x in words], shortest)
        order = np.lexsort((runs[:, 2], runs[:, 0], text))
        runs, text = runs[order], text[order]
        found: list[list] = [[] for _ in words]
        for name in np.unique(text):
            own = runs[np.searchsorted(text, name) : np.searchsorted(text, name, "right")]
            found[name] = [{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()]
            dropped = covered(own[:, 0] + own[:, 2], own[:, 1], len(words[name]))
            words[name] = [x for x, out in zip(words[name], dropped.tolist(), strict=True) if not out]
        yield {"id": rows["id"], "n": sizes, "runs": found, "collapsed": [b" ".join(x) for x in words]}

    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"doc_id {docs.schema['id'].dataType.simpleString()}, n_words bigint, runs array<{RUN}>, collapsed binary"
    return map_texts(docs, "text", search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
