"""Text quality from weak labels: heuristics vote, expectation-maximisation weighs the
votes, and a hashed linear scorer learns from the result."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import SparseRows, fit_linear, sigmoid
from tidemark.llm.text import LOWER, UPPER, list_column, map_texts

GOOD, SILENT, POOR = 1, 0, -1
SYMBOLS = b"#$%&*@^~<>=_|\\{}[]"
FEATURES = 1 << 14
_CLASSES = bytes.maketrans((UPPER + LOWER + "0123456789").encode() + bytes(range(128, 256)), b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128)
_RUNS = re.compile(rb"([^ ])\1+")


def votes(text: bytes | None) -> list[int]:
    """What each labelling heuristic says of a text: good, poor, or nothing."""
    text = text or b""
    words = text.split()
    n, letters = len(words), len(text) - len(text.translate(None, (UPPER + LOWER).encode()))
    capitals = len(text) - len(text.translate(None, UPPER.encode()))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeats = sum(map(eq, words, words[1:]))
    pairs = len(set(zip(words, words[1:], strict=False)))
    stops = sum(x[-1:] in (b".", b"?", b"!") for x in words)
    size = len(text) / max(1, n)

    def vote(enough: bool, poor: bool, good: bool) -> int:
        return SILENT if not enough else POOR if poor else GOOD if good else SILENT

    return [
        vote(n > 0, symbols > 0.08 * len(text), symbols < 0.01 * len(text)),  # strings of symbols
        vote(n > 0, text.count(b"|") > 0.15 * n, b"|" not in text),  # table cells
        vote(letters >= 40, capitals > 0.5 * letters, capitals < 0.15 * letters),  # shouting
        vote(n >= 10, text.count(b"!") > 0.3 * n, text.count(b"!") < 0.05 * n),  # exclaiming
        vote(n >= 10, repeats > 0.15 * n, repeats < 0.02 * n),  # stuttering
        vote(n >= 30, pairs < 0.6 * n, pairs > 0.85 * n),  # little variety
        vote(n >= 30, stops < 0.01 * n or stops > 0.6 * n, 0.03 * n < stops < 0.3 * n),  # sentences
        vote(n >= 10, size < 3 or size > 25, 4 < size < 15),  # word length
    ]


def weigh_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The probability that texts with each pattern of votes are good, and each heuristic's
    estimated accuracy when it votes.

    Text is poor in one way or another, seldom in several.  So there is one class of good
    texts and one for each heuristic, of texts poor in its way; heuristics vote independently
    within a class, and silence says nothing.  Expectation-maximisation starts from the view
    that every vote for poor is right, and learns which classes the votes really form."""
    kinds = np.stack([patterns == GOOD, patterns == POOR], axis=2).astype(float)
    alarms = kinds[:, :, 1]
    member = np.column_stack([alarms.sum(axis=1) == 0, alarms]) + 1e-3
    member /= member.sum(axis=1, keepdims=True)
    for _ in range(steps):
        weight = member * counts[:, None]
        rates = np.einsum("pc,pjk->cjk", weight, kinds) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        member = np.log(weight.sum(axis=0) + 0.1) + np.einsum("pjk,cjk->pc", kinds, np.log(rates))
        member = np.exp(member - member.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    good = member[:, 0]
    right = (good * counts) @ kinds[:, :, 0] + ((1 - good) * counts) @ alarms
    return good, right / np.maximum(1e-9, counts @ kinds.sum(axis=2))


def shape_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shapes of a text's words, such as ``Aa.`` or ``a#``, with the square roots of
    their shares; a word that repeats the one before has a shape of its own."""
    words = (text or b"").split()
    shapes = Counter(_RUNS.sub(rb"\1", b" ".join(words).translate(_CLASSES)).split())
    shapes[b"repeat"] = sum(map(eq, words, words[1:]))
    shapes[b"few"] = len(words) - len(set(words))
    places = [xxhash.xxh64_intdigest(x) % FEATURES for x in shapes]
    return np.array(places, np.int32), np.sqrt(np.fromiter(shapes.values(), float, len(shapes)) / max(1, len(words)))


def fit_quality(documents: DataFrame, text: str = "text", most: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the scorer, and the accuracy of each heuristic.  Votes are counted over
    all documents; the scorer is fitted on about ``most``, drawn by a hash of the text."""
    docs = documents.select(F.col(text).alias("text"))

    def count(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        found = Counter(tuple(votes(x)) for x in rows["text"])
        yield {"votes": list(map(list, found)), "count": list(found.values())}

    # At most 3 to the power of the number of heuristics rows.
    counted = map_texts(docs, "text", count, "votes array<int>, count bigint").groupBy("votes").agg(F.sum("count").alias("count")).toPandas()
    if counted.empty:
        return np.zeros(FEATURES + 1), np.full(len(votes(None)), np.nan)
    patterns = np.stack(counted["votes"]).astype(int)
    good, accuracy = weigh_votes(patterns, counted["count"].to_numpy(float))
    label = dict(zip(map(tuple, patterns.tolist()), good, strict=True))

    def read(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        shapes = [shape_features(x) for x in rows["text"]]
        yield {
            "good": [label[tuple(votes(x))] for x in rows["text"]],
            "places": list_column([a for a, _ in shapes], np.int32),
            "values": list_column([b for _, b in shapes], np.float64),
        }

    share = min(1.0, most / counted["count"].sum())
    drawn = docs.where(F.pmod(F.xxhash64(F.lit(2), "text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = map_texts(drawn, "text", read, "good double, places array<int>, values array<double>").toPandas()
    rows, wanted = SparseRows(list(sample["places"]), list(sample["values"])), sample["good"].to_numpy()
    weights = fit_linear(rows, lambda z: (sigmoid(z) - wanted) / max(1, len(wanted)), FEATURES, steps=300, rate=0.1, decay=1e-5)
    return weights, accuracy


def quality_score(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function: the probability that a text is good, whole texts read.  Null and
    blank texts have nothing poor in them and get the scorer's bias."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        shapes = [shape_features(x) for x in texts]
        rows = SparseRows([a for a, _ in shapes], [b for _, b in shapes])
        return pd.Series(sigmoid(rows.dot(weights[:-1]) + weights[-1]))

    return lambda text: score(text.cast("binary"))


def quality_scores(documents: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, kept`` for each row; texts with a score of one half or more are kept."""
    scored = documents.select(F.col(id).alias("doc_id"), quality_score(weights)(F.col(text)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
