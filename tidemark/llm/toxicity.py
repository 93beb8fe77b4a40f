"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import SparseRows, fit_linear, sigmoid
from tidemark.llm.text import list_column, map_texts, plain_words, word_hashes
from tidemark.session import ensure_checkpoint_dir

FEATURE_BITS = 20
STEMS = (4, 5, 6)  # bytes
# The least margin of a toxic text: the largest at which models of one part of the labelled
# examples find nine tenths of those in another.
EVIDENCE = 0.6


def word_features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words, each with the place of its word: the words themselves and
    their beginnings, which inflected forms share."""
    parts, places = [word_hashes(words)], [np.arange(len(words))]
    for size in STEMS:
        longer = [i for i, word in enumerate(words) if len(word) > size]
        parts.append(word_hashes([words[i][:size] + b"-" for i in longer]))
        places.append(np.array(longer, np.int64))
    return (np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(places)


def text_features(text: bytes | None) -> np.ndarray:
    return np.unique(word_features(list(set(plain_words(text))))[0])


class ToxicityModel:
    """A linear scorer fitted by non-negative positive-unlabelled learning.

    Unlabelled text holds toxic text too, in the share ``prior``.  The risk of calling
    unlabelled text toxic is therefore reduced by what toxic text adds to it, and where a
    step would make that difference negative, which is overfitting, the step is undone.
    ``chosen`` are the features to learn from, sorted; rows hold no others.
    """

    def __init__(self, chosen: np.ndarray, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float):
        self.chosen, self.cut, self.weights = chosen, EVIDENCE, np.zeros(len(chosen) + 1)
        n, m = len(toxic), len(unlabelled)
        if not n or not m:
            return
        rows = SparseRows([np.searchsorted(chosen, x) for x in [*toxic, *unlabelled]])

        def slopes(z: np.ndarray) -> np.ndarray:
            loss, chance = np.logaddexp(0, z), sigmoid(z)
            excess = loss[n:].mean() - prior * loss[:n].mean()
            called = np.concatenate([-prior * chance[:n] / n, chance[n:] / m])
            if excess < 0:
                return -called
            called[:n] -= prior * (1 - chance[:n]) / n
            return called

        self.weights = fit_linear(rows, slopes, len(chosen), steps=300, decay=2e-4)
        margins = rows.dot(self.weights[:-1])[n:] + self.weights[-1]
        # As many unlabelled texts pass as are toxic, but never one without clear evidence.
        self.cut = max(EVIDENCE, float(np.quantile(margins, 1 - prior)))

    @classmethod
    def of(cls, chosen: np.ndarray, cut: float, weights: np.ndarray) -> ToxicityModel:
        """A model that is fitted already."""
        model = cls(chosen, [], [], 0.0)
        model.cut, model.weights = cut, weights
        return model

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores from 0 to 1, 0.7 at the cut."""
        words = [set(plain_words(x)) for x in texts]
        every = list(set().union(*words))
        features, word = word_features(every)
        telling: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(np.isin(features, self.chosen)):
            telling.setdefault(every[word[i]], []).append(features[i])
        margins = np.full(len(texts), self.weights[-1])
        for i, own in enumerate(words):
            if hits := own & telling.keys():
                found = np.unique(np.concatenate([telling[x] for x in hits]))
                margins[i] += self.weights[np.searchsorted(self.chosen, found)].sum()
        return sigmoid(np.log(0.7 / 0.3) + 3 * (margins - self.cut))


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    id: str = "doc_id",
    text: str = "text",
    most_toxic: int = 20_000,
    most_unlabelled: int = 20_000,
    deviations: float = 5.0,
) -> ToxicityModel:
    """Fit on at most ``most_toxic`` of the documents whose ids ``confirmed`` lists and on
    about ``most_unlabelled`` of all documents, both drawn by a hash of the id.  The unlabelled
    sample keeps the toxic texts that it draws, so that it holds their share ``prior``.

    Most features are rare words that a model would learn by heart.  Only those are used
    that are more frequent among the examples than in the whole sample by ``deviations``
    standard deviations, and occur in three of them at least.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    draw = F.xxhash64(F.lit(1), "id")
    picked = confirmed.select(F.col(id).alias("id")).where("id is not null").distinct().orderBy(draw).limit(most_toxic)
    share = min(1.0, most_unlabelled / max(1, docs.count()))
    docs = docs.join(F.broadcast(picked.withColumn("toxic", F.lit(True))), "id", "left")  # most_toxic rows
    docs = docs.withColumn("drawn", F.coalesce(F.pmod(draw, F.lit(1_000_000)) < share * 1_000_000, F.lit(False)))
    docs = docs.where("toxic or drawn")

    def read(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        yield {"toxic": [bool(x) for x in rows["toxic"]], "drawn": rows["drawn"], "features": list_column([text_features(x) for x in rows["text"]], np.int32)}

    sample = map_texts(docs.select("toxic", "drawn", "text"), "text", read, "toxic boolean, drawn boolean, features array<int>").checkpoint()
    sizes = {x["toxic"]: x["count"] for x in sample.groupBy("toxic").count().collect()}
    n, every = sizes.get(True, 0), max(1, sum(sizes.values()))
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("first"), (F.count("*") / every).alias("share"))
    spread = F.sqrt(n * F.col("share") * (1 - F.col("share")) * (every - n) / every)
    telling = counts.where("first >= 3").where(F.col("first") - n * F.col("share") > deviations * spread)
    chosen = np.sort(telling.select("feature").toPandas()["feature"].to_numpy(np.int64))

    @F.pandas_udf("array<int>")
    def only_chosen(features: pd.Series) -> pd.Series:
        return features.map(lambda x: x[np.isin(x, chosen)])

    rows = sample.select("toxic", "drawn", only_chosen("features").alias("features")).toPandas()
    return ToxicityModel(chosen, *(list(rows.loc[rows[x], "features"]) for x in ("toxic", "drawn")), prior)


def toxicity_scores(documents: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for each row: a score from 0 to 1, and 1 if it is at
    least 0.7.  Whole texts are read; null and empty ones get the score of no evidence."""
    docs = documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    # Plain arrays, which workers read without this package: weights of the chosen features.
    shared = documents.sparkSession.sparkContext.broadcast((model.chosen, model.cut, model.weights))

    def score(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        yield {"doc_id": rows["doc_id"], "score": ToxicityModel.of(*shared.value).scores(rows["text"])}

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_texts(docs, "text", score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
