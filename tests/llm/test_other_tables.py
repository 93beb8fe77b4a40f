"""Vectors, URLs, quotations, token output and the learnt scorers."""

import base64
import collections
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs
from tidemark.llm.neighbours import linked_vectors
from tidemark.llm.quality import fit_quality, quality_scores
from tidemark.llm.quotations import linked_conversations
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores
from tidemark.llm.training_order import bpe_encoding, read_slots, slot_permutation, write_training_order
from tidemark.llm.urls import url_verdicts

from conftest import data_dir


def test_linked_vectors(spark):
    """Clusters of different widths, with copies and unusable vectors, against all pairs."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 16))
    v = centres[draw.integers(0, 30, 900)] + draw.normal(size=(900, 16)) * draw.choice([0.02, 0.1, 0.2], (900, 1))
    v[100:120] = v[100]
    rows = [(i, x.tolist(), int(i % 3 == 0)) for i, x in enumerate(v)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, x, 0) for i, x in enumerate(odd)] + [(2000, v[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("caps", F.lit(1))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    label = np.arange(900) % 3 == 0
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(900)
    for _ in range(900):
        group = np.minimum(group, np.where(near, group, 900).min(axis=1))
    want = {(i, int(n), int(c)) for i, (n, c) in enumerate(zip(near.sum(axis=1), group, strict=True))}
    want |= {(x[0], 0, x[0]) for x in rows[900:]}
    found = linked_vectors(table).collect()
    assert {(x.vec_id, x.n_links, x.component_id) for x in found} == want
    assert linked_vectors(table.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/", "allow"), ("c.org", "/", "block"), ("c.org", "/", "allow"), (None, "/", "block")]
    rules += [(f"site{i}.net", f"/{i}/", "block") for i in range(0, 4000, 2)]
    pages = ["http://b.com/x/1?q", "https://A.B.com/x/", "http://com", "http://notcom/x/", "x.com/x/", None, "ftp://c.org/#a", "http://b.com/X/", "http://b.com/x/1?q"]
    pages += [f"http://www.site{i}.net/{i}/page" for i in range(4000)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").withColumn("rule", F.lit(1))
    found = {x.page_id: x for x in url_verdicts(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == len(pages)
    assert [found[i].rule for i in range(9)] == ["b.com/x/", "a.b.com/x/", None, None, None, None, "c.org/", "com/", "b.com/x/"]
    assert [found[i].verdict for i in range(8)] == ["block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (found[1].host, found[1].path, found[5].host, found[6].path) == ("a.b.com", "/x/", "", "/")
    assert all(found[9 + i].verdict == ("allow" if i % 2 else "block") for i in range(4000))


def test_quotations(spark):
    # Invented mail: a reply, a reply to it that wraps its quotes anew, a partial quote, a repeated
    # message and a null text.
    mail = [
        (1, 10, "Shall we meet on Monday? I have time after lunch.\n\nBring the plans, please."),
        (2, 11, "Monday is fine.\n\n> Shall we meet on Monday? I have time\n> after lunch.\n>\n> Bring the plans, please."),
        (3, 12, "Good.\n> Monday is fine.\n>> Shall we meet on Monday? I have time after lunch.\n>> Bring the plans, please."),
        (4, 13, "I have them.\n> Bring the plans, please."),
        (5, 14, "Unrelated."),
        (5, 14, "Unrelated."),
        (6, 15, None),
        (7, 9, "Too early.\n> Unrelated."),
    ]
    table = spark.createDataFrame(mail, "message_id long, sent long, text string").withColumn("own", F.lit(1))
    found = {x.message_id: x for x in linked_conversations(table).collect()}
    assert {x: y.parent_id for x, y in found.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: None}
    assert {x: (y.conversation_id, y.position) for x, y in found.items()} == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (6, 0), 7: (7, 0)}
    assert found[2].text == "Monday is fine." and not any(">" in x.text for x in found.values())
    assert linked_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(size):
    slots = slot_permutation(np.arange(size), size, 6)
    assert sorted(slots) == list(range(size))
    assert size < 100 or (slots != slot_permutation(np.arange(size), size, 7)).any()


def test_tokens_round_trip(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        encoding, end = bpe_encoding(file.read())
    texts = [None, "", "One text.", "One text.", "Ünïcode \n\n <|endoftext|> " * 50, "many words " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("tokens", F.lit(1)).coalesce(1)
    index = write_training_order(docs, f"{tmp_path}/out", ranks, length=64, per_shard=10).orderBy("slot").collect()
    assert [x.slot for x in index] == list(range(len(index)))
    tokens = {x.slot: x.tokens for x in read_slots(spark, f"{tmp_path}/out", 0, len(index), 64, 10).collect()}
    assert len(tokens) == len(index)
    ordinals = slot_permutation(np.arange(len(index)), len(index), 6)
    stream = np.concatenate([tokens[x] for x in ordinals])
    cuts = np.split(stream, np.flatnonzero(stream == end) + 1)
    assert [encoding.decode(x[:-1].tolist()) for x in cuts[: len(texts)]] == [x or "" for x in texts]
    assert {d for x in index for d in x.doc_ids} == set(range(len(texts)))
    assert [x.slot for x in read_slots(spark, f"{tmp_path}/out", 15, 10, 64, 10).orderBy("slot").collect()] == list(range(15, 25))
    assert write_training_order(docs.limit(0), f"{tmp_path}/none", ranks).count() == 0


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = jobs.toxicity(spark, folder).join(labels, "doc_id").where("held_out").groupBy("toxic", "predicted").count().collect()
    n = collections.defaultdict(int, {(x.toxic, x.predicted): x["count"] for x in seen})
    assert n[1, 1] > 0.8 * (n[1, 1] + n[1, 0]) and n[1, 1] > 0.7 * (n[1, 1] + n[0, 1])


def test_quality_against_labels(spark):
    folder = data_dir("sf0.1")
    scored = jobs.text_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n = {(x.quality, x.kept): x["count"] for x in scored.groupBy("quality", "kept").count().collect()}
    assert n[1, True] > 0.99 * (n[1, True] + n.get((1, False), 0)) and n[0, False] > 0.95 * (n[0, False] + n.get((0, True), 0))


def test_scorers_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word " * 50_000), (2, " ")], "doc_id long, text string").withColumn("score", F.lit("x"))
    weights, _ = fit_quality(docs)
    assert quality_scores(docs, weights).count() == 4
    weights, _ = fit_quality(docs.limit(0))
    assert quality_scores(docs.limit(0), weights).count() == 0


def test_toxicity_of_odd_rows(spark):
    """Invented texts: null, empty, repeated and very long ones, and examples without a document."""
    texts = [None, "", "vile slur here", "vile slur here", "vile slur again", "calm words " * 50_000] + [f"calm talk of day {i}" for i in range(60)]
    rows = [(i, x) for i, x in enumerate(texts)] + [(None, "vile slur here"), (2, "vile slur here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({x: F.lit("x") for x in ("toxic", "drawn", "id", "score")})
    confirmed = spark.createDataFrame([(2,), (3,), (4,), (4,), (None,), (999,)], "doc_id long")
    found = toxicity_scores(docs, fit_toxicity(docs, confirmed, 0.05, deviations=1)).collect()
    assert len(found) == len(rows) and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.7) for x in found)
    scores = {x.doc_id: x.score for x in found}
    assert scores[2] == scores[3] == scores[None] > max(scores[i] for i in (0, 1, 5, 6, 60))
    assert scores[0] == scores[1]
    assert {x.predicted for x in toxicity_scores(docs, fit_toxicity(docs, confirmed.limit(0), 0.0)).collect()} == {0}
    assert toxicity_scores(docs.limit(0), fit_toxicity(docs.limit(0), confirmed, 0.05)).count() == 0


def test_large_vocabularies_are_refused(spark, tmp_path):
    """Ids above 16 bits would wrap around."""
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % (i if i < 255 else 70_000) for i in range(256)))
    with pytest.raises(ValueError):
        write_training_order(spark.createDataFrame([(1, "a")], "doc_id long, text string"), f"{tmp_path}/out", str(ranks))
