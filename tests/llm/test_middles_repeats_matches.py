"""Rearranged texts, repeated stretches and best matches against direct loops, on small rows
with nulls, empty and repeated texts, ties, and clashing column names."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import jobs
from tidemark.llm.middles import Pieces, arranged, fill_middles, joined, restored, restored_text
from tidemark.llm.repeats import repeated_stretches
from tidemark.llm.top_matches import top_matches

from conftest import data_dir

CLASHING = ("id", "n", "form", "output", "words", "runs", "row", "score", "rank", "shard", "lot", "asks")


def clashing(df):
    return df.withColumns({x: F.lit("x") for x in CLASHING})


def test_pieces_cut_and_join():
    text = joined(Pieces.of("héllo wörld 😀!").cut(3, 3, 9))
    assert len(text.spans) == 3
    assert [b"".join(x.parts()).decode() for x in text.cut(0, 5, 13)] == ["", "héllo", " wörld 😀", "!"]
    assert text.sha256() == hashlib.sha256("héllo wörld 😀!".encode()).hexdigest()


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_arranging_is_undone(form):
    for text in ("abc<", "<P", "P><M", "x😀y"):
        for places in ((i, j) for j in range(len(text) + 1) for i in range(j + 1)):
            output = b"".join(arranged(Pieces.of(text), places, form).parts()).decode()
            assert b"".join(restored(output, form).parts()).decode() == text


# Invented texts: null, empty, with marks of their own, one character, other scripts, and long.
TEXTS = [None, "", "a <M> b", "x", "日本語のテキスト", "one two three", "one two three", "😀" * 70_000]


def test_filled_middles(spark):
    rows = [(i, text) for i in range(40) for text in TEXTS] + [(None, "text without an id")]
    docs = clashing(spark.createDataFrame(rows, "doc_id long, text string"))
    found = fill_middles(docs).withColumn("restored", restored_text(F.col("output").cast("binary"), "form").cast("string")).collect()
    want = []
    for name, text in rows:
        text = text or ""
        n, digest = len(text), hashlib.sha256(f"1:{'' if name is None else name}".encode()).hexdigest()
        one, other, arrange, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((one % (n + 1), other % (n + 1)))
        form, output = "plain", text
        if text and "<M>" not in text and arrange % 100 < 90:
            form = "spm" if order % 100 < 20 else "psm"
            output = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if form == "spm" else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        lengths = (None, None) if form == "plain" else (a, b - a)
        want.append((name, n, form, *lengths, output, hashlib.sha256(output.encode()).hexdigest(), text))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {x[2] for x in want} == {"plain", "psm", "spm"}
    assert fill_middles(docs.limit(0)).count() == 0


def test_rebuilt_documents(spark):
    for folder in ("sf0.01", "odd"):
        texts = {x.doc_id: x.text or "" for x in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").collect()}
        found = jobs.middle_filling(spark, data_dir(folder)).collect()
        assert all(x.restored_sha256 == hashlib.sha256(texts[x.doc_id].encode()).hexdigest() for x in found)
        assert all((x.form == "plain") == (x.output_sha256 == x.restored_sha256) for x in found)


def runs_loop(words, shortest=24):
    """Start, length and period of every run, by trying each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_repeated_stretches(spark):
    """Random words from small alphabets with loops of many lengths, and special sequences."""
    draw, texts = random.Random(12), [None, "", " \n ", "a" * 50, "a " * 23, "a " * 24, "a b  c\td\n" * 9, "A a " * 20]
    for _ in range(150):
        words = [str(draw.randrange(draw.choice([2, 3, 60]))) for _ in range(draw.randrange(400))]
        for _ in range(draw.randrange(4)):
            a = draw.randrange(len(words) + 1)
            b, p = draw.randint(a, len(words)), 1 + (len(words) - a) // draw.randint(3, 9)
            words[a:b] = [words[a + i % p] for i in range(b - a)]
        texts.append(" ".join(words))
    one, other = "a", "a b"
    while len(other) < 900:  # a Fibonacci word has runs at every scale
        one, other = other, f"{other} {one}"
    texts += [other, " ".join(str(i.bit_count() % 2) for i in range(600)), "x y z " * 9000]
    docs = clashing(spark.createDataFrame([*enumerate(texts), (None, "b " * 30)], "doc_id long, text string"))
    found = repeated_stretches(docs).collect()
    assert len(found) == len(texts) + 1
    for x in found:
        words = ((texts[x.doc_id] if x.doc_id is not None else "b " * 30) or "").split()
        want = runs_loop(words) if len(words) < 20_000 else [(0, len(words), 3)]
        assert [tuple(run) for run in x.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert x.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert x.n_words == len(words)
    assert repeated_stretches(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_stretches(docs, shortest=5)


def test_most_repeated_stretch(spark):
    """The run with most copies is chosen by exact shares, and of equal ones the first."""
    texts = {1: "a b " * 12 + "x " + "c d " * 12, 2: "a b c " * 8 + "x " + "d " * 24, 3: "nothing here"}
    found = {x.doc_id: x for x in jobs.repetition_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [tuple(found[i])[1:6] for i in (1, 2, 3)] == [(2, 0, 24, 2, 12000), (2, 25, 24, 1, 24000), (0, None, None, None, None)]
    assert found[1].runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,2\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"a b x c d").hexdigest()
    assert found[3].runs_sha256 == hashlib.sha256(b"").hexdigest()


def matches_loop(rows, k):
    """Each query's ``k`` best other rows, of equal scores the smallest ids."""
    out = []
    for i, (query, one) in enumerate(rows):
        if query is None or query % 5 or one is None or None in one:
            continue
        scores = [
            (-sum(a * b for a, b in zip(one, other, strict=False)), name is None, name or 0, name)
            for j, (name, other) in enumerate(rows)
            if i != j and other is not None and None not in other
        ]
        out += [(query, rank, name, -score) for rank, (score, _, _, name) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("zeros", [0, 0.9])
def test_top_matches(spark, zeros, monkeypatch):
    """Dense and sparse vectors with ties, over several shards, groups of queries and blocks."""
    for name, value in {"SHARD": 150, "BLOCK": 40, "QUERIES": 30}.items():
        monkeypatch.setattr(f"tidemark.llm.top_matches.{name}", value)
    draw = np.random.default_rng(13)
    v = draw.integers(-9, 10, (500, 12)) * (draw.random((500, 12)) >= zeros)
    v[40:60] = v[40]
    rows = [(i * 1_000_000_000_000_001, x.tolist()) for i, x in enumerate(v)]
    rows += [(5, None), (10, [None, *[1] * 11]), (15, []), (20, [3, 1]), (20, [3, 1]), (None, [9] * 12)]
    table = clashing(spark.createDataFrame(rows, "vec_id long, embedding array<int>"))
    found = top_matches(table, F.col("vec_id") % 5 == 0, k=7).collect()
    assert sorted(map(tuple, found), key=str) == matches_loop(rows, 7)
    assert top_matches(table.limit(0), F.lit(True)).count() == 0
    assert top_matches(table, F.lit(False)).count() == 0


def test_few_rows_match_all_others(spark):
    table = spark.createDataFrame([(5, [1, -2]), (7, [-3, 0]), (8, [0, 0])], "vec_id long, embedding array<int>")
    assert [tuple(x) for x in top_matches(table, F.col("vec_id") == 5).collect()] == [(5, 1, 8, 0), (5, 2, 7, -3)]


def test_best_neighbours(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").collect()
    usable = [(x.vec_id, np.floor(np.array(x.embedding, float) * 64)) for x in rows if x.embedding is not None and None not in x.embedding]
    usable = [(name, v) for name, v in usable if np.isfinite(v).all()]
    want = set()
    for query, one in usable:
        if query is not None and query % 20 == 0:
            best = sorted((-int(one @ v), name) for name, v in usable if name != query)[:20]
            want |= {(query, rank, name, -score) for rank, (score, name) in enumerate(best, 1)}
    assert {tuple(x) for x in jobs.best_neighbours(spark, data_dir("odd")).collect()} == want
