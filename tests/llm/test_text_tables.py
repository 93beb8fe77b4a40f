"""Operators over documents against direct loops written from their definitions, on small
rows with nulls, empty and repeated texts, and on the test tables."""

import collections
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.llm.contamination import benchmark_matches
from tidemark.llm.licenses import PHRASES, license_notices, template_blocks
from tidemark.llm.mixing import fair_mix
from tidemark.llm.near_duplicates import near_duplicates

import corpus_pipeline
from conftest import data_dir

LONG = " ".join(f"word{i % 977} other{i}" for i in range(20_000))
# Invented texts: odd spacing, no words, one word, repeats, a null and a very long one.
ODD = [
    (1, "One two three four five six seven eight nine ten", "a"),
    (2, "one  two\tthree four five six seven eight nine ten", "a"),
    (2, "one  two\tthree four five six seven eight nine ten", "a"),
    (3, None, None),
    (4, "", "b"),
    (5, " \n\t ", "b"),
    (6, "Word", "b"),
    (7, "word", None),
    (None, "one two three four five six seven eight nine ten", "c"),
    (8, LONG, "c"),
    (9, LONG + " end", "c"),
    (10, "All rights reserved. cc by, CC-BY 4.0\nLicensed under the Apache License, Version 2.0", "a"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """The rows with columns that carry names which the operators use themselves."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    return docs.withColumns({x: F.lit("x") for x in ("component_id", "size", "same", "words", "id", "items", "line", "lot", "n")})


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [x for x in re.split("[\x00-\x2f\x3a-\x60\x7b-\x7f]+", text) if x]


def spaced(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [x for x in re.split("[\x20\x09-\x0d]+", text) if x]


def grouped(rows):
    """Smallest linked id by document, and the number of shingles, by comparing all pairs."""
    sets = {}
    for name, text in rows:
        words = spaced(text)
        size = min(5, len(words))
        sets[name] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    names = sorted(x for x in sets if x is not None and sets[x])
    group = {x: x for x in sets}
    changed = True
    links = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :] if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {(x, len(sets[x]), group[x]) for x in sets if x is not None}


def test_near_duplicates(spark, odd):
    found = near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in found if x.doc_id is not None} == grouped([x[:2] for x in ODD])
    assert all(x.kept == (x.doc_id is None or x.doc_id == x.component_id) for x in found)
    assert near_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_on_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    want = grouped([(x.doc_id, x.text) for x in docs.collect()])
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in near_duplicates(docs).collect()} == want


def test_chain_of_variants(spark):
    """Variants of one text, each close to the last, are one group; a far one is not in it."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*(f"x{j}" for j in range(4 * i)), *words[4 * i :]])) for i in range(12)]
    rows.append((50, " ".join(words[::-1])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in near_duplicates(docs).collect()} == grouped(rows)


def test_variants_of_a_template(spark):
    """Variants of one text are just too far from each other to be linked, but for pairs
    that share some edits; their links are found in buckets full of other variants."""
    draw = random.Random(3)
    rows = []
    for i in range(300):
        places = draw.sample(range(5, 395, 5), 8)
        for own in (places[:5], places[:2] + places[5:])[: 1 + (i % 4 == 0)]:
            words = [f"x{i}of{j}" if j in own else f"w{j}" for j in range(400)]
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = grouped(rows)
    assert len({x[2] for x in want}) > 200
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in near_duplicates(docs).collect()} == want


def test_pipeline_keeps_one_of_similar_texts(spark):
    """Two texts that share 82 percent of their shingles."""
    words = [f"w{i}" for i in range(204)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-20], *(f"x{i}" for i in range(20))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.monotonically_increasing_id())
    assert [x.doc_id for x in corpus_pipeline.one_of_each(spark, docs, "").collect()] == [1]


def test_pipeline_judges_rows_not_ids(spark):
    """Repeated rows, and rows that share an id or have none, stay or go by their own text."""
    one, other, leaked = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (1, one), (1, other), (None, one), (None, leaked), (1, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.monotonically_increasing_id())
    assert sorted(x.text for x in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [one, other, leaked]
    folder = tempfile.mkdtemp()
    spark.createDataFrame([(7, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(x.text for x in corpus_pipeline.decontaminated(spark, docs, folder).collect()) == [one, one, one, other]


def benchmark_loop(docs, items, width=13):
    windows, sizes = collections.defaultdict(set), set()
    for name, text in items:
        words = plain(text)
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(name)
            sizes.add(size)
    out = collections.Counter()
    for name, text in docs:
        words, hit, found = plain(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    found |= names
                    hit |= set(range(i, i + size))
        out[name, len(words), len(hit), tuple(sorted(x for x in found if x is not None))] += 1
    return out


def test_benchmark_matches(spark, odd):
    items = [(1, "THREE four, five"), (1, "THREE four, five"), (2, None), (3, ""), (None, "nine ten"), (4, " ".join(plain(LONG)[500:540])), (5, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("words", F.lit(1))
    found = benchmark_matches(odd, benchmark).collect()
    assert collections.Counter((x.doc_id, x.n_words, x.n_hit, tuple(x["items"])) for x in found) == benchmark_loop([x[:2] for x in ODD], items)
    assert all(sum(x.ends) - sum(x.starts) == x.n_hit for x in found)
    assert benchmark_matches(odd.limit(0), benchmark).count() == 0
    assert {x.n_hit for x in benchmark_matches(odd, benchmark.limit(0)).collect()} == {0}


def test_near_benchmark_matches(spark):
    item = [f"t{i}" for i in range(13)]
    docs = spark.createDataFrame([(1, " ".join([*item[:6], "changed", *item[7:]])), (2, " ".join(item)), (3, "t6 " * 9)], "doc_id long, text string")
    found = {x.doc_id: (x["items"], x.near_items) for x in benchmark_matches(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert found == {1: ([], [7]), 2: ([7], []), 3: ([], [])}


def test_licenses(spark, odd):
    found = license_notices(odd).collect()
    want = collections.Counter()
    for name, text, _ in ODD:
        words, starts = plain(text), []
        for phrase in map(str.split, PHRASES):
            starts += [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        want[name, len(words), len(starts), min(starts, default=None), max(starts, default=None)] += 1
    assert collections.Counter((x.doc_id, x.n_words, x.n_base, x.first_word, x.last_word) for x in found) == want
    assert [x.labels for x in found if x.doc_id == 10] == [["apache-2.0", "cc-by", "reserved"]]
    assert all(not x.labels and x.score == 0 for x in found if x.doc_id != 10)
    assert license_notices(odd.limit(0)).count() == 0


def test_several_licenses_in_a_line(spark):
    """Each licence of a line is named, but not those that a closer notice explains."""
    texts = [
        "Licensed under the MIT License or the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0",
        "licensed under CC BY-NC 4.0",
    ]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {x.doc_id: x.labels for x in found.collect()} == {0: ["apache-2.0", "mit"], 1: ["apache-2.0"], 2: ["cc-by", "cc-by-nc-4.0"]}


def test_wrapped_and_full_licenses(spark):
    """Line breaks and comment marks don't hide a notice, and full texts are known by their openings."""
    texts = {
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "mit": "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and associated\n# documentation files",
        "agpl-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007",
        "": "Released under the BSD License. " + "Something else entirely. " * 40 + "Released by MIT.",
    }
    found = license_notices(spark.createDataFrame([(k, "other words " * 30 + v) for k, v in texts.items()], "doc_id string, text string"))
    assert {x.doc_id: [y for y in x.labels if y not in PHRASES.values()] for x in found.collect()} == {k: [k] if k else [] for k in texts}


def test_template_blocks(spark):
    """The join finds the blocks that comparing every block with every template finds."""
    draw = random.Random(5)
    letters = "abcdefghijkl"
    templates = ["".join(draw.choices(letters, k=k)) for k in (1, 4, 5, 7, 9, 9)]
    texts = ["".join(draw.choices(letters, range(1, 13), k=draw.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    want = set()
    for i, text in enumerate(texts):
        for start in range(0, max(len(text) - 9, 1), 9):
            for j, template in enumerate(templates):
                share = len(set(template) & set(text[start : start + 18])) / len(set(template))
                want |= {(i, start, j, share)} if share >= 0.8 else set()
    found = template_blocks(docs, [" ".join(x) for x in templates], 0.8).collect()
    assert len(found) == len(want) > 100 and {(x.doc_id, x.start, x.template, x.share) for x in found} == want


def test_mix(spark, odd):
    found = fair_mix(odd, weights=(5, 2, 1)).collect()
    sizes = collections.Counter((x[0], len(spaced(x[1]))) for x in ODD)
    assert collections.Counter((x.doc_id, x["size"]) for x in found) == sizes
    taken, target = collections.Counter(), {}
    for x in found:
        assert 0 <= x.taken <= 3 * x["size"]
        taken[x.source] += x.taken
        target[x.source] = x.target
    assert all(abs(taken[x] - target[x]) <= 1 for x in target)
    assert sum(target.values()) == pytest.approx(sum(n * k for (_, n), k in sizes.items()))
    assert target["a"] == 3 * next(x.source_size for x in found if x.source == "a")
    assert sorted(found, key=str) == sorted(fair_mix(odd.repartition(3)).collect(), key=str)
    assert fair_mix(odd.limit(0)).count() == 0
