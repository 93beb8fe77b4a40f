"""Licence notices in documents: fixed phrases, and an exact containment join of text blocks
with licence templates, in DataFrame operations only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import PLAIN_SEPARATORS, ascii_lower

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of common licences and the openings of their full texts: an SPDX-style label,
# the word that sets the licence apart from others, and the notice.
TEMPLATES = [
    ("agpl-3.0", "affero", "licensed under the GNU Affero General Public License, version 3"),
    ("agpl-3.0", "affero", "GNU Affero General Public License, Version 3, 19 November 2007"),
    ("apache-2.0", "apache", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "apache", "Apache License, Version 2.0, January 2004"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-4.0", "attribution", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "sa", "licensed under CC BY-SA 4.0"),
    ("gpl-3.0", "gnu", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "gnu", "GNU General Public License, Version 3, 29 June 2007"),
    ("isc", "fee", "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-3.0", "lesser", "licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-3.0", "lesser", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("mit", "mit", "released under the MIT License"),
    ("mit", "charge", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "mozilla", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
]


def license_notices(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for
    each document row.

    ``n_base`` counts the places where the words of a phrase stand in a row, and
    ``first_word`` and ``last_word`` are the smallest and largest such places (from 0; null
    if there are none).  ``base_labels`` has the labels of those phrases; ``labels`` adds
    those of every template of which some block of the text holds at least ``threshold`` of
    the distinct words, the one that sets the licence apart among them, unless another
    template explains the same words better.  Line breaks don't matter.  Both are arrays,
    sorted and distinct.  ``score`` is the largest share of a template held, or 1 if a phrase
    occurs, and 0 without either.  A null text is an empty
    one; repeated rows are judged alike.
    """
    docs = documents.select(F.col(id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumn("same", F.xxhash64("text"))
    found = template_blocks(docs, [notice for _, _, notice in templates], threshold)
    names = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(word).alias("word")) for label, word, _ in templates])
    found = found.withColumn("name", names[F.col("template")]).where(F.array_contains("matched", F.col("name.word")))
    # Notices of related licences differ in a word or two, and the closest names them; a block
    # can also hold notices of several licences, each with words of its own.
    held = found.groupBy("doc_id", "same", "start").agg(F.collect_set(F.struct("name.label", "share", "matched")).alias("held"))
    named = F.filter("held", lambda x: ~F.exists("held", lambda y: _closer(x, y)))
    found = held.select("doc_id", "same", F.inline(named))
    found = found.groupBy("doc_id", "same").agg(F.collect_set("label").alias("templates"), F.max("share").alias("share"))
    found = found.withColumnsRenamed({"doc_id": "of", "same": "of_same"})

    plain = docs.select("doc_id", "same", F.concat(F.lit(" "), F.trim(_plain("text")), F.lit(" ")).alias("plain"))
    n_words = F.when(F.col("plain") == "  ", 0).otherwise(_blanks(F.col("plain")) - 1)
    hits = [F.when(F.instr("plain", f" {phrase} ") > 0, _places(phrase)) for phrase in phrases]
    plain = plain.select("doc_id", "same", n_words.cast("bigint").alias("n_words"), *[h.alias(f"hit{i}") for i, h in enumerate(hits)])
    hit = [F.col(f"hit{i}") for i in range(len(phrases))]
    nothing = F.lit(None).cast("bigint")
    base = F.filter(F.array(*[F.when(h.isNotNull(), label) for h, label in zip(hit, phrases.values(), strict=True)]), lambda x: x.isNotNull())
    rows = plain.select(
        "doc_id",
        "same",
        "n_words",
        sum((F.coalesce(h["count"], F.lit(0)) for h in hit), F.lit(0)).cast("bigint").alias("n_base"),
        F.least(nothing, nothing, *[h["first"] for h in hit]).alias("first_word"),
        F.greatest(nothing, nothing, *[h["last"] for h in hit]).alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
    )
    # Ids can be null, so they are compared null-safely.
    rows = rows.join(found, (F.col("same") == F.col("of_same")) & F.col("doc_id").eqNullSafe(F.col("of")), "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("templates", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), score.alias("score"))


def template_blocks(docs: DataFrame, templates: Sequence[str], threshold: float) -> DataFrame:
    """Blocks of ``text`` with the templates (by their place in the list) of which they hold at
    least ``threshold`` of the distinct words, that ``share`` and the words ``matched``, beside
    the other columns of ``docs``.

    With L words in the longest template, a block has 2 L words and one begins at every L-th
    word (``start``, from 0), so each run of up to L words lies whole in some block.

    An exact set-similarity join.  Template words are ordered from those in fewest texts to
    those in most.  A block that holds ``need`` of a template's ``n`` words holds one of its
    rarest ``n - need + 1`` (prefix filter), has ``need`` words at least (length filter), and
    from the first common word on both orders have enough words left (positional filter).
    Only blocks that pass are compared in full.
    """
    words = [_words(text) for text in templates]
    step = max(map(len, words))
    vocabulary = sorted(set().union(*words))
    texts = docs.withColumn("words", F.split(F.trim(_plain("text")), " ")).drop("text")
    known = texts.select(F.explode(F.array_intersect("words", _array(vocabulary))).alias("word"))
    counts = {x["word"]: x["count"] for x in known.groupBy("word").count().collect()}  # a row for each template word at most

    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rank = {word: place for place, word in enumerate(order)}
    index = []
    for template, own in enumerate(words):
        ranked = sorted(set(own), key=rank.get)
        need = max(1, math.ceil(round(threshold * len(ranked), 9)))
        index += [(word, template, place, need, ranked) for place, word in enumerate(ranked[: len(ranked) - need + 1])]
    entries = [F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(p).alias("place"), F.lit(k).alias("need"), _array(r).alias("ranked")) for w, t, p, k, r in index]
    prefixes = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    rare = _array(sorted({x[0] for x in index}))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - step - 1, F.lit(0)), F.lit(step))
    blocks = texts.where(F.arrays_overlap("words", rare)).withColumn("start", F.explode(starts))
    blocks = blocks.withColumn("block", F.array_distinct(F.slice("words", F.col("start") + 1, 2 * step))).drop("words")
    blocks = blocks.withColumn("word", F.explode(F.array_intersect("block", rare)))
    pairs = blocks.join(prefixes, "word").where(F.size("block") >= F.col("need"))
    ordered = F.array_intersect(_array(order), F.col("block"))
    left = F.least(F.size("ranked") - F.col("place"), F.size(ordered) - F.array_position(ordered, F.col("word")) + 1)
    matched = F.array_intersect("ranked", "block")
    pairs = pairs.where(left >= F.col("need")).where(matched[0] == F.col("word")).where(F.size(matched) >= F.col("need"))
    pairs = pairs.withColumns({"share": F.size(matched) / F.size("ranked"), "matched": matched})
    return pairs.drop("word", "place", "need", "ranked", "block")


def _closer(one: Column, other: Column) -> Column:
    """Whether ``other`` has all words matched by ``one``, and more of them or a larger share."""
    more = (other["share"] > one["share"]) | ((other["share"] == one["share"]) & (F.size(other["matched"]) > F.size(one["matched"])))
    return more & (F.size(F.array_except(one["matched"], other["matched"])) == 0)


def _plain(text: str) -> Column:
    return F.regexp_replace(ascii_lower(F.col(text)), PLAIN_SEPARATORS, " ")


def _words(text: str) -> list[str]:
    return "".join(x if x.isalnum() else " " for x in text.lower()).split()


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(phrase: str) -> Column:
    """How often the phrase occurs in ``plain``, and the number of words before its first
    and last occurrence."""
    padded, size = f" {phrase} ", phrase.count(" ") + 1
    before = F.substring_index("plain", padded, 1)
    after = F.substring_index("plain", padded, -1)
    return F.struct(
        F.regexp_count("plain", F.lit(f" {phrase}(?= )")).alias("count"),
        _blanks(before).cast("bigint").alias("first"),
        (F.col("n_words") - size - _blanks(after)).cast("bigint").alias("last"),
    )
