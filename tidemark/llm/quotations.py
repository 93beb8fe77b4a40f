"""Conversations rebuilt from the passages that messages quote."""

from __future__ import annotations

import re
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components
from tidemark.llm.text import map_texts
from tidemark.plans.series import index_series
from tidemark.session import ensure_checkpoint_dir

MARKS = re.compile(r"(?:[ \t]{0,3}>)*")
WITH_CONTEXT, WHOLE, PARAGRAPH = range(3)


def quote_levels(text: str) -> list[list[str]]:
    """The lines of a text by quote level: own lines first, then those behind one mark
    ``>``, behind two, and so on.  Up to three blanks may stand before a mark, and one after
    the last mark is dropped."""
    levels: list[list[str]] = [[]]
    for line in text.splitlines():
        marks = MARKS.match(line)[0]
        level = marks.count(">")
        while len(levels) <= level:
            levels.append([])
        rest = line[len(marks) :]
        levels[level].append(rest[1:] if level and rest.startswith(" ") else rest)
    return levels


def passage_keys(levels: list[list[str]]) -> list[tuple[int, int, int]]:
    """Kind, hash and length of the passages by which a message with these levels can be
    recognised: all its own text with what it quotes, the own text alone, and its paragraphs.
    Case, white space and punctuation don't count, so that rewrapped quotes still match."""
    own, quoted = ("\n".join(x).strip() for x in (levels + [[], []])[:2])
    passages = [(WITH_CONTEXT, [own, quoted]), (WHOLE, [own])]
    passages += [(PARAGRAPH, [x]) for x in re.split(r"\n\s*\n", own)]
    plain = [(kind, ["".join(filter(str.isalnum, x.lower())) for x in parts]) for kind, parts in passages]
    return [(kind, xxhash.xxh64_intdigest("\n".join([str(kind), *parts])) - 2**63, len(parts[0])) for kind, parts in plain if parts[0]]


def linked_conversations(messages: DataFrame, id: str = "message_id", text: str = "text", sent: str = "sent") -> DataFrame:
    """``conversation_id, position, message_id, parent_id, text`` for each message: the
    conversations that replies form, in order, without quotes.

    A message replies to the earliest message whose own text is what it quotes at the first
    level; best if that one quoted the same as the reply does one level deeper, else by its
    whole text, else by its longest quoted paragraph.  Only earlier messages count, by
    ``sent`` and id.  ``conversation_id`` is the smallest id of a conversation, and
    ``position`` counts from 0 in the order sent.  Messages that quote nothing known start a
    conversation.  Null texts are empty; rows without an id are left out, and of rows that
    repeat an id the first by ``sent`` and text stays.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    rows = messages.select(F.col(id).alias("id"), F.col(sent).alias("sent"), F.coalesce(text, F.lit("")).alias("text")).where("id is not null")
    rows = rows.groupBy("id").agg(F.min(F.struct("sent", "text")).alias("row")).select("id", "row.*")
    kinds = {x: rows.schema[x].dataType.simpleString() for x in ("id", "sent")}

    def parse(batch: dict[str, list]) -> Iterator[dict[str, list]]:
        levels = [quote_levels(x.decode()) for x in batch["text"]]
        name = ("kind", "hash", "size")
        yield {
            "id": batch["id"],
            "sent": batch["sent"],
            "own": ["\n".join(x[0]).strip() for x in levels],
            "keys": [[dict(zip(name, k, strict=True)) for k in passage_keys(x)] for x in levels],
            "quotes": [[dict(zip(name, k, strict=True)) for k in passage_keys(x[1:])] if len(x) > 1 else [] for x in levels],
        }

    keys = "array<struct<kind:int,hash:bigint,size:bigint>>"
    parsed = map_texts(rows, "text", parse, f"id {kinds['id']}, sent {kinds['sent']}, own string, keys {keys}, quotes {keys}").checkpoint()

    at = F.struct("sent", "id")
    originals = parsed.select(F.explode("keys").alias("key"), at.alias("at")).select("key.kind", "key.hash", "at")
    originals = originals.groupBy("kind", "hash").agg(F.min("at").alias("original"))
    replies = parsed.select("id", at.alias("at"), F.explode("quotes").alias("key")).select("id", "at", "key.*")
    found = replies.join(originals, ["kind", "hash"]).where("original < at")
    parents = found.groupBy("id").agg(F.min_by("original.id", F.struct("kind", -F.col("size"), "original")).alias("parent_id")).checkpoint()

    groups = components(parents, "id", "parent_id").withColumnRenamed("node", "id")
    turns = parsed.select("id", "sent", "own").join(parents, "id", "left").join(groups, "id", "left")
    turns = turns.withColumn("conversation_id", F.coalesce("component", "id"))
    turns = index_series(turns.select("conversation_id", "sent", "id", "parent_id", "own"), "conversation_id", ["sent", "id"], idx="position")
    return turns.select("conversation_id", "position", F.col("id").alias("message_id"), "parent_id", F.col("own").alias("text"))
