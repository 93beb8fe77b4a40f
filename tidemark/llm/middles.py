"""Texts with a part from their middle moved to the end, for training models to fill gaps.

A text is a piece table: pieces name spans of buffers that never change, here the text and
its marks.  Cutting splits pieces, arranging permutes sections of them, and the text itself
is only put together when it is written or hashed, piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType

from tidemark.llm.text import map_texts

# A form is an order of the sections prefix, middle and suffix, each behind its mark.
MARKS = ("<P>", "<M>", "<S>")
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
SPAN = 1 << 20


class Pieces(NamedTuple):
    """Spans ``(buffer, start, end)`` over immutable buffers, in the order of the text."""

    buffers: tuple[str, ...]
    spans: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: str) -> Pieces:
        return cls((text,), ((0, 0, len(text)),))

    def cut(self, *places: int) -> list[Pieces]:
        """Sections that end at each of the ascending ``places``, and what remains."""
        sections, spans, at = [], list(self.spans), 0
        for place in places:
            head = []
            while spans and at + spans[0][2] - spans[0][1] <= place:
                at += spans[0][2] - spans[0][1]
                head.append(spans.pop(0))
            if spans and at < place:
                buffer, start, end = spans[0]
                spans[0] = (buffer, start + place - at, end)
                head.append((buffer, start, start + place - at))
                at = place
            sections.append(Pieces(self.buffers, tuple(head)))
        return [*sections, Pieces(self.buffers, tuple(spans))]

    def parts(self) -> Iterator[bytes]:
        """The text as UTF-8, in parts of bounded size."""
        for buffer, start, end in self.spans:
            for i in range(start, end, SPAN):
                yield self.buffers[buffer][i : min(i + SPAN, end)].encode("utf-8", "surrogateescape")

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


def joined(sections: list[Pieces]) -> Pieces:
    """One piece table of several over the same buffers."""
    return Pieces(sections[0].buffers, tuple(span for x in sections for span in x.spans))


def arranged(text: Pieces, places: tuple[int, int], form: str) -> Pieces:
    """The text cut at two places, with its sections marked and in the order of ``form``."""
    marks = "".join(MARKS)
    buffers = (*text.buffers, marks)
    starts = [marks.index(x) for x in MARKS]
    marked = [((len(text.buffers), at, at + len(mark)), *x.spans) for at, mark, x in zip(starts, MARKS, text.cut(*places), strict=True)]
    return Pieces(buffers, tuple(span for i in ORDERS[form] for span in marked[i]))


def restored(output: str, form: str) -> Pieces:
    """The text that ``arranged`` was given: sections of ``output`` without their marks, in
    inverse order.  Marks don't overlap and no text with a mark is arranged, so the first
    find of each mark is the one that was set."""
    text = Pieces.of(output)
    if form not in ORDERS:
        return text
    order, places = ORDERS[form], []
    for i in order:
        at = output.index(MARKS[i], places[-1] if places else 0)
        places += [at, at + len(MARKS[i])]
    sections = text.cut(*places)[2::2]
    return joined([sections[order.index(i)] for i in range(len(order))])


def fill_middles(documents: DataFrame, id: str = "doc_id", text: str = "text", rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256`` for each row of
    ``documents``: its text of ``n`` code points cut at two random places and arranged as
    ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).

    About ``rate`` of a hundred texts are arranged, ``suffix_first`` of a hundred of these as
    ``spm``.  The others are ``plain`` and unchanged, as are empty texts, null (taken as
    empty) and texts that hold a mark; their two lengths are null.  Places and form depend on
    the seed and the id only, so reruns and repeated ids agree; a missing id counts as an
    empty one.
    """

    def fill(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        out = []
        for name, content in zip(rows["id"], rows["text"], strict=True):
            content = (content or b"").decode("utf-8", "surrogateescape")
            n, pieces = len(content), Pieces.of(content)
            digest = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
            one, other, arrange, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
            start, end = sorted((one % (n + 1), other % (n + 1)))
            if not n or arrange % 100 >= rate or any(x in content for x in MARKS):
                form, lengths = "plain", (None, None)
            else:
                form, lengths = "spm" if order % 100 < suffix_first else "psm", (start, end - start)
                pieces = arranged(pieces, (start, end), form)
            out.append((name, n, form, *lengths, b"".join(pieces.parts()), pieces.sha256()))
        names = ("id", "n", "form", "prefix", "middle", "output", "hash")
        yield dict(zip(names, map(list, zip(*out, strict=True)), strict=True))

    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"doc_id {docs.schema['id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary, output_sha256 string"
    return map_texts(docs, "text", fill, schema).withColumn("output", F.col("output").cast("string"))


@F.pandas_udf(BinaryType())
def restored_text(output: pd.Series, form: pd.Series) -> pd.Series:
    """The original text, in UTF-8, of an output (as binary) and its form."""
    texts = (x.decode("utf-8", "surrogateescape") for x in output)
    return pd.Series([b"".join(restored(x, y).parts()) for x, y in zip(texts, form, strict=True)], dtype=object)
