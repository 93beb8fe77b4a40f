"""Word rules and hashes that the text operators share.

Texts reach Python tasks as UTF-8 bytes: lower-casing A-Z, mapping separators to blanks and
splitting are then single C calls, and letters outside ASCII are never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# White space of "spaced" words, and separators of "plain" words, as Java patterns.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
PLAIN_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWERED = bytes(range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))
_PLAIN = bytes(b if b >= 128 or chr(b) in LOWER + "0123456789" else 32 for b in _LOWERED)

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.translate(_LOWERED).split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of a-z, digits and characters outside ASCII."""
    return text.translate(_PLAIN).split() if text else []


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of hashes behave like hashes."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive word hashes; of the whole sequence, as
    one run, if it is shorter; of nothing if there are no words."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * _STEP + words[i : len(words) - width + 1 + i]
    return mixed(total + np.uint64(width))


def map_texts(
    df: DataFrame, text: str, make: Callable[[dict[str, list]], Iterator[dict[str, list]]], schema: str, rows: int = 1000, size: int = 1 << 24
) -> DataFrame:
    """Run ``make`` over pieces of ``df`` of at most ``rows`` rows and about ``size`` bytes
    of text (a longer text stands alone), so that memory is bounded.

    It gets and gives columns as lists or Arrow arrays; ``text`` arrives as UTF-8 bytes, and
    ``piece`` is a number that no other piece has.
    """
    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            marks = np.cumsum(sizes, dtype=np.int64) // size + np.arange(len(sizes)) // rows
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1), batch.num_rows]
            for start, end in zip(edges, edges[1:], strict=False):
                part = batch.slice(start, end - start)
                columns = {name: part.column(name).to_pylist() for name in part.schema.names}
                piece += 1
                for out in make(columns | {"piece": piece}) if end > start else ():
                    arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(out.values(), target.types, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.withColumn(text, F.col(text).cast("binary")).mapInArrow(run, schema)


def list_column(parts: Sequence[np.ndarray], kind: np.dtype) -> pa.Array:
    """An Arrow list column with one array for each row."""
    ends = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=ends[1:])
    flat = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(kind, copy=False)))
