"""Token sequences in a fixed random order, as binary shards for sequential reads."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import map_texts
from tidemark.session import ensure_checkpoint_dir

# Splits text into the pieces within which a byte-level BPE vocabulary merges.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RECORD_END = "\n\n"
ROUNDS = 6
SHARED_BYTES = 1 << 17
MOST_RANGES = 20_000


def slot_permutation(ordinals: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. size - 1``, applied to each ordinal on its own.

    A Feistel network permutes the smallest square power of two that covers the range, and
    ordinals that leave the range walk on along their cycle until they return to it.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, np.uint64)
    slots = np.asarray(ordinals).astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for k in keys:
            turned = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            turned = (turned ^ (turned >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((turned >> np.uint64(33)) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


def bpe_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, int]:
    """The encoding of a rank file's content, and the first id that it leaves free."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=table, special_tokens={}), max(table.values()) + 1


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_training_order(
    documents: DataFrame, folder: str, ranks: str, id: str = "doc_id", text: str = "text", length: int = 2048, per_shard: int = 4096, key: int = 6
) -> DataFrame:
    """Write token sequences under ``folder`` and return ``slot, shard, offset, n_tokens,
    doc_ids``, a row for each.

    Texts are encoded with the byte-level BPE vocabulary of the file ``ranks``, which holds
    fewer than 65,536 tokens.  The first free id ends every document and fills up the last
    sequence of each piece of the input.  A sequence is ``length`` tokens of consecutive
    documents.  A keyed permutation gives every sequence a slot.  Shard ``s`` holds the slots
    from ``s * per_shard`` on as 16-bit little-endian records, each followed by two newlines,
    so a reader finds any slot by its number alone and can resume anywhere.

    A null or empty text gives an end token only, and repeated rows are written as often as
    they occur.  The order depends on ``key`` and on how Spark splits the input.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    with open(ranks, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())  # a vocabulary's size, about 1 MB
    docs = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    # Sequences are packed one by one on their way to the shards; what some texts have in
    # common with others is packed against the tokens of a few.
    few = docs.where("text != ''").select(F.substring("text", 1, 4096).alias("text")).limit(200).collect()
    encoding, free = bpe_encoding(vocabulary.value)
    if free >= 1 << 16:
        raise ValueError("token ids of this vocabulary don't fit 16 bits")
    common = np.concatenate([np.zeros(64), *(encoding.encode_to_numpy(x["text"]) for x in few)]).astype("<u2").tobytes()[:SHARED_BYTES]
    kind = docs.schema["id"].dataType.simpleString()
    task: dict[str, object] = {"written": 0}  # each task has its own copy

    def encode(rows: dict[str, list]) -> Iterator[dict[str, list]]:
        if "encoding" not in task:
            task["encoding"], task["end"] = bpe_encoding(vocabulary.value)
            task["pack"] = zstandard.ZstdCompressor(9, dict_data=_dictionary(common)).compress
        encode, end, pack = task["encoding"].encode_to_numpy, task["end"], task["pack"]
        parts = [np.append(encode(x.decode()) if x else np.empty(0, np.uint32), end).astype("<u2") for x in rows["text"]]
        ends = np.cumsum([len(x) for x in parts])
        count = -(-int(ends[-1]) // length)
        starts = np.arange(count) * length
        stops = np.minimum(starts + length, ends[-1])
        flat = np.full(count * length, end, "<u2")
        flat[: ends[-1]] = np.concatenate(parts)
        first, last = np.searchsorted(ends, starts, "right"), np.searchsorted(ends, stops - 1, "right")
        yield {
            "task": [rows["piece"] >> 32] * count,
            "number": task["written"] + np.arange(count),
            "n_tokens": stops - starts,
            "doc_ids": [rows["id"][a : b + 1] for a, b in zip(first, last, strict=True)],
            "tokens": [pack(x.tobytes()) for x in flat.reshape(-1, length)],
        }
        task["written"] += count

    rows = map_texts(docs, "text", encode, f"task int, number bigint, n_tokens bigint, doc_ids array<{kind}>, tokens binary").checkpoint()
    counts = rows.groupBy("task").count().orderBy("task").toPandas()  # a row for each task of the job before
    before = dict(zip(counts["task"], counts["count"].cumsum() - counts["count"], strict=True))
    size = int(counts["count"].sum())

    @F.pandas_udf("bigint")
    def slot(of_task: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(slot_permutation(of_task.map(before).to_numpy(np.int64) + number.to_numpy(), size, key))

    rows = rows.withColumn("slot", slot("task", "number")).withColumn("shard", F.floor(F.col("slot") / per_shard))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = zstandard.ZstdDecompressor(dict_data=_dictionary(common))
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                records = pa.array([packed.decompress(x) for x in part.column("tokens").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("shard"), part.column("slot"), records], names=["shard", "slot", "record"])

    # All of a shard's rows fall into one range, so each shard is one file, in slot order; where
    # there are very many shards, a task writes several, one after the other.
    ranges = rows.select("shard", "slot", "tokens").repartitionByRange(min(MOST_RANGES, max(1, -(-size // per_shard))), "shard")
    records = ranges.mapInArrow(unpack, "shard bigint, slot bigint, record binary").sortWithinPartitions("shard", "slot")
    # The text writer puts out a string's bytes as they are, followed by the separator.
    records.select("shard", F.col("record").cast("string")).write.partitionBy("shard").option("lineSep", RECORD_END).text(folder)
    offset = F.pmod("slot", F.lit(per_shard)) * (2 * length + len(RECORD_END))
    return rows.select("slot", "shard", offset.alias("offset"), "n_tokens", "doc_ids")


def read_slots(spark: SparkSession, folder: str, first: int, count: int, length: int = 2048, per_shard: int = 4096) -> DataFrame:
    """``slot, tokens`` of ``count`` slots from ``first`` on, from the shards that hold them."""
    record = np.dtype([("tokens", "<u2", length), ("end", f"S{len(RECORD_END)}")])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, content in zip(frame["shard"], frame["content"], strict=True):
                start = int(shard) * per_shard
                tokens = np.frombuffer(content, record)["tokens"]
                slots = np.arange(max(first, start), min(first + count, start + len(tokens)))
                yield pd.DataFrame({"slot": slots, "tokens": [tokens[i - start].astype(np.int32) for i in slots]})

    shards = spark.read.format("binaryFile").load(folder).where(F.col("shard").between(first // per_shard, (first + count - 1) // per_shard))
    return shards.select("shard", "content").mapInPandas(cut, "slot bigint, tokens array<int>")
