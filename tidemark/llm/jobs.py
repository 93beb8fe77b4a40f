"""Training-data jobs over the tables of one folder, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import benchmark_matches
from tidemark.llm.licenses import license_notices
from tidemark.llm.middles import fill_middles, restored_text
from tidemark.llm.mixing import fair_mix
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import linked_vectors
from tidemark.llm.quality import fit_quality, quality_scores
from tidemark.llm.repeats import repeated_stretches
from tidemark.llm.top_matches import top_matches
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores
from tidemark.llm.training_order import write_training_order
from tidemark.llm.urls import url_verdicts
from tidemark.session import output_dir

# Host, path and verdict of each rule for page URLs.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids, by hash, is held out: their labels
    are never read, so scores there can be measured against them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = _table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    documents = _table(spark, data_dir, "documents")
    model = fit_toxicity(documents, known.where("toxic = 1"), prior)
    scored = toxicity_scores(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without labels from the votes of heuristics."""
    documents = _table(spark, data_dir, "documents")
    weights, _ = fit_quality(documents)
    return quality_scores(documents, weights)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings within a label."""
    return linked_vectors(_table(spark, data_dir, "embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    fields = ("host", "path", "verdict")
    rules = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(rule, fields, strict=True)]) for rule in URL_RULES])
    return url_verdicts(_table(spark, data_dir, "pages"), spark.range(1).select(F.inline(rules)))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, and where each one lies.  The
    vocabulary is that of ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    return write_tokens(spark, _table(spark, data_dir, "documents"))


def write_tokens(spark: SparkSession, documents: DataFrame) -> DataFrame:
    folder = output_dir(spark, f"training-order-{uuid.uuid4().hex}")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_training_order(documents, folder, ranks).withColumn("folder", F.lit(folder))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, with their labels comma-joined."""
    notices = license_notices(_table(spark, data_dir, "documents"))
    return notices.withColumns({x: F.array_join(x, ",") for x in ("base_labels", "labels")})


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document; the items found are given as a digest."""
    found = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    mix = fair_mix(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with a part of it moved to the end, as digests of the output and of the
    text that is rebuilt from it."""
    filled = fill_middles(_table(spark, data_dir, "documents"))
    rebuilt = F.sha2(restored_text(F.col("output").cast("binary"), "form"), 256)
    return filled.withColumn("restored_sha256", rebuilt).drop("output")


def _more_copies(one: Column, other: Column) -> Column:
    """Order of runs by their number of periods, exactly, then by start and period."""
    more = other["length"] * one["period"] - one["length"] * other["period"]
    for field in ("start", "period"):
        more = F.when(more == 0, one[field] - other[field]).otherwise(more)
    return F.signum(more).cast("int")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Repeated stretches of every document: how many, the one with most copies, and digests of
    all of them and of the text without the repeats."""
    found = repeated_stretches(documents)
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    most = F.try_element_at(F.array_sort("runs", _more_copies), F.lit(1))
    found = found.withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"most.{x}").alias(x) for x in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def best_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product, each
    component being rounded down to 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_matches(_table(spark, data_dir, "embeddings").withColumn("embedding", whole), F.col("vec_id") % 20 == 0)
