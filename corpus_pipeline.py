"""From raw documents to training tokens: poor texts, near-duplicates and benchmark passages
go, sources are mixed to target weights, and token sequences are written in training order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import benchmark_matches
from tidemark.llm.jobs import contaminated, write_tokens
from tidemark.llm.mixing import fair_mix
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality import fit_quality, quality_score
from tidemark.session import output_dir


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer, fitted on these documents, doesn't reject.  Each gets
    a ``row`` number, as ids can be missing or repeated; it is fixed once the table is written."""
    weights, _ = fit_quality(docs)
    return docs.where(quality_score(weights)(F.col("text")) >= 0.5).withColumn("row", F.monotonically_increasing_id())


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80 percent of its shingles."""
    return _without(docs, near_duplicates(docs, id="row", percent=80).where("not kept"))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, benchmark_matches(docs, benchmark, id="row").where(contaminated())).drop("row")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, rounded to whole documents: up to three
    times, or not at all."""
    mix = fair_mix(docs).groupBy("doc_id", "same").agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("times"))
    mix = mix.withColumn("times", F.round("times").cast("int")).where("times > 0").toDF("of", "same", "times")
    taken = docs.join(mix, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("same")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences in training order, written as binary shards; where each one lies."""
    return write_tokens(spark, docs)


STAGES = [
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("token output", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder, each on what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(F.col("doc_id").alias("row")), "row", "left_anti").select(docs.columns)
