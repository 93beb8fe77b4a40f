"""Mixing document sources to target shares by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import SPACED_WORD
from tidemark.session import ensure_checkpoint_dir

LOTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` and ``budget`` to a table of ``source, source_size``: the words that
    each source gives, and all words.

    Sources take the weights in turn, by code point and null last, and share the budget.
    None gives more than ``cap`` times its size; what that leaves goes to the others by
    weight.  The level at which they settle is found in one pass: in the order of cap over
    weight, a source is full if its share of what earlier ones leave exceeds its cap.
    """
    name = [F.col("source").isNull(), F.col("source")]
    turn = F.pmod(F.row_number().over(Window.orderBy(*name)) - 1, F.lit(len(weights)))
    everyone = Window.partitionBy()
    sizes = sizes.withColumns(
        {
            "weight": F.get(F.array(*[F.lit(float(w)) for w in weights]), turn),
            "most": F.col("source_size") * F.lit(float(cap)),
            "budget": F.sum("source_size").over(everyone),
        }
    )
    fill = Window.orderBy(F.col("most") / F.col("weight"), *name)
    left = F.col("budget") - F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sizes = sizes.withColumn("level", left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    full = F.col("level") * F.col("weight") >= F.col("most")
    # The first source that is not full has the level of all that are not.
    settled = F.min_by(F.when(~full, F.col("level")), F.when(~full, F.col("most") / F.col("weight"))).over(everyone)
    target = F.when(full, F.col("most")).otherwise(settled * F.col("weight"))
    return sizes.select("source", "source_size", target.alias("target"), "budget")


def fair_mix(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    cap: int = 3,
    seed: int = 10,
) -> DataFrame:
    """``doc_id, same, source, size, source_size, target, taken`` for each document row.

    ``size`` counts the words of the text, none if it is null.  Every source's documents
    queue in one random order, again from the start when all have been served, up to ``cap``
    times.  A copy's virtual finish time is the number of its source's words up to its end
    over the source's target; the mix takes copies by that time until the budget, all words,
    is spent.  All sources reach their targets together at time 1.  ``taken`` is how many
    words the mix takes of a document, over all copies: where a source's target ends within
    a document, only its beginning.  ``same`` is a hash of the text, which tells rows with
    equal ids apart.  Repeated rows queue one by one; null sources are one source.

    Running totals never put a source, or the whole mix, in one task.  Documents are dealt
    by hash into lots, and copies by finish time into slices that hold about as many words
    each; lots and slices are summed, and each one's running total starts at its offset.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    size = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("bigint")
    docs = documents.select(F.col(id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(text).alias("same"))
    draw = F.xxhash64(F.lit(seed), "doc_id", "same")
    docs = docs.withColumn("draw", draw).withColumn("lot", F.pmod("draw", F.lit(LOTS))).checkpoint()

    lots = docs.groupBy("source", "lot").agg(F.sum("size").alias("words"))
    targets = source_targets(lots.groupBy("source").agg(F.sum("words").alias("source_size")), weights, cap)
    lots = lots.select(F.col("source").alias("of"), F.col("lot").alias("of_lot"), _before("words", "source", "lot").alias("ahead"))
    targets = targets.withColumnRenamed("source", "of_source")
    lots = lots.join(targets, F.col("of").eqNullSafe(F.col("of_source"))).drop("of_source")

    queue = Window.partitionBy("source", "lot").orderBy("draw", "doc_id", "same")
    docs = docs.withColumn("number", F.row_number().over(queue))
    docs = docs.withColumn("end", F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0)))
    docs = docs.join(lots, F.col("source").eqNullSafe(F.col("of")) & (F.col("lot") == F.col("of_lot"))).drop("of", "of_lot")

    copies = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(cap - 1))))
    start = F.col("copy") * F.col("source_size") + F.col("ahead") + F.col("end") - F.col("size")
    words = F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("bigint") - start))
    copies = copies.withColumn("words", words).where("copy = 0 or words > 0")
    finish = F.coalesce(F.try_divide(start + F.col("words"), F.col("target")), F.lit(0.0))
    copies = copies.withColumn("finish", finish).withColumn("slice", F.floor(F.col("finish") * LOTS))
    copies = copies.checkpoint()
    slices = copies.groupBy("slice").agg(F.sum("words").alias("words"))
    slices = slices.select(F.col("slice"), _before("words", None, "slice").alias("served"))
    turn = Window.partitionBy("slice").orderBy("finish", "source", "lot", "number", "copy").rowsBetween(Window.unboundedPreceding, 0)
    copies = copies.withColumn("running", F.sum("words").over(turn)).join(slices, "slice")
    left = F.col("budget") - F.col("served") - F.col("running") + F.col("words")
    taken = F.greatest(F.lit(0), F.least("words", left))
    same_row = ["doc_id", "same", "source", "size", "source_size", "target"]
    return copies.groupBy("lot", "number", *same_row).agg(F.sum(taken).alias("taken")).select(*same_row, "taken")


def _before(words: str, key: str | None, order: str) -> Column:
    """Total of ``words`` in the rows before this one."""
    window = Window.partitionBy(*[key] * (key is not None)).orderBy(order)
    return F.coalesce(F.sum(words).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
