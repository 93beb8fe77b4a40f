"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``: the smallest node that its links
    reach, itself included.  Links have no direction; null ends and loops are left out.

    Each round hooks every node to the neighbour that comes first in one random order, then
    replaces both ends of each link by what they are hooked to.  The number of nodes falls
    geometrically, for long chains as for stars, and a round needs only a minimum for each
    node and joins, so a node with very many links is no group that one task must hold.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = edges.where(F.col("a") < F.col("b")).distinct().checkpoint()
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
        both = both.union(both.select("next", "node"))
        first = F.least(F.min(_ranked("next")), F.first(_ranked("node")))
        hooks = both.groupBy("node").agg(first["node"].alias("to")).checkpoint()
        if roots is None:
            roots = hooks.withColumnRenamed("to", "root")
        else:
            moved = hooks.withColumnsRenamed({"node": "root", "to": "moved"})
            roots = roots.join(moved, "root", "left").select("node", F.coalesce("moved", "root").alias("root"))
        roots = roots.checkpoint()
        for end in ("a", "b"):
            edges = edges.join(hooks.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = edges.where(F.col("a") < F.col("b")).distinct().checkpoint()
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")


def _ranked(node: str):
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))
