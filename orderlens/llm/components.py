"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lineage import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _stars(neighbours: DataFrame, keep: str) -> DataFrame:
    """Links every node's neighbours ``b`` to the least node around ``a``."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return neighbours.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``edges`` (``a``, ``b``).

    Alternates large-star and small-star steps, in which nodes move to ever smaller
    neighbours until every component is a star.  The number of steps grows with the
    logarithm of the graph, its edges never grow in number, and each step works on
    a checkpoint of the one before.  Loops, nulls and repeated edges do no harm.
    """
    edges = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        large = _stars(_both_ways(edges), "b > a").distinct()
        # Small stars also link the node itself to its least neighbour.
        small = _stars(large, "b <> least").union(large.groupBy("a").agg(F.min("b")))
        edges = cut_lineage(small.distinct())
