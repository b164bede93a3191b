"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The least node (``b``) of each node's component, for nodes (``a``) that aren't the least themselves.

    ``edges`` holds columns a and b of one orderable type. Large-star and
    small-star steps alternate until every node points straight at its
    component's least one; that takes a number of rounds in the order of the
    logarithm of the nodes. Counts and minima are combined per task first, so
    a node with very many neighbours is no burden to one task. Each round is
    written to the shared work folder.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = staged(now, "components")
    while True:
        # done when no node has two targets and no target has one of its own
        roots = now.groupBy("a").agg(F.count("*").alias("n"))
        chained = now.select(F.col("b").alias("a")).distinct().join(roots, "a", "left_semi")
        if roots.where("n > 1").isEmpty() and chained.isEmpty():
            return now
        now = staged(_small_star(_large_star(now).distinct()).distinct(), "components")
