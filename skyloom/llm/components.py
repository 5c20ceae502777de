"""Connected components of large graphs, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (those above ``a``, or those below and ``a``) to the smallest around ``a``."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("_least"))
    near = both.join(least, F.col("a") == F.col("_a"))
    if larger_only:
        out = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionAll(
            least.select(F.col("_a").alias("a"), F.col("_least").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of edges ``a, b``; the component is its smallest node.

    Alternates two steps that tie every node to smaller ones until all hang on
    the smallest.  The number of rounds grows with the logarithm of the graph,
    and what a node gathers is its smallest neighbour only.  Edges with a null
    end and loops are ignored, and nodes without edges are not listed.
    """
    edges = materialise(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        edges = materialise(_hang_on_smallest(_hang_on_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
