"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitstat.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the
    component is named by its smallest node.

    Every round moves each edge to the smallest neighbours of its ends (the
    large-star and small-star steps), until the edges are stars around the
    smallest nodes.  Minima are aggregated before rows are dealt, and a node
    with very many edges is a skewed join, which Spark splits.  Each round is
    written to the shared folder, so a lost executor costs one round.
    """
    links = materialize(_directed(edges), "links")
    seen = None
    while seen != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        seen = now
        both = links.union(links.select("b", "a"))
        links = _directed(_to_smallest(both))
        # Here every edge points from a node to a smaller one.
        small = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(small, "a")
        links = materialize(_directed(moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                                      .union(small.select("a", "least"))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _to_smallest(both: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node with the smallest of the node and
    its neighbours."""
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
