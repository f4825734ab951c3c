"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.sources.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least connected node, for every node of the edges ``a``-``b``.

    Each pass links every node's neighbours to the least of them, first the larger neighbours, then the
    smaller ones; the number of passes grows with the logarithm of the longest path.  A node with very
    many neighbours is never gathered: only its least neighbour is looked up for each edge.
    """
    stars = saved(edges.select("a", "b").where("a != b").distinct())
    state = None
    while state != (state := _state(stars)):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = saved(smaller.union(least).distinct())
    nodes = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    roots = stars.select(F.col("b").alias("node")).distinct().join(nodes, "node", "left_anti")
    return nodes.union(roots.select("node", F.col("node").alias("component")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
