"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairvalue.session import freeze


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns a, b) with the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    edges never grows, and rounds grow with the logarithm of the longest path.
    Returns node, component; nodes without edges do not occur.
    """
    edges = freeze(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    state = _state(edges)
    by_node = Window.partitionBy("a")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.withColumn("low", F.least("a", F.min("b").over(by_node)))
                 .filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.withColumn("low", F.min("b").over(by_node))
        small = low.select("a", F.col("low").alias("b")).union(
            low.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = freeze(small.distinct())
        state, before = _state(edges), state
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
