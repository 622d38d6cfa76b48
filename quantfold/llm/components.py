"""Connected components of an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.llm.store import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), root being the smallest node reachable.

    Each round hangs the larger neighbours of a node, then its smaller ones, under the
    smallest neighbour, until every tree is a star: each node hangs under one root, and
    no root under another node. Only minima and maxima per node are aggregated, so that a
    node with very many neighbours is never gathered in one place.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.unionByName(below.select("a", F.col("m").alias("b"))).distinct(), "edges")
        torn = edges.groupBy("a").agg(F.min("b").alias("x"), F.max("b").alias("y")).where("x < y")
        if torn.isEmpty() and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
