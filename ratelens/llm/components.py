"""Connected components of a graph that only Spark holds.

Stars replace edges until every node hangs on the smallest node it can reach:
first each node hands its larger neighbours to its smallest one, then its
smaller ones. Each round takes two joins and two partial aggregations, and the
number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.sources.scratch import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node, and itself, to the smallest of them all."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = edges.where(F.col("b") > F.col("a")) if larger else edges
    moved = near.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(smallest.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``; a component is named by its smallest node.

    Edges from a node to itself, edges with a null and repeated edges change
    nothing; nodes that have no others do not appear.
    """
    edges = written(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        edges = written(_star(_star(edges, larger=True), larger=False), "stars")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
