"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import drop_staged, staged_at


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point every neighbour of a node at the smallest node around it.

    Large stars (``both_ways``) move larger neighbours only, small stars move the smaller ones and
    the node itself. The smallest neighbour is an aggregate, so a hub's edges never meet in one task.
    """
    around = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    if both_ways:
        around = around.union(edges.select("lo", "hi"))
    least = around.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))
    joined = around.join(least, "u")
    if both_ways:
        moved = joined.where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    else:
        moved = joined.select(F.col("v").alias("hi"), F.col("m").alias("lo")).union(least.select("u", "m"))
    return moved.where("hi != lo").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b); the label is the smallest node it reaches.

    Alternates large and small stars until nothing moves, which takes about as many turns as the
    logarithm of the longest path. An empty graph gives no rows.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    edges, path = staged_at(edges, "edges")
    state = None
    while True:
        after, after_path = staged_at(_star(_star(edges, True), False), "edges")
        now = after.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        drop_staged(spark, path)
        edges, path = after, after_path
        if now == state:
            break
        state = now
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("label")).union(roots)
