"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenwatch.llm.storage import stored


def _is_starred(edges: DataFrame) -> bool:
    """True when every upper end has one lower end that is nobody's upper end."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("lo", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """Component of each node of ``edges`` (a, b: long).

    Returns (node, component), where component is the smallest node reachable,
    for every node that is not itself the smallest of its component. Edges from
    a node to itself, edges with a null end and repeated edges change nothing.

    Alternates two steps that rewire each node's neighbours to the smallest one
    nearby (large-star and small-star), until only stars are left. Minima are
    taken with partial aggregates, so a node with very many neighbours is no
    bottleneck, and the number of edges does not grow.
    """
    current = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges")
    while not _is_starred(current):
        both = current.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
            current.select("lo", "hi"))
        roots = both.groupBy("node").agg(F.min("other").alias("root")).select(
            "node", F.least("node", "root").alias("root"))
        large = (both.where(F.col("other") > F.col("node")).join(roots, "node")
                 .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        roots = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(roots, "hi").where(F.col("lo") != F.col("root"))
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .unionAll(roots.select("hi", "root")).distinct())
        current = stored(small, "edges")
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
