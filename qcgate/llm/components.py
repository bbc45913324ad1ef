"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcgate.llm.storage import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them (or on the node itself).

    With `larger_only` every node moves its larger neighbours, otherwise its smaller ones.
    """
    if larger_only:
        pairs = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    heads = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("head"))
    moved = pairs.join(heads, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("head").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("head").alias("b")).union(
            heads.select("a", F.col("head").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of an edge table (a, b) with the smallest node it is connected to.

    Returns (node, component) for all nodes that have an edge to another node. Alternating
    large-star and small-star steps end after about log(n) rounds; only a row count and a
    checksum of each round reach the driver. Joins are left to Spark's skew handling, so a
    node with very many edges does not end up in one task.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    for _ in range(max_rounds):
        edges = stored(_star(_star(edges, True), False))
        sums = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(sums) == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = tuple(sums)
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
