"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signlake.llm.common import stored


def _towards_least(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it."""
    least = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    linked = edges.join(least, "a")
    moved = linked.where("b <> least" if keep_smaller else "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")).where("a <> b")).distinct() if keep_smaller else moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of its component for every node that has an edge to another.

    ``edges`` has columns a and b, longs, in any direction, repeats allowed.
    Larger neighbours, then smaller ones, are linked to the least node of each
    neighbourhood until nothing changes, which takes a number of rounds that
    grows with the logarithm of the graph's size. Returns node, component;
    least nodes themselves are included, isolated nodes aren't."""
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_towards_least(stored(_towards_least(both, False), "edges"), True), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
