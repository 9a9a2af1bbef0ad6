"""Connected components by alternating stars.

Each pass ties every node's neighbours to the smallest one, first the larger
neighbours, then the smaller ones, until each component is a star around its
smallest node (Kiveris and others, 2014). Edges never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.llm.staging import attach_groups, staged


def _star(edges: DataFrame) -> DataFrame:
    """For every node, tie ``b`` to the least of the node and its neighbours.
    ``edges`` has nodes ``a`` with neighbours ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("rows")).withColumn("m", F.least("a", "m"))
    return attach_groups(edges, least, ["a"], "rows")


def _distinct(a: str, b: str, tied: DataFrame) -> DataFrame:
    return tied.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``least_id`` (the smallest node that links lead to) for
    every node of the links ``a``, ``b`` that isn't the smallest itself."""
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                   "component-edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = staged(_distinct("b", "m", _star(both).where("b > a")), "component-edges")
        tied = _star(large)
        small = _distinct("b", "m", tied).unionByName(_distinct("a", "m", tied)).distinct()
        edges = staged(small, "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least_id"))
        before = state
