"""Intermediate tables, and joins that survive keys holding much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.workspace import new_run_dir

# A group is heavy when it holds over one part in HEAVY_PARTS of all rows, so
# there can never be more than HEAVY_PARTS heavy groups: safe to broadcast.
HEAVY_PARTS = 2_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder in the shared checkpoint folder and
    read back: cuts the lineage, and a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, a table of one row per key.

    ``groups`` counts in ``size`` how many of the rows each key has. Keys that
    hold a large share of the rows are joined by broadcasting their (at most
    ``HEAVY_PARTS``) group rows, so their rows never meet in one task; all
    others are joined by a shuffle. Both tables are read twice and should be
    staged or cheap.
    """
    limit = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.broadcast(groups.where(F.col(size) * HEAVY_PARTS > limit))
    light = groups.where(F.col(size) * HEAVY_PARTS <= limit)
    return (rows.join(heavy, on)
            .unionByName(rows.join(heavy.select(*on), on, "left_anti").join(light, on)))
