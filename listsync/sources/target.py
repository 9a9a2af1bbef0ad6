"""Reading the mailing-list snapshot and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync import schemas
from listsync.sources.shop import read_table


def read_target(spark: SparkSession, location: str) -> DataFrame:
    """The whole target snapshot ``{location}/target_receivers.parquet``,
    which may be one that an export wrote."""
    return read_table(spark, location, "target_receivers").drop("group_folder")


def scan_target_receivers(target: DataFrame, group_id: str) -> DataFrame:
    """One group's receivers, all columns unchanged.

    The group is compared verbatim; the filter reaches the Parquet scan, which
    skips files of other groups by their statistics.
    """
    return target.where(F.col("group_id") == F.lit(group_id))


def read_delivery_log(spark: SparkSession, location: str) -> DataFrame:
    """The request log ``{location}/delivery_log.parquet``."""
    return read_table(spark, location, "delivery_log")


def read_increments(spark: SparkSession, location: str) -> DataFrame:
    """The records written by a series of exports, ``{location}/target_increments.parquet``."""
    return read_table(spark, location, "target_increments")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a target snapshot written by :func:`listsync.operators.sync.write_snapshot`.
"""
    cols = [f.name for f in schemas.TARGET_SNAPSHOT.fields]
    return spark.read.schema(schemas.TARGET_SNAPSHOT).parquet(path).select(*cols)
