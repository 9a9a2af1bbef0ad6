"""Ordering, paging and batching receivers without funnelling them through
one task.

Numbering rows in a global order is the one place where Spark's window
functions would need a single partition. Instead the rows are range
partitioned and sorted inside each partition; every partition learns its
offset from a table with one row per partition (its size is bounded by the
partition count, so broadcasting it is safe), and a row's position is its
partition's offset plus its index inside the partition. The indexed rows are
checkpointed to the shared checkpoint folder first, so that a recomputed
task cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from listsync.operators.joins import broadcast_if_small
from listsync.workspace import shared_dir

# Offsets of grouped numbering are broadcast up to this many rows (one per
# group and partition); beyond it they are joined by a shuffle.
OFFSETS_BROADCAST_ROWS = 1_000_000


def _sort_key(c):
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def number_rows(df: DataFrame, order_by: list, num_partitions: int | None = None,
                position: str = "position", within: list[str] = ()) -> DataFrame:
    """``df`` with a 1-based ``position`` column in the given order (each key
    ascending, nulls last), counted over all rows or, with ``within``, afresh
    inside each group of those columns. Rows equal in every key are numbered
    in an unspecified but fixed order; a unique row id is added as a last key,
    so that even a huge group of equal rows is split over range partitions.

    With ``within``, rows are range partitioned by the group columns first,
    so a group holding a large share of all rows spans many partitions. Each
    (partition, group) pair learns its offset inside the group from a table
    with at most one row per group plus one per partition; a window over that
    table sees at most one row per partition for any group."""
    spark = df.sparkSession
    shared_dir(spark)
    within = list(within)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ([F.col(c).asc_nulls_last() for c in within] + [_sort_key(c) for c in order_by]
            + [F.col("_row").asc()])
    indexed = (df.withColumn("_row", F.monotonically_increasing_id())
               .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_index", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = indexed.groupBy("_part", *within).agg(F.count("*").alias("_n"),
                                                  F.min("_index").alias("_first"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *[F.col(c).alias(f"_g_{c}") for c in within], "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = indexed["_part"] == offsets["_part"]
    for c in within:
        cond = cond & indexed[c].eqNullSafe(offsets[f"_g_{c}"])
    small = F.broadcast(offsets) if not within else broadcast_if_small(offsets, OFFSETS_BROADCAST_ROWS)
    return (indexed.join(small, cond).drop(offsets["_part"])
            .withColumn(position, (F.col("_offset") + F.col("_index") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_row", "_part", "_index", "_first", "_offset", *[f"_g_{c}" for c in within]))


def page_of(position: str, size: int) -> Column:
    """1-based page of a 1-based position, ``size`` rows per page."""
    return (F.floor((F.col(position) - 1) / size) + 1).cast("bigint")


def page_slice(df: DataFrame, order_by: list, page: int, size: int,
               top_k_limit: int = 100_000) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``df`` in the given order,
    with their ``position``.

    For an early page this is a top-k: each partition keeps only its best
    ``page*size`` rows, and the final sort sees at most that many per
    partition. Deep pages use the distributed numbering instead.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    lo, hi = (page - 1) * size, page * size
    keys = [_sort_key(c) for c in order_by]
    if hi <= top_k_limit:
        top = df.orderBy(*keys).limit(hi)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("bigint"))
    else:
        numbered = number_rows(df, order_by)
    return numbered.where((F.col("position") > lo) & (F.col("position") <= hi))


def assign_batches(df: DataFrame, size: int, buckets: int, spread: int | None = None) -> DataFrame:
    """Give every row (one per e-mail) a ``bucket`` in ``[0, buckets)`` that
    depends only on the e-mail, and a ``batch`` number within the bucket:
    batches are numbered from 0 without gaps, hold at most ``size`` rows, and
    all but the last hold exactly ``size``.

    Each bucket is split into ``spread`` sub-buckets, also by e-mail hash.
    Sub-bucket sizes (a table of ``buckets * spread`` rows) give each
    sub-bucket its offset inside the bucket; rows are then numbered inside
    their sub-bucket. No window ever sees a whole bucket.

    Sizes and numbers are two passes over the rows, so the keyed rows are
    checkpointed once to the shared checkpoint folder and both passes read
    them there, instead of computing ``df`` twice; this also cuts the lineage
    before whatever consumes the batches.
    """
    spark = df.sparkSession
    if spread is None:
        spread = max(1, (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))) // buckets)
    shared_dir(spark)
    keyed = (df.withColumn("bucket", F.pmod(F.xxhash64("email"), F.lit(buckets)).cast("int"))
             .withColumn("_sub", F.pmod(F.xxhash64(F.lit("sub"), "email"), F.lit(spread)).cast("int"))
             .checkpoint(eager=True))
    sizes = keyed.groupBy("bucket", "_sub").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("bucket").orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rn = F.row_number().over(Window.partitionBy("bucket", "_sub").orderBy("email"))
    return (keyed.join(F.broadcast(offsets), ["bucket", "_sub"])
            .withColumn("batch", F.floor((F.col("_offset") + rn - 1) / size).cast("int"))
            .drop("_sub", "_offset"))
