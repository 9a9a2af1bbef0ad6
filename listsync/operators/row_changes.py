"""Finding the rows that differ between two copies of a table.

A shop keeps no change times, so both copies are read. Ranges of ids are digested
first: the sums of their rows' hashes, which don't depend on order. Only ranges
whose digests differ are read again and compared row by row. They are also merged
into a few longer ones, a condition on the id with which a scan skips whole parts
of its files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from listsync.workspace import new_run_dir

RANGE_IDS = 1_000
SCANNED_RANGES = 200
BROADCAST_RANGES = 1_000_000


def _both(earlier: DataFrame, present: DataFrame) -> DataFrame:
    """The rows of both copies; ``side`` is -1 for the earlier one, else 1."""
    return (earlier.withColumn("side", F.lit(-1))
            .unionByName(present.withColumn("side", F.lit(1))))


def differing_ranges(earlier: DataFrame, present: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Each ``range`` of ids, the first column divided by ``range_ids``, in which
    the copies differ; null for rows without an id."""
    columns = earlier.columns
    # A hash skips nulls, so it's also told where they are.
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    side = F.col("side")
    return (_both(earlier, present)
            .groupBy(F.floor(F.col(columns[0]) / range_ids).alias("range"))
            .agg(F.sum(side).alias("rows"), F.sum(side * F.xxhash64(*values).cast("decimal(28,0)")).alias("digest"),
                 F.sum(side * F.hash(F.lit(7), *values).cast("bigint")).alias("second"))
            .where("rows != 0 or digest != 0 or second != 0").select("range"))


def _within(key: Column, ranges: DataFrame, range_ids: int) -> Column:
    """A condition on the id that holds in all ``ranges`` and few others."""
    least, most = ranges.agg(F.min("range"), F.max("range")).first()
    if least is None:
        return key.isNull()
    width = (most - least) // SCANNED_RANGES + 1
    parts = (ranges.groupBy(F.floor((F.col("range") - least) / width)).agg(F.min("range").alias("a"), F.max("range").alias("b"))
             .where("a is not null").select("a", "b").collect())
    return reduce(Column.__or__, [key.between(r.a * range_ids, (r.b + 1) * range_ids - 1) for r in parts], key.isNull())


def row_changes(earlier: DataFrame, present: DataFrame, name: str, unique: bool) -> DataFrame:
    """The rows that were inserted, changed or deleted: ``table_name``, ``id`` (the
    first column), ``change``, ``columns`` and ``copies``.

    With ``unique`` ids there is one row for each id; ``columns`` names what changed,
    in ascending order. Without, rows are only told apart by their values: one row
    for each distinct row that the copies hold in different numbers, and ``copies``
    is the difference. Nulls equal nulls. Both copies have the same columns.
    """
    spark, columns = earlier.sparkSession, earlier.columns
    path = new_run_dir(spark, "differing_ranges")
    found = differing_ranges(earlier, present)
    found.write.parquet(path)
    ranges = spark.read.schema(found.schema).parquet(path)
    key, within = F.col(columns[0]), _within(F.col(columns[0]), ranges, RANGE_IDS)
    rows = _both(earlier.where(within), present.where(within)).withColumn("range", F.floor(key / RANGE_IDS))
    if ranges.count() <= BROADCAST_RANGES:  # beyond that, all rows that were read are compared
        differs = F.broadcast(ranges.withColumnRenamed("range", "differs"))
        rows = rows.join(differs, F.col("range").eqNullSafe(F.col("differs")), "left_semi")
    if not unique:
        more = F.sum("side")
        return rows.groupBy(*columns).agg(more.alias("more")).where("more != 0").select(
            F.lit(name).alias("table_name"), key.alias("id"), F.when(F.col("more") > 0, "inserted").otherwise("deleted").alias("change"),
            F.array().cast("array<string>").alias("columns"), F.abs("more").cast("bigint").alias("copies"))
    row = F.struct(*columns)
    pairs = rows.groupBy(key.alias("id")).agg(F.max(F.when(F.col("side") < 0, row)).alias("old"),
                                              F.max(F.when(F.col("side") > 0, row)).alias("new"))
    changed = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)])
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(name).alias("table_name"), "id",
        F.when(both, "changed").when(F.col("old").isNull(), "inserted").otherwise("deleted").alias("change"),
        F.when(both, F.array_compact(changed)).otherwise(F.array().cast("array<string>")).alias("columns"),
        F.lit(1).cast("bigint").alias("copies"))


# The shop tables that change, and whether their first column is unique.
UNIQUE_IDS = {"shop_customers": True, "shop_addresses": True, "shop_orders": True, "shop_order_lines": False,
              "shop_subscribers": False}


def shop_row_changes(earlier: dict[str, DataFrame], present: dict[str, DataFrame]) -> DataFrame:
    """:func:`row_changes` of all shop tables, given by name."""
    return reduce(DataFrame.unionByName, [row_changes(earlier[name], present[name], name, unique)
                                          for name, unique in UNIQUE_IDS.items()])
