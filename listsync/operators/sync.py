"""Keeping a group of the target list in step with the de-duplicated
receivers: the upsert plan, the merge into a new snapshot, and the reports
that compare the two.

Plain Parquet has no row-level MERGE, so an upsert writes a new snapshot:
rows of other groups pass through without a shuffle, and the group's rows
meet the source records in one full outer join on the e-mail. A snapshot is
partitioned by group, so the next run's two branches (this group, the other
groups) read disjoint folders and each file is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync import schemas
from listsync.workspace import same_or_nested

TARGET_COLUMNS = [f.name for f in schemas.TARGET_SNAPSHOT.fields]


def group_rows(target: DataFrame, group_id: str) -> DataFrame:
    return target.where(F.col("group_id") == F.lit(group_id))


def other_groups(target: DataFrame, group_id: str) -> DataFrame:
    return target.where(~F.col("group_id").eqNullSafe(F.lit(group_id)))


def with_orders(target: DataFrame) -> DataFrame:
    """The target's declared columns, with null orders where it has none."""
    if "orders" not in target.columns:
        target = target.withColumn("orders", F.lit(None).cast(schemas.ORDER_ITEMS))
    return target.select(*TARGET_COLUMNS)


def upsert_plan(receivers: DataFrame, target: DataFrame, group_id: str,
                carry: list = ()) -> DataFrame:
    """Label each de-duplicated receiver 'update' when its e-mail (verbatim)
    already exists in the group, else 'insert'. ``carry`` names further
    columns (or gives column expressions over the receivers) to keep, so that
    a caller needing more than the label reads the receivers only once."""
    existing = group_rows(target, group_id).select("email", F.lit(True).alias("_exists"))
    return receivers.join(existing, "email", "left").select(
        "email", "feed", "customer_id",
        F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        *carry)


def merge_receivers(target: DataFrame, receivers: DataFrame, group_id: str) -> DataFrame:
    """The target after upserting ``receivers`` (one record per e-mail) into
    ``group_id``: a record replaces the group's row with its e-mail entirely,
    keeping only its receiver_id; new e-mails get a null receiver_id; rows of
    other groups and group rows without a record are unchanged, order lists that
    an earlier export wrote included. Nothing is deleted. The working column
    ``written`` marks the rows that come from ``receivers``."""
    target = with_orders(target)
    others = other_groups(target, group_id).withColumn("written", F.lit(False))
    rows = group_rows(target, group_id).select(
        "email", *[F.col(c).alias(f"t_{c}") for c in TARGET_COLUMNS if c not in ("email", "group_id")])
    src = receivers.select("email", *[F.col(c).alias(f"s_{c}") for c in schemas.RECORD_FIELDS],
                           F.lit(True).alias("_from_source"))
    j = rows.join(src, "email", "full_outer")
    written = F.col("_from_source").isNotNull()
    out = []
    for c in TARGET_COLUMNS:
        if c == "receiver_id":
            out.append(F.col("t_receiver_id").alias(c))
        elif c == "group_id":
            out.append(F.lit(group_id).alias(c))
        elif c == "email":
            out.append(F.col("email"))
        else:
            out.append(F.when(written, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return others.unionByName(j.select(*out, written.alias("written")))


def write_snapshot(df: DataFrame, path: str, reads_from: list[str] = (),
                   working_columns: list[str] = ()) -> str:
    """Write a target snapshot to a new folder, with a sub-folder for each
    group. Folders carry an encoded copy of the group id, which stays a column
    of the files: a folder name can't hold a blank id or keep leading zeros.

    ``working_columns`` are kept beside the target's own. Refuses a folder that is, contains or lies inside any snapshot the plan
    reads, and never overwrites an existing folder.
    """
    for src in reads_from:
        if same_or_nested(path, src):
            raise ValueError(f"refusing to write snapshot {path} over its input {src}")
    folder = F.concat(F.lit("g-"), F.url_encode(F.coalesce("group_id", F.lit(""))))
    (df.select(*TARGET_COLUMNS, *working_columns, folder.alias("group_folder"))
     .write.mode("errorifexists").partitionBy("group_folder").parquet(path))
    return path


def sync_diff_counts(receivers: DataFrame, target: DataFrame, group_id: str) -> DataFrame:
    """How many receivers an export would insert, update and leave unchanged
    in the group; always three rows."""
    src = receivers.select("email", F.lit(True).alias("_s"))
    tgt = group_rows(target, group_id).select("email", F.lit(True).alias("_t"))
    action = (F.when(F.col("_s") & F.col("_t"), "update")
              .when(F.col("_s"), "insert").otherwise("unchanged"))
    counts = src.join(tgt, "email", "full_outer").groupBy(action.alias("action")).agg(
        F.count("*").alias("receivers"))
    spark = receivers.sparkSession
    actions = spark.createDataFrame([("insert",), ("update",), ("unchanged",)], "action string")
    return actions.join(counts, "action", "left").select(
        "action", F.coalesce("receivers", F.lit(0)).cast("bigint").alias("receivers"))


def stale_target_receivers(receivers: DataFrame, target: DataFrame, group_id: str) -> DataFrame:
    """Group rows whose e-mail (verbatim) no record carries; left untouched."""
    return group_rows(target, group_id).join(receivers.select("email"), "email", "left_anti") \
        .select("receiver_id", "email", "source", "registered", "active")


def buyer_activation_changes(receivers: DataFrame, target: DataFrame, group_id: str) -> DataFrame:
    """Buyer records whose active flag differs from the group row with the
    same e-mail; an unknown flag in the target counts as different."""
    tgt = group_rows(target, group_id).select("email", F.col("active").alias("old_active"))
    rec = receivers.where(F.col("feed") == "buyer").select(
        "email", "customer_id", F.col("active").alias("new_active"))
    return rec.join(tgt, "email", "inner").where(
        ~F.col("old_active").eqNullSafe(F.col("new_active"))).select(
        "email", "customer_id", "old_active", "new_active")


def merged_group_sizes(merged: DataFrame, group_id: str) -> DataFrame:
    """Per group of a merged target: its rows, the e-mails new to it (null
    receiver_id) and the rows the export wrote."""
    return merged.groupBy("group_id").agg(
        F.count("*").alias("receivers"),
        F.count_if(F.col("receiver_id").isNull() & (F.col("group_id") == group_id)).alias("added"),
        F.count_if("written").alias("written"))
