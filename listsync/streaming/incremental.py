"""Keeping a group in step as subscriptions arrive.

Subscriptions are read as a file stream under their declared schema. Each
micro-batch builds the subscriber records of its confirmed rows (the other
shop tables are read as they are), keeps one record per e-mail and appends
them to a record log as a folder named by its batch id; a row in the record
commit table marks the folder complete. A micro-batch therefore costs in
proportion to its own rows, never to the size of the target, and replaying
a batch after a restart rewrites the same folder.

When the stream has processed every available file, the run folds the
committed records newer than the last snapshot into the group: one record
per e-mail by the export's precedence, upserted into the previous snapshot
(or the group's rows of the original target) and written once as a new
snapshot of the group's rows, recorded in the snapshot commit table. The
group is thus rewritten once per run, not once per micro-batch, and other
groups, which the sync never changes, are not rewritten at all.

The snapshot marks the records that the sync wrote and keeps their customer ids
as working columns, so a record only replaces one written earlier by the sync
when it wins by the same precedence as a one-shot export (later registration,
then greater customer id). Picking the greatest record is associative, so a late row with
an older subscription time never replaces a newer record and the final state
does not depend on how rows were split into batches or runs. Rows of the
original target are replaced by any record, also where an export wrote them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from listsync import schemas
from listsync.config import ExportConfig
from listsync.operators.feeds import latest_per_email
from listsync.operators.filters import confirmed_subscribers
from listsync.operators.subscribers import (attach_history, subscriber_order_history,
                                            subscriber_receivers_without_history)
from listsync.operators.sync import TARGET_COLUMNS, group_rows, other_groups, with_orders
from listsync.sources.shop import ShopTables
from listsync.streaming.commits import add_commit, is_committed, latest_commit, read_commits

STATE_SCHEMA = T.StructType(schemas.TARGET_SNAPSHOT.fields + [
    T.StructField("customer_id", T.LongType(), True), T.StructField("synced", T.BooleanType(), True)])
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]


def initial_state(target: DataFrame) -> DataFrame:
    """The target with the working columns of a snapshot."""
    return with_orders(target).select("*", F.lit(None).cast("bigint").alias("customer_id"), F.lit(False).alias("synced"))


def _rank(prefix: str) -> F.Column:
    reg = F.col(prefix + "registered")
    return F.struct(reg.isNotNull(), reg, F.col(prefix + "customer_id"))


def upsert_group(state: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """Merge one record per e-mail into the rows of ``group_id``: a record
    replaces a row of the original target, and replaces a row written earlier
    by the sync only when it ranks higher."""
    rows = state.select(
        "email", *[F.col(c).alias(f"t_{c}") for c in STATE_COLUMNS if c not in ("email", "group_id")])
    src = records.select("email", "customer_id", *schemas.RECORD_FIELDS).select(
        "email", *[F.col(c).alias(f"s_{c}") for c in ["customer_id"] + schemas.RECORD_FIELDS],
        F.lit(True).alias("s_synced"))
    j = rows.join(src, "email", "full_outer")
    synced_before = F.coalesce("t_synced", F.lit(False))
    take = F.col("s_synced").isNotNull() & (~synced_before | (_rank("s_") > _rank("t_")))
    out = []
    for c in STATE_COLUMNS:
        if c == "receiver_id":
            out.append(F.col("t_receiver_id").alias(c))
        elif c == "group_id":
            out.append(F.lit(group_id).alias(c))
        elif c == "email":
            out.append(F.col("email"))
        else:
            out.append(F.when(take, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return j.select(*out)


RECORD_COLUMNS = schemas.RECEIVER_COLUMNS


def _read_state(spark, path):
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_COLUMNS)


# The record log: receiver records under a partition column of batch ids.
RECORD_LOG_SCHEMA = T.StructType(schemas.RECEIVER.fields + [T.StructField("batch", T.LongType(), True)])


def committed_records(spark: SparkSession, state_dir: str, after: int) -> DataFrame:
    """Records of the committed micro-batches with an id greater than
    ``after``, read from the record log (partition column ``batch``)."""
    commits = read_commits(spark, f"{state_dir}/record_commits").where(F.col("batch_id") > after)
    try:
        log = (spark.read.schema(RECORD_LOG_SCHEMA)
               .option("basePath", f"{state_dir}/records").parquet(f"{state_dir}/records"))
    except AnalysisException:
        log = spark.createDataFrame([], RECORD_LOG_SCHEMA)
    return (log.where(F.col("batch") > after)
            .join(commits.select(F.col("batch_id").alias("batch")), "batch", "left_semi")
            .select(*RECORD_COLUMNS))


def fold_records(spark: SparkSession, state_dir: str, target: DataFrame, group_id: str):
    """Upsert the records committed since the last snapshot into the group's
    rows and write them as a new snapshot; returns the snapshot's path, or
    None while there is neither a snapshot nor a record.

    A snapshot holds the synced group's rows only: the sync never changes
    another group, so those are read from the target as it is."""
    last = latest_commit(spark, f"{state_dir}/commits")
    newest = latest_commit(spark, f"{state_dir}/record_commits")
    done = -1 if last is None else int(last["batch_id"])
    if newest is None or int(newest["batch_id"]) <= done:
        return None if last is None else last["snapshot"]
    records = latest_per_email(committed_records(spark, state_dir, done))
    through = int(newest["batch_id"])
    path = f"{state_dir}/snapshots/through={through:012d}"
    upsert_group(_group_state(spark, state_dir, target, group_id, last), records, group_id) \
        .write.mode("overwrite").parquet(path)
    add_commit(spark, f"{state_dir}/commits", through, path)
    return path


def _group_state(spark, state_dir, target, group_id, last):
    if last is None:
        return group_rows(initial_state(target), group_id)
    return _read_state(spark, last["snapshot"])


def current_target(spark: SparkSession, state_dir: str, target: DataFrame,
                   group_id: str) -> DataFrame:
    """The target as the last fold left it: the group's rows from the last
    snapshot, every other group as the target holds it."""
    last = latest_commit(spark, f"{state_dir}/commits")
    others = other_groups(initial_state(target), group_id)
    group = _group_state(spark, state_dir, target, group_id, last)
    return others.select(*STATE_COLUMNS).unionByName(group.select(*STATE_COLUMNS)) \
        .select(*TARGET_COLUMNS)


def append_records(spark: SparkSession, subscriptions_dir: str, shop: ShopTables,
                   state_dir: str, config: ExportConfig, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Stream every subscription file available in ``subscriptions_dir``
    (optionally only files or folders matching ``file_glob``) into the record log, then
    stop; progress is kept in ``state_dir``."""
    record_commits = f"{state_dir}/record_commits"
    reader = spark.readStream.schema(schemas.SHOP_SUBSCRIBERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In the path, the pattern matches a table stored as a folder as well.
    stream = reader.parquet(f"{subscriptions_dir}/{file_glob}" if file_glob else subscriptions_dir)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, record_commits, batch_id):
            return
        reduced = latest_per_email(subscriber_receivers_without_history(
            batch, shop.customers, shop.addresses, shop.countries, config))
        history = subscriber_order_history(shop.orders, shop.lines, confirmed_subscribers(batch),
                                           config.currency, config.store_name)
        records = attach_history(reduced, history)
        path = f"{state_dir}/records/batch={batch_id}"
        records.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(path)
        add_commit(spark, record_commits, batch_id, path)

    query = (stream.writeStream.foreachBatch(append_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_sync(spark: SparkSession, subscriptions_dir: str, shop: ShopTables,
                     target: DataFrame, state_dir: str, config: ExportConfig,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Append every available subscription file to the record log, fold the
    new records into the target, then stop; resume from ``state_dir`` on the
    next call. Returns the current target."""
    group = config.require_group()
    append_records(spark, subscriptions_dir, shop, state_dir, config, file_glob,
                   max_files_per_trigger)
    fold_records(spark, state_dir, target, group)
    return current_target(spark, state_dir, target, group)
