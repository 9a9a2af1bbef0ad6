"""A small commit table for snapshots written by streaming micro-batches.

Each micro-batch writes its result to a folder named by its batch id and then
appends one row (batch id, folder) here. A batch whose row exists was fully
applied, so a replay after a restart is skipped; the newest row names the
current result.

Jobs whose micro-batches write rows anew by key use :func:`run_batches` and
:func:`fold_batches`: a micro-batch only writes what it affects, and each run ends
by folding the new rows into a table with one row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

COMMIT_SCHEMA = "batch_id long, snapshot string"


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_commit(spark: SparkSession, path: str, before: int | None = None):
    """The newest ``(batch_id, snapshot)`` row, optionally among batches
    before ``before``; None when there is none."""
    c = read_commits(spark, path)
    if before is not None:
        c = c.where(F.col("batch_id") < before)
    return c.orderBy(F.col("batch_id").desc()).first()


def is_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    return read_commits(spark, path).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def add_commit(spark: SparkSession, path: str, batch_id: int, snapshot: str) -> None:
    spark.createDataFrame([(int(batch_id), snapshot)], COMMIT_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(path)


def run_batches(rows: DataFrame, state_dir: str) -> None:
    """Run a streaming aggregation over all that has arrived, then stop. Each
    micro-batch writes the rows of the groups that it affects; ``state_dir`` keeps
    them, the groups' state and the progress."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{state_dir}/batch-{batch_id}"
        if not is_committed(spark, f"{state_dir}/batches", batch_id):
            batch.write.mode("overwrite").parquet(path)
            add_commit(spark, f"{state_dir}/batches", batch_id, path)

    (rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def fold_batches(spark: SparkSession, state_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The table after all committed micro-batches: for each key the row written
    last. Written as a new table where there are new rows."""
    last = latest_commit(spark, f"{state_dir}/tables")
    done = -1 if last is None else last["batch_id"]
    new = read_commits(spark, f"{state_dir}/batches").where(F.col("batch_id") > done).orderBy("batch_id").collect()
    if not new:
        return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(last["snapshot"])
    batch_id = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)/", 1).cast("bigint")
    rows = spark.read.schema(schema).parquet(*[r.snapshot for r in new]).select("*", batch_id.alias("_batch"))
    if last is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(last["snapshot"]).withColumn("_batch", F.lit(done).cast("bigint")))
    values = [c for c in schema.names if c not in keys]
    path = f"{state_dir}/table-through-{new[-1].batch_id}"
    (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_r")).select(*keys, "_r.*").select(*schema.names)
     .write.mode("overwrite").parquet(path))
    add_commit(spark, f"{state_dir}/tables", new[-1].batch_id, path)
    return spark.read.schema(schema).parquet(path)


def stream_of(spark: SparkSession, schema: T.StructType, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
