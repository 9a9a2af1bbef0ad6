"""Following the delivery log as a stream: running totals and outcome per
group.

The per-group counts are a streaming aggregation whose state lives in the
query's checkpoint, so a restart resumes without counting a row twice or
missing one, whatever order the rows arrive in. After each micro-batch the
complete totals are written as a new table named by the batch id and
recorded in the commit table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync import schemas
from listsync.functions.responses import is_success
from listsync.streaming.commits import add_commit, latest_commit

TOTALS_SCHEMA = "group_id string, requests long, failed long, outcome string"


def _with_outcome(df: DataFrame) -> DataFrame:
    return df.select("group_id", F.col("requests").cast("bigint"), F.col("failed").cast("bigint"),
                     F.when(F.col("failed") > 0, "error").otherwise("success").alias("outcome"))


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    last = latest_commit(spark, f"{out_dir}/commits")
    if last is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(last["snapshot"])


def delivery_outcome_stream(spark: SparkSession, log_dir: str, out_dir: str,
                            file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available in ``log_dir``, then stop; resume
    from ``out_dir`` on the next call. Returns the current totals."""
    reader = spark.readStream.schema(schemas.DELIVERY_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = (reader.parquet(f"{log_dir}/{file_glob}" if file_glob else log_dir).groupBy("group_id")
              .agg(F.count("*").alias("requests"),
                   F.count_if(~is_success("http_status")).alias("failed")))
    commits = f"{out_dir}/commits"

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/totals/batch={batch_id:012d}"
        _with_outcome(batch).write.mode("overwrite").parquet(path)
        add_commit(spark, commits, batch_id, path)

    query = (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_totals(spark, out_dir)
