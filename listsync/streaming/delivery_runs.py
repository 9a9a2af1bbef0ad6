"""Splitting the delivery log into the runs that wrote it.

A run is a series of one group's requests with no longer pause between them. Requests
in one slot of time, as long as the pause, are always in one run. So the log is first
counted by group and slot, which is partial before any shuffle and, as a stream, can
take rows however late they come. Only the slots, whose number the time span bounds,
are then put in order and joined to runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from listsync import schemas
from listsync.functions.responses import is_success
from listsync.streaming.commits import fold_batches, run_batches, stream_of

SLOTS = T.StructType([T.StructField(n, t, True) for n, t in [
    ("group_id", T.StringType()), ("slot", T.TimestampNTZType()), ("started", T.TimestampNTZType()),
    ("ended", T.TimestampNTZType()), ("requests", T.LongType()), ("failed", T.LongType())]])


def slots_of(log: DataFrame, pause_minutes: int) -> DataFrame:
    """First and last time, requests and failures for each group and slot."""
    slot = F.window("ts", f"{pause_minutes} minutes")
    return log.groupBy("group_id", slot).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("requests"),
        F.count_if(~is_success("http_status")).alias("failed")).withColumn("slot", F.col("window.start")).select(*SLOTS.names)


def runs_of(slots: DataFrame, pause_minutes: int) -> DataFrame:
    """The runs that slots belong to: each follows the one before it by at least
    the pause. A request without a time is in no slot and no run."""
    in_order = Window.partitionBy("group_id").orderBy("slot")
    follows = F.col("started") < F.lag("ended").over(in_order) + F.make_dt_interval(mins=F.lit(pause_minutes))
    numbered = (slots.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int"))
                .withColumn("run", F.sum("begins").over(in_order)))
    return (numbered.groupBy("group_id", "run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
        F.sum("failed").alias("failed"))
        .select("group_id", "started", "ended", "requests", "failed",
                F.when(F.col("failed") > 0, "error").otherwise("success").alias("outcome")))


def delivery_runs(spark: SparkSession, log_path: str, state_dir: str, pause_minutes: int = 10,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available at ``log_path``, then stop, and return all
    runs so far, written as a new table. ``state_dir`` keeps the progress for the
    next run, which must have the same pause."""
    log = stream_of(spark, schemas.DELIVERY_LOG, log_path, max_files_per_trigger)
    run_batches(slots_of(log, pause_minutes), state_dir)
    runs = runs_of(fold_batches(spark, state_dir, SLOTS, ["group_id", "slot"]), pause_minutes)
    path = f"{state_dir}/runs-{uuid.uuid4().hex[:12]}"
    runs.write.parquet(path)
    return spark.read.schema(runs.schema).parquet(path)
