"""Grouping error messages that differ only in ids, addresses, times or names."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.functions.responses import error_message, is_success
from listsync.workspace import new_run_dir

WILDCARD = "<*>"
# A stretch without white space or punctuation that holds a digit or an at sign.
CHANGING = r"""[^\s"'<>()\[\]{}=:,;]*[0-9@][^\s"'<>()\[\]{}=:,;]*"""


def _grouped(rows: DataFrame) -> DataFrame:
    """One row for each template, given as words."""
    return rows.groupBy("words").agg(
        F.sum("messages").alias("messages"), F.sum("requests").alias("requests"), F.min("example").alias("example"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("statuses")))).alias("statuses"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def _varying_places(templates: DataFrame, least_words: int) -> DataFrame:
    """Places (``words`` and ``place``) where enough templates that are otherwise
    equal have different words, or where one of them has a wildcard already. At
    least half of a template's words stay."""
    hashed = F.transform("words", lambda w, i: F.xxhash64(i, w))
    fixed = F.size(F.filter("words", lambda w: ~w.contains(WILDCARD)))
    placed = (templates.where((fixed - 1) * 2 >= F.size("words"))
              .withColumn("all", F.aggregate(hashed, F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h)))
              .select("words", "all", F.posexplode("words").alias("place", "word")))
    others = F.col("all").bitwiseXOR(F.xxhash64("place", "word"))  # of the words at all other places
    placed = placed.select("words", "place", "word", F.size("words").alias("n"), others.alias("others"))
    key = ["n", "place", "others"]
    varying = placed.groupBy(*key).agg(F.count("*").alias("different"), F.max(F.col("word") == WILDCARD).alias("open"))
    varying = varying.where((F.col("different") >= least_words) | F.col("open") & (F.col("different") > 1))
    return placed.join(varying.select(*key), key).where(F.col("word") != WILDCARD).select("words", "place")


def error_templates(log: DataFrame, least_words: int = 5) -> DataFrame:
    """The causes behind failed requests: ``template``, the number of different
    ``messages`` and of ``requests``, the ``statuses``, an ``example`` and the times
    of the first and last request.

    Whatever holds a digit or an at sign becomes a wildcard. Then words do, where at
    least ``least_words`` templates differ in nothing else; that is repeated until no
    template changes, since each wildcard makes further templates equal. Messages are
    counted once first, so the work grows with the number of different ones. Every
    failed request is in one template; a null message has the null template.
    """
    spark, path = log.sparkSession, new_run_dir(log.sparkSession, "error_templates")
    found = (log.where(~is_success("http_status")).select("http_status", "ts", error_message("body").alias("example"))
             .groupBy("example").agg(F.count("*").alias("requests"), F.collect_set("http_status").alias("statuses"),
                                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    state = _grouped(found.withColumn("messages", F.lit(1)).withColumn(
        "words", F.split(F.regexp_replace("example", CHANGING, WILDCARD), r"\s+")))
    step = 0
    while True:
        state.write.parquet(f"{path}/templates-{step}")
        state = spark.read.schema(state.schema).parquet(f"{path}/templates-{step}")
        places = _varying_places(state, least_words).groupBy("words").agg(F.collect_set("place").alias("places"))
        places.write.parquet(f"{path}/places-{step}")
        places = spark.read.schema(places.schema).parquet(f"{path}/places-{step}")
        if places.isEmpty():
            break
        opened = F.transform("words", lambda w, i: F.when(F.array_contains("places", i), WILDCARD).otherwise(w))
        state = _grouped(state.join(places, "words", "left").withColumn(
            "words", F.when(F.col("places").isNull(), F.col("words")).otherwise(opened)))
        step += 1
    return state.select(F.array_join("words", " ").alias("template"), "messages", "requests", "statuses", "example",
                        "first_ts", "last_ts")
