"""The corpus operators applied to the standard tables.

Each job is a function of ``(spark, data_dir)`` that reads whole tables from
``{data_dir}/{name}.parquet`` and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listsync.llm import (bpe, chat_format, exact_dedup, language_id, ngram_join, packing, periodic_runs, quality,
                          resampling, sharding, top_k, url_filter, warc)
from listsync.llm.staging import attach_groups, staged
from listsync.workspace import new_run_dir

SHARDS = 16
SEQUENCE_TOKENS = 2048
QUALITY_FOLDS, LANGUAGE_FOLDS = 5, 4
GOOD_QUALITY = 0.3
DRAWN_PERCENT = 25
# Sections and parts of sites that are always allowed or blocked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, by rules and by the words of their URLs."""
    return url_filter.judge(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "unwanted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents
    outside fold 2, which measures accuracy."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(LANGUAGE_FOLDS) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labelled documents
    outside fold 0, which measures accuracy."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(QUALITY_FOLDS) == 0, F.lit(False))
    space = quality.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs, space).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner
    product, all components turned into whole 256ths."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * 256))
    ).alias("vector"))
    found = top_k.search(rows.withColumn("asked", F.col("vec_id") % 50 == 0), "asked", 5, "vec_id", "vector")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; states the number of tokens
    and digests of the ids and of the decoded text."""
    docs = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2(bpe.decoded(F.col("token_ids"), spark.sparkContext), 256).alias("decoded_sha256"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its token ids. Token ids themselves are never moved."""
    pieces = staged(packing.tokenised_pieces(docs, SEQUENCE_TOKENS)
                    .withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
                    .withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")
    return (pieces.join(packing.pack(pieces, SEQUENCE_TOKENS, "piece_id"), "piece_id")
            .select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
                    "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays?"""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 16, its slot there, and the shard it
    would have among 17. Only sizes and checksums are moved, never texts."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                         sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then state each record as the archive returns it:
    payload size and SHA-1, response or revisit, and what a revisit refers to."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    payload = F.expr("substring(record, length(header_bytes) + 1, length(record) - length(header_bytes) - 4)")
    records = staged(
        warc.read_records(spark, path).withColumn("header_bytes", F.encode("header", "UTF-8"))
        .withColumn("payload", payload)
        .select("digest", warc.record_id("WARC-Record-ID").cast("bigint").alias("page_id"),
                warc.header_field("WARC-Type").alias("record_type"),
                warc.record_id("WARC-Refers-To").cast("bigint").alias("refers_to"),
                F.length("payload").cast("bigint").alias("payload_bytes"),
                warc.base32_sha1(F.col("payload")).alias("payload_digest")), "archive-records")
    full = records.where("record_type = 'response'")
    captures = spark.read.parquet(f"{path}/payloads").select("digest", "captures")
    first = full.select("digest", "payload_bytes", "payload_digest").join(captures, "digest")
    revisits = attach_groups(records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest"),
                             first, ["digest"], "captures")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return full.select(*columns).unionByName(revisits.select(*columns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format chats of plain text (a row for each turn), then state what can be
    read back: the turns, and the text that a model learns from."""
    chats = chat_format.format_chats(turns.select("conv_id", "turn", "role", chat_format.text_parts("text").alias("parts")))
    formatted = F.col("formatted")
    read = chats.select("conv_id", F.length(formatted).cast("bigint").alias("formatted_chars"),
                        chat_format.read_messages(formatted).alias("turns"),
                        chat_format.learnt_text(formatted, F.col("loss_spans")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark's texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), DRAWN_PERCENT)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document: how many, the one with the most
    repeats, and digests of all runs and of the text with each run collapsed."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    # The quotient is exact enough to tell any two runs of a text apart.
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.start", "most.length", "most.period",
             F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
