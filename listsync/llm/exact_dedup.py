"""Exact duplicates: group by a 128-bit content hash, compare bytes in groups.

Texts count as equal when they are identical after every run of ASCII white
space has become one space; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from listsync.llm.staging import attach_groups, staged

SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUN, " ")


def content_hash(sha256_hex: Column) -> Column:
    """The first 128 bits of a SHA-256 given in hexadecimal."""
    return F.unhex(F.substring(sha256_hex, 1, 32))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per input row: its id, ``keep_id`` (the smallest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.

    Copies collapse inside each task before anything is shuffled, as hash and
    text together are the grouping key: equal bytes, not equal hashes, make a
    group. Rows then learn their group by hash alone; only the texts of a hash
    that stands for several texts are joined byte by byte.

    Rows that share an id are one document: they are kept or dropped together.
    Null ids never win against others; in a group without ids, all rows stay.
    """
    digest = F.sha2(normalised(text_col), 256)
    rows = staged(docs.select(F.col(id_col).alias("_id"), digest.alias("text_sha256"))
                  .withColumn("_hash", hash_of(F.col("text_sha256"))), "content-hashes")
    texts = (docs.select(F.col(id_col).alias("_id"), normalised(text_col).alias("_text"))
             .withColumn("_hash", hash_of(F.sha2("_text", 256))))
    classes = staged(texts.groupBy("_hash", "_text")
                     .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .select("_hash", F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size"),
                     "content-classes")
    collided = classes.groupBy("_hash").agg(F.count("*").alias("_texts")).where("_texts > 1").select("_hash")
    collided = staged(collided, "content-collisions")
    if collided.isEmpty():
        found = attach_groups(rows, classes.drop("_sha"), ["_hash"], "group_size")
    else:
        clear = attach_groups(rows.join(collided, "_hash", "left_anti"),
                              classes.join(collided, "_hash", "left_anti").drop("_sha"), ["_hash"], "group_size")
        unclear = texts.join(collided, "_hash", "left_semi")
        by_bytes = (unclear.groupBy("_hash", "_text")
                    .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size")))
        exact = (attach_groups(unclear, by_bytes, ["_hash", "_text"], "group_size")
                 .withColumn("text_sha256", F.sha2("_text", 256)).drop("_text"))
        found = clear.unionByName(exact)
    return found.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text occurs under a smaller id."""
    dropped = find_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["_dropped"]), "left_anti")
