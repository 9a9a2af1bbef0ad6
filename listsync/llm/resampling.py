"""Drawing documents so that they resemble a target collection.

A document's features are its runs of one to ``most_words`` words, hashed to
buckets by CRC-32. Each bucket gains by how much more often it occurs in the
target than in all documents. Random noise is added to a document's mean gain, and
those with the highest sums are taken, which is a draw without replacement.

No run of words is hashed by itself. A document, with one space before each word,
is scanned once, which gives the CRC of every beginning that ends with a word. The
CRC of any run follows from two of these: over GF(2) a CRC is linear, so what
stands before the run is shifted past it by zero bytes and cancelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from listsync.llm.staging import staged
from listsync.operators.ranking import number_rows

# Letters A to Z become small, and all ASCII characters but letters and digits
# separate words. Characters beyond ASCII belong to words.
READ_AS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Bytes of a text that are split into words at once.
STRETCH = 1 << 20


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    """CRCs shifted by one zero byte."""
    for _ in range(8):
        crc = crc >> np.uint32(1) ^ np.uint32(0xEDB88320) * (crc & np.uint32(1))
    return crc


def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each of a CRC's four bytes becomes: shifted by 0 to 63 zero bytes,
    and by 64, 128 and further powers of two."""
    near = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        near.append(_zero_byte(near[-1]))
    far = [near.pop()]
    for _ in range(30):
        far.append(_look_up(far[-1], 0, far[-1]))
    return np.stack(near, axis=1).reshape(4, -1), np.stack(far)


def _look_up(tables: np.ndarray, row: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    return (tables[0].take(row + (crc & 255)) ^ tables[1].take(row + (crc >> 8 & 255))
            ^ tables[2].take(row + (crc >> 16 & 255)) ^ tables[3].take(row + (crc >> 24)))


NEAR, FAR = _shift_tables()


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each CRC after ``size`` zero bytes, without those that a CRC starts with."""
    found = _look_up(NEAR, (size & 63) << 8, crc)
    for power in range(int(size.max(initial=0) >> 6).bit_length()):
        long = np.flatnonzero(size >> 6 + power & 1)
        found[long] = _look_up(FAR[power], 0, found[long])
    return found


def features(text: str | None, most_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words, and the CRC-32 of each run of one to ``most_words``
    words joined by one space; for one stretch of the text after the other."""
    data, at = (text or "").encode().translate(READ_AS), 0
    crcs, ends = np.zeros(1, np.uint32), np.zeros(1, np.int64)  # of the beginnings that end with a word
    while at < len(data):
        cut = data.find(b" ", at + STRETCH)  # words stay whole
        words, at = data[at:cut if cut >= 0 else len(data)].split(), cut if cut >= 0 else len(data)
        if not words:
            continue
        known, crc = len(crcs), int(crcs[-1])
        parts = b"\0 ".join([b"", *words]).split(b"\0")[1:]
        crcs = np.concatenate([crcs, np.array([crc := crc32(part, crc) for part in parts], np.uint32)])
        ends = np.concatenate([ends, ends[-1] + np.cumsum([*map(len, parts)])])
        before = _look_up(NEAR, 1 << 8, crcs) ^ np.uint32(crc32(b" "))  # with the space that follows
        runs = []
        for size in range(1, min(most_words, len(crcs) - 1) + 1):
            last = slice(max(known, size), None)
            first = slice(last.start - size, len(crcs) - size)
            runs.append(crcs[last] ^ shifted(before[first], ends[last] - ends[first] - 1))
        yield len(words), np.concatenate(runs)
        crcs, ends = crcs[-most_words:], ends[-most_words:]


def bucket_counts(docs: DataFrame, text_col: str, most_words: int, buckets: int) -> np.ndarray:
    """How often the features of all texts fall into each bucket. Every task sends
    at most one row for each bucket, and so does the result to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, crcs in features(text.as_py(), most_words):
                    total += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found, pa.int32()), "n": pa.array(total[found], pa.int64())})

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm, rounded down, of how many times more
    likely each bucket is in the target. Each bucket counts once more than it
    occurs, so that none is impossible."""
    all_s, all_t = float(everywhere.sum() + len(everywhere)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t)))
                     for s, t in zip(everywhere.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, text_col: str = "text", most_words: int = 2, buckets: int = 10_000,
          into: str = "weighed") -> DataFrame:
    """``docs`` with a struct of ``n_words``, ``n_features`` and ``weight``: the mean
    gain of the document's features, repeats counted, rounded down; 0 without any.
    A null text counts as empty. ``target`` has its texts in a column of the same
    name; a column named ``into`` is replaced."""
    gains = bucket_gains(bucket_counts(docs, text_col, most_words, buckets),
                         bucket_counts(target, text_col, most_words, buckets))

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weighed(texts: pa.Array) -> pa.Array:
        found = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(found, texts):
            for n_words, crcs in features(text.as_py(), most_words):
                row += (n_words, len(crcs), gains[crcs % np.uint32(buckets)].sum())
        found[:, 2] //= np.maximum(found[:, 1], 1)
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], ["n_words", "n_features", "weight"])

    return docs.withColumn(into, weighed(F.col(text_col)))


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of a draw from the Gumbel distribution, by a hash of the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((hashed + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text",
             least_words: int = 20, seed: int = 7, most_words: int = 2, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    One row for each document: its id, ``n_features``, ``weight`` (see
    :func:`weigh`), ``score`` and ``rank``: from 1 for the highest score, null where
    the document isn't drawn. Of equal scores the smaller id comes first. The noise
    in a score depends on the seed and the id alone, so rows that share an id share
    their noise, and a null id counts as empty. Without a target text, or without
    documents, nothing fails: gains then only reflect how rare a bucket is.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = weigh(texts, target.select(F.col(text_col).alias("text")), most_words=most_words, buckets=buckets)
    scored = staged(weighed.select("id", "weighed.*", (F.col("weighed.weight") + gumbel_noise("id", seed)).alias("score")),
                    "resampling-scores")
    may_be_drawn = F.col("n_words") >= least_words
    drawn = scored.where(may_be_drawn).count() * percent // 100
    ranked = number_rows(scored.where(may_be_drawn), [-F.col("score"), "id"], position="rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~may_be_drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
