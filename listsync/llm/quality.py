"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text becomes counts of hashed terms: byte trigrams, trigrams of its shape
(letter case, digits, marks) and repeated words. Term weighting and a truncated
singular value decomposition, both fitted on a bounded sample, turn the counts
into a short vector. Labelled vectors are broadcast; every document is compared
with all of them by exact cosine products, block by block, and its nearest
neighbours vote, weighted by similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listsync.llm.memory import forget_unused
from listsync.llm.staging import staged

TERMS = 2048
SHAPES = 512
REPEATS = 8
WIDTH = TERMS + SHAPES + REPEATS
BLOCK = 256

_SHAPE = np.full(256, 1, np.uint32)  # 1: letters outside ASCII
_SHAPE[:128] = 2
for _class, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 b" \t", b"\r\n", b".,;:", b"!?"), 3):
    _SHAPE[list(_bytes)] = _class


def _trigrams(codes: np.ndarray, bits: int) -> np.ndarray:
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
             + codes[2:] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - bits)


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed terms of a whole text, up to 60,000 for a term."""
    counts = np.zeros(WIDTH, np.float32)
    data = (text or "").encode()
    if len(data) >= 3:
        codes = np.frombuffer(data, np.uint8)
        counts[:TERMS] = np.bincount(_trigrams(codes.astype(np.uint32), 11), minlength=TERMS)
        counts[TERMS:TERMS + SHAPES] = np.bincount(_trigrams(_SHAPE[codes], 9), minlength=SHAPES)
    words = data.split()
    if words:
        again = sum(map(bytes.__eq__, words, words[1:]))
        # Repetition as one-hot terms: share of words equal to the one before, share of distinct words.
        counts[TERMS + SHAPES + min(3, int(8 * again / len(words)))] = len(words)
        counts[TERMS + SHAPES + 4 + min(3, int(4 * len(set(words)) / len(words)))] = len(words)
    return np.minimum(counts, 60_000)  # fits half precision


@dataclass
class Space:
    """A latent-semantic space with labelled vectors in it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors; a text without terms is the zero vector."""
        found = _weighted(counts, self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Mean label of the nearest labelled vectors, weighted by similarity;
        without any similar one, the mean of all labels."""
        k = min(neighbours, len(self.labels))
        close = vectors @ self.vectors.T
        best = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, best, 1), 0) ** 8
        total = weight.sum(axis=1)
        mean = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-12, mean, self.labels.mean())


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = np.log1p(counts) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The term counts in batches of a sample, a block of texts at a time."""
    for batch in batches:
        for i in range(0, len(batch), BLOCK):
            block = batch["terms"][i:i + BLOCK]
            yield np.stack([np.frombuffer(zlib.decompress(x.as_buffer()), np.float16) for x in block]).astype(np.float32)


def leading_vectors(gram: np.ndarray, count: int) -> np.ndarray:
    """The eigenvectors of the largest eigenvalues, as columns, by repeatedly
    multiplying a few more directions than asked for: far less memory than a whole
    decomposition takes."""
    found = np.random.default_rng(0).standard_normal((len(gram), min(len(gram), count + 16)), np.float32)
    for _ in range(12):
        found = np.linalg.qr(gram @ found)[0]
    return found @ np.linalg.eigh(found.T @ (gram @ found))[1][:, ::-1][:, :count]


def fit_space(sample: DataFrame, dimensions: int, fitted_on: int = 4000) -> Space | None:
    """A space with all texts of ``sample`` (``terms`` and ``label``) in it; None
    without any.

    Terms are weighted by inverse document frequency. The axes are the leading right
    singular vectors of the weighted rows of ``fitted_on`` texts, chosen by a hash
    of their terms and decomposed in one task. The driver only gets one number for
    each term and block of texts, one for each term and axis, and ``dimensions``
    numbers for each text."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rows(batches):
            present = (rows > 0).sum(axis=0).astype(np.int32)
            yield pa.record_batch({"texts": pa.array([len(rows)], pa.int32()), "present": pa.array([present.tobytes()])})

    tallies = sample.select("terms").mapInArrow(tally, "texts int, present binary").collect()
    if not tallies:
        return None
    present = sum(np.frombuffer(row["present"], np.int32) for row in tallies)
    weights = np.log((1 + sum(row["texts"] for row in tallies)) / (1 + present)).astype(np.float32) + np.float32(0.1)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_unused()
        gram = np.zeros((WIDTH, WIDTH), np.float32)
        for rows in _rows(batches):
            rows = _weighted(rows, weights)
            gram += rows.T @ rows
        axes = np.ascontiguousarray(leading_vectors(gram, dimensions), np.float32)
        yield pa.record_batch({"axes": pa.array([axes.tobytes()])})

    chosen = sample.select("terms").orderBy(F.xxhash64("terms"), "terms").limit(fitted_on).coalesce(1)
    axes = np.frombuffer(chosen.mapInArrow(decompose, "axes binary").first()["axes"], np.float32).reshape(WIDTH, -1)
    space = Space(weights, axes, np.zeros((0, dimensions), np.float32), np.zeros(0, np.float32))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [vector.tobytes() for rows in _rows([batch]) for vector in space.project(rows)]
            yield pa.record_batch({"vector": pa.array(vectors, pa.binary()), "label": batch["label"]})

    placed = sample.mapInArrow(place, "vector binary, label float").toArrow()
    vectors = np.frombuffer(b"".join(placed["vector"].to_pylist()), np.float32).reshape(-1, dimensions)
    return Space(weights, axes, vectors, placed["label"].to_numpy().astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = 12_000, dimensions: int = 64) -> Space | None:
    """Fit the space on the documents that ``labels`` (id and label 0 or 1)
    names. Of more than ``most`` labels about that many are used, chosen by a
    hash of the id: this documented bound is also that of every broadcast.
    Copies of a text count once for each label; null labels are ignored. None
    if no labelled document is found."""
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_labelled"), F.col(label_col).cast("float").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 30)) < F.lit(share * (1 << 30)))

    def count(batches):
        for batch in batches:
            terms = [zlib.compress(term_counts(t.as_py()).astype(np.float16).tobytes(), 1) for t in batch["text"]]
            yield pa.record_batch({"terms": pa.array(terms, pa.binary()), "label": batch["label"]})

    # Only the text is taken from the documents, whatever else they hold.
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = (texts.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("text", "label").distinct()
              .mapInArrow(count, "terms binary, label float"))
    return fit_space(staged(sample, "quality-sample"), dimensions)


def score(docs: DataFrame, space: Space | None, text_col: str = "text", neighbours: int = 15,
          into: str = "quality_score") -> DataFrame:
    """``docs`` with a score column from 0 to 1, higher for a likelier label
    of 1; a column of that name is replaced. An empty or null text gets the
    mean of all labels; without a model every score is 1, so nothing is
    rejected for want of labels."""
    shared = docs.sparkSession.sparkContext.broadcast(space)

    @F.arrow_udf("double")
    def voted(texts: pa.Array) -> pa.Array:
        forget_unused()  # earlier operators may have left much
        model = shared.value
        if model is None:
            return pa.array(np.ones(len(texts)))
        found = [np.zeros(0)]
        for i in range(0, len(texts), BLOCK):
            counts = np.stack([term_counts(t.as_py()) for t in texts[i:i + BLOCK]])
            found.append(model.vote(model.project(counts), neighbours))
        return pa.array(np.clip(np.concatenate(found), 0, 1), pa.float64())

    return docs.withColumn(into, voted(F.col(text_col)))
