"""Exact top-k search by inner product, with branch and bound.

Vectors lie in blocks, dimension by dimension. A block of queries meets every
block of candidates: scores grow by some dimensions at a time, and candidates
are dropped once even the largest possible rest (the product of the remaining
lengths) can't lift them to any query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 256, 8192
STEP = 16
BLOCK = "ids binary, width int, vectors binary"


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` vectors of equal length, from ``rows`` of
    ``id`` and ``vector`` (array<bigint>); dimension by dimension."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(width)))
            return pa.record_batch({"ids": pa.array([ids.tobytes()], pa.binary()), "width": pa.array([width], pa.int32()),
                                    "vectors": pa.array([vectors.T.tobytes()], pa.binary())})

        for batch in batches:
            ids, vectors = batch["id"].to_numpy(zero_copy_only=False), batch["vector"]
            widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            starts = vectors.offsets.to_numpy()[:-1]
            values = vectors.values.to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                mine = np.flatnonzero(widths == width)
                for i in range(0, len(mine), size):
                    part = mine[i:i + size]
                    waiting.setdefault(int(width), []).append(
                        (ids[part], values[starts[part][:, None] + np.arange(width)]))
                    if sum(len(x) for x, _ in waiting[int(width)]) >= size:
                        yield block(int(width))
        for width in list(waiting):
            yield block(width)

    return rows.mapInArrow(blocks, BLOCK)


class Best:
    """The k best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.rest = rest_lengths(vectors)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with a block of candidates; both blocks hold a row for each
        dimension."""
        rest = rest_lengths(vectors)
        largest = self.rest[0].max(initial=0) * rest[0].max(initial=0)
        if largest >= 2 ** 62:
            raise OverflowError("inner products don't fit 64 bits")
        kind = np.float64 if largest < 2 ** 52 else np.int64  # either is exact
        scores = np.zeros((len(self.ids), len(ids)), kind)
        mine, theirs, alive = self.vectors.astype(kind), vectors.astype(kind), np.arange(len(ids))
        for step, start in enumerate(range(0, len(vectors), STEP), 1):
            scores += mine[start:start + STEP].T @ theirs[start:start + STEP]
            possible = scores + np.multiply.outer(self.rest[step], rest[step][alive]) + 1e-9 * largest
            keep = (possible >= self.least[:, None]).any(axis=0)
            if not keep.all():
                scores, theirs, alive = scores[:, keep], theirs[:, keep], alive[keep]
        for i, own in enumerate(scores):
            near = np.flatnonzero((own >= self.least[i]) & (ids[alive] != self.ids[i]))
            if len(near) > self.k:
                near = near[own[near] >= np.partition(own[near], -self.k)[-self.k]]
            if len(near):
                names = np.concatenate([self.found[i][0], ids[alive[near]]])
                values = np.concatenate([self.found[i][1], own[near].astype(np.int64)])
                order = np.lexsort((names, -values))[:self.k]
                self.found[i] = names[order], values[order]
                if len(order) == self.k:
                    self.least[i] = values[order[-1]]

    def rows(self) -> pa.RecordBatch:
        names, values = (np.concatenate(x) for x in zip(*self.found))
        return pa.record_batch({"query_id": np.repeat(self.ids, [len(x) for x, _ in self.found]),
                                "id": names, "score": values})


def rest_lengths(vectors: np.ndarray) -> list[np.ndarray]:
    """Length of what remains of each vector after 0, 1, 2... steps."""
    squares = vectors.astype(np.float64) ** 2
    return [np.sqrt(squares[start:].sum(axis=0)) for start in range(0, len(vectors) + STEP, STEP)]


def search(rows: DataFrame, is_query: str, k: int, id_col: str, vector_col: str) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query:
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id. Queries are the rows where the boolean column ``is_query`` is true,
    candidates all rows but the query's own id.

    Vectors are arrays of whole numbers. Rows whose id or vector is null or
    holds null take no part, and vectors only meet others of equal length.
    """
    whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    usable = rows.where(F.col(id_col).isNotNull() & whole)
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")]
    asked = usable.where(is_query).select(*columns)
    # Candidates are dealt out to parts; every part gets each block of queries.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = (pack(asked.repartition(1 + asked.count() // (16 * QUERY_BLOCK)), QUERY_BLOCK)
               .select(F.col("ids").alias("query_ids"), "width", F.col("vectors").alias("queries"),
                       F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    candidates = (pack(usable.select(*columns), CANDIDATE_BLOCK)
                  .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks arrive sorted by query block, so only one is held at a time. In
        # any other order more rows would leave here, with the same final result.
        name, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                if name != (width, row["query_ids"]):
                    if best:
                        yield best.rows()
                    name, ids = (width, row["query_ids"]), np.frombuffer(row["query_ids"], np.int64)
                    best = Best(ids, np.frombuffer(row["queries"], np.int64).reshape(width, len(ids)), k)
                ids = np.frombuffer(row["ids"], np.int64)
                best.meet(ids, np.frombuffer(row["vectors"], np.int64).reshape(width, len(ids)))
        if best:
            yield best.rows()

    # A merge join pairs each row of its left side with all matches in turn.
    met = queries.hint("merge").join(candidates, ["part", "width"])
    found = met.mapInArrow(compare, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
