"""Best-fit packing of tokenised documents into training sequences.

Packing runs in rounds. Each round range-sorts the unplaced pieces and the gaps
of open sequences together by size. Every task sweeps its range once from small
to large: each gap takes the largest waiting piece that fits it, so a piece goes
to its nearest gap and the longer of two rivals wins. Gaps shrink, pieces that
found none wait for the next round. When few find one, a round deals all sizes
out mixed; when that places few as well, new sequences are opened for the longest
pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer as SlowTokenizer

from listsync.llm.memory import Memory, kept_in_worker
from listsync.llm.staging import staged

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 0
CACHED = 300_000
ROWS_PER_RANGE = 25_000
STATE = "piece_id bigint, length int, sequence_id bigint, gap int"


class Tokenizer(Memory):
    """Maps each stretch of text to the bytes of its token ids (32 bits).

    Texts are cut before single spaces and around single line ends, where the
    vocabulary never has a token across, so that frequent words are encoded
    once; texts with other white space runs are encoded whole."""

    RUNS = re.compile(r"\s\s|\0")

    def __init__(self, vocabulary: str):
        super().__init__(CACHED)
        file = json.loads(vocabulary)
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = iter(range(0x100, 0x200))
        byte_of = {chr(b if b in visible else next(hidden)): b for b in range(256)}
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in file["model"]["vocab"].items() if s not in special}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.library = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary = vocabulary

    def make(self, text: str) -> bytes:
        try:
            ids = self.library.encode(text, allowed_special="all")
        except ValueError:  # the pattern can't match very long white space; the slower library can
            ids = SlowTokenizer.from_str(self.vocabulary).encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self.RUNS.search(text):
            return self.make(text)
        parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, parts))


@kept_in_worker
def tokenizer_of(vocabulary: str) -> Tokenizer:
    """One for each worker process, so that its memory outlives a task."""
    return Tokenizer(vocabulary)


def tokenised_pieces(docs: DataFrame, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                     vocabulary_path: str | None = None) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: the id, ``piece`` from 0, ``start``
    (tokens before it), ``length`` and ``tokens`` (unsigned little-endian 32-bit
    ids). A document ends with token 0; a null text counts as empty, so it has
    just that one. Only the first piece of a longer document may be short."""
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [END_OF_TEXT]).tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                rows, pieces, starts, tokens = [], [], [], []
                for row, text in enumerate(batch["text"]):
                    found = tokenizer.encode(text.as_py() or "") + end
                    size = len(found) // 4
                    first = size % capacity or capacity
                    bounds = [0, *range(first, size + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        tokens.append(found[4 * a:4 * b])
                yield pa.record_batch({
                    "id": batch["id"].take(pa.array(rows, pa.int64())), "piece": pa.array(pieces, pa.int32()),
                    "start": pa.array(starts, pa.int64()), "length": pa.array([len(t) // 4 for t in tokens], pa.int32()),
                    "tokens": pa.array(tokens, pa.binary())})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start bigint, length int, tokens binary")
            .withColumnRenamed("id", id_col))


def sweep(sizes: np.ndarray, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair pieces with gaps, both given in ascending order of size (of equal
    sizes, pieces first): each gap takes the last piece before it that is still
    waiting. Returns the positions of the pieces and of their gaps."""
    waiting, pieces, gaps = [], [], []
    for i, gap in enumerate(is_gap.tolist()):
        if not gap:
            waiting.append(i)
        elif waiting:
            pieces.append(waiting.pop())
            gaps.append(i)
    return np.array(pieces, np.int64), np.array(gaps, np.int64)


def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's part of a round: repeats the sweep over its own range for as
    long as shrunken gaps still find a piece there."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return
    table = pa.Table.from_batches(found)
    item, length, sequence, gap = (table[c].to_numpy() for c in ("piece_id", "length", "sequence_id", "gap"))
    pieces, gaps = np.flatnonzero(item >= 0), np.flatnonzero(item < 0)
    gap = gap.copy()
    while len(pieces) and len(gaps):
        order = np.concatenate([pieces, gaps])
        is_gap = np.arange(len(order)) >= len(pieces)
        size = np.where(is_gap, gap[order], length[order])
        rank = np.lexsort((is_gap, size))
        placed, taken = sweep(size[rank], is_gap[rank])
        if not len(placed):
            break
        placed, taken = order[rank[placed]], order[rank[taken]]
        yield pa.record_batch({"piece_id": item[placed], "length": length[placed], "sequence_id": sequence[taken],
                               "gap": gap[taken]})
        gap[taken] -= length[placed]
        pieces = np.setdiff1d(pieces, placed, assume_unique=True)
        gaps = gaps[gap[gaps] > 0]
    left = np.concatenate([pieces, gaps])
    yield pa.record_batch({"piece_id": item[left], "length": length[left], "sequence_id": sequence[left],
                           "gap": gap[left]})


def pack(pieces: DataFrame, capacity: int, id_col: str, length_col: str = "length") -> DataFrame:
    """Place every piece in a sequence of ``capacity`` tokens: ``piece_id``,
    ``sequence_id`` and ``offset``. Ids must be unique, whole and not negative;
    lengths from 1 to ``capacity``. A sequence is named after the piece that
    opened it; its pieces lie there without gaps from 0.

    The state of a round is a written table of narrow rows. A row with a piece
    and a sequence is placed, one without a sequence waits, one without a piece
    (-1) is a gap.
    """
    none = F.lit(-1).cast("bigint")
    state = pieces.select(F.col(id_col).cast("bigint").alias("piece_id"), F.col(length_col).cast("int").alias("length"),
                          none.alias("sequence_id"), F.lit(0).alias("gap"))
    is_gap, waits = F.col("piece_id") < 0, F.col("sequence_id") < 0
    placed, dry, mixed = [], True, False
    while True:
        # At most one row for each length, whatever the number of pieces.
        kind = F.when(is_gap, "gap").when(waits, "waits").otherwise("placed")
        tally = state.groupBy(kind.alias("kind"), F.when(waits, F.col("length")).alias("length")).count().collect()
        waiting = sorted(((r["length"], r["count"]) for r in tally if r["kind"] == "waits"), reverse=True)
        rows = {k: sum(r["count"] for r in tally if r["kind"] == k) for k in ("gap", "waits", "placed")}
        if placed:
            placed.append(state.where(~waits & ~is_gap).select(
                "piece_id", "sequence_id", (F.lit(capacity) - F.col("gap")).alias("offset")))
        if not waiting and placed:
            break
        # A gap below the shortest waiting piece stays as it is.
        state = state.where(is_gap & (F.col("gap") >= (waiting[-1][0] if waiting else 0)) | waits)
        stalled = rows["placed"] * 50 < rows["waits"]
        dry, mixed = dry or stalled and mixed, stalled and not mixed and not dry
        if dry:
            opens = waits & ((F.col("length") > _opening_length(waiting, capacity))
                             | (F.col("length") == (waiting[0][0] if waiting else 0)))
            first = state.where(opens)
            placed.append(first.select("piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).alias("offset")))
            gaps = first.select(none.alias("piece_id"), F.lit(0).alias("length"), F.col("piece_id").alias("sequence_id"),
                                (F.lit(capacity) - F.col("length")).cast("int").alias("gap"))
            state = state.where(~opens).unionByName(gaps.where("gap > 0"))
        ranges = 1 + (rows["gap"] + rows["waits"]) // ROWS_PER_RANGE
        dry = ranges == 1  # one task has tried every pair
        size = F.when(is_gap, F.col("gap")).otherwise(F.col("length"))
        spread = F.xxhash64("piece_id", "sequence_id")
        dealt = (state.coalesce(1) if dry else state.repartition(ranges, spread) if mixed
                 else state.repartitionByRange(ranges, size, spread))
        state = staged(dealt.mapInArrow(match, STATE), "packing-round")
    return reduce(DataFrame.unionByName, placed).withColumn("offset", F.col("offset").cast("bigint"))


def _opening_length(waiting: list[tuple[int, int]], capacity: int) -> int:
    """Open a sequence for every piece longer than this: as many as all waiting
    pieces would fill, and for any two of which a sequence has no room."""
    needed = sum(length * n for length, n in waiting) / capacity
    for length, n in waiting:
        needed -= n
        if needed < 0:
            return min(length, capacity // 2)
    return 0
