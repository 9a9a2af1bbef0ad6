"""Finding and collapsing stretches of text that repeat with a fixed period.

A run is a stretch of words that repeats a block of ``period`` words at least four
times and can't be extended. Each of its words therefore occurs four times in it.
Words that occur more rarely in a text are in no run and split it into segments;
there the same holds again, until no segment has a rare word. Ordinary text mostly
falls apart that way. The segments that are left are scanned lag by lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LEAST_REPEATS, LEAST_LENGTH = 4, 6
# Characters of text that are split into words at once, or one longer text.
TOGETHER = 500_000
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def segments(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch that may hold runs. ``ids`` has a number for
    each word; a negative one ends a text."""
    at = np.flatnonzero(ids >= 0)
    while len(at):
        part = np.cumsum(np.diff(at, prepend=at[0]) != 1) - 1
        _, which, often = np.unique(part * (ids.max() + 1) + ids[at], return_inverse=True, return_counts=True)
        rare = often[which] < LEAST_REPEATS
        sizes, split = np.bincount(part), np.bincount(part, rare) > 0
        starts = at[np.cumsum(sizes) - sizes]
        whole = ~split & (sizes >= LEAST_LENGTH)
        yield from zip(starts[whole].tolist(), (starts + sizes)[whole].tolist())
        at = at[split[part] & ~rare]


def _agree(one: np.ndarray, other: np.ndarray) -> int:
    """How many of the first elements are equal."""
    at, size = 0, 64
    while at < len(one):
        differ = np.flatnonzero(one[at:at + size] != other[at:at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return len(one)


def scan(ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of all runs of a segment.

    A run of period q holds four words in a row whose positions are multiples of q,
    and these are equal. So only every q-th word is read for lag q, and all lags
    together take little longer than one reading of the segment for each doubling
    of its length. What lies within a run of a smaller period is left out: q isn't
    its smallest period.
    """
    covered = np.zeros(len(ids), np.int64)  # where the furthest run found at each place ends
    for period in range(1, len(ids) // LEAST_REPEATS + 1):
        every = ids[::period]
        same = every[1:] == every[:-1]
        places = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * period
        if len(places):
            places = places[covered[places] < places + 2 * period]
        for ahead in range(1, min(period, 20)):
            if not len(places):
                break
            places = places[ids[places + ahead] == ids[places + ahead + period]]
        done = 0
        for place in places.tolist():
            if place < done:
                continue
            start = place - _agree(ids[:place][::-1], ids[period:place + period][::-1])
            done = place + _agree(ids[place:len(ids) - period], ids[place + period:])
            end = done + period
            if end - start >= max(LEAST_LENGTH, LEAST_REPEATS * period) and covered[start] < end:
                covered[start:end] = np.maximum(covered[start:end], end)
                yield start, end - start, period


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words, by start and then period."""
    numbers = defaultdict(count().__next__)
    ids = np.full(sum(map(len, texts)) + len(texts), -1, np.int64)
    begins, at = [], 0
    for words in texts:
        ids[at:at + len(words)] = [*map(numbers.__getitem__, words)]
        begins.append(at)
        at += len(words) + 1
    found = [[] for _ in texts]
    for start, end in segments(ids):
        text = int(np.searchsorted(begins, start, "right")) - 1
        found[text] += [(start - begins[text] + s, length, period) for s, length, period in scan(ids[start:end])]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame, text_col: str = "text", into: str = "periodic") -> DataFrame:
    """``docs`` with a struct of ``runs`` (start counted in words from 0, length and
    smallest period, by start and then period) and ``collapsed``, the text with its
    words joined by one space and only the first period of each run.

    Words are set apart by ASCII white space and compared exactly. A run has at least
    six words and four periods. A null or blank text has no runs and an empty
    collapsed text; a column named ``into`` is replaced. Whole texts are read,
    whatever their length.
    """
    @F.arrow_udf(FOUND)
    def periodic(texts: pa.Array) -> pa.Array:
        runs, kept, waiting, size = [], [], [], 0
        for i, text in enumerate(texts):
            text = text.as_py() or ""
            waiting.append(text.encode().split())
            size += len(text)
            if size >= TOGETHER or i == len(texts) - 1:
                found = runs_of(waiting)
                runs += found
                kept += map(collapsed, waiting, found)
                waiting, size = [], 0
        numbers = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
        offsets = np.cumsum([0, *map(len, runs)])
        fields = pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn(into, periodic(F.col(text_col)))
