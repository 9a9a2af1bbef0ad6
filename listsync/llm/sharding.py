"""Shards by jump consistent hashing.

The shard depends on nothing but the key and the number of shards, so rows
need no table of shards or ranges, and when one shard is appended only the
rows that move into it change place (Lamping and Veach, 2014).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from listsync.operators.ranking import number_rows


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in ``[0, shards)`` of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = jump[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        step = ((state[live] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[live] = ((shard[live] + 1) * (float(1 << 31) / step)).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be positive")

    @F.arrow_udf("int")
    def place(hashed: pa.Array) -> pa.Array:
        keys = hashed.to_numpy(zero_copy_only=False).view(np.uint64)
        return pa.array(jump_hash(keys, shards), pa.int32())

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, counted from 0
    without gaps in the order of the key. Rows with equal keys share a shard
    and take neighbouring slots. Columns of these names are replaced."""
    placed = rows.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), shards))
    return (number_rows(placed, [key], within=["shard"], position="slot")
            .withColumn("slot", F.col("slot") - 1))


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` to ``path``, a new folder with one sub-folder a shard."""
    rows.drop("shard").withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)
