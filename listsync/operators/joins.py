"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting only when it provably has at most
    ``max_rows`` rows; a larger table is returned unmarked, so the join falls
    back to a shuffle join (or to adaptive execution's own runtime choice).

    The check reads at most ``max_rows + 1`` rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
