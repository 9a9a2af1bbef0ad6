"""Combining the feeds and reducing them to one record per e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync import schemas
from listsync.functions.text import is_blank


def union_feeds(buyers: DataFrame | None, subscribers: DataFrame | None) -> DataFrame:
    """The enabled feeds appended, buyers first, duplicates kept."""
    parts = [df.select(*schemas.RECEIVER_COLUMNS) for df in (buyers, subscribers) if df is not None]
    if not parts:
        raise ValueError("at least one feed must be enabled")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def winner_key() -> F.Column:
    """Precedence of records sharing an e-mail, greatest first: a subscriber
    record over a buyer record, then the later registration (an unknown one
    loses), then the greater customer id. This is the record a sequence of
    whole-record upserts leaves behind."""
    return F.struct((F.col("feed") == "subscriber").alias("subscriber"),
                    F.col("registered").isNotNull().alias("known"),
                    F.col("registered").alias("registered"),
                    F.col("customer_id").alias("customer_id"))


def latest_per_email(receivers: DataFrame) -> DataFrame:
    """One record per e-mail, compared verbatim; null and blank e-mails are
    skipped. ``max_by`` aggregates map-side first, so an e-mail shared by a
    huge number of records is reduced inside each map task."""
    record = F.struct(*[F.col(c) for c in schemas.RECEIVER_COLUMNS if c != "email"])
    return (receivers.where(~is_blank("email"))
            .groupBy("email").agg(F.max_by(record, winner_key()).alias("r"))
            .select(*[F.col("email") if c == "email" else F.col(f"r.{c}").alias(c)
                      for c in schemas.RECEIVER_COLUMNS]))
