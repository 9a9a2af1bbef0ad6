"""Keeping the buyer feed in step as orders arrive.

The feed is built from the stream of orders by the same plan as from a whole table.
Its one aggregation by customer (valid orders, representative order) is a streaming
one: Spark keeps each customer's state beside the checkpoint, so no order is read
twice, and a micro-batch only touches the customers that it holds orders of. Their
records are written anew, and each run ends by folding them into the feed, a table
of one record per buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from listsync import schemas
from listsync.config import ExportConfig
from listsync.operators.buyers import buyer_receivers
from listsync.streaming.commits import fold_batches, run_batches, stream_of

FEED = T.StructType([f for f in schemas.RECEIVER.fields if f.name != "feed"])


def order_stream_buyer_sync(spark: SparkSession, orders_path: str, lines: DataFrame, customers: DataFrame,
                            state_dir: str, config: ExportConfig, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order file available at ``orders_path``, then stop, and
    return the feed. ``state_dir`` keeps the progress for the next run."""
    orders = stream_of(spark, schemas.SHOP_ORDERS, orders_path, max_files_per_trigger)
    run_batches(buyer_receivers(orders, lines, customers, config).select(*FEED.names), state_dir)
    return fold_batches(spark, state_dir, FEED, ["customer_id"])
