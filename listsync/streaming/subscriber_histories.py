"""Keeping subscribers' order histories current as orders and their lines arrive.

Two streams follow one another. The first joins orders with their lines, whichever
arrives first, and writes each pair once. The second gathers the pairs of each
subscribing customer; Spark keeps the history so far beside the checkpoint, and a
micro-batch writes the whole histories of only those customers that it adds to. Each
run ends by writing the subscribers' records, with the histories they have then, into
a new snapshot of the list.

Lines wait for their order without limit, since nothing says how late it may come.
With much data, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider, which keeps what waits on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from listsync import schemas
from listsync.config import ExportConfig
from listsync.operators.feeds import latest_per_email
from listsync.operators.filters import confirmed_subscribers
from listsync.operators.subscribers import (attach_history, collect_history, subscriber_receivers_without_history,
                                            subscribing_orders)
from listsync.operators.sync import merge_receivers
from listsync.sources.shop import ShopTables
from listsync.streaming.commits import fold_batches, run_batches, stream_of

HISTORIES = T.StructType([T.StructField("customer_id", T.LongType(), True), T.StructField("orders", schemas.ORDER_ITEMS, True)])


def current_histories(spark: SparkSession, orders_path: str, lines_path: str, subscribers: DataFrame, state_dir: str,
                      config: ExportConfig, max_files_per_trigger: int | None = None) -> DataFrame:
    """The history of each subscribing customer over all orders and lines that
    have arrived."""
    orders = stream_of(spark, schemas.SHOP_ORDERS, orders_path, max_files_per_trigger)
    lines = stream_of(spark, schemas.SHOP_ORDER_LINES, lines_path, max_files_per_trigger)
    pairs, path = subscribing_orders(orders, confirmed_subscribers(subscribers)).join(lines, "order_id"), f"{state_dir}/pairs"
    (pairs.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{state_dir}/pairs-checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    run_batches(collect_history(stream_of(spark, pairs.schema, path), config.currency, config.store_name), state_dir)
    return fold_batches(spark, state_dir, HISTORIES, ["customer_id"])


def order_stream_subscriber_sync(spark: SparkSession, orders_path: str, lines_path: str, shop: ShopTables, target: DataFrame,
                                 state_dir: str, config: ExportConfig, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file of orders and lines that has arrived, then stop, and return
    the target with the subscribers' records and histories in its group.
    ``state_dir`` keeps the progress for the next run."""
    histories = current_histories(spark, orders_path, lines_path, shop.subscribers, state_dir, config, max_files_per_trigger)
    records = latest_per_email(subscriber_receivers_without_history(shop.subscribers, shop.customers, shop.addresses,
                                                                    shop.countries, config))
    return merge_receivers(target, attach_history(records, histories), config.require_group())
