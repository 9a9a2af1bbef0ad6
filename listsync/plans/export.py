"""Export runs for one group of the target list."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync.config import ExportConfig
from listsync.functions.payload import receiver_payload
from listsync.operators.buyers import buyer_receivers
from listsync.operators.delivery import (Transport, classify_responses, deliver_in_rounds,
                                         export_summary, pending_requests, request_plan,
                                         stage_requests)
from listsync.operators.feeds import latest_per_email, union_feeds
from listsync.operators.ranking import assign_batches
from listsync.operators.filters import confirmed_subscribers
from listsync.operators.subscribers import (attach_history, subscriber_order_history,
                                            subscriber_receivers,
                                            subscriber_receivers_without_history)
from listsync.operators.sync import merge_receivers, write_snapshot
from listsync.sources.target import read_snapshot
from listsync.sources.shop import ShopTables


def feeds(shop: ShopTables, config: ExportConfig) -> DataFrame:
    """The enabled feeds appended (buyers first), duplicates kept."""
    b = (buyer_receivers(shop.orders, shop.lines, shop.customers, config)
         if config.include_buyers else None)
    s = (subscriber_receivers(shop.subscribers, shop.orders, shop.lines, shop.customers,
                              shop.addresses, shop.countries, config)
         if config.include_subscribers else None)
    return union_feeds(b, s)


def receivers(shop: ShopTables, config: ExportConfig, history: DataFrame | None = None) -> DataFrame:
    """The enabled feeds reduced to one record per e-mail. Subscriber
    histories are attached after the reduction, to the winning records
    only. A caller that has them already gives them as ``history``."""
    b = (buyer_receivers(shop.orders, shop.lines, shop.customers, config)
         if config.include_buyers else None)
    if not config.include_subscribers:
        return latest_per_email(union_feeds(b, None))
    s = subscriber_receivers_without_history(shop.subscribers, shop.customers, shop.addresses,
                                             shop.countries, config)
    if history is None:
        history = subscriber_order_history(shop.orders, shop.lines,
                                           confirmed_subscribers(shop.subscribers),
                                           config.currency, config.store_name)
    return attach_history(latest_per_email(union_feeds(b, s)), history)


def export_receivers(spark: SparkSession, shop_location: str, target: DataFrame,
                     target_path: str, out_path: str, config: ExportConfig) -> DataFrame:
    """Upsert the enabled feeds into ``config.group_id`` and write the whole
    new target as a snapshot at ``out_path`` (partitioned by group, never over
    ``target_path``). Returns the written snapshot."""
    group = config.require_group()
    shop = ShopTables(spark, shop_location)
    merged = merge_receivers(target, receivers(shop, config), group)
    write_snapshot(merged, out_path, reads_from=[target_path, shop_location])
    return read_snapshot(spark, out_path)


def planned_requests(shop: ShopTables, target: DataFrame, config: ExportConfig) -> DataFrame:
    """The upsert requests of an export, split into delivery batches."""
    group = config.require_group()
    rec = receivers(shop, config)
    return assign_batches(request_plan(rec, target, group), config.batch_size, config.buckets)


def export_receivers_rest(spark: SparkSession, shop_location: str, target: DataFrame,
                          log_path: str, config: ExportConfig,
                          transport_factory: Callable[[], Transport], senders: int) -> DataFrame:
    """Export through the service: plan requests against the target snapshot,
    send them in batches from ``senders`` parallel tasks, write the log once
    to ``log_path`` and summarise it. Returns the run's summary row with its
    requests, failures and outcome."""
    group = config.require_group()
    shop = ShopTables(spark, shop_location)
    requests = stage_requests(planned_requests(shop, target, config), f"{log_path}-requests")
    return export_summary(deliver_in_rounds(requests, group, transport_factory, senders, log_path), group)


def resume_delivery(shop: ShopTables, target: DataFrame, logged: DataFrame, log_path: str, config: ExportConfig,
                    transport_factory: Callable[[], Transport], senders: int) -> DataFrame:
    """Continue an export that stopped: send the planned requests that have no
    response in ``logged``, log them to ``log_path`` and return them."""
    group = config.require_group()
    pending = pending_requests(request_plan(receivers(shop, config), target, group), logged, group)
    requests = stage_requests(assign_batches(pending, config.batch_size, config.buckets), f"{log_path}-requests")
    deliver_in_rounds(requests, group, transport_factory, senders, log_path)
    return requests.select("email", "action", "method", "path", "attempts")


def responses(spark: SparkSession, log_path: str) -> DataFrame:
    """The classified responses of a written log."""
    return classify_responses(spark.read.parquet(log_path))


def write_receivers_json(rec: DataFrame, out_path: str) -> DataFrame:
    """Write one JSON document per receiver as JSON Lines text (UTF-8) and
    return the written lines as rows of email and payload."""
    rec.select(receiver_payload().alias("value")).write.mode("errorifexists").text(out_path)
    lines = rec.sparkSession.read.text(out_path)
    return lines.select(F.get_json_object("value", "$.email").alias("email"),
                        F.col("value").alias("payload"))
