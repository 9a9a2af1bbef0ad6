"""A series of exports on given dates, as a scheduler runs them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from listsync.config import ExportConfig
from listsync.operators.filters import confirmed_subscribers
from listsync.operators.subscribers import order_history, subscriber_order_lines
from listsync.operators.sync import merge_receivers, write_snapshot
from listsync.plans.export import receivers
from listsync.sources.shop import ShopTables


class ShopBefore(ShopTables):
    """The shop as it stood at a moment of shop time: without later orders and
    subscriptions. Those of unknown time are kept."""

    def __init__(self, shop: ShopTables, moment: dt.date):
        super().__init__(shop.spark, shop.location)
        self.moment = dt.datetime.combine(moment, dt.time())

    def _read(self, name: str) -> DataFrame:
        time = {"shop_orders": "purchased_at", "shop_subscribers": "subscribed_at"}.get(name)
        table = super()._read(name)
        if time is None:
            return table
        return table.where(self.includes(F.col(time)))

    def includes(self, time: Column) -> Column:
        return time.isNull() | (time < F.lit(self.moment).cast("timestamp_ntz"))


def _histories(shop: ShopTables, path: str, config: ExportConfig) -> Callable[[ShopBefore], DataFrame | None]:
    """The subscribers' order history at any moment up to that of ``shop``. Order
    lines are joined and sorted once, into ``path``; an earlier history is a part
    of the last."""
    if not config.include_subscribers:
        return lambda earlier: None
    subscriber_order_lines(shop.orders, shop.lines, confirmed_subscribers(shop.subscribers)).write.parquet(path)
    collected = shop.spark.read.parquet(path)
    return lambda earlier: order_history(collected, config.currency, config.store_name, earlier.includes)


def scheduled_exports(shop: ShopTables, target: DataFrame, target_path: str, out_dir: str, dates: list[dt.date],
                      config: ExportConfig) -> DataFrame:
    """Export once for each date, each run into the snapshot that the one
    before wrote, and report every group of every new snapshot.

    An export deletes nothing, so a group's new receivers are the difference
    of its sizes."""
    group, reports = config.require_group(), []
    history = _histories(ShopBefore(shop, max(dates)), f"{out_dir}/order-lines", config)
    before = target.groupBy("group_id").agg(F.count("*").alias("had"))
    for date in sorted(dates):
        path, earlier = f"{out_dir}/{date:%Y-%m-%d}", ShopBefore(shop, date)
        write_snapshot(merge_receivers(target, receivers(earlier, config, history(earlier)), group), path,
                       [target_path], ["written"])
        target, target_path = shop.spark.read.parquet(path), path
        sizes = target.groupBy("group_id").agg(
            F.count("*").alias("receivers"), F.count_if("written").alias("written"), F.count("receiver_id").alias("with_id"),
            F.sum(F.coalesce(F.size("orders"), F.lit(0))).alias("order_items"))
        added = F.col("receivers") - F.coalesce("had", F.lit(0))
        reports.append(sizes.join(before, "group_id", "left").select(
            F.lit(date).alias("run_date"), "group_id", "receivers", added.alias("added"),
            (F.col("written") - added).alias("replaced"), "with_id", "order_items"))
        before = sizes.select("group_id", F.col("receivers").alias("had"))
    return reduce(DataFrame.unionByName, reports)
