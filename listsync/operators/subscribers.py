"""The subscriber feed: one contact record per confirmed subscription, with
the customer's whole order history and default-address profile.

Guests share customer id 0 and may be a large share of all subscriptions.
They are split off before the joins by customer id (they match nothing
there), so no join task receives all guests under one key. The order history
is built only for customers who have a confirmed subscription: orders are
semi-joined to those ids before the lines are joined and collected, so a
wholesale account that never subscribed is never collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from listsync import schemas
from listsync.config import ExportConfig
from listsync.functions.keys import asc_nulls_last
from listsync.functions.text import latin1
from listsync.functions.time import epoch_seconds
from listsync.operators.filters import confirmed_subscribers, exclude_marketplace_accounts
from listsync.operators.joins import broadcast_if_small
from listsync.operators.ranking import number_rows

GUEST_ID = 0
COUNTRY_BROADCAST_ROWS = 100_000
HISTORY_ORDER = ["purchased_at", "order_id", "product_id", "price", "quantity", "product_name"]
PROFILE_COLUMNS = ["gender", "company", "street", "city", "zip", "country_id", "country_name"]


def _member(col="customer_id"):
    return F.col(col).isNotNull() & (F.col(col) != GUEST_ID)


def subscriber_order_history(orders: DataFrame, lines: DataFrame, confirmed: DataFrame,
                             currency: str, store: str) -> DataFrame:
    """Per subscribing customer (id not 0 or null), every line of every order,
    any status, as order items sorted by purchase time, order id, product id,
    price, quantity and product name, ascending with nulls last."""
    return order_history(subscriber_order_lines(orders, lines, confirmed), currency, store)


def subscriber_order_lines(orders: DataFrame, lines: DataFrame, confirmed: DataFrame) -> DataFrame:
    """The lines of :func:`subscriber_order_history` before they are shaped into
    order items (see :func:`collect_lines`)."""
    l = lines.select("order_id", "product_id", "product_name", "price", "quantity")
    return collect_lines(subscribing_orders(orders, confirmed).join(l, "order_id", "inner"))


def subscribing_orders(orders: DataFrame, confirmed: DataFrame) -> DataFrame:
    """The orders of customers (id not 0 or null) with a confirmed subscription."""
    ids = confirmed.where(_member()).select("customer_id")
    return (orders.where(_member()).select("order_id", "customer_id", "purchased_at")
            .join(ids, "customer_id", "left_semi"))


def collect_history(order_lines: DataFrame, currency: str, store: str) -> DataFrame:
    """Per customer, all given orders with their lines as a sorted list of order
    items. Also works on a stream."""
    return order_history(collect_lines(order_lines), currency, store)


def collect_lines(order_lines: DataFrame) -> DataFrame:
    """Per customer, the sorted keys of all given order lines as ``entries``.

    Only the sort key is collected: it holds every value an item needs, so the
    partial lists carry each field once and no constant text; items are shaped
    after sorting."""
    return order_lines.groupBy("customer_id").agg(F.sort_array(F.collect_list(asc_nulls_last(*HISTORY_ORDER))).alias("entries"))


def order_history(collected: DataFrame, currency: str, store: str,
                  keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """The order items of :func:`collect_lines`, by default all, else those whose
    purchase time ``keep`` accepts."""
    entries = F.filter("entries", lambda e: keep(e["v0"])) if keep else F.col("entries")
    item = lambda e: F.struct(
        e["v1"].alias("order_id"), e["v2"].alias("product_id"), latin1(e["v5"]).alias("product"),
        e["v3"].alias("price"), F.lit(currency).alias("currency"), e["v4"].alias("amount"),
        F.lit(store).alias("source"))
    return collected.select("customer_id", F.transform(entries, item).alias("orders"))


def subscriber_order_items(orders: DataFrame, lines: DataFrame, confirmed: DataFrame,
                           currency: str, store: str) -> DataFrame:
    """The same history as :func:`subscriber_order_history`, one row per
    order item with its 1-based ``position`` in the customer's history.

    No customer's history is gathered in one place: rows are range
    partitioned by customer and history order, so the history of a customer
    holding a large share of all lines is spread over many tasks and numbered
    there. Use this form to store, page or send very long histories."""
    l = lines.select("order_id", "product_id", "product_name", "price", "quantity")
    numbered = number_rows(subscribing_orders(orders, confirmed).join(l, "order_id", "inner"), HISTORY_ORDER,
                           within=["customer_id"])
    return numbered.select("customer_id", "position", "order_id", "product_id",
                           latin1("product_name").alias("product"), "price",
                           F.lit(currency).alias("currency"), F.col("quantity").alias("amount"),
                           F.lit(store).alias("source"))


def country_name_lookup(addresses: DataFrame, countries: DataFrame) -> DataFrame:
    """Each address with the name of its country; null when the id is null,
    0 or unknown. The country table is broadcast only below a checked size."""
    c = countries.select("country_id", "country_name")
    return addresses.join(broadcast_if_small(c, COUNTRY_BROADCAST_ROWS), "country_id", "left")


def subscriber_profiles(customers: DataFrame, addresses: DataFrame, countries: DataFrame,
                        relay_text: str) -> DataFrame:
    """Per account that may be mailed, its gender and its default address,
    which must belong to the same account; accounts whose default address is
    missing or foreign have no profile."""
    acc = exclude_marketplace_accounts(customers, relay_text).select(
        "customer_id", "gender", "default_address_id")
    addr = country_name_lookup(
        addresses.select("address_id", F.col("customer_id").alias("owner_id"), "company",
                         "street", "city", "zip", "country_id"), countries)
    prof = acc.join(addr, (acc["customer_id"] == addr["owner_id"])
                    & (acc["default_address_id"] == addr["address_id"]), "inner")
    return prof.select("customer_id", *PROFILE_COLUMNS, F.lit(True).alias("has_profile"))


def _with_history_and_profile(confirmed, history, profiles):
    members = (confirmed.where(_member())
               .join(history, "customer_id", "left")
               .join(profiles, "customer_id", "left"))
    guests = confirmed.where(~_member() | F.col("customer_id").isNull()).select(
        "*", F.lit(None).cast(schemas.ORDER_ITEMS).alias("orders"),
        *[F.lit(None).cast(profiles.schema[c].dataType).alias(c) for c in PROFILE_COLUMNS],
        F.lit(None).cast("boolean").alias("has_profile"))
    u = members.unionByName(guests)
    return u.withColumn("orders", F.coalesce("orders", F.array().cast(schemas.ORDER_ITEMS))) \
            .withColumn("has_profile", F.coalesce("has_profile", F.lit(False)))


def subscriber_base(subscribers: DataFrame, orders: DataFrame, lines: DataFrame,
                    customers: DataFrame, addresses: DataFrame, countries: DataFrame,
                    config: ExportConfig, with_history: bool = True) -> DataFrame:
    """Confirmed subscriptions with their order history (``orders``, never
    null) and profile columns (null without a profile)."""
    confirmed = confirmed_subscribers(subscribers)
    profiles = subscriber_profiles(customers, addresses, countries, config.relay_text)
    if with_history:
        history = subscriber_order_history(orders, lines, confirmed, config.currency,
                                           config.store_name)
    else:
        history = confirmed.limit(0).select("customer_id",
                                            F.lit(None).cast(schemas.ORDER_ITEMS).alias("orders"))
    return _with_history_and_profile(confirmed, history, profiles)


def subscriber_attributes() -> F.Column:
    """The subscriber's eight attributes: names from the subscription,
    verbatim; gender, company, address and country name from the profile."""
    return F.create_map(
        F.lit("firstname"), F.col("first_name"), F.lit("lastname"), F.col("last_name"),
        F.lit("geschlecht"), F.col("gender"), F.lit("company"), F.col("company"),
        F.lit("country"), F.col("country_name"), F.lit("city"), F.col("city"),
        F.lit("street"), F.col("street"), F.lit("zip"), F.col("zip"))


def subscriber_records(base: DataFrame, config: ExportConfig) -> DataFrame:
    """Shape :func:`subscriber_base` rows into receiver records: registered and
    activated are the subscription time, active and deactivated are null."""
    registered = epoch_seconds("subscribed_at", config.source_timezone)
    return base.select(
        F.lit("subscriber").alias("feed"), "customer_id", "email",
        registered.alias("registered"), registered.alias("activated"),
        F.lit(None).cast("bigint").alias("deactivated"), F.lit(None).cast("boolean").alias("active"),
        F.lit(config.store_name).alias("source"), subscriber_attributes().alias("attributes"),
        "orders")


def subscriber_receivers(subscribers, orders, lines, customers, addresses, countries,
                         config: ExportConfig) -> DataFrame:
    """The subscriber feed, with the working column ``feed`` = 'subscriber'."""
    return subscriber_records(subscriber_base(subscribers, orders, lines, customers, addresses,
                                              countries, config), config)


def subscriber_receivers_without_history(subscribers, customers, addresses, countries,
                                         config: ExportConfig) -> DataFrame:
    """The subscriber feed with every ``orders`` list empty, for reducing the
    feeds per e-mail before histories are attached (see
    :func:`attach_history`)."""
    return subscriber_records(subscriber_base(subscribers, None, None, customers, addresses,
                                              countries, config, with_history=False), config)


def attach_history(records: DataFrame, history: DataFrame) -> DataFrame:
    """Give the subscriber records of customers (id not 0 or null) their
    order history from :func:`subscriber_order_history`; every other record
    is unchanged.

    Which record wins an e-mail never depends on the history, so reducing
    the feeds first and attaching histories to the winners moves each history
    through one shuffle fewer, and never moves the histories of records that
    lose. Guest records are split off before the join, so they do not all
    meet in the task of id 0."""
    member_sub = (F.col("feed") == "subscriber") & _member()
    subs = (records.where(member_sub).drop("orders").join(history, "customer_id", "left")
            .withColumn("orders", F.coalesce("orders", F.array().cast(schemas.ORDER_ITEMS))))
    return records.where(~member_sub).unionByName(subs.select(*records.columns))
