"""The buyer feed: one contact record per shop account that bought something.

Plan: orders (guests dropped early, optional relay-order filter) and their
best line per order -> one aggregation by customer that picks the
representative line and counts valid orders together -> inner join to the
accounts that may be mailed -> one projection building the record. The
record's e-mail and address come from the representative order, as typed at
checkout, not from the account. The buyer feed is not a consent list: it
ignores subscriptions entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.config import ExportConfig
from listsync.functions.text import latin1
from listsync.functions.time import epoch_seconds
from listsync.operators.filters import exclude_marketplace_accounts, exclude_marketplace_orders
from listsync.operators.orders import ORDER_FIELDS, representative_orders

GUEST_ID = 0


def eligible_accounts(customers: DataFrame, relay_text: str) -> DataFrame:
    """Accounts a buyer record may come from (e-mail present, not a relay)."""
    return exclude_marketplace_accounts(customers, relay_text).select(
        "customer_id", "created_at", "gender", "birth_date")


def buyer_activation(valid_orders: str, as_of: int) -> list:
    """active, activated and deactivated from the number of valid orders:
    exactly one of activated and deactivated is 0, the other the run's clock."""
    active = F.col(valid_orders) > 0
    return [active.alias("active"),
            F.when(active, F.lit(as_of)).otherwise(F.lit(0)).cast("bigint").alias("activated"),
            F.when(active, F.lit(0)).otherwise(F.lit(as_of)).cast("bigint").alias("deactivated")]


def buyer_attributes() -> F.Column:
    """The buyer's eight attributes: names and address from the representative
    order (Latin-1 text decoded), gender and birth date from the account,
    verbatim. Every key is present, even with a null value."""
    return F.create_map(
        F.lit("vorname"), latin1("first_name"),
        F.lit("nachname"), latin1("last_name"),
        F.lit("m__nnlich_weiblich"), F.col("gender_account"),
        F.lit("geburtsdatum"), F.col("birth_date"),
        F.lit("ort"), latin1("city"),
        F.lit("street"), latin1("street"),
        F.lit("zip"), F.col("zip"),
        F.lit("country"), latin1("country"))


def buyers_base(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                config: ExportConfig, order_fields: list[str] = tuple(ORDER_FIELDS)) -> DataFrame:
    """Representative order and line, valid-order count and account fields of
    every buyer that gets a record. Text columns are still raw bytes; only
    ``order_fields`` of the representative order are read."""
    real = orders.where(F.col("customer_id") != GUEST_ID)
    if config.filter_order_email:
        chosen_from = exclude_marketplace_orders(real, config.relay_text, True)
        rep = representative_orders(chosen_from, lines, config.pick,
                                    config.cancelled_status_id, count_orders=real,
                                    order_fields=order_fields)
    else:
        rep = representative_orders(real, lines, config.pick, config.cancelled_status_id,
                                    order_fields=order_fields)
    accounts = eligible_accounts(customers, config.relay_text).withColumnRenamed(
        "gender", "gender_account")
    return rep.join(accounts, "customer_id", "inner")


def buyer_records(base: DataFrame, config: ExportConfig) -> DataFrame:
    """Shape :func:`buyers_base` rows into receiver records."""
    return base.select(
        F.lit("buyer").alias("feed"), "customer_id", "email",
        epoch_seconds("created_at", config.source_timezone).alias("registered"),
        *buyer_activation("valid_orders", config.as_of),
        F.lit(config.store_name).alias("source"),
        buyer_attributes().alias("attributes"),
        F.array(F.struct(
            F.col("order_id"), F.col("product_id"), latin1("product_name").alias("product"),
            F.col("price"), F.lit(config.currency).alias("currency"),
            F.col("quantity").alias("amount"), F.lit(config.store_name).alias("source"))
        ).alias("orders"),
    ).select("feed", "customer_id", "email", "registered", "activated", "deactivated",
             "active", "source", "attributes", "orders")


def buyer_receivers(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                    config: ExportConfig) -> DataFrame:
    """The buyer feed, with the working column ``feed`` = 'buyer'."""
    return buyer_records(buyers_base(orders, lines, customers, config), config)
