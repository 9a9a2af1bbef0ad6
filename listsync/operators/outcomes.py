"""What became of every contact in an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.config import ExportConfig
from listsync.functions.text import contains_ignore_case, is_blank
from listsync.functions.time import epoch_seconds
from listsync.operators.buyers import GUEST_ID
from listsync.operators.feeds import winner_key
from listsync.operators.filters import exclude_marketplace_orders
from listsync.operators.orders import representative_orders
from listsync.workspace import shared_dir

COLUMNS = ["feed", "customer_id", "email", "registered", "outcome"]


def subscriber_contacts(subscribers: DataFrame, config: ExportConfig) -> DataFrame:
    """Every subscription; ``outcome`` says why it gives no record, if it doesn't."""
    confirmed = F.coalesce(F.col("mail_status") == 1, F.lit(False))
    return subscribers.select(
        F.lit("subscriber").alias("feed"), "customer_id", "email",
        epoch_seconds("subscribed_at", config.source_timezone).alias("registered"),
        F.when(~confirmed, "not_confirmed").alias("outcome"))


def buyer_contacts(orders: DataFrame, lines: DataFrame, customers: DataFrame, config: ExportConfig) -> DataFrame:
    """The same for every customer id in the orders, with the representative
    order's e-mail."""
    chosen = representative_orders(exclude_marketplace_orders(orders, config.relay_text, config.filter_order_email),
                                   lines, config.pick, order_fields=["email"]).select("customer_id", "order_id", "email")
    accounts = customers.select("customer_id", "created_at", F.lit(True).alias("known"),
                                F.coalesce(~contains_ignore_case("email", config.relay_text), F.lit(False)).alias("may_be_mailed"))
    found = orders.select("customer_id").distinct().join(chosen, "customer_id", "left").join(accounts, "customer_id", "left")
    return found.select(
        F.lit("buyer").alias("feed"), "customer_id", "email",
        epoch_seconds("created_at", config.source_timezone).alias("registered"),
        F.when(F.col("order_id").isNull(), "no_lines")
         .when((F.col("customer_id") == GUEST_ID) | F.col("known").isNull(), "no_account")
         .when(~F.col("may_be_mailed"), "account_email").alias("outcome"))


def export_outcomes(contacts: DataFrame) -> DataFrame:
    """One row for each contact: 'exported', or why not. Of all contacts with an
    e-mail, compared verbatim, the one whose record wins is exported, and of equal
    ones exactly one; the others are 'superseded'.

    The rows are numbered and kept first. Reducing them by e-mail then yields the
    numbers of the winners, and only these meet the rows again, so that no task
    receives all rows of an e-mail that many share."""
    shared_dir(contacts.sparkSession)
    kept = (contacts.withColumn("outcome", F.coalesce("outcome", F.when(is_blank("email"), "blank_email")))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True))
    winners = (kept.where(F.col("outcome").isNull()).groupBy("email")
               .agg(F.max(F.struct(winner_key().alias("key"), "row")).alias("best"))
               .select("best.row", F.lit("exported").alias("won")))
    return kept.join(winners, "row", "left").select(
        "feed", "customer_id", "email", F.coalesce("outcome", "won", F.lit("superseded")).alias("outcome"))
