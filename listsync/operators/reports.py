"""Reports over the shop tables, the feeds and the target list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.functions.text import contains_ignore_case, is_blank
from listsync.operators.filters import confirmed_subscribers


def marketplace_accounts_report(customers: DataFrame, orders: DataFrame,
                                subscribers: DataFrame, relay_text: str) -> DataFrame:
    """Accounts with a relay e-mail, with their number of orders (any status)
    and of confirmed subscriptions. Counts are aggregated before the joins,
    so a customer with a huge number of orders costs one row per map task."""
    relay = customers.where(F.col("email").isNotNull() & contains_ignore_case("email", relay_text)) \
        .select("customer_id", "email")
    n_orders = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    n_subs = confirmed_subscribers(subscribers).groupBy("customer_id").agg(
        F.count("*").alias("confirmed_subscriptions"))
    return (relay.join(n_orders, "customer_id", "left").join(n_subs, "customer_id", "left")
            .select("customer_id", "email",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("confirmed_subscriptions", F.lit(0)).cast("bigint")
                    .alias("confirmed_subscriptions")))


def feed_overlap(buyers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """E-mails (verbatim, not blank) carried by both feeds, with the number of
    records of each."""
    b = buyers.where(~is_blank("email")).groupBy("email").agg(F.count("*").alias("buyer_records"))
    s = subscribers.where(~is_blank("email")).groupBy("email").agg(
        F.count("*").alias("subscriber_records"))
    return b.join(s, "email", "inner").select("email", "buyer_records", "subscriber_records")


def unsubscribed_in_target(subscribers: DataFrame, target: DataFrame, group_id: str) -> DataFrame:
    """Group rows whose e-mail has shop subscriptions, none of them
    confirmed: the export neither removes nor deactivates them. Null and
    blank subscription e-mails match nothing."""
    status = (subscribers.where(~is_blank("email"))
              .groupBy("email").agg(F.max(F.col("mail_status") == 1).alias("_confirmed")))
    unconfirmed = status.where(~F.coalesce("_confirmed", F.lit(False))).select("email")
    g = target.where(F.col("group_id") == F.lit(group_id))
    return g.join(unconfirmed, "email", "left_semi").select("receiver_id", "email", "source", "active")


def email_key(col) -> F.Column:
    """An e-mail compared without regard to letter case or surrounding white
    space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def email_case_variants(records: DataFrame) -> DataFrame:
    """Addresses that reach the list under more than one spelling: per
    ``email_key`` with at least two verbatim e-mails among the (not blank)
    records, the number of spellings and of records. The verbatim e-mail is
    the list's key, so each spelling becomes a receiver of its own.

    Records are first counted per verbatim e-mail and then per key, both with
    map-side partial counts, so a spelling shared by a huge number of records
    costs one row per map task; spellings are counted, never collected."""
    per_email = records.where(~is_blank("email")).groupBy("email").agg(F.count("*").alias("_n"))
    return (per_email.groupBy(email_key("email").alias("email_key"))
            .agg(F.count("*").alias("variants"), F.sum("_n").cast("bigint").alias("records"))
            .where(F.col("variants") > 1))


def revoked_after_confirmation(subscribers: DataFrame) -> DataFrame:
    """E-mails (verbatim, not blank) with a confirmed subscription followed by
    a later one in another status: the person revoked or re-entered the
    opt-in, yet the export still sends the confirmed record.

    Per e-mail: the number of confirmed rows, the latest confirmed
    subscription time, and the latest non-confirmed subscription (time and
    status, the greater status on a tie of times) when it is later than every
    confirmed one. Rows with an unreadable time are counted but never
    compared. One aggregation by e-mail, partially aggregated before the
    shuffle."""
    confirmed = F.col("mail_status") == 1
    ts = F.col("subscribed_at")
    other = ~confirmed & ts.isNotNull()
    agg = (subscribers.where(~is_blank("email")).groupBy("email").agg(
        F.count_if(confirmed).alias("confirmed_rows"),
        F.max(F.when(confirmed, ts)).alias("last_confirmed_at"),
        F.max_by(F.when(other, F.struct(ts.alias("at"), F.col("mail_status").alias("status"))),
                 F.when(other, F.struct(ts, F.col("mail_status")))).alias("_later")))
    return agg.where(F.col("_later.at") > F.col("last_confirmed_at")).select(
        "email", F.col("confirmed_rows").cast("bigint").alias("confirmed_rows"),
        "last_confirmed_at", F.col("_later.at").alias("revoked_at"),
        F.col("_later.status").alias("revoked_status"))
