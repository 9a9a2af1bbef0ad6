"""Row filters of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.functions.text import contains_ignore_case


def confirmed_subscribers(subscribers: DataFrame) -> DataFrame:
    """Subscriptions whose status is exactly 1 (confirmed). Repeated rows stay
    repeated; guests, blank e-mails and null dates stay too."""
    return subscribers.where(F.col("mail_status") == 1)


def not_relay(email_col: str, relay_text: str):
    """A non-null e-mail that lacks the marketplace relay text (any case)."""
    return F.col(email_col).isNotNull() & ~contains_ignore_case(email_col, relay_text)


def exclude_marketplace_accounts(customers: DataFrame, relay_text: str) -> DataFrame:
    """Accounts that may be mailed: e-mail not null and free of the relay
    text, ignoring case. Blank e-mails stay."""
    return customers.where(not_relay("email", relay_text))


def exclude_marketplace_orders(orders: DataFrame, relay_text: str, enabled: bool = True) -> DataFrame:
    """Optionally drop orders placed with a relay e-mail (or none) before a
    buyer's representative order is chosen. Disabled, every row passes."""
    return orders.where(not_relay("email", relay_text)) if enabled else orders


def valid_status(cancelled_status_id: int):
    """An order status that counts toward being active: neither null nor cancelled."""
    s = F.col("status_id")
    return s.isNotNull() & (s != F.lit(cancelled_status_id))


def non_cancelled_orders(orders: DataFrame, cancelled_status_id: int = 8) -> DataFrame:
    """Orders not in the cancelled status; a null status drops too."""
    return orders.where(valid_status(cancelled_status_id))
