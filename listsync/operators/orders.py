"""Order lines, order items and the per-customer aggregates over orders.

A buyer is represented by one order line, chosen in a fixed order: purchase
time, order id, product id, price, quantity, product name, ascending with
nulls last ("first"), or the mirror image, descending with nulls last
("last"). Because the first two keys are fixed within an order, the choice
decomposes: first the best line of each order, then the best order of each
customer. Both steps are aggregations with map-side partial aggregation, so
an order with many lines or a customer with a huge share of all orders (a
wholesale account, or the guests who all share id 0) is reduced inside each
map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from listsync.functions.keys import asc_nulls_last, desc_nulls_last
from listsync.functions.text import latin1
from listsync.operators.filters import valid_status

LINE_KEYS = ["product_id", "price", "quantity", "product_name"]


def order_lines_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order paired with each of its lines. Orders without lines and
    lines without an order give no row; repeated lines repeat."""
    o = orders.select("order_id", "customer_id", "email", "purchased_at", "status_id")
    l = lines.select("order_id", "product_id", latin1("product_name").alias("product_name"),
                     "price", "quantity")
    return o.join(l, "order_id", "inner").select(
        "order_id", "customer_id", "email", "purchased_at", "status_id",
        "product_id", "product_name", "price", "quantity")


def order_item(currency: str, store: str, prefix: str = "") -> F.Column:
    """The mailing list's order item built from a joined order line."""
    c = lambda n: F.col(prefix + n)
    return F.struct(c("order_id").alias("order_id"), c("product_id").alias("product_id"),
                    c("product_name").alias("product"), c("price").alias("price"),
                    F.lit(currency).alias("currency"), c("quantity").alias("amount"),
                    F.lit(store).alias("source"))


def order_items(orders: DataFrame, lines: DataFrame, currency: str, store: str) -> DataFrame:
    """One order item per pair of an order and one of its lines."""
    return order_lines_join(orders, lines).select(
        "customer_id", order_item(currency, store).alias("item"))


def _key(pick, *cols):
    return asc_nulls_last(*cols) if pick == "first" else desc_nulls_last(*cols)


def _best(pick, col):
    return F.min(col) if pick == "first" else F.max(col)


def best_line_per_order(lines: DataFrame, pick: str = "first") -> DataFrame:
    """Each order's representative line, by product id, price, quantity and
    product name (the raw Latin-1 bytes, whose order is the code-point order
    of the text). The sort key holds the values themselves, so the partial
    aggregate shuffles each field once."""
    best = lines.groupBy("order_id").agg(_best(pick, _key(pick, *LINE_KEYS)).alias("k"))
    return best.select("order_id", F.struct(*[F.col(f"k.v{i}").alias(c)
                                              for i, c in enumerate(LINE_KEYS)]).alias("line"))


ORDER_FIELDS = ["email", "first_name", "last_name", "street", "city", "zip", "country"]


def representative_orders(orders: DataFrame, lines: DataFrame, pick: str = "first",
                          cancelled_status_id: int | None = None,
                          count_orders: DataFrame | None = None,
                          order_fields: list[str] = tuple(ORDER_FIELDS)) -> DataFrame:
    """One row per customer with an order that has a line: the representative
    order and line (raw columns, binary text not yet decoded).

    Only ``order_fields`` of the order are carried along: the row travels
    inside an aggregate, where the optimizer cannot prune unused fields, so
    the caller names the ones it needs and the scan reads no others.

    With ``cancelled_status_id`` set, the same aggregation also counts the
    customer's valid orders (``valid_orders``), over ``count_orders`` when
    given (all orders, when the representative is chosen among filtered
    ones) or else over ``orders``, so the buyer feed needs one shuffle by
    customer for both.
    """
    per_order = best_line_per_order(lines, pick)
    keys = _key(pick, "purchased_at", "order_id", "line.product_id", "line.price",
                "line.quantity", "line.product_name")
    order_fields = list(order_fields)
    # The key carries purchase time, order id and the line; only the other
    # order fields follow it, so no value travels twice through the shuffle.
    rep = F.struct(keys.alias("k"), *[F.col(c) for c in order_fields])
    o = orders.select("order_id", "customer_id", "purchased_at", "status_id", *order_fields)
    if cancelled_status_id is None:
        joined = o.join(per_order, "order_id", "inner")
        agg = joined.groupBy("customer_id").agg(_best(pick, rep).alias("rep"))
    elif count_orders is None:
        joined = o.join(per_order, "order_id", "left")
        candidate = F.when(F.col("line").isNotNull(), rep)
        agg = (joined.groupBy("customer_id")
               .agg(_best(pick, candidate).alias("rep"),
                    F.count_if(valid_status(cancelled_status_id)).alias("valid_orders"))
               .where(F.col("rep").isNotNull()))
    else:
        chosen = o.join(per_order, "order_id", "inner").select(
            "customer_id", rep.alias("rep"), F.lit(0).alias("valid"))
        counted = count_orders.select(
            "customer_id", F.lit(None).cast(chosen.schema["rep"].dataType).alias("rep"),
            F.when(valid_status(cancelled_status_id), 1).otherwise(0).alias("valid"))
        agg = (chosen.unionByName(counted).groupBy("customer_id")
               .agg(_best(pick, F.col("rep")).alias("rep"),
                    F.sum("valid").cast("bigint").alias("valid_orders"))
               .where(F.col("rep").isNotNull()))
    cols = ["customer_id", F.col("rep.k.v1").alias("order_id"),
            F.col("rep.k.v0").alias("purchased_at")]
    cols += [F.col(f"rep.{c}").alias(c) for c in order_fields]
    cols += [F.col(f"rep.k.v{i + 2}").alias(c) for i, c in enumerate(LINE_KEYS)]
    if "valid_orders" in agg.columns:
        cols.append("valid_orders")
    return agg.select(*cols)


def buyer_representative_line(orders: DataFrame, lines: DataFrame, pick: str = "first") -> DataFrame:
    """Each customer's representative order line, guests (0) and ids without
    an account included."""
    rep = representative_orders(orders, lines, pick, order_fields=["email"])
    return rep.select("customer_id", "order_id", "email", "purchased_at", "product_id",
                      latin1("product_name").alias("product_name"), "price", "quantity")


def valid_order_count(orders: DataFrame, cancelled_status_id: int = 8) -> DataFrame:
    """Per customer of the orders table, the number of orders whose status is
    neither null nor cancelled, with or without lines (0 when none)."""
    return orders.groupBy("customer_id").agg(
        F.count_if(valid_status(cancelled_status_id)).alias("valid_orders"))
