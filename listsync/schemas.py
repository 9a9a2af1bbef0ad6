"""Declared schemas of the shop tables, the target list and the delivery log,
and the shape of a receiver record."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BinaryType()
_TS = T.TimestampNTZType()
PRICE = T.DecimalType(15, 4)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_CUSTOMERS = _schema(
    ("customer_id", _L), ("email", _S), ("gender", _S), ("created_at", _TS),
    ("birth_date", _S), ("default_address_id", _L))

SHOP_ADDRESSES = _schema(
    ("address_id", _L), ("customer_id", _L), ("country_id", _I), ("company", _S),
    ("street", _S), ("city", _S), ("zip", _S))

SHOP_COUNTRIES = _schema(("country_id", _I), ("country_name", _S))

SHOP_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("email", _S), ("first_name", _B),
    ("last_name", _B), ("gender", _S), ("street", _B), ("city", _B), ("zip", _S),
    ("country", _B), ("purchased_at", _TS), ("status_id", _I))

SHOP_ORDER_LINES = _schema(
    ("order_id", _L), ("product_id", _L), ("product_name", _B), ("price", PRICE),
    ("quantity", _I))

SHOP_SUBSCRIBERS = _schema(
    ("customer_id", _L), ("email", _S), ("first_name", _S), ("last_name", _S),
    ("subscribed_at", _TS), ("mail_status", _I))

ATTRIBUTES = T.MapType(_S, _S, True)

ORDER_ITEM = _schema(
    ("order_id", _L), ("product_id", _L), ("product", _S), ("price", PRICE),
    ("currency", _S), ("amount", _I), ("source", _S))

ORDER_ITEMS = T.ArrayType(ORDER_ITEM, True)

TARGET_RECEIVERS = _schema(
    ("receiver_id", _L), ("group_id", _S), ("email", _S), ("registered", _L),
    ("activated", _L), ("deactivated", _L), ("active", T.BooleanType()),
    ("source", _S), ("attributes", ATTRIBUTES))

# A target snapshot written by an export also carries the orders it sent.
TARGET_SNAPSHOT = T.StructType(TARGET_RECEIVERS.fields + [T.StructField("orders", ORDER_ITEMS, True)])

# Records written to the target list by a series of exports.
TARGET_INCREMENTS = T.StructType(
    [T.StructField("change_id", _L, True), T.StructField("step", _I, True)] + TARGET_SNAPSHOT.fields[1:])

DELIVERY_LOG = _schema(
    ("request_id", _L), ("ts", _TS), ("group_id", _S), ("method", _S), ("path", _S),
    ("email", _S), ("http_status", _I), ("body", _S))

# Record fields in payload order; feed and customer_id are working columns.
RECORD_FIELDS = ["registered", "activated", "deactivated", "active", "source",
                 "attributes", "orders"]
RECEIVER_COLUMNS = ["feed", "customer_id", "email"] + RECORD_FIELDS

# A receiver record with its working columns, as both feeds produce it.
RECEIVER = _schema(
    ("feed", _S), ("customer_id", _L), ("email", _S), ("registered", _L), ("activated", _L),
    ("deactivated", _L), ("active", T.BooleanType()), ("source", _S), ("attributes", ATTRIBUTES),
    ("orders", ORDER_ITEMS))

SHOP_TABLES = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_addresses": SHOP_ADDRESSES,
    "shop_countries": SHOP_COUNTRIES,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "shop_subscribers": SHOP_SUBSCRIBERS,
}

ALL_TABLES = dict(SHOP_TABLES, target_receivers=TARGET_RECEIVERS,
                  target_increments=TARGET_INCREMENTS, delivery_log=DELIVERY_LOG)

# Columns holding Latin-1 bytes, decoded to text wherever they are shown. Tables
# read from a database hold them as text.
LATIN1_COLUMNS = {
    "shop_orders": ["first_name", "last_name", "street", "city", "country"],
    "shop_order_lines": ["product_name"],
}
