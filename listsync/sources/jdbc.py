"""Reading the shop tables straight from the shop's relational database.

Each table is read in parallel ranges, one query per range fetched by an
executor through Spark's JDBC source:

- tables with a numeric key are split into ``num_partitions`` ranges of that
  key, between bounds that one ``MIN``/``MAX`` query pushed to the database
  returns;
- subscriptions have no key, and guests all share customer id 0, so ranges of
  the customer id would put every guest in one range; they are split into
  ranges of the subscription time instead, plus one range for unreadable
  (null) times;
- the country table is small and read as one range.

Columns are renamed from the database's names to the declared schema's,
cast to the declared types and checked like a file read. Order text, which
files hold as Latin-1 bytes, stays the text that the database hands over, with
any letters outside Latin-1; every job takes both. To run jobs on the tables,
write each to ``{data_dir}/{name}.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync import schemas
from listsync.sources.shop import check_schema

# Column names of the shop database's tables (database name -> declared name).
# The country table is expected as an id and a name column.
SHOP_DATABASE_COLUMNS = {
    "shop_customers": {
        "customers_id": "customer_id", "customers_email_address": "email",
        "customers_gender": "gender", "customers_date_added": "created_at",
        "customers_dob": "birth_date", "customers_default_address_id": "default_address_id"},
    "shop_addresses": {
        "address_book_id": "address_id", "customers_id": "customer_id",
        "entry_country_id": "country_id", "entry_company": "company",
        "entry_street_address": "street", "entry_city": "city", "entry_postcode": "zip"},
    "shop_countries": {"countries_id": "country_id", "countries_name": "country_name"},
    "shop_orders": {
        "orders_id": "order_id", "customers_id": "customer_id",
        "customers_email_address": "email", "customers_firstname": "first_name",
        "customers_lastname": "last_name", "customers_gender": "gender",
        "customers_street_address": "street", "customers_city": "city",
        "customers_postcode": "zip", "customers_country": "country",
        "date_purchased": "purchased_at", "orders_status": "status_id"},
    "shop_order_lines": {
        "orders_id": "order_id", "products_id": "product_id", "products_name": "product_name",
        "products_price": "price", "products_quantity": "quantity"},
    "shop_subscribers": {
        "customers_id": "customer_id", "customers_email_address": "email",
        "customers_firstname": "first_name", "customers_lastname": "last_name",
        "date_added": "subscribed_at", "mail_status": "mail_status"},
}

# How each table is split into ranges: ("key", column), ("time", column) or
# None for a single range.
SPLIT_BY = {
    "shop_customers": ("key", "customers_id"),
    "shop_addresses": ("key", "address_book_id"),
    "shop_countries": None,
    "shop_orders": ("key", "orders_id"),
    "shop_order_lines": ("key", "orders_id"),
    "shop_subscribers": ("time", "date_added"),
}


def shape_table(df: DataFrame, name: str, column_map: dict[str, str]) -> DataFrame:
    """Rename, cast and check a table read from the database. Columns declared
    as Latin-1 bytes stay text."""
    declared = schemas.ALL_TABLES[name]
    latin1 = set(schemas.LATIN1_COLUMNS.get(name, []))
    cols = [F.col(src).cast("string" if dst in latin1 else declared[dst].dataType).alias(dst)
            for src, dst in column_map.items()]
    return check_schema(df.select(cols), declared, name)


def time_range_predicates(column: str, lo: dt.datetime, hi: dt.datetime, n: int) -> list[str]:
    """``n`` WHERE conditions that split the non-null values of ``column``
    between ``lo`` and ``hi`` into time ranges (the first and last open
    ended, so values outside the bounds are kept), and one for null values.
    Every row matches exactly one condition."""
    if n < 1:
        raise ValueError("n must be positive")
    step = (hi - lo) / n
    cuts = [(lo + step * i).strftime("%Y-%m-%d %H:%M:%S") for i in range(1, n)]
    edges = [None] + cuts + [None]
    preds = []
    for a, b in zip(edges, edges[1:]):
        conds = ([f"{column} >= '{a}'"] if a else []) + ([f"{column} < '{b}'"] if b else [])
        preds.append(" AND ".join(conds) if conds else f"{column} IS NOT NULL")
    return preds + [f"{column} IS NULL"]


def _bounds(spark, url, db_table, column, props):
    return (spark.read.format("jdbc").option("url", url)
            .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {db_table}")
            .options(**props).load().first())


def read_jdbc_table(spark: SparkSession, url: str, db_table: str, name: str,
                    key_column: str | None, column_map: dict[str, str], num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """One table split into ``num_partitions`` ranges of a numeric key (or
    read as one range without a key), shaped to the declared schema."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", db_table).options(**props)
    if key_column:
        bounds = _bounds(spark, url, db_table, key_column, props)
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", key_column)
                      .option("lowerBound", str(bounds["lo"]))
                      .option("upperBound", str(int(bounds["hi"]) + 1))
                      .option("numPartitions", str(num_partitions)))
    return shape_table(reader.load(), name, column_map)


def read_jdbc_table_by_time(spark: SparkSession, url: str, db_table: str, name: str,
                            time_column: str, column_map: dict[str, str], num_partitions: int,
                            properties: dict[str, str] | None = None) -> DataFrame:
    """One table split into ranges of a timestamp column plus one range of
    null times, shaped to the declared schema."""
    props = dict(properties or {})
    bounds = _bounds(spark, url, db_table, time_column, props)
    if bounds is None or bounds["lo"] is None:
        preds = ["1=1"]
    else:
        preds = time_range_predicates(time_column, bounds["lo"], bounds["hi"], num_partitions)
    df = spark.read.jdbc(url, db_table, predicates=preds, properties=props)
    return shape_table(df, name, column_map)


def read_shop_database(spark: SparkSession, url: str, tables: dict[str, str],
                       num_partitions: int, properties: dict[str, str] | None = None,
                       columns: dict[str, dict[str, str]] | None = None) -> dict[str, DataFrame]:
    """The six shop tables read from the database at ``url``.

    ``tables`` maps each declared table name (``shop_orders`` ...) to the
    database's table name; ``columns`` overrides
    :data:`SHOP_DATABASE_COLUMNS` for a database that names columns
    differently. Connection settings, including credentials, go in
    ``properties``."""
    maps = dict(SHOP_DATABASE_COLUMNS, **(columns or {}))
    out = {}
    for name in schemas.SHOP_TABLES:
        split = SPLIT_BY[name]
        if split is not None and split[0] == "time":
            out[name] = read_jdbc_table_by_time(spark, url, tables[name], name, split[1],
                                                maps[name], num_partitions, properties)
        else:
            out[name] = read_jdbc_table(spark, url, tables[name], name,
                                        split[1] if split else None, maps[name],
                                        num_partitions, properties)
    return out
