"""Reading the shop tables.

A table named ``name`` lives at ``{location}/{name}.parquet`` (a Parquet file
or a folder of Parquet files). Every read checks the columns and types
against the declared schema before any work is planned, so a changed shop
database fails the job instead of producing wrong records.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from listsync import schemas
from listsync.functions.text import latin1


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it under another type."""


def _plain(dt: T.DataType) -> T.DataType:
    """The type with nullability flags removed, for comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_plain(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_plain(dt.keyType), _plain(dt.valueType), True)
    return dt


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Fail unless ``df`` has every declared column with its declared type.
    Columns declared as Latin-1 bytes may hold text instead, as a database
    returns it. Extra columns are allowed and kept."""
    coded = set(schemas.LATIN1_COLUMNS.get(table, []))
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif f.name in coded and isinstance(actual[f.name], T.StringType):
            continue
        elif _plain(actual[f.name]) != _plain(f.dataType):
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table and check it against its declared schema."""
    declared = schemas.ALL_TABLES[name]
    return check_schema(spark.read.parquet(table_path(location, name)), declared, name)


def decode_latin1_columns(df: DataFrame, table: str) -> DataFrame:
    """Replace a table's Latin-1 byte columns by the text they hold; all other
    columns, and the column order, stay as they are."""
    coded = set(schemas.LATIN1_COLUMNS.get(table, []))
    return df.select([latin1(c).alias(c) if c in coded else F.col(c) for c in df.columns])


class ShopTables:
    """The six shop tables of one location, each read and checked on first use."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _read(self, name):
        return read_table(self.spark, self.location, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("shop_customers")

    @cached_property
    def addresses(self) -> DataFrame:
        return self._read("shop_addresses")

    @cached_property
    def countries(self) -> DataFrame:
        return self._read("shop_countries")

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("shop_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self._read("shop_order_lines")

    @cached_property
    def subscribers(self) -> DataFrame:
        return self._read("shop_subscribers")

    _ATTRIBUTE = {"shop_customers": "customers", "shop_addresses": "addresses",
                  "shop_countries": "countries", "shop_orders": "orders",
                  "shop_order_lines": "lines", "shop_subscribers": "subscribers"}

    def table(self, name: str) -> DataFrame:
        """One table by its declared name; only that table is read."""
        return getattr(self, self._ATTRIBUTE[name])


def stage_shop_tables(spark: SparkSession, location: str, out_dir: str) -> DataFrame:
    """Stage typed copies of the six shop tables for the export jobs.

    All six schemas are checked before anything is written. Each table is then
    written to ``{out_dir}/{name}`` with every row and column, its Latin-1
    byte columns decoded to text and nothing else changed. Returns one row per
    table with the number of rows staged, counted from the written copies.
    """
    tables = {name: read_table(spark, location, name) for name in schemas.SHOP_TABLES}
    counts = None
    for name, df in tables.items():
        target = f"{out_dir.rstrip('/')}/{name}"
        decode_latin1_columns(df, name).write.mode("errorifexists").parquet(target)
        staged = spark.read.parquet(target).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count"))
        counts = staged if counts is None else counts.unionByName(staged)
    return counts
