"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import os

import duckdb
from pyspark.sql import types as T


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, dtype: T.DataType):
    """A hashable, engine-independent form of a value of Spark type ``dtype``."""
    if value is None:
        return None
    if isinstance(dtype, T.MapType):
        return tuple(sorted((norm(k, dtype.keyType), repr(norm(v, dtype.valueType)))
                            for k, v in dict(value).items()))
    if isinstance(dtype, T.ArrayType):
        return tuple(norm(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.StructType):
        if isinstance(value, dict):
            return tuple(norm(value[f.name], f.dataType) for f in dtype.fields)
        return tuple(norm(value[i], f.dataType) for i, f in enumerate(dtype.fields))
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(value).normalize()
    if isinstance(dtype, T.BinaryType):
        return bytes(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, datetime.datetime) and value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df):
    fields = df.schema.fields
    return collections.Counter(tuple(norm(r[i], f.dataType) for i, f in enumerate(fields))
                               for r in df.collect())


def duck_rows(con, sql, schema: T.StructType):
    rel = con.sql(sql)
    cols = rel.columns
    assert cols == [f.name for f in schema.fields], f"columns differ: {cols}"
    return collections.Counter(tuple(norm(v, f.dataType) for v, f in zip(row, schema.fields))
                               for row in rel.fetchall())


def assert_same(df, con, sql, show=5):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.schema)
    if got != want:
        extra, missing = got - want, want - got
        raise AssertionError(
            f"{sum(extra.values())} rows only in Spark, {sum(missing.values())} only in DuckDB\n"
            f"Spark only: {list(extra)[:show]}\nDuckDB only: {list(missing)[:show]}")
