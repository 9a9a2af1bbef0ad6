"""The database source's column maps, type shaping and range conditions,
checked on in-memory tables (no database is reachable in the tests). Rows
are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from listsync import jobs, schemas
from listsync.sources import decode_latin1_columns
from listsync.sources.jdbc import (SHOP_DATABASE_COLUMNS, SPLIT_BY, shape_table,
                                   time_range_predicates)


def test_every_declared_column_is_mapped_once():
    assert set(SHOP_DATABASE_COLUMNS) == set(schemas.SHOP_TABLES) == set(SPLIT_BY)
    for name, cols in SHOP_DATABASE_COLUMNS.items():
        assert sorted(cols.values()) == sorted(f.name for f in schemas.SHOP_TABLES[name].fields)
        split = SPLIT_BY[name]
        assert split is None or split[1] in cols


def test_order_text_keeps_every_letter(spark):
    row = (7, 3, "a@x.test", "Łukasz", "Kern", "m", "Weg 1", "Köln", "12345", "GERMANY",
           dt.datetime(2024, 1, 2, 3, 4, 5), 1)
    cols = list(SHOP_DATABASE_COLUMNS["shop_orders"])
    df = spark.createDataFrame([row], cols)
    got = shape_table(df, "shop_orders", SHOP_DATABASE_COLUMNS["shop_orders"]).first()
    assert (got.first_name, got.city) == ("Łukasz", "Köln")
    assert got.order_id == 7 and got.purchased_at == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_jobs_give_the_same_on_text_as_on_latin1_bytes(spark, root, tmp_path):
    for name in schemas.SHOP_TABLES:
        table = spark.read.parquet(f"{root}/sf0.001/{name}.parquet")
        decode_latin1_columns(table, name).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.buyer_receivers, jobs.subscriber_receivers, jobs.order_items, jobs.buyer_representative_line):
        rows = [sorted(map(repr, job(spark, path).collect())) for path in (f"{root}/sf0.001", str(tmp_path))]
        assert rows[0] and rows[0] == rows[1], job.__name__


def test_time_ranges_cover_every_row_once(spark):
    times = [None, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 0, 0, 1),
             dt.datetime(2021, 6, 30, 12), dt.datetime(2022, 12, 31, 23, 59, 59), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, date_added timestamp")
    for n in [1, 2, 3, 7, 50]:
        preds = time_range_predicates("date_added", dt.datetime(2020, 1, 1),
                                      dt.datetime(2022, 12, 31, 23, 59, 59), n)
        assert len(preds) == n + 1
        hits = [r.id for p in preds for r in df.where(F.expr(p)).collect()]
        assert sorted(hits) == list(range(len(times))), (n, preds)
