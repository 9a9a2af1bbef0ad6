"""Runs over tables stored as folders, and runs that follow one another."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from listsync import jobs
from listsync.functions.responses import error_message
from listsync.functions.text import is_blank

SHOP = ["shop_customers", "shop_addresses", "shop_countries", "shop_orders", "shop_order_lines", "shop_subscribers"]


@pytest.fixture(scope="module")
def folders(spark, root):
    """The smallest tables, each as a folder of three files."""
    path = tempfile.mkdtemp(prefix="listsync-folders-")
    for name in [*SHOP, "target_receivers", "delivery_log"]:
        spark.read.parquet(f"{root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def same_rows(a, b, *columns):
    key = lambda df: sorted(map(str, df.select(*columns).collect()))
    return key(a) == key(b)


def test_streams_read_folder_tables(spark, folders):
    columns = ["group_id", "email", "receiver_id", "registered", "source"]
    assert same_rows(jobs.incremental_sync(spark, folders),
                     jobs.export_subscribers(spark, folders), *columns)
    log = spark.read.parquet(f"{folders}/delivery_log.parquet")
    assert same_rows(jobs.delivery_outcome_stream(spark, folders),
                     log.groupBy("group_id").agg(F.count("*").alias("requests")), "group_id", "requests")


def test_an_export_continues_from_its_own_snapshot(spark, folders):
    path = tempfile.mkdtemp(prefix="listsync-second-run-")
    for name in SHOP:
        spark.read.parquet(f"{folders}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    target = spark.read.parquet(f"{folders}/target_receivers.parquet")
    first = target.limit(2).withColumn("group_id", F.lit("")).withColumn("email", F.concat(F.lit("blank-"), "email"))
    start = tempfile.mkdtemp(prefix="listsync-first-run-")
    for name in SHOP:
        spark.read.parquet(f"{folders}/{name}.parquet").write.parquet(f"{start}/{name}.parquet")
    target.unionByName(first).write.parquet(f"{start}/target_receivers.parquet")
    once = jobs.export_receivers(spark, start)
    assert once.where("group_id = ''").count() == 2
    from listsync.operators.sync import write_snapshot
    write_snapshot(once, f"{path}/target_receivers.parquet")
    twice = jobs.export_receivers(spark, path)
    assert same_rows(once, twice, "group_id", "email", "receiver_id", "registered", "active", "source")


@pytest.mark.parametrize("job", ["upsert_plan", "request_plan"])
def test_no_buyer_is_exported_when_the_feed_is_off(spark, root, job):
    config = jobs.SHOP_SETTINGS.with_(include_buyers=False)
    found = getattr(jobs, job)(spark, f"{root}/sf0.001", config)
    both = getattr(jobs, job)(spark, f"{root}/sf0.001")
    assert 0 < found.count() < both.count()
    if "feed" in found.columns:
        assert {r.feed for r in found.select("feed").distinct().collect()} == {"subscriber"}


def test_messages_come_only_from_whole_json(spark):
    # Made-up response bodies.
    bodies = {'{"error":{"message":"x"}}': "x", '{"error":{"message":"x"},"a":1,"a":2}': "x", '{"error":{"message":"x"}}]': None,
              '{"error":{"message":"x"}},{}': None, '{"error":{"message":"x"}} tail': None, "{'error':{'message':'x'}}": None,
              '{"error":{"message":null}}': None, "42": None, "": None, '{"error":': None}
    rows = spark.createDataFrame([(b,) for b in [*bodies, None]], "body string")
    got = {r.body: r.m for r in rows.select("body", error_message("body").alias("m")).collect()}
    assert got == {**{b: m or b for b, m in bodies.items()}, None: None}


def test_unicode_spaces_are_blank(spark):
    rows = spark.createDataFrame([(" 　 ",), ("a ",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(is_blank("t")).collect()] == [True, False, True, True]


def continued(spark, folders, snapshot):
    """The tables of ``folders`` with another target list."""
    path = tempfile.mkdtemp(prefix="listsync-continued-")
    for name in SHOP:
        spark.read.parquet(f"{folders}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    snapshot.write.parquet(f"{path}/target_receivers.parquet")
    return path


def test_exporting_two_groups_keeps_the_order_lists_of_both(spark, folders):
    first = jobs.export_receivers(spark, folders)
    both = jobs.export_receivers(spark, continued(spark, folders, first), jobs.SHOP_SETTINGS.with_(group_id="0100218"))
    lists = lambda df: {r.email: r.orders for r in df.where("group_id = '4100217'").collect()}
    assert lists(both) == lists(first) and any(lists(both).values())
    assert both.where("group_id = '0100218' and orders is not null").count() > 0


def test_synced_subscribers_replace_buyers_of_an_earlier_export(spark, folders):
    buyers = jobs.export_receivers(spark, folders, jobs.SHOP_SETTINGS.with_(include_subscribers=False))
    later = continued(spark, folders, buyers)
    assert same_rows(jobs.incremental_sync(spark, later), jobs.export_subscribers(spark, later),
                     "group_id", "email", "receiver_id", "registered", "active", "orders")
