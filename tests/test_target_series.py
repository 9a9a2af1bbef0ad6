"""Jobs that continue from earlier ones: folded increments, an applied log, a
resumed delivery, scheduled exports and the streamed buyer feed."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listsync import jobs, schemas
from listsync.operators.snapshots import apply_delivery_log
from listsync.plans import schedule
from listsync.plans.export import receivers
from listsync.sources.shop import ShopTables
from listsync.streaming.buyer_feed import order_stream_buyer_sync
from tests.builders import frame, receiver
from tests.compare import norm, spark_rows


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_folded_increments_match_a_replay(spark, root, size):
    data = f"{root}/{size}"
    fields = {f.name: f.dataType for f in schemas.TARGET_SNAPSHOT.fields}
    as_row = lambda r: {c: norm(r[c], fields[c]) for c in schemas.RECORD_FIELDS if c in r}
    want = {}
    for r in spark.read.parquet(f"{data}/target_receivers.parquet").collect():
        want[r.group_id, r.email] = [r.receiver_id, as_row(r) | {"orders": None}, []]
    last = {}
    for r in spark.read.parquet(f"{data}/target_increments.parquet").orderBy("change_id").collect():
        last[r.step, r.group_id, r.email] = r
    for (step, *key), r in sorted(last.items(), key=lambda x: x[0][0]):
        held = want.setdefault(tuple(key), [None, None, []])
        if held[1] != as_row(r):
            held[1] = as_row(r)
            held[2].append(step)
    got = {(r.group_id, r.email): [r.receiver_id, as_row(r), r.changed_steps]
           for r in jobs.target_snapshot_compaction(spark, data).collect()}
    assert got == want


def test_accepted_receivers_join_the_target(spark):
    # Made-up responses.
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    log = frame(spark, schemas.DELIVERY_LOG, [
        dict(request_id=i, ts=at(hour), group_id="g", email=email, http_status=status, body=body)
        for i, (hour, email, status, body) in enumerate([
            (1, "old", 200, '{"id": 99}'), (1, "new", 201, '{"id": 5, "activated": "x", "source": "Shop"}'),
            (2, "new", 200, '{"id": 6} tail'), (3, "new", 500, '{"id": 7}'), (1, "bare", 204, None), (1, "bad", 400, "{}")])])
    target = frame(spark, schemas.TARGET_RECEIVERS, [receiver(1, "g", "old"), receiver(2, "g", "quiet")])
    once = apply_delivery_log(target, log)
    assert {r.email: (r.receiver_id, r.activated, r.source, r.delivered_at) for r in once.collect()} == {
        "old": (1, 1, "old", at(1)), "quiet": (2, 1, "old", None), "new": (5, None, "Shop", at(2)),
        "bare": (None, None, None, at(1))}
    assert spark_rows(apply_delivery_log(once.drop("delivered_at"), log)) == spark_rows(once)


def test_a_resumed_delivery_sends_only_what_has_no_response(spark, root):
    data = f"{root}/sf0.001"
    plan = {r.email for r in jobs.request_plan(spark, data).collect()}
    log = spark.read.parquet(f"{data}/delivery_log.parquet").where("group_id = '4100217'").collect()
    settled = {r.email for r in log if r.http_status}
    tries = Counter(r.email for r in log)
    got = {r.email: r.attempts for r in jobs.resume_delivery(spark, data).collect()}
    assert got == {e: tries[e] for e in plan - settled}


def test_scheduled_exports_only_grow_their_group(spark, root):
    rows = jobs.scheduled_exports(spark, f"{root}/sf0.001").collect()
    had = Counter(r.group_id for r in spark.read.parquet(f"{root}/sf0.001/target_receivers.parquet").collect())
    for r in sorted(rows, key=lambda r: r.run_date):
        assert r.receivers == had[r.group_id] + r.added
        had[r.group_id] = r.receivers
        assert r.group_id == "4100217" or (r.added, r.replaced, r.order_items) == (0, 0, 0)
    final = jobs.export_subscribers(spark, f"{root}/sf0.001").where("group_id = '4100217'")
    assert had["4100217"] == final.count() and sum(r.replaced for r in rows) > 0


def test_streamed_buyers_equal_the_batch_feed(spark, root):
    data, path, state = f"{root}/sf0.001", tempfile.mkdtemp(prefix="listsync-orders-"), tempfile.mkdtemp(prefix="listsync-sync-")
    orders = spark.read.parquet(f"{data}/shop_orders.parquet")
    lines, customers = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("shop_order_lines", "shop_customers"))
    for part in range(3):  # two runs: the second finds one more file
        orders.where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(path)
        if part:
            got = order_stream_buyer_sync(spark, path, lines, customers, state, jobs.SHOP_SETTINGS, 1)
    assert spark_rows(got) == spark_rows(jobs.buyer_receivers(spark, data))


def test_scheduled_exports_join_order_lines_once(spark, root, monkeypatch):
    data, out, read = f"{root}/sf0.001", tempfile.mkdtemp(prefix="listsync-runs-") + "/runs", []
    shop, config, dates = ShopTables(spark, data), jobs.SHOP_SETTINGS.with_(include_buyers=False), [dt.date(2025, 1, 1), dt.date(2026, 1, 1)]
    target = f"{data}/target_receivers.parquet"
    plain = ShopTables._read
    monkeypatch.setattr(ShopTables, "_read", lambda self, name: read.append(name) or plain(self, name))
    schedule.scheduled_exports(shop, spark.read.parquet(target), target, out, dates, config)
    assert read.count("shop_order_lines") == 1
    for date in dates:
        alone = receivers(schedule.ShopBefore(shop, date), config).select("email", "orders").collect()
        written = spark.read.parquet(f"{out}/{date}").where("written").select("email", "orders").collect()
        assert sorted(written) == sorted(alone) and any(r.orders for r in alone)
