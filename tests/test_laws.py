"""Laws of the jobs whose exact output is open, checked on the shop tables
and against brute-force versions. Hand-built rows here are made up for the
tests."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from listsync import jobs
from listsync.operators import ranking
from tests.builders import Shop, subscriber


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(root, request):
    """The mid-size tables, and the small copy with nulls, repeated rows and
    repeated keys."""
    return f"{root}/{request.param}"


def _check_batches(rows, size, buckets):
    by_bucket = collections.defaultdict(collections.Counter)
    for r in rows:
        assert 0 <= r.bucket < buckets
        by_bucket[r.bucket][r.batch] += 1
    for counts in by_bucket.values():
        top = max(counts)
        assert sorted(counts) == list(range(top + 1))
        assert all(n == size for b, n in counts.items() if b < top)
        assert 0 < counts[top] <= size


def test_assign_batches_laws(spark, data_dir):
    rows = jobs.assign_batches(spark, data_dir).collect()
    emails = [r.email for r in rows]
    assert len(emails) == len(set(emails)) == jobs.latest_per_email(spark, data_dir).count()
    _check_batches(rows, 100, 16)
    again = {r.email: r.bucket for r in jobs.assign_batches(spark, data_dir).collect()}
    assert again == {r.email: r.bucket for r in rows}


@pytest.mark.parametrize("n", [0, 1, 99, 100, 101, 200, 1601])
def test_assign_batches_sizes(spark, n):
    df = spark.range(n).select(F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@x")).alias("email"))
    rows = ranking.assign_batches(df, 100, 16, spread=3).collect()
    assert len(rows) == n and len({r.email for r in rows}) == n
    _check_batches(rows, 100, 16)


def test_batched_request_plan_covers_every_request(spark, data_dir):
    plan = {r.email: (r.method, r.path) for r in jobs.request_plan(spark, data_dir).collect()}
    rows = jobs.batched_request_plan(spark, data_dir).collect()
    assert {r.email: (r.method, r.path) for r in rows} == plan and len(rows) == len(plan)
    _check_batches(rows, 100, 16)


def test_request_plan_matches_upsert_plan(spark, data_dir):
    actions = {r.email: r.action for r in jobs.upsert_plan(spark, data_dir).collect()}
    for r in jobs.request_plan(spark, data_dir).collect():
        assert r.action == actions[r.email]
        doc = json.loads(r.payload)
        assert doc["email"] == r.email
        if r.action == "insert":
            assert (r.method, r.path) == ("POST", "/groups.json/4100217/receivers")
        else:
            assert r.method == "PUT" and r.path.startswith("/groups.json/4100217/receivers/")


def test_latest_per_email_matches_brute_force(spark, data_dir):
    feeds = jobs.union_feeds(spark, data_dir).collect()
    best = {}
    for r in feeds:
        if r.email is None or not r.email.strip():
            continue
        key = (r.feed == "subscriber", r.registered is not None, r.registered or 0, r.customer_id)
        if r.email not in best or key > best[r.email][0]:
            best[r.email] = (key, r)
    got = {r.email: r for r in jobs.latest_per_email(spark, data_dir).collect()}
    assert set(got) == set(best)
    for email, (key, want) in best.items():
        g = got[email]
        assert (g.feed, g.customer_id, g.registered, g.orders) == \
               (want.feed, want.customer_id, want.registered, want.orders)


def test_receiver_json_round_trip(spark, data_dir):
    recs = jobs.union_feeds(spark, data_dir).collect()
    docs = jobs.receiver_json(spark, data_dir).collect()
    want = collections.Counter((r.feed, r.customer_id, r.email, r.registered, r.active,
                                len(r.orders), json.dumps(r.attributes, sort_keys=True))
                               for r in recs)
    got = collections.Counter()
    for d in docs:
        doc = json.loads(d.payload)
        assert set(doc) - {"active", "deactivated"} == {"email", "registered", "activated", "source",
                                                          "attributes", "orders"}
        assert ("active" in doc) == (d.feed == "buyer")
        got[(d.feed, d.customer_id, doc["email"], doc["registered"], doc.get("active"),
             len(doc["orders"]), json.dumps(doc["attributes"], sort_keys=True))] += 1
    assert got == want


def test_receivers_json_file_one_line_per_receiver(spark, data_dir):
    rows = jobs.receivers_json_file(spark, data_dir).collect()
    emails = [r.email for r in rows]
    assert len(emails) == len(set(emails)) == jobs.latest_per_email(spark, data_dir).count()
    assert all(json.loads(r.payload)["email"] == r.email for r in rows)


def test_export_laws(spark, data_dir):
    old = jobs._target(spark, data_dir)
    new = jobs.export_receivers(spark, data_dir)
    keys = [(r.group_id, r.email) for r in new.select("group_id", "email").collect()]
    assert len(keys) == len(set(keys))
    assert set((r.group_id, r.email) for r in old.collect()) <= set(keys)
    diff = {r.action: r.receivers for r in jobs.sync_diff_counts(spark, data_dir).collect()}
    assert new.where("group_id = '4100217'").count() == sum(diff.values())
    assert new.where("group_id = '4100217' AND orders IS NOT NULL").count() == diff["insert"] + diff["update"]
    flat = lambda df: df.where("group_id <> '4100217'").select(
        *[c for c in old.columns if c != "attributes"], F.to_json("attributes").alias("attributes"))
    others_old, others_new = flat(old), flat(new)
    assert others_old.exceptAll(others_new).count() == 0 and others_new.exceptAll(others_old).count() == 0
    sizes = {r.group_id: r for r in jobs.merged_group_sizes(spark, data_dir).collect()}
    assert sizes["4100217"].added == diff["insert"]


def test_merge_is_idempotent(spark, data_dir):
    from listsync.operators.sync import merge_receivers
    rec = jobs.latest_per_email(spark, data_dir)
    once = merge_receivers(jobs._target(spark, data_dir), rec, "4100217")
    twice = merge_receivers(once, rec, "4100217")
    cols = ["receiver_id", "group_id", "email", "registered", "active", "source"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert once.count() == twice.count()


def test_number_rows_matches_sort(spark, data_dir):
    got = jobs.paged_subscriber_feed(spark, data_dir).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    conf = jobs.confirmed_subscribers(spark, data_dir).toPandas()
    conf = conf.sort_values(["subscribed_at", "email", "customer_id", "first_name", "last_name"],
                            na_position="last", kind="stable")
    assert [(r.customer_id, r.email) for r in got] == list(zip(conf.customer_id, conf.email))
    page3 = jobs.page_slice(spark, data_dir).orderBy("position").collect()
    assert [(r.position, r.email) for r in page3] == [(r.position, r.email) for r in got[200:300]]


def test_number_rows_splits_a_huge_group_of_copies(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id")).alias("k"))
    rows = ranking.number_rows(df, ["k"], num_partitions=8).collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    ordered = [r.k for r in sorted(rows, key=lambda r: r.position)]
    assert ordered == sorted(ordered)


def land(df, staging, inbox, name):
    """Write ``df`` as one Parquet file and drop it into the watched folder."""
    import glob
    import os
    import shutil
    df.coalesce(1).write.parquet(str(staging))
    os.makedirs(inbox, exist_ok=True)
    (part,) = glob.glob(f"{staging}/part-*.parquet")
    shutil.copy(part, f"{inbox}/{name}.parquet")


@pytest.mark.parametrize("stop", ["after_fold", "before_fold"])
def test_incremental_sync_equals_export_and_survives_restart(spark, tmp_path, root, stop):
    """Subscriptions arrive in three files, the first two before a stop (after
    a whole run, or after the stream but before the fold); the result equals
    the one-shot subscriber export, and a run with nothing new changes
    nothing. Rows are made up for the test."""
    base = Shop(spark,
                subscribers=[],
                target=[dict(receiver_id=1, group_id="g1", email="a@x.test", registered=1,
                             activated=1, deactivated=None, active=None, source="old",
                             attributes=None),
                        dict(receiver_id=2, group_id="g2", email="a@x.test", registered=1,
                             activated=1, deactivated=None, active=None, source="old",
                             attributes=None)])
    shop_dir = base.write(str(tmp_path / "shop"))
    inbox = tmp_path / "inbox"
    parts = [
        [subscriber(1, "a@x.test", when="2020-01-01 00:00:00"), subscriber(2, "b@x.test")],
        [subscriber(3, "a@x.test", when="2021-01-01 00:00:00"), subscriber(0, "", when=None)],
        # a late row with an older time must not replace the newer record
        [subscriber(4, "a@x.test", when="2019-01-01 00:00:00"), subscriber(5, "c@x.test", status=0),
         subscriber(6, "b@x.test", when=None)],
    ]
    from tests.builders import frame
    from listsync import schemas
    from listsync.config import ExportConfig
    from listsync.plans.export import export_receivers
    from listsync.sources.shop import ShopTables
    from listsync.sources.target import read_target
    from listsync.streaming.commits import read_commits
    from listsync.streaming.incremental import append_records, incremental_sync

    cfg = ExportConfig(group_id="g1", relay_text="@marketplace.example", store_name="S")
    state = str(tmp_path / "state")
    shop = ShopTables(spark, shop_dir)
    target = read_target(spark, shop_dir)
    for i, part in enumerate(parts):
        land(frame(spark, schemas.SHOP_SUBSCRIBERS, part), tmp_path / f"stage{i}", inbox, f"part{i}")
        if i == 1 and stop == "after_fold":
            incremental_sync(spark, str(inbox), shop, target, state, cfg, max_files_per_trigger=1)
        elif i == 1:
            append_records(spark, str(inbox), shop, state, cfg, max_files_per_trigger=1)
    streamed = incremental_sync(spark, str(inbox), shop, target, state, cfg, max_files_per_trigger=1)
    snapshots = read_commits(spark, f"{state}/commits").count()
    again = incremental_sync(spark, str(inbox), shop, target, state, cfg, max_files_per_trigger=1)
    assert read_commits(spark, f"{state}/commits").count() == snapshots
    assert sorted(map(repr, again.collect())) == sorted(map(repr, streamed.collect()))

    all_subs = frame(spark, schemas.SHOP_SUBSCRIBERS, [r for p in parts for r in p])
    all_subs.write.parquet(str(tmp_path / "batch" / "shop_subscribers.parquet"))
    for name in ["shop_customers", "shop_addresses", "shop_countries", "shop_orders",
                 "shop_order_lines", "target_receivers"]:
        spark.read.parquet(f"{shop_dir}/{name}.parquet").write.parquet(
            str(tmp_path / "batch" / f"{name}.parquet"))
    batch = export_receivers(spark, str(tmp_path / "batch"), target, f"{shop_dir}/target_receivers.parquet",
                             str(tmp_path / "out"), cfg)
    cols = ["receiver_id", "group_id", "email", "registered", "source", "orders"]
    got = sorted(repr(tuple(r)) for r in streamed.select(cols).collect())
    want = sorted(repr(tuple(r)) for r in batch.select(cols).collect())
    assert got == want
    a = {(r.group_id, r.email): r for r in streamed.collect()}
    assert a[("g1", "a@x.test")].registered == 1609459200 and a[("g1", "a@x.test")].receiver_id == 1
    assert a[("g2", "a@x.test")].orders is None


@pytest.mark.parametrize("job", ["buyer_receivers", "subscriber_receivers", "sync_diff_counts"])
def test_results_do_not_depend_on_file_layout_or_partitions(spark, root, tmp_path, job):
    """The same tables split into several files in another row order, read
    with another shuffle partition count, give the same rows."""
    from tests.compare import spark_rows
    src = f"{root}/sf0.01"
    for name in ["shop_customers", "shop_addresses", "shop_countries", "shop_orders",
                 "shop_order_lines", "shop_subscribers", "target_receivers"]:
        (spark.read.parquet(f"{src}/{name}.parquet").repartition(7)
         .write.parquet(str(tmp_path / f"{name}.parquet")))
    want = spark_rows(getattr(jobs, job)(spark, src))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = spark_rows(getattr(jobs, job)(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == want


def test_number_rows_within_groups_with_a_hot_group(spark):
    """Group 1 holds 70% of the rows; every group is numbered 1..n in key
    order, with ties and null keys included."""
    df = spark.range(6000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 5 + 2).alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 300).alias("k"))
    rows = ranking.number_rows(df, ["k"], num_partitions=8, within=["g"]).collect()
    by_group = collections.defaultdict(list)
    for r in rows:
        by_group[r.g].append((r.position, r.k))
    assert by_group[1] and len(by_group[1]) == 4200
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1)), g
        keys = [k for _, k in items]
        present = [k for k in keys if k is not None]
        assert keys == present + [None] * (len(keys) - len(present)) and present == sorted(present)


def test_flat_history_equals_nested_history(spark, data_dir):
    nested = jobs.subscriber_order_history(spark, data_dir).select(
        "customer_id", F.posexplode("orders").alias("pos", "item")).select(
        "customer_id", (F.col("pos") + 1).alias("position"), "item.*").collect()
    flat = jobs.subscriber_order_items(spark, data_dir).collect()
    assert sorted(map(tuple, flat)) == sorted(map(tuple, nested))


def test_grouped_numbering_matches_a_sort_for_random_rows(spark):
    """Random groups (one often dominant), keys with nulls and ties, and a
    random partition count: positions are 1..n inside each group in key
    order, nulls last."""
    from hypothesis import given, settings, strategies as st
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("k", T.IntegerType())])
    rows_st = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]),
                                 st.one_of(st.none(), st.integers(0, 20))),
                       min_size=1, max_size=120)

    @settings(max_examples=8, deadline=None)
    @given(rows=rows_st, parts=st.integers(1, 9))
    def check(rows, parts):
        df = spark.createDataFrame(rows, schema)
        got = ranking.number_rows(df, ["k"], num_partitions=parts, within=["g"]).collect()
        by_group = collections.defaultdict(list)
        for r in got:
            by_group[r.g].append((r.position, r.k))
        want = collections.defaultdict(list)
        for g, k in rows:
            want[g].append(k)
        assert set(by_group) == set(want)
        for g, items in by_group.items():
            items.sort()
            assert [p for p, _ in items] == list(range(1, len(want[g]) + 1))
            expected = sorted(k for k in want[g] if k is not None) + [None] * want[g].count(None)
            assert [k for _, k in items] == expected

    check()
