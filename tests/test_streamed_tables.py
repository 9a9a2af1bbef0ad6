"""Streamed tables must equal the batch jobs, however the rows are split over files,
micro-batches and runs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from listsync import jobs, schemas
from listsync.sources.shop import ShopTables
from listsync.streaming.delivery_runs import delivery_runs, runs_of, slots_of
from listsync.streaming.subscriber_histories import order_stream_subscriber_sync
from tests.builders import frame
from tests.compare import spark_rows


def scattered(df, parts, seed):
    """The rows in a random order of arrival, as one part for each run."""
    part = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts))
    return [df.where(part == i).orderBy(F.xxhash64(F.lit(seed + 1), *df.columns)).repartition(2) for i in range(parts)]


def test_histories_follow_orders_and_lines_in_any_order(spark, root):
    data = f"{root}/sf0.001"
    orders, lines = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("shop_orders", "shop_order_lines"))
    paths = [tempfile.mkdtemp(prefix="listsync-arriving-") for _ in range(3)]
    config = jobs.SHOP_SETTINGS.with_(include_buyers=False)
    for some_orders, some_lines in zip(scattered(orders, 2, 1), scattered(lines, 2, 5)):
        some_orders.write.mode("append").parquet(paths[0])
        some_lines.write.mode("append").parquet(paths[1])
        got = order_stream_subscriber_sync(spark, paths[0], paths[1], ShopTables(spark, data),
                                           jobs._target(spark, data), paths[2], config, max_files_per_trigger=2)
    columns = [c for c in schemas.TARGET_SNAPSHOT.names if c != "attributes"]
    assert spark_rows(got.select(*columns)) == spark_rows(jobs.export_subscribers(spark, data).select(*columns))


def plain_runs(log):
    runs = []
    for r in sorted(log, key=lambda r: (r.group_id, r.ts)):
        if not runs or runs[-1][0] != r.group_id or r.ts - runs[-1][2] >= dt.timedelta(minutes=10):
            runs.append([r.group_id, r.ts, r.ts, 0, 0])
        runs[-1][2] = r.ts
        runs[-1][3] += 1
        runs[-1][4] += not 200 <= r.http_status <= 299
    return sorted((*r, "error" if r[4] else "success") for r in runs)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_streamed_runs_equal_a_plain_split(spark, root, size):
    log = spark.read.parquet(f"{root}/{size}/delivery_log.parquet")
    path, state = tempfile.mkdtemp(prefix="listsync-log-"), tempfile.mkdtemp(prefix="listsync-runs-")
    for part in scattered(log, 2, 3):
        part.write.mode("append").parquet(path)
        got = delivery_runs(spark, path, state, max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == plain_runs(log.collect())


def test_a_pause_of_exactly_the_limit_separates_runs(spark):
    start, minute, blink = dt.datetime(2026, 3, 1, 23, 58), dt.timedelta(minutes=1), dt.timedelta(microseconds=1)
    times = [start, start + 10 * minute - blink, start + 20 * minute - blink, start + 20 * minute, start + 29 * minute]
    log = frame(spark, schemas.DELIVERY_LOG, [dict(group_id=g, ts=t, http_status=200) for g in ("0a", "a") for t in times])
    got = runs_of(slots_of(log, 10), 10).collect()
    assert sorted(map(tuple, got)) == plain_runs(log.collect()) and len(got) == 4
