"""Delivery through a fake in-process transport, schema checks at the
source, and the shape of the physical plans. The transport's responses and
error bodies, and any hand-built rows, are made up for the tests."""

import collections

import pytest

from listsync import jobs, schemas
from listsync.operators.ranking import assign_batches
from listsync.sources.shop import SchemaMismatch, check_schema, stage_shop_tables


class FlakyTransport:
    """Fails one chosen request with 500 and raises on another (made up for
    the test); every other request succeeds."""

    def send(self, method, path, payload):
        if "fail500" in payload:
            return 500, '{"error": {"message": "server said no"}}'
        if "boom" in payload:
            raise ConnectionError("connection reset")
        return 201 if method == "POST" else 200, '{"ok": true}'


def _requests(spark, emails):
    rows = [(e, "POST", "/groups.json/g/receivers", f'{{"email": "{e}"}}') for e in emails]
    df = spark.createDataFrame(rows, "email string, method string, path string, payload string")
    return assign_batches(df, 100, 4, spread=2)


def test_messages_match_python_json_on_the_log(spark, root):
    import json
    rows = spark.read.parquet(f"{root}/sf0.01/delivery_log.parquet").collect()
    got = {r.request_id: r.message for r in
           jobs.classify_responses(spark, f"{root}/sf0.01").collect()}
    for r in rows:
        if 200 <= r.http_status <= 299:
            assert got[r.request_id] is None
            continue
        want = r.body
        try:
            doc = json.loads(r.body) if r.body is not None else None
            m = doc.get("error", {}).get("message") if isinstance(doc, dict) and isinstance(doc.get("error"), dict) else None
            if m is not None:
                want = m if isinstance(m, str) else json.dumps(m, separators=(",", ":"))
        except ValueError:
            pass
        assert got[r.request_id] == want


def test_schema_mismatch_fails_before_writing(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "customer_id string, email string")
    with pytest.raises(SchemaMismatch, match="customer_id"):
        check_schema(bad, schemas.SHOP_CUSTOMERS, "shop_customers")
    src = tmp_path / "src"
    for name, schema in schemas.SHOP_TABLES.items():
        df = spark.createDataFrame([], schema)
        if name == "shop_orders":
            df = df.drop("status_id")
        df.write.parquet(str(src / f"{name}.parquet"))
    out = tmp_path / "out"
    with pytest.raises(SchemaMismatch, match="status_id"):
        stage_shop_tables(spark, str(src), str(out))
    assert not out.exists()


def test_staged_tables_keep_rows_and_decode_text(spark, root, tmp_path):
    counts = {r.table_name: r.row_count for r in
              stage_shop_tables(spark, f"{root}/odd", str(tmp_path / "staged")).collect()}
    for name in schemas.SHOP_TABLES:
        assert counts[name] == spark.read.parquet(f"{root}/odd/{name}.parquet").count()
    staged = spark.read.parquet(str(tmp_path / "staged" / "shop_orders"))
    assert dict(staged.dtypes)["first_name"] == "string"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["buyer_receivers", "subscriber_receivers", "latest_per_email",
                                 "subscriber_order_items", "email_case_variants",
                                 "revoked_after_confirmation", "request_plan", "sync_diff_counts",
                                 "retry_candidates", "recovery_after_failure",
                                 "delivery_errors_by_message"])
def test_feeds_stay_in_the_jvm(spark, root, job):
    plan = _plan(getattr(jobs, job)(spark, f"{root}/sf0.01"))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, root):
    df = jobs.active_buyer_flags(spark, f"{root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "shop_orders" in l]
    assert scans and all("first_name" not in s for s in scans)
