"""Jobs on contacts and the list's records, against plain versions."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listsync import jobs, schemas
from listsync.llm.components import smallest_reachable
from listsync.operators import identities
from listsync.operators.error_templates import error_templates
from listsync.operators.identities import contact_identities
from listsync.operators.pacing import SimulatedClock, send_paced
from listsync.operators.row_changes import row_changes
from listsync.operators.snapshots import list_at_step
from tests.builders import address, frame
from tests.compare import spark_rows

SIZES = pytest.mark.parametrize("size", ["sf0.001", "odd"])


@SIZES
def test_each_exported_record_has_one_contact(spark, root, size):
    data = f"{root}/{size}"
    rows = jobs.export_outcome_by_contact(spark, data).collect()
    exported = Counter((r.feed, r.customer_id, r.email) for r in rows if r.outcome == "exported")
    assert exported == Counter((r.feed, r.customer_id, r.email) for r in jobs.latest_per_email(spark, data).collect())
    shop = {t: spark.read.parquet(f"{data}/{t}.parquet") for t in ("shop_subscribers", "shop_orders")}
    assert Counter(r.feed for r in rows) == {"subscriber": shop["shop_subscribers"].count(),
                                             "buyer": shop["shop_orders"].select("customer_id").distinct().count()}


@SIZES
def test_a_partial_update_turns_the_old_record_into_the_new(spark, root, size):
    data = f"{root}/{size}"
    new = {r.email: r for r in jobs.latest_per_email(spark, data).collect()}
    old = {r.email: r for r in jobs.target_snapshot_compaction(spark, data).where("group_id = '4100217'").collect()}
    got = {r.email: r for r in jobs.partial_update_plan(spark, data).collect()}
    assert got.keys() == new.keys() & old.keys()
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(v)
    for email, patch in got.items():
        for field in ("registered", "activated", "deactivated", "active", "source"):
            assert patch.fields.get(field, text(old[email][field])) == text(new[email][field])
        attributes = {k: v for k, v in (old[email].attributes or {}).items() if k not in patch.removed_attributes}
        assert attributes | patch.attributes == new[email].attributes
        orders = dict(enumerate(old[email].orders or [], 1)) | {p.position: p["item"] for p in patch.orders}
        assert [orders[i + 1] for i in range(patch.order_count)] == new[email].orders


@SIZES
def test_history_holds_the_list_at_every_step(spark, root, size):
    data = f"{root}/{size}"
    history = jobs.target_history(spark, data).cache()
    last = jobs.target_snapshot_compaction(spark, data).drop("changed_steps")
    assert spark_rows(history.where("to_step is null").drop("from_step", "to_step")) == spark_rows(last)
    increments = spark.read.parquet(f"{data}/target_increments.parquet")
    target = spark.read.parquet(f"{data}/target_receivers.parquet")
    from listsync.operators.snapshots import fold_increments
    for step in (0, 5):
        folded = fold_increments(target, increments.where(F.col("step") <= step))
        assert spark_rows(list_at_step(history, step)) == spark_rows(folded.select(*schemas.TARGET_SNAPSHOT.names))


def test_changed_rows_equal_a_full_comparison(spark):
    draw = random.Random(1)
    old = {i: address(i, i % 7, street=draw.choice(["a", "b", None]), company=draw.choice([None, ""])) for i in range(0, 90_000, 30)}
    new = {i: dict(a) for i, a in old.items() if i % 900}
    for i in draw.sample(sorted(new), 40):
        new[i]["street"], new[i]["company"] = new[i]["company"], new[i]["street"]
    new |= {i: address(i, 1) for i in (-5, 7, 500_000)}
    a, b = (frame(spark, schemas.SHOP_ADDRESSES, list(t.values())) for t in (old, new))
    want = {(i, "inserted" if i not in old else "deleted" if i not in new else "changed",
             tuple(c for c in sorted(schemas.SHOP_ADDRESSES.names) if i in old and i in new and old[i][c] != new[i][c]))
            for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
    rows = row_changes(a, b, "shop_addresses", unique=True).collect()
    assert {(r.id, r.change, tuple(r.columns)) for r in rows} == want and len(rows) == len(want)
    swapped = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    back = row_changes(b, a, "shop_addresses", unique=True).collect()
    assert {(r.id, swapped[r.change], tuple(r.columns)) for r in back} == want
    assert row_changes(a, a, "shop_addresses", unique=True).count() == 0
    repeated = a.unionByName(a.where("address_id < 60")).unionByName(a.where("address_id = 0"))
    rows = row_changes(repeated, a, "shop_addresses", unique=False).collect()
    assert sorted((r.id, r.change, r.copies) for r in rows) == [(0, "deleted", 2), (30, "deleted", 1)]


def test_refused_requests_wait_and_hold_up_no_other():
    # A made-up service that refuses every third request three times.
    class Service:
        seen = Counter()

        def send(self, method, path, payload, email):
            self.seen[email] += 1
            if email == "9":
                raise OSError("no answer")
            return (429 if int(email) % 3 == 0 and self.seen[email] <= 3 else 200), None

    log = list(send_paced(((str(i), "POST", "/p", "{}") for i in range(60)), Service(), SimulatedClock(0), 100, 5))
    sent = [row[-1] for row in log]
    assert all(b - a >= 100 for a, b in zip(sent, sent[1:])) and sent[59] == 5900
    for email in map(str, range(60)):
        own = [(row[1], row[4], row[-1]) for row in log if row[0] == email]
        refused = int(email) % 3 == 0 and email != "9"
        assert [s for _, s, _ in own] == ([429] * 3 + [200] if refused else [0 if email == "9" else 200])
        assert all(b[2] - a[2] >= 1000 * 2 ** (a[0] - 1) for a, b in zip(own, own[1:]))


def test_planted_templates_are_found(spark):
    # Made-up messages.
    names = ["Ada", "Ben", "Cem", "Dana", "Eli", "Fay", "Gus"]
    bodies = [f'{{"error":{{"message":"receiver {n} of list {g} is locked"}}}}' for n in names for g in names]
    bodies += [f"no route to host 10.0.0.{i} at 12:0{i}:00" for i in range(5)] + ["Unauthorized", "Conflict", "Gone", "Busy", "Down", "Late"]
    bodies += ["unknown address a@x.example", "unknown address b@x.example", None, None, ""]
    at = dt.datetime(2026, 1, 1)
    log = frame(spark, schemas.DELIVERY_LOG, [dict(request_id=i, ts=at, http_status=500 + i % 2, body=b) for i, b in enumerate(bodies)]
                + [dict(request_id=-1, ts=at, http_status=200, body="fine")])
    got = {r.template: (r.messages, r.requests) for r in error_templates(log).collect()}
    assert got == {"receiver <*> of list <*> is locked": (49, 49), "no route to host <*> at <*>:<*>:<*>": (5, 5),
                   "unknown address <*>": (2, 2), None: (1, 2), "": (1, 1),
                   **{w: (1, 1) for w in ["Unauthorized", "Conflict", "Gone", "Busy", "Down", "Late"]}}


def plain_people(rows):
    group = {}
    for customer, email in rows:
        email = (email or "").strip().lower()
        linked = {("a", email)} if email else set()
        if customer:
            linked.add(("b", customer))
        for node in list(linked):
            linked |= group.get(node, set())
        for node in linked:
            group[node] = linked
    people = {}
    for (kind, email), linked in group.items():
        emails = sorted(x for k, x in linked if k == "a")
        if kind == "a":
            people[email] = (emails[0], len(emails), len(linked) - len(emails))
    return people


@SIZES
def test_people_equal_plain_groups(spark, root, size):
    data = f"{root}/{size}"
    rows = [tuple(r) for t in ("shop_customers", "shop_orders", "shop_subscribers")
            for r in spark.read.parquet(f"{data}/{t}.parquet").select("customer_id", "email").collect()]
    got = jobs.contact_identities(spark, data).collect()
    assert {r.email: (r.person, r.emails, r.customers) for r in got} == plain_people(rows) and len(got) == len(plain_people(rows))


def test_long_chains_are_one_person(spark):
    # Made-up contacts, each of which shares an id with the one before.
    rows = [(i + k, f" {i:03}@X.example ") for i in range(1, 120) for k in (0, 1)] + [(0, "guest@x.example"), (0, "000@x.example"), (5, None)]
    got = {r.email: (r.person, r.emails, r.customers)
           for r in contact_identities([spark.createDataFrame(rows, "customer_id bigint, email string")]).collect()}
    assert got == plain_people(rows) and got["119@x.example"] == ("001@x.example", 119, 120)


def test_only_emails_with_several_ids_link_contacts(spark, monkeypatch):
    # Made-up contacts: a thousand with an e-mail of their own, two of which share another.
    rows = [(i, f"{i}@x.example") for i in range(1, 1001)] + [(7, "both@x.example"), (8, "both@x.example")]
    links = []
    monkeypatch.setattr(identities, "smallest_reachable", lambda found: links.extend(found.collect()) or smallest_reachable(found))
    got = identities.contact_identities([spark.createDataFrame(rows, "customer_id bigint, email string")]).collect()
    assert {r.email: (r.person, r.emails, r.customers) for r in got} == plain_people(rows)
    assert {tuple(x) for x in links} == {(7, 7), (8, 7)}
