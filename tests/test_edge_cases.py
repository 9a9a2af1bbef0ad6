"""Hand-written rows for each semantic decision of the export. Every name,
e-mail address, address and order here is made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from listsync.config import ConfigError, ExportConfig
from listsync.functions.text import latin1, percent_encode
from listsync.functions.time import epoch_seconds
from listsync.operators.buyers import buyer_receivers
from listsync.operators.feeds import latest_per_email, union_feeds
from listsync.operators.orders import buyer_representative_line
from listsync.operators.subscribers import subscriber_receivers
from listsync.operators.sync import merge_receivers
from tests.builders import Shop, address, customer, line, order, receiver, subscriber

CFG = ExportConfig(group_id="g1", include_buyers=True, relay_text="@marketplace.example",
                   store_name="Test Shop", as_of=1704067200)


def buyers(shop, cfg=CFG):
    return {r.customer_id: r for r in
            buyer_receivers(shop.orders, shop.lines, shop.customers, cfg).collect()}


def subs(shop, cfg=CFG):
    return subscriber_receivers(shop.subscribers, shop.orders, shop.lines, shop.customers,
                                shop.addresses, shop.countries, cfg).collect()


def test_first_line_is_lower_order_then_lower_product(spark):
    shop = Shop(spark, customers=[customer(1, "a@x.test")],
                orders=[order(11, 1, "a@x.test", "2023-01-01 10:00:00"),
                        order(10, 1, "a@x.test", "2023-01-01 10:00:00")],
                lines=[line(11, 5), line(11, 3), line(10, 9), line(10, 7)])
    item = buyers(shop)[1].orders[0]
    assert (item.order_id, item.product_id) == (10, 7)


def test_null_purchase_time_sorts_last(spark):
    shop = Shop(spark, orders=[order(1, 5, "e", None), order(2, 5, "e", "2030-01-01 00:00:00")],
                lines=[line(1, 1), line(2, 2)])
    rep = buyer_representative_line(shop.orders, shop.lines).collect()
    assert [r.order_id for r in rep] == [2]
    last = buyer_representative_line(shop.orders, shop.lines, pick="last").collect()
    assert [r.order_id for r in last] == [2]


def test_first_name_goes_to_vorname(spark):
    shop = Shop(spark, customers=[customer(1, "a@x.test")],
                orders=[order(1, 1, "a@x.test", first="Ada", last="Kern")], lines=[line(1, 1)])
    attrs = buyers(shop)[1].attributes
    assert (attrs["vorname"], attrs["nachname"]) == ("Ada", "Kern")
    assert len(attrs) == 8


def test_subscriber_address_is_the_default_one(spark):
    shop = Shop(spark, customers=[customer(1, "s@x.test", address=101)],
                addresses=[address(100, 1, city="Other", street="Other 1", zip_="00000"),
                           address(101, 1, city="Home", street="Home 2", zip_="22222")],
                subscribers=[subscriber(1, "s@x.test")])
    a = subs(shop)[0].attributes
    assert (a["city"], a["street"], a["zip"], a["country"]) == ("Home", "Home 2", "22222", "Germany")


def test_foreign_default_address_blanks_the_profile(spark):
    shop = Shop(spark, customers=[customer(1, "s@x.test", gender="m", address=200)],
                addresses=[address(200, 2, company="ACME")],
                subscribers=[subscriber(1, "s@x.test")])
    rows = subs(shop)
    assert len(rows) == 1
    a = rows[0].attributes
    assert all(a[k] is None for k in ["geschlecht", "company", "country", "city", "street", "zip"])
    assert a["firstname"] == "Sue"


def test_relay_order_email_exported_unless_filtered(spark):
    shop = Shop(spark, customers=[customer(1, "real@x.test")],
                orders=[order(1, 1, "shop@Marketplace.Example")], lines=[line(1, 1)])
    assert buyers(shop)[1].email == "shop@Marketplace.Example"
    assert buyers(shop, CFG.with_(filter_order_email=True)) == {}


def test_relay_account_drops_buyer_and_blanks_subscriber_profile(spark):
    shop = Shop(spark, customers=[customer(1, "x@MARKETPLACE.example", address=1)],
                addresses=[address(1, 1)], orders=[order(1, 1, "x@y.test")], lines=[line(1, 1)],
                subscribers=[subscriber(1, "x@y.test")])
    assert buyers(shop) == {}
    rows = subs(shop)
    assert len(rows) == 1 and rows[0].attributes["city"] is None
    assert len(rows[0].orders) == 1


def test_only_cancelled_or_unknown_status_is_inactive(spark):
    shop = Shop(spark, customers=[customer(1, "a@x.test")],
                orders=[order(1, 1, "a@x.test", status=8), order(2, 1, "a@x.test", status=None)],
                lines=[line(1, 1), line(2, 2)])
    b = buyers(shop)[1]
    assert (b.active, b.activated, b.deactivated) == (False, 0, 1704067200)
    assert len(b.orders) == 1


def test_valid_order_without_lines_still_activates(spark):
    shop = Shop(spark, customers=[customer(1, "a@x.test")],
                orders=[order(1, 1, "a@x.test", "2023-01-01 00:00:00", status=8),
                        order(2, 1, "a@x.test", "2023-02-01 00:00:00", status=1)],
                lines=[line(1, 1)])
    b = buyers(shop)[1]
    assert b.active and b.activated == 1704067200 and b.deactivated == 0
    assert b.orders[0].order_id == 1


def test_guests_never_receive_orders(spark):
    shop = Shop(spark, customers=[customer(0, "guest@x.test")],
                orders=[order(1, 0, "g1@x.test"), order(2, 0, "g2@x.test")],
                lines=[line(1, 1), line(2, 2)],
                subscribers=[subscriber(0, "g1@x.test"), subscriber(0, "g2@x.test")])
    rows = subs(shop)
    assert len(rows) == 2 and all(r.orders == [] for r in rows)
    assert buyers(shop) == {}


def test_subscriber_history_is_ordered_and_keeps_repeats(spark):
    shop = Shop(spark, orders=[order(2, 1, "e", "2023-01-02 00:00:00", status=8),
                               order(1, 1, "e", "2023-01-03 00:00:00"),
                               order(3, 1, "e", None)],
                lines=[line(1, 1), line(2, 9), line(2, 4), line(2, 4), line(3, 1)],
                subscribers=[subscriber(1, "s@x.test"), subscriber(1, "s@x.test")])
    rows = subs(shop)
    assert len(rows) == 2
    assert [(i.order_id, i.product_id) for i in rows[0].orders] == [(2, 4), (2, 4), (2, 9), (1, 1), (3, 1)]


def test_subscriber_wins_and_blank_email_is_skipped(spark):
    shop = Shop(spark, customers=[customer(1, "both@x.test"), customer(2, " ")],
                orders=[order(1, 1, "both@x.test"), order(2, 2, " ")],
                lines=[line(1, 1), line(2, 1)],
                subscribers=[subscriber(3, "both@x.test", when="2001-01-01 00:00:00"),
                             subscriber(4, "", when="2001-01-01 00:00:00")])
    b = buyer_receivers(shop.orders, shop.lines, shop.customers, CFG)
    s = subscriber_receivers(shop.subscribers, shop.orders, shop.lines, shop.customers,
                             shop.addresses, shop.countries, CFG)
    out = latest_per_email(union_feeds(b, s)).collect()
    assert [(r.email, r.feed, r.customer_id) for r in out] == [("both@x.test", "subscriber", 3)]


def test_later_registration_then_greater_customer_wins(spark):
    shop = Shop(spark, subscribers=[subscriber(1, "e@x.test", when="2020-01-01 00:00:00"),
                                    subscriber(2, "e@x.test", when="2021-01-01 00:00:00"),
                                    subscriber(5, "e@x.test", when=None),
                                    subscriber(3, "f@x.test", when="2021-01-01 00:00:00"),
                                    subscriber(4, "f@x.test", when="2021-01-01 00:00:00")])
    s = subscriber_receivers(shop.subscribers, shop.orders, shop.lines, shop.customers,
                             shop.addresses, shop.countries, CFG)
    out = {r.email: r.customer_id for r in latest_per_email(union_feeds(None, s)).collect()}
    assert out == {"e@x.test": 2, "f@x.test": 4}


def test_unconfirmed_target_row_is_left_unchanged(spark):
    shop = Shop(spark, subscribers=[subscriber(1, "gone@x.test", status=0)],
                target=[receiver(7, "g1", "gone@x.test", source="Import")])
    s = subscriber_receivers(shop.subscribers, shop.orders, shop.lines, shop.customers,
                             shop.addresses, shop.countries, CFG)
    rows = merge_receivers(shop.target, latest_per_email(union_feeds(None, s)), "g1").collect()
    assert [(r.receiver_id, r.source, r.orders) for r in rows] == [(7, "Import", None)]


def test_latin1_bytes_decode(spark):
    df = spark.createDataFrame([(bytearray(b"\x4a\xf6\x72\x67"),), (bytearray(b"\xdf"),),
                                (bytearray(b""),), (None,)], "b binary")
    assert [r.s for r in df.select(latin1("b").alias("s")).collect()] == ["Jörg", "ß", "", None]


@pytest.mark.parametrize("email,encoded", [
    ("a+b@example.com", "a%2Bb%40example.com"), ("a b@x", "a%20b%40x"), ("t~x*y", "t~x%2Ay"),
    ("jörg@x", "j%C3%B6rg%40x"), ("A-Z.a_z0-9", "A-Z.a_z0-9"), ("%41", "%2541")])
def test_percent_encoding(spark, email, encoded):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(percent_encode("e").alias("p")).first().p == encoded


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_seconds_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("""SELECT * FROM VALUES (timestamp_ntz'2024-07-01 12:00:00'),
            (timestamp_ntz'2024-03-31 02:30:00'), (timestamp_ntz'2024-10-27 02:30:00'),
            (CAST(NULL AS timestamp_ntz)) t(x)""")
        got = [r.e for r in df.select(epoch_seconds("x", "Europe/Berlin").alias("e")).collect()]
        assert got == [1719828000, 1711848600, 1729989000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_blank_group_is_rejected_before_reading(spark):
    from listsync import jobs
    with pytest.raises(ConfigError):
        jobs.export_receivers(spark, "/nonexistent/folder", ExportConfig(group_id="  "))
    with pytest.raises(ConfigError):
        ExportConfig(pick="middle")
    with pytest.raises(ConfigError):
        ExportConfig(senders=0)


def test_spellings_of_one_address_are_reported_once(spark):
    from listsync.operators.reports import email_case_variants
    # Made-up addresses: one person under three spellings, one under a single
    # spelling used twice, and blank and missing e-mails that are never keys.
    shop = Shop(spark, subscribers=[
        subscriber(0, "Ann@X.test"), subscriber(0, "ann@x.test "), subscriber(0, "\tann@x.test"),
        subscriber(0, "ann@x.test "), subscriber(0, "bob@x.test"), subscriber(0, "bob@x.test"),
        subscriber(0, "   "), subscriber(0, None)])
    rows = email_case_variants(union_feeds(None, subscriber_receivers(
        shop.subscribers, shop.orders, shop.lines, shop.customers, shop.addresses,
        shop.countries, CFG))).collect()
    assert [(r.email_key, r.variants, r.records) for r in rows] == [("ann@x.test", 3, 4)]


def test_confirmation_followed_by_another_status_is_reported(spark):
    from listsync.operators.reports import revoked_after_confirmation
    # Made-up subscriptions: a later revocation, a tie between two later
    # statuses, a re-confirmation, an unreadable time and a blank e-mail.
    shop = Shop(spark, subscribers=[
        subscriber(1, "a@x.test", when="2022-01-01 00:00:00", status=1),
        subscriber(1, "a@x.test", when="2022-03-01 00:00:00", status=0),
        subscriber(2, "b@x.test", when="2022-01-01 00:00:00", status=1),
        subscriber(2, "b@x.test", when="2022-02-01 00:00:00", status=0),
        subscriber(2, "b@x.test", when="2022-02-01 00:00:00", status=2),
        subscriber(3, "c@x.test", when="2022-01-01 00:00:00", status=0),
        subscriber(3, "c@x.test", when="2022-02-01 00:00:00", status=1),
        subscriber(4, "d@x.test", when="2022-01-01 00:00:00", status=1),
        subscriber(4, "d@x.test", when=None, status=0),
        subscriber(5, " ", when="2022-01-01 00:00:00", status=1),
        subscriber(5, " ", when="2022-05-01 00:00:00", status=0)])
    rows = {r.email: r for r in revoked_after_confirmation(shop.subscribers).collect()}
    assert set(rows) == {"a@x.test", "b@x.test"}
    assert rows["a@x.test"].revoked_status == 0 and rows["a@x.test"].confirmed_rows == 1
    assert rows["b@x.test"].revoked_status == 2
