"""Ready-to-run jobs, one per report or run, each a function of
``(spark, data_dir)``.

``data_dir`` holds the tables as ``{data_dir}/{name}.parquet``. Jobs that
write (snapshots, staged tables, logs, stream state) write into a new folder
below the session's ``spark.checkpoint.dir``. Every job uses
:data:`SHOP_SETTINGS` unless given another :class:`ExportConfig`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from listsync.config import ExportConfig
from listsync.functions.payload import receiver_payload
from listsync.functions.text import latin1
from listsync.functions.time import epoch_seconds
from listsync.operators import buyers as B
from listsync.operators import delivery as D
from listsync.operators import error_templates as ET
from listsync.operators import feeds as U
from listsync.operators import filters as FL
from listsync.operators import identities as ID
from listsync.operators import orders as O
from listsync.operators import outcomes as OC
from listsync.operators import pacing as PC
from listsync.operators import partial_updates as PU
from listsync.operators import ranking as R
from listsync.operators import reports as RP
from listsync.operators import row_changes as RC
from listsync.operators import snapshots as SN
from listsync.operators import subscribers as S
from listsync.operators import sync as SY
from listsync.plans import export as X
from listsync.plans import schedule as SCH
from listsync.sources import shop as SRC
from listsync.sources import target as TG
from listsync.streaming import buyer_feed as BF
from listsync.streaming import delivery_outcome as DS
from listsync.streaming import delivery_runs as DR
from listsync.streaming import incremental as INC
from listsync.streaming import subscriber_histories as SH
from listsync.workspace import new_run_dir

# Settings of the shop these jobs run for: its mailing-list group, store
# name, relay domain and the run's clock. Both feeds are enabled.
SHOP_SETTINGS = ExportConfig(
    group_id="4100217", include_subscribers=True, include_buyers=True,
    cancelled_status_id=8, relay_text="@marketplace.example", store_name="Demo Shop",
    currency="EUR", as_of=1798761600, source_timezone="UTC", batch_size=100, buckets=16,
    senders=16)

# Zone in which subscription times are shown as epoch seconds.
SUBSCRIPTION_ZONE = "Europe/Berlin"
PAGE, PAGE_SIZE = 3, 100
RUN_DATES = [dt.date(2025, 1, 1), dt.date(2026, 1, 1), dt.date(2027, 1, 1)]

SUBSCRIPTION_ORDER = ["subscribed_at", "email", "customer_id", "first_name", "last_name"]


def _shop(spark, data_dir):
    return SRC.ShopTables(spark, data_dir)


def _target(spark, data_dir):
    return TG.read_target(spark, data_dir)


def _target_path(data_dir):
    return SRC.table_path(data_dir, "target_receivers")


def _buyers(shop, config):
    return B.buyer_receivers(shop.orders, shop.lines, shop.customers, config)


def _subscribers(shop, config):
    return S.subscriber_receivers(shop.subscribers, shop.orders, shop.lines, shop.customers,
                                  shop.addresses, shop.countries, config)


def _receivers(shop, config):
    return X.receivers(shop, config)


# Sources -------------------------------------------------------------------

def scan_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, decode and stage the six shop tables; rows staged per table."""
    return SRC.stage_shop_tables(spark, data_dir, new_run_dir(spark, "staged_shop_tables"))


def scan_target_receivers(spark, data_dir, config=SHOP_SETTINGS):
    """The group's existing receivers."""
    return TG.scan_target_receivers(_target(spark, data_dir), config.require_group())


# Filters -------------------------------------------------------------------

def confirmed_subscribers(spark, data_dir):
    """Subscriptions in the confirmed status, the only ones the subscriber feed exports."""
    return FL.confirmed_subscribers(_shop(spark, data_dir).subscribers)


def exclude_marketplace_accounts(spark, data_dir, config=SHOP_SETTINGS):
    """Accounts that may be mailed: e-mail present and not a marketplace relay address."""
    return FL.exclude_marketplace_accounts(_shop(spark, data_dir).customers, config.relay_text)


def exclude_marketplace_orders(spark, data_dir, config=SHOP_SETTINGS):
    """Orders left after dropping those placed with a relay address (the optional order filter)."""
    return FL.exclude_marketplace_orders(_shop(spark, data_dir).orders, config.relay_text, True)


def non_cancelled_orders(spark, data_dir, config=SHOP_SETTINGS):
    """Orders that count toward a buyer being active: status neither cancelled nor unknown."""
    return FL.non_cancelled_orders(_shop(spark, data_dir).orders, config.cancelled_status_id)


# Orders and buyers ---------------------------------------------------------

def order_lines_join(spark, data_dir):
    """Every order paired with each of its lines, text decoded."""
    shop = _shop(spark, data_dir)
    return O.order_lines_join(shop.orders, shop.lines)


def order_items(spark, data_dir, config=SHOP_SETTINGS):
    """Every order line shaped as the mailing list's order item."""
    shop = _shop(spark, data_dir)
    return O.order_items(shop.orders, shop.lines, config.currency, config.store_name)


def buyer_representative_line(spark, data_dir, config=SHOP_SETTINGS):
    """Each customer's earliest-purchased order line, the item a buyer record carries."""
    shop = _shop(spark, data_dir)
    return O.buyer_representative_line(shop.orders, shop.lines, config.pick)


def valid_order_count(spark, data_dir, config=SHOP_SETTINGS):
    """Each customer's number of non-cancelled orders."""
    return O.valid_order_count(_shop(spark, data_dir).orders, config.cancelled_status_id)


def _buyers_base(spark, data_dir, config, order_fields=("email",)):
    shop = _shop(spark, data_dir)
    return B.buyers_base(shop.orders, shop.lines, shop.customers, config, order_fields)


def buyer_account_join(spark, data_dir, config=SHOP_SETTINGS):
    """Representative lines of buyers with an account that may be mailed, with its fields."""
    return _buyers_base(spark, data_dir, config).select(
        "customer_id", "order_id", "email", "created_at",
        F.col("gender_account").alias("gender"), "birth_date")


def buyer_order_count_join(spark, data_dir, config=SHOP_SETTINGS):
    """Each buyer with its number of non-cancelled orders, zero when none."""
    return _buyers_base(spark, data_dir, config).select(
        "customer_id", "order_id", "email", "valid_orders")


def active_buyer_flags(spark, data_dir, config=SHOP_SETTINGS):
    """Which buyers go to the mailing list, and whether each is active."""
    return _buyers_base(spark, data_dir, config).select(
        "customer_id", "email", "valid_orders", (F.col("valid_orders") > 0).alias("active"))


def buyer_activation(spark, data_dir, config=SHOP_SETTINGS):
    """Each buyer's active flag and activation and deactivation times."""
    base = _buyers_base(spark, data_dir, config, ())
    return base.select("customer_id", "valid_orders",
                       *B.buyer_activation("valid_orders", config.as_of))


def buyer_attributes(spark, data_dir, config=SHOP_SETTINGS):
    """Each buyer's eight mailing-list attributes."""
    fields = ["first_name", "last_name", "street", "city", "zip", "country"]
    return _buyers_base(spark, data_dir, config, fields).select(
        "customer_id", B.buyer_attributes().alias("attributes"))


def buyer_receivers(spark, data_dir, config=SHOP_SETTINGS):
    """The buyer feed: one contact record per account that bought something."""
    return _buyers(_shop(spark, data_dir), config).drop("feed")


def buyer_receivers_order_filtered(spark, data_dir, config=SHOP_SETTINGS):
    """The buyer feed with relay-address orders unable to represent a buyer."""
    return buyer_receivers(spark, data_dir, config.with_(filter_order_email=True))


def buyer_receivers_latest_line(spark, data_dir, config=SHOP_SETTINGS):
    """The buyer feed built from each customer's newest order line."""
    return buyer_receivers(spark, data_dir, config.with_(pick="last"))


def _representatives_by_date(spark, data_dir, config):
    shop = _shop(spark, data_dir)
    rep = O.buyer_representative_line(shop.orders, shop.lines, config.pick)
    return R.number_rows(rep.select("customer_id", "order_id", "purchased_at"),
                         ["purchased_at", "customer_id"])


def buyers_by_purchase_date(spark, data_dir, config=SHOP_SETTINGS):
    """The order in which the buyer feed is paged: all representative lines by
    purchase time (nulls last), then customer id."""
    return _representatives_by_date(spark, data_dir, config).select(
        "customer_id", "order_id", "purchased_at", "position")


def paged_buyer_feed(spark, data_dir, config=SHOP_SETTINGS):
    """The page of a hundred on which a paged export sends each buyer record.
    Pages are cut before accounts are checked, so a page may hold fewer.

    A buyer record carries its representative order's e-mail, so the numbered
    representative lines of customers with an account that may be mailed are
    the records, without building the feed a second time. With the order
    e-mail filter on, the filtered feed may pick another order, so the
    records come from the feed itself."""
    shop = _shop(spark, data_dir)
    if config.filter_order_email:
        numbered = _representatives_by_date(spark, data_dir, config).select(
            "customer_id", "position")
        records = _buyers(shop, config).select("customer_id", "email")
        paged = records.join(numbered, "customer_id", "inner")
    else:
        rep = O.buyer_representative_line(shop.orders, shop.lines, config.pick)
        numbered = R.number_rows(rep.select("customer_id", "email", "purchased_at"),
                                 ["purchased_at", "customer_id"])
        accounts = B.eligible_accounts(shop.customers, config.relay_text).select("customer_id")
        paged = (numbered.where(F.col("customer_id") != B.GUEST_ID)
                 .join(accounts, "customer_id", "left_semi"))
    return paged.select("customer_id", "email", "position",
                        R.page_of("position", config.batch_size).alias("page"))


# Subscribers ---------------------------------------------------------------

def _subscriber_base(spark, data_dir, config, with_history=True):
    shop = _shop(spark, data_dir)
    return S.subscriber_base(shop.subscribers, shop.orders, shop.lines, shop.customers,
                             shop.addresses, shop.countries, config, with_history)


def subscriber_order_history(spark, data_dir, config=SHOP_SETTINGS):
    """Each subscribing customer's order items, oldest purchase first, as one list."""
    shop = _shop(spark, data_dir)
    return S.subscriber_order_history(shop.orders, shop.lines,
                                      FL.confirmed_subscribers(shop.subscribers),
                                      config.currency, config.store_name)


def subscriber_order_items(spark, data_dir, config=SHOP_SETTINGS):
    """Every subscribing customer's order history as one row per item with its
    position, built without gathering any history in one task."""
    shop = _shop(spark, data_dir)
    return S.subscriber_order_items(shop.orders, shop.lines,
                                    FL.confirmed_subscribers(shop.subscribers),
                                    config.currency, config.store_name)


def subscriber_order_join(spark, data_dir, config=SHOP_SETTINGS):
    """Confirmed subscriptions with their order history (empty for those who never ordered)."""
    return _subscriber_base(spark, data_dir, config).select("customer_id", "email", "orders")


def default_address_join(spark, data_dir, config=SHOP_SETTINGS):
    """Confirmed subscriptions with the gender and default address of their account, when it
    matches."""
    return _subscriber_base(spark, data_dir, config, with_history=False).select(
        "customer_id", "email", "has_profile", "gender", "company", "street", "city", "zip",
        "country_id")


def country_name_lookup(spark, data_dir):
    """Each address with its country's name."""
    shop = _shop(spark, data_dir)
    return S.country_name_lookup(shop.addresses, shop.countries).select(
        "address_id", "country_id", "country_name")


def subscriber_attributes(spark, data_dir, config=SHOP_SETTINGS):
    """Each confirmed subscription's eight mailing-list attributes."""
    return _subscriber_base(spark, data_dir, config, with_history=False).select(
        "customer_id", "email", S.subscriber_attributes().alias("attributes"))


def subscriber_receivers(spark, data_dir, config=SHOP_SETTINGS):
    """The subscriber feed: one contact record per confirmed subscription."""
    return _subscribers(_shop(spark, data_dir), config).drop("feed")


def epoch_seconds_of_subscriptions(spark, data_dir):
    """Subscription times as epoch seconds under the shop's zone."""
    return _shop(spark, data_dir).subscribers.select(
        "customer_id", "email", "subscribed_at",
        epoch_seconds("subscribed_at", SUBSCRIPTION_ZONE).alias("epoch"))


def transcode_latin1(spark, data_dir):
    """The order table's Latin-1 text decoded."""
    return _shop(spark, data_dir).orders.select(
        "order_id", *[latin1(c).alias(c) for c in ["first_name", "last_name", "street", "city",
                                                   "country"]])


def _confirmed_in_order(spark, data_dir):
    return FL.confirmed_subscribers(_shop(spark, data_dir).subscribers).select(
        "customer_id", "email", "first_name", "last_name", "subscribed_at")


def page_slice(spark, data_dir, page=PAGE, size=PAGE_SIZE):
    """One page of the confirmed subscriptions in a stable order."""
    return R.page_slice(_confirmed_in_order(spark, data_dir), SUBSCRIPTION_ORDER, page, size) \
        .select("position", "customer_id", "email", "first_name", "last_name", "subscribed_at")


def paged_subscriber_feed(spark, data_dir, size=PAGE_SIZE):
    """Every confirmed subscription numbered and given its page."""
    numbered = R.number_rows(_confirmed_in_order(spark, data_dir), SUBSCRIPTION_ORDER)
    return numbered.select("position", R.page_of("position", size).alias("page"),
                           "customer_id", "email")


# Feeds ---------------------------------------------------------------------

def union_feeds(spark, data_dir, config=SHOP_SETTINGS):
    """Both feeds appended, buyers first, duplicates kept."""
    shop = _shop(spark, data_dir)
    return U.union_feeds(_buyers(shop, config), _subscribers(shop, config))


def latest_per_email(spark, data_dir, config=SHOP_SETTINGS):
    """One record per e-mail: the one a sequence of upserts would leave in the list."""
    return _receivers(_shop(spark, data_dir), config)


def export_outcome_by_contact(spark, data_dir, config=SHOP_SETTINGS):
    """Every subscription and every ordering customer: exported, or the reason why not."""
    shop = _shop(spark, data_dir)
    feeds = []
    if config.include_subscribers:
        feeds.append(OC.subscriber_contacts(shop.subscribers, config))
    if config.include_buyers:
        feeds.append(OC.buyer_contacts(shop.orders, shop.lines, shop.customers, config))
    return OC.export_outcomes(reduce(DataFrame.unionByName, feeds))


def feed_overlap(spark, data_dir, config=SHOP_SETTINGS):
    """E-mails carried by both feeds, where the subscriber record wins."""
    shop = _shop(spark, data_dir)
    return RP.feed_overlap(_buyers(shop, config), _subscribers(shop, config))


def receiver_json(spark, data_dir, config=SHOP_SETTINGS):
    """Every record of both feeds as the service's JSON document."""
    return union_feeds(spark, data_dir, config).select(
        "feed", "customer_id", "email", receiver_payload().alias("payload"))


def receivers_json_file(spark, data_dir, config=SHOP_SETTINGS):
    """The de-duplicated receivers written as JSON Lines and read back."""
    rec = _receivers(_shop(spark, data_dir), config)
    return X.write_receivers_json(rec, new_run_dir(spark, "receivers_json") + "/receivers")


def assign_batches(spark, data_dir, config=SHOP_SETTINGS):
    """Every de-duplicated receiver's bucket and delivery batch of at most a hundred."""
    rec = _receivers(_shop(spark, data_dir), config).select("email")
    return R.assign_batches(rec, config.batch_size, config.buckets).select("email", "bucket", "batch")


# Target list ---------------------------------------------------------------

def upsert_plan(spark, data_dir, config=SHOP_SETTINGS):
    """Whether each de-duplicated receiver is an insert or an update in the group."""
    rec = _receivers(_shop(spark, data_dir), config)
    return SY.upsert_plan(rec, _target(spark, data_dir), config.require_group())


def request_plan(spark, data_dir, config=SHOP_SETTINGS):
    """The request that upserts each de-duplicated receiver: method, path and JSON payload."""
    group = config.require_group()
    rec = _receivers(_shop(spark, data_dir), config)
    return D.request_plan(rec, _target(spark, data_dir), group)


def batched_request_plan(spark, data_dir, config=SHOP_SETTINGS):
    """The export's requests, each with its bucket and delivery batch."""
    reqs = X.planned_requests(_shop(spark, data_dir), _target(spark, data_dir), config)
    return reqs.select("email", "method", "path", "bucket", "batch")


def merge_receivers(spark, data_dir, config=SHOP_SETTINGS):
    """Upsert both feeds into the group and return the new snapshot."""
    return export_receivers(spark, data_dir, config)


def export_receivers(spark, data_dir, config=SHOP_SETTINGS):
    """The whole export for one group, returned as the written snapshot."""
    config.require_group()
    return X.export_receivers(spark, data_dir, _target(spark, data_dir), _target_path(data_dir),
                              new_run_dir(spark, "export_receivers") + "/target", config)


def export_subscribers(spark, data_dir, config=SHOP_SETTINGS):
    """The export with the shop's default feeds: confirmed subscribers only."""
    return export_receivers(spark, data_dir, config.with_(include_buyers=False))


def scheduled_exports(spark, data_dir, config=SHOP_SETTINGS, dates=RUN_DATES):
    """Export the subscribers on a series of dates, each run continuing from
    the snapshot of the one before; reports every group after every run."""
    return SCH.scheduled_exports(_shop(spark, data_dir), _target(spark, data_dir), _target_path(data_dir),
                                 new_run_dir(spark, "scheduled_exports"), dates, config.with_(include_buyers=False))


def target_snapshot_compaction(spark, data_dir):
    """Fold a series of increments into one snapshot of the target list; a
    report of what each step changed is written beside it."""
    path = new_run_dir(spark, "target_compaction")
    folded = SN.fold_increments(_target(spark, data_dir), TG.read_increments(spark, data_dir))
    SY.write_snapshot(folded, f"{path}/target", [_target_path(data_dir)],
                      ["added_step", "changed_steps", "unchanged_steps"])
    snapshot = spark.read.schema(folded.schema).parquet(f"{path}/target")
    SN.step_report(snapshot).write.parquet(f"{path}/steps")
    return snapshot.select(*SY.TARGET_COLUMNS, "changed_steps")


def target_history(spark, data_dir):
    """Every version of every receiver's record and the steps it held for,
    written as a table beside the list."""
    path = new_run_dir(spark, "target_history") + "/versions"
    history = SN.target_history(_target(spark, data_dir), TG.read_increments(spark, data_dir))
    SY.write_snapshot(history, path, [_target_path(data_dir)], ["from_step", "to_step"])
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def partial_update_plan(spark, data_dir, config=SHOP_SETTINGS):
    """What an update of each receiver that the group holds has to carry, down to
    single attributes and order items."""
    group = config.require_group()
    held = SN.fold_increments(SY.group_rows(_target(spark, data_dir), group),
                              SY.group_rows(TG.read_increments(spark, data_dir), group))
    return PU.partial_updates(_receivers(_shop(spark, data_dir), config), held)


def shop_row_changes(spark, data_dir, earlier_dir):
    """Every row of the shop that was inserted, changed or deleted since the copy in
    ``earlier_dir``."""
    earlier, present = _shop(spark, earlier_dir), _shop(spark, data_dir)
    return RC.shop_row_changes(*({name: shop.table(name) for name in RC.UNIQUE_IDS} for shop in (earlier, present)))


def apply_delivery_log(spark, data_dir):
    """Add the receivers that the service accepted to the target list, so that
    the next export updates them instead of inserting them again."""
    path = new_run_dir(spark, "applied_delivery_log") + "/target"
    applied = SN.apply_delivery_log(_target(spark, data_dir), TG.read_delivery_log(spark, data_dir))
    SY.write_snapshot(applied, path, [_target_path(data_dir)], ["delivered_at"])
    return spark.read.schema(applied.schema).parquet(path).select(*applied.columns).drop("orders")


def sync_diff_counts(spark, data_dir, config=SHOP_SETTINGS):
    """How many receivers an export would insert, update and leave unchanged."""
    rec = _receivers(_shop(spark, data_dir), config)
    return SY.sync_diff_counts(rec, _target(spark, data_dir), config.require_group())


def stale_target_receivers(spark, data_dir, config=SHOP_SETTINGS):
    """Group receivers that no longer come from the shop; an export leaves them as they are."""
    rec = _receivers(_shop(spark, data_dir), config)
    return SY.stale_target_receivers(rec, _target(spark, data_dir), config.require_group())


def buyer_activation_changes(spark, data_dir, config=SHOP_SETTINGS):
    """Buyers whose active flag in the group the next export changes."""
    rec = _receivers(_shop(spark, data_dir), config)
    return SY.buyer_activation_changes(rec, _target(spark, data_dir), config.require_group())


def merged_group_sizes(spark, data_dir, config=SHOP_SETTINGS):
    """Every group's size after the export, with the receivers it adds and writes."""
    group = config.require_group()
    rec = _receivers(_shop(spark, data_dir), config)
    return SY.merged_group_sizes(SY.merge_receivers(_target(spark, data_dir), rec, group), group)


def contact_identities(spark, data_dir):
    """Which e-mails belong to one person, through chains of shared customer ids and
    e-mails, so that nobody gets the same newsletter twice."""
    shop = _shop(spark, data_dir)
    return ID.contact_identities([shop.customers, shop.orders, shop.subscribers])


def email_case_variants(spark, data_dir, config=SHOP_SETTINGS):
    """Addresses that both feeds together carry under several spellings
    (letter case, surrounding spaces), each of which the export would send as
    a receiver of its own."""
    shop = _shop(spark, data_dir)
    return RP.email_case_variants(U.union_feeds(_buyers(shop, config), _subscribers(shop, config)))


def revoked_after_confirmation(spark, data_dir):
    """E-mails whose latest subscription after a confirmed one is not
    confirmed, which the export still sends."""
    return RP.revoked_after_confirmation(_shop(spark, data_dir).subscribers)


def unsubscribed_in_target(spark, data_dir, config=SHOP_SETTINGS):
    """Group receivers whose shop subscriptions are none of them confirmed."""
    return RP.unsubscribed_in_target(_shop(spark, data_dir).subscribers, _target(spark, data_dir),
                                     config.require_group())


def marketplace_accounts_report(spark, data_dir, config=SHOP_SETTINGS):
    """Accounts with a relay e-mail, with their orders and confirmed subscriptions."""
    shop = _shop(spark, data_dir)
    return RP.marketplace_accounts_report(shop.customers, shop.orders, shop.subscribers,
                                          config.relay_text)


# Delivery ------------------------------------------------------------------

def deliver_receivers(spark, data_dir, config=SHOP_SETTINGS, transport_factory=D.DryRunTransport):
    """Send the planned requests through the transport (a dry run unless
    another is given) and return the written log."""
    group = config.require_group()
    path = new_run_dir(spark, "delivery_log")
    reqs = D.stage_requests(X.planned_requests(_shop(spark, data_dir), _target(spark, data_dir), config),
                            f"{path}/requests")
    return D.deliver_in_rounds(reqs, group, transport_factory, config.senders, f"{path}/log")


def paced_delivery(spark, data_dir, config=SHOP_SETTINGS, transport_factory=PC.DryRun, clock=PC.RealClock,
                   per_second=100, attempts=5):
    """Send the planned requests no faster than the service allows, trying refused
    ones again, and return one row for each attempt."""
    path = new_run_dir(spark, "paced_delivery")
    reqs = D.stage_requests(X.planned_requests(_shop(spark, data_dir), _target(spark, data_dir), config), f"{path}/requests")
    log = PC.deliver_paced(reqs, transport_factory, f"{path}/log", per_second, attempts, config.senders, clock)
    return log.select("email", "attempt", "method", "path", "http_status", "sent_ms")


def resume_delivery(spark, data_dir, config=SHOP_SETTINGS, transport_factory=D.DryRunTransport):
    """Send the planned requests that have no response in the delivery log, as
    after an export that stopped halfway, and return them."""
    return X.resume_delivery(_shop(spark, data_dir), _target(spark, data_dir), TG.read_delivery_log(spark, data_dir),
                             new_run_dir(spark, "resume_delivery") + "/log", config, transport_factory, config.senders)


def export_receivers_rest(spark, data_dir, config=SHOP_SETTINGS, transport_factory=D.DryRunTransport):
    """The export through the service; returns the run's summary."""
    config.require_group()
    return X.export_receivers_rest(spark, data_dir, _target(spark, data_dir),
                                   new_run_dir(spark, "export_rest") + "/log", config,
                                   transport_factory, config.senders)


def classify_responses(spark, data_dir):
    """Each logged response as success or failure, with its result or error message."""
    return D.classify_responses(TG.read_delivery_log(spark, data_dir))


def export_summary(spark, data_dir, config=SHOP_SETTINGS):
    """The group's run in one row: requests, failures and outcome."""
    return D.export_summary(TG.read_delivery_log(spark, data_dir), config.require_group())


def delivery_summary_by_day(spark, data_dir):
    """Requests, failures and outcome per group and day."""
    return D.delivery_summary_by_day(TG.read_delivery_log(spark, data_dir))


def retry_candidates(spark, data_dir):
    """Receivers whose latest request failed: the ones to send again."""
    return D.retry_candidates(TG.read_delivery_log(spark, data_dir))


def recovery_after_failure(spark, data_dir):
    """Receivers whose requests failed, and whether and when a later request
    went through."""
    return D.recovery_after_failure(TG.read_delivery_log(spark, data_dir))


def delivery_errors_by_message(spark, data_dir):
    """Failed requests grouped by status and error message."""
    return D.delivery_errors_by_message(TG.read_delivery_log(spark, data_dir))


def delivery_error_templates(spark, data_dir):
    """The few causes behind many failed requests: error messages that differ only in
    ids, addresses, times or names count as one."""
    return ET.error_templates(TG.read_delivery_log(spark, data_dir))


# Streams -------------------------------------------------------------------

def incremental_sync(spark, data_dir, config=SHOP_SETTINGS, state_dir=None):
    """Stream the subscriptions into the group (buyer feed off), resuming
    from ``state_dir`` when given."""
    cfg = config.with_(include_buyers=False)
    state = state_dir or new_run_dir(spark, "incremental_sync")
    return INC.incremental_sync(spark, data_dir, _shop(spark, data_dir), _target(spark, data_dir),
                                state, cfg, file_glob="shop_subscribers*.parquet")


def delivery_outcome_stream(spark, data_dir, out_dir=None):
    """Stream the delivery log into running per-group totals."""
    out = out_dir or new_run_dir(spark, "delivery_outcome")
    return DS.delivery_outcome_stream(spark, data_dir, out, file_glob="delivery_log*.parquet")


def order_stream_buyer_sync(spark, data_dir, config=SHOP_SETTINGS, state_dir=None):
    """Stream the orders into the buyer feed, writing the record of every
    affected buyer anew; resumes from ``state_dir`` when given."""
    shop = _shop(spark, data_dir)
    return BF.order_stream_buyer_sync(spark, f"{data_dir}/shop_orders*.parquet", shop.lines, shop.customers,
                                      state_dir or new_run_dir(spark, "buyer_sync"), config)


def order_stream_subscriber_sync(spark, data_dir, config=SHOP_SETTINGS, state_dir=None):
    """Stream the orders and their lines into the subscribers' histories, and
    return the written target (buyer feed off); resumes from ``state_dir`` when given."""
    path = new_run_dir(spark, "subscriber_sync")
    target = SH.order_stream_subscriber_sync(
        spark, f"{data_dir}/shop_orders*.parquet", f"{data_dir}/shop_order_lines*.parquet", _shop(spark, data_dir),
        _target(spark, data_dir), state_dir or f"{path}/state", config.with_(include_buyers=False))
    SY.write_snapshot(target, f"{path}/target", [_target_path(data_dir)])
    return TG.read_snapshot(spark, f"{path}/target")


def delivery_runs(spark, data_dir, state_dir=None):
    """Stream the delivery log into the export runs that wrote it: span, size and
    outcome of each; resumes from ``state_dir`` when given."""
    return DR.delivery_runs(spark, f"{data_dir}/delivery_log*.parquet", state_dir or new_run_dir(spark, "delivery_runs"))
