"""DuckDB SQL stating the result of every job whose output is fully
determined by the tables, with the tables registered as views under their
names. Each statement is written independently of the Spark plan (windows,
ordered ``list`` aggregates, plain joins), so comparing the two checks the
job. Jobs whose output is partly open (which of several tied records wins,
batch numbers, JSON text) have no statement.

Parameters are those of :data:`listsync.jobs.SHOP_SETTINGS`.
"""

from __future__ import annotations

GROUP = "4100217"
STORE = "Demo Shop"
RELAY = "@marketplace.example"
AS_OF = 1798761600


def latin1(col: str) -> str:
    """Latin-1 bytes to text: each byte's hex pair becomes the character
    with that code point."""
    return (f"(CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all(hex({col}), '..'), lambda x: chr(('0x' || x)::INTEGER)), '') END)")


def not_relay(col: str) -> str:
    return f"({col} IS NOT NULL AND strpos(lower({col}), '{RELAY}') = 0)"


def is_relay(col: str) -> str:
    return f"({col} IS NOT NULL AND strpos(lower({col}), '{RELAY}') > 0)"


VALID = "(status_id IS NOT NULL AND status_id <> 8)"
NOT_BLANK = r"(email IS NOT NULL AND NOT regexp_matches(email, '^\s*$'))"
FAILED = "(http_status NOT BETWEEN 200 AND 299)"


def item(o: str, l: str) -> str:
    return (f"{{'order_id': {o}.order_id, 'product_id': {l}.product_id, "
            f"'product': {latin1(l + '.product_name')}, 'price': {l}.price, 'currency': 'EUR', "
            f"'amount': {l}.quantity, 'source': '{STORE}'}}")


def representative(orders: str = "shop_orders", last: bool = False) -> str:
    d = "DESC" if last else "ASC"
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT o.*, l.product_id, l.product_name AS product_bytes, l.price, l.quantity,
             row_number() OVER (PARTITION BY o.customer_id ORDER BY
               o.purchased_at {d} NULLS LAST, o.order_id {d}, l.product_id {d}, l.price {d},
               l.quantity {d}, l.product_name {d}) AS rn
      FROM {orders} o JOIN shop_order_lines l ON o.order_id = l.order_id) t
    WHERE rn = 1"""


VALID_COUNTS = f"""
    SELECT customer_id, count(*) FILTER (WHERE {VALID}) AS valid_orders
    FROM shop_orders GROUP BY customer_id"""

ACCOUNTS = f"SELECT * FROM shop_customers WHERE {not_relay('email')}"


def buyers_base(orders: str = "shop_orders", last: bool = False) -> str:
    return f"""
    SELECT r.*, a.created_at, a.gender AS account_gender, a.birth_date, v.valid_orders
    FROM ({representative(orders, last)}) r
    JOIN ({ACCOUNTS}) a ON a.customer_id = r.customer_id
    JOIN ({VALID_COUNTS}) v ON v.customer_id = r.customer_id
    WHERE r.customer_id <> 0"""


def buyer_records(base: str) -> str:
    return f"""
    SELECT 'buyer' AS feed, b.customer_id, b.email,
           CAST(floor(epoch(b.created_at)) AS BIGINT) AS registered,
           CAST(CASE WHEN b.valid_orders > 0 THEN {AS_OF} ELSE 0 END AS BIGINT) AS activated,
           CAST(CASE WHEN b.valid_orders > 0 THEN 0 ELSE {AS_OF} END AS BIGINT) AS deactivated,
           b.valid_orders > 0 AS active, '{STORE}' AS source,
           MAP(['vorname', 'nachname', 'm__nnlich_weiblich', 'geburtsdatum', 'ort', 'street',
                'zip', 'country'],
               [{latin1('b.first_name')}, {latin1('b.last_name')}, b.account_gender,
                b.birth_date, {latin1('b.city')}, {latin1('b.street')}, b.zip,
                {latin1('b.country')}]) AS attributes,
           [{{'order_id': b.order_id, 'product_id': b.product_id,
              'product': {latin1('b.product_bytes')}, 'price': b.price, 'currency': 'EUR',
              'amount': b.quantity, 'source': '{STORE}'}}] AS orders
    FROM ({base}) b"""


BUYERS = buyer_records(buyers_base())

CONFIRMED = "SELECT * FROM shop_subscribers WHERE mail_status = 1"

HISTORY = f"""
    SELECT o.customer_id,
           list({item('o', 'l')} ORDER BY o.purchased_at ASC NULLS LAST, o.order_id,
                l.product_id, l.price, l.quantity, l.product_name) AS orders
    FROM shop_orders o JOIN shop_order_lines l ON o.order_id = l.order_id
    WHERE o.customer_id <> 0
      AND o.customer_id IN (SELECT customer_id FROM shop_subscribers WHERE mail_status = 1)
    GROUP BY o.customer_id"""

PROFILES = f"""
    SELECT c.customer_id, c.gender, a.company, a.street, a.city, a.zip, a.country_id,
           n.country_name
    FROM shop_customers c
    JOIN shop_addresses a ON a.address_id = c.default_address_id AND a.customer_id = c.customer_id
    LEFT JOIN shop_countries n ON n.country_id = a.country_id
    WHERE {not_relay('c.email')}"""

SUBSCRIBER_BASE = f"""
    SELECT s.*, COALESCE(h.orders, []) AS orders, p.customer_id IS NOT NULL AS has_profile,
           p.gender, p.company, p.street, p.city, p.zip, p.country_id, p.country_name
    FROM ({CONFIRMED}) s
    LEFT JOIN ({HISTORY}) h ON h.customer_id = s.customer_id AND s.customer_id <> 0
    LEFT JOIN ({PROFILES}) p ON p.customer_id = s.customer_id AND s.customer_id <> 0"""

SUBSCRIBER_ATTRIBUTES = """MAP(['firstname', 'lastname', 'geschlecht', 'company', 'country', 'city',
                               'street', 'zip'],
         [s.first_name, s.last_name, s.gender, s.company, s.country_name, s.city, s.street, s.zip])"""

SUBSCRIBERS = f"""
    SELECT 'subscriber' AS feed, s.customer_id, s.email,
           CAST(floor(epoch(s.subscribed_at)) AS BIGINT) AS registered,
           CAST(floor(epoch(s.subscribed_at)) AS BIGINT) AS activated,
           CAST(NULL AS BIGINT) AS deactivated, CAST(NULL AS BOOLEAN) AS active,
           '{STORE}' AS source, {SUBSCRIBER_ATTRIBUTES} AS attributes, s.orders
    FROM ({SUBSCRIBER_BASE}) s"""

FEEDS = f"({BUYERS}) UNION ALL ({SUBSCRIBERS})"

LATEST = f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY email ORDER BY (feed = 'subscriber') DESC,
             registered DESC NULLS LAST, customer_id DESC) AS rn
      FROM ({FEEDS}) f WHERE {NOT_BLANK}) t
    WHERE rn = 1"""

GROUP_ROWS = f"SELECT * FROM target_receivers WHERE group_id = '{GROUP}'"

UPSERT_PLAN = f"""
    SELECT r.email, r.feed, r.customer_id,
           CASE WHEN g.email IS NOT NULL THEN 'update' ELSE 'insert' END AS action
    FROM ({LATEST}) r LEFT JOIN ({GROUP_ROWS}) g ON g.email = r.email"""

MESSAGE = ("COALESCE(CASE WHEN json_valid(body) THEN "
           "json_extract_string(body, '$.error.message') END, body)")

CONFIRMED_ORDER = ("subscribed_at ASC NULLS LAST, email ASC NULLS LAST, customer_id ASC NULLS LAST, "
                   "first_name ASC NULLS LAST, last_name ASC NULLS LAST")

BERLIN_EPOCH = """CAST(floor(CASE
      WHEN subscribed_at IS NULL THEN NULL
      WHEN timezone('Europe/Berlin', to_timestamp(epoch(subscribed_at) - 7200)) = subscribed_at
        THEN epoch(subscribed_at) - 7200
      ELSE epoch(subscribed_at) - 3600 END) AS BIGINT)"""

SCAN_SHOP_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["shop_customers", "shop_addresses", "shop_countries", "shop_orders",
              "shop_order_lines", "shop_subscribers"])

SCAN_TARGET_RECEIVERS_SQL = GROUP_ROWS

CONFIRMED_SUBSCRIBERS_SQL = CONFIRMED

EXCLUDE_MARKETPLACE_ACCOUNTS_SQL = ACCOUNTS

EXCLUDE_MARKETPLACE_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE {not_relay('email')}"

NON_CANCELLED_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE {VALID}"

ORDER_LINES_JOIN_SQL = f"""
    SELECT o.order_id, o.customer_id, o.email, o.purchased_at, o.status_id, l.product_id,
           {latin1('l.product_name')} AS product_name, l.price, l.quantity
    FROM shop_orders o JOIN shop_order_lines l ON o.order_id = l.order_id"""

ORDER_ITEMS_SQL = f"""
    SELECT o.customer_id, {item('o', 'l')} AS item
    FROM shop_orders o JOIN shop_order_lines l ON o.order_id = l.order_id"""

BUYER_REPRESENTATIVE_LINE_SQL = f"""
    SELECT customer_id, order_id, email, purchased_at, product_id,
           {latin1('product_bytes')} AS product_name, price, quantity
    FROM ({representative()}) r"""

VALID_ORDER_COUNT_SQL = VALID_COUNTS

BUYER_ACCOUNT_JOIN_SQL = f"""
    SELECT customer_id, order_id, email, created_at, account_gender AS gender, birth_date
    FROM ({buyers_base()}) b"""

BUYER_ORDER_COUNT_JOIN_SQL = f"""
    SELECT customer_id, order_id, email, valid_orders FROM ({buyers_base()}) b"""

ACTIVE_BUYER_FLAGS_SQL = f"""
    SELECT customer_id, email, valid_orders, valid_orders > 0 AS active
    FROM ({buyers_base()}) b"""

BUYER_ACTIVATION_SQL = f"""
    SELECT customer_id, valid_orders, active, activated, deactivated FROM (
      SELECT b.customer_id, b.valid_orders, r.active, r.activated, r.deactivated
      FROM ({buyers_base()}) b JOIN ({BUYERS}) r ON r.customer_id = b.customer_id) t"""

BUYER_ATTRIBUTES_SQL = f"SELECT customer_id, attributes FROM ({BUYERS}) b"

BUYER_RECEIVERS_SQL = f"SELECT * EXCLUDE (feed) FROM ({BUYERS}) b"

BUYER_RECEIVERS_ORDER_FILTERED_SQL = f"""
    SELECT * EXCLUDE (feed) FROM ({buyer_records(buyers_base(
        f"(SELECT * FROM shop_orders WHERE {not_relay('email')})"))}) b"""

BUYER_RECEIVERS_LATEST_LINE_SQL = f"""
    SELECT * EXCLUDE (feed) FROM ({buyer_records(buyers_base(last=True))}) b"""

BUYERS_BY_PURCHASE_DATE_SQL = f"""
    SELECT customer_id, order_id, purchased_at,
           row_number() OVER (ORDER BY purchased_at ASC NULLS LAST, customer_id) AS position
    FROM ({representative()}) r"""

PAGED_BUYER_FEED_SQL = f"""
    SELECT b.customer_id, b.email, p.position, (p.position - 1) // 100 + 1 AS page
    FROM ({BUYERS}) b JOIN (
      SELECT customer_id,
             row_number() OVER (ORDER BY purchased_at ASC NULLS LAST, customer_id) AS position
      FROM ({representative()}) r) p ON p.customer_id = b.customer_id"""

SUBSCRIBER_ORDER_HISTORY_SQL = HISTORY

SUBSCRIBER_ORDER_ITEMS_SQL = f"""
    SELECT o.customer_id,
           row_number() OVER (PARTITION BY o.customer_id ORDER BY o.purchased_at ASC NULLS LAST,
                              o.order_id, l.product_id, l.price, l.quantity, l.product_name)
             AS position,
           o.order_id, l.product_id, {latin1('l.product_name')} AS product, l.price,
           'EUR' AS currency, l.quantity AS amount, '{STORE}' AS source
    FROM shop_orders o JOIN shop_order_lines l ON o.order_id = l.order_id
    WHERE o.customer_id <> 0
      AND o.customer_id IN (SELECT customer_id FROM shop_subscribers WHERE mail_status = 1)"""

SUBSCRIBER_ORDER_JOIN_SQL = f"SELECT customer_id, email, orders FROM ({SUBSCRIBER_BASE}) s"

DEFAULT_ADDRESS_JOIN_SQL = f"""
    SELECT customer_id, email, has_profile, gender, company, street, city, zip, country_id
    FROM ({SUBSCRIBER_BASE}) s"""

COUNTRY_NAME_LOOKUP_SQL = """
    SELECT a.address_id, a.country_id, n.country_name
    FROM shop_addresses a LEFT JOIN shop_countries n ON n.country_id = a.country_id"""

SUBSCRIBER_ATTRIBUTES_SQL = f"""
    SELECT s.customer_id, s.email, {SUBSCRIBER_ATTRIBUTES} AS attributes
    FROM ({SUBSCRIBER_BASE}) s"""

SUBSCRIBER_RECEIVERS_SQL = f"SELECT * EXCLUDE (feed) FROM ({SUBSCRIBERS}) s"

EPOCH_SECONDS_SQL = f"""
    SELECT customer_id, email, subscribed_at, {BERLIN_EPOCH} AS epoch
    FROM shop_subscribers"""

TRANSCODE_LATIN1_SQL = f"""
    SELECT order_id, {latin1('first_name')} AS first_name, {latin1('last_name')} AS last_name,
           {latin1('street')} AS street, {latin1('city')} AS city,
           {latin1('country')} AS country
    FROM shop_orders"""

PAGE_SLICE_SQL = f"""
    SELECT * FROM (
      SELECT row_number() OVER (ORDER BY {CONFIRMED_ORDER}) AS position, customer_id, email,
             first_name, last_name, subscribed_at
      FROM shop_subscribers WHERE mail_status = 1) t
    WHERE position BETWEEN 201 AND 300"""

PAGED_SUBSCRIBER_FEED_SQL = f"""
    SELECT position, (position - 1) // 100 + 1 AS page, customer_id, email FROM (
      SELECT row_number() OVER (ORDER BY {CONFIRMED_ORDER}) AS position, customer_id, email
      FROM shop_subscribers WHERE mail_status = 1) t"""

UNION_FEEDS_SQL = FEEDS

FEED_OVERLAP_SQL = f"""
    SELECT b.email, b.n AS buyer_records, s.n AS subscriber_records
    FROM (SELECT email, count(*) AS n FROM ({BUYERS}) x WHERE {NOT_BLANK} GROUP BY email) b
    JOIN (SELECT email, count(*) AS n FROM ({SUBSCRIBERS}) y WHERE {NOT_BLANK} GROUP BY email) s
      ON s.email = b.email"""

UPSERT_PLAN_SQL = UPSERT_PLAN

SYNC_DIFF_COUNTS_SQL = f"""
    SELECT a.action, COALESCE(c.n, 0) AS receivers
    FROM (VALUES ('insert'), ('update'), ('unchanged')) a(action)
    LEFT JOIN (
      SELECT action, count(*) AS n FROM ({UPSERT_PLAN}) p GROUP BY action
      UNION ALL
      SELECT 'unchanged', count(*) FROM ({GROUP_ROWS}) g
      WHERE g.email NOT IN (SELECT email FROM ({LATEST}) r)) c ON c.action = a.action"""

STALE_TARGET_RECEIVERS_SQL = f"""
    SELECT receiver_id, email, source, registered, active FROM ({GROUP_ROWS}) g
    WHERE NOT EXISTS (SELECT 1 FROM ({LATEST}) r WHERE r.email = g.email)"""

BUYER_ACTIVATION_CHANGES_SQL = f"""
    SELECT r.email, r.customer_id, g.active AS old_active, r.active AS new_active
    FROM ({LATEST}) r JOIN ({GROUP_ROWS}) g ON g.email = r.email
    WHERE r.feed = 'buyer' AND g.active IS DISTINCT FROM r.active"""

MERGED_GROUP_SIZES_SQL = f"""
    SELECT t.group_id,
           CAST(count(*) + CASE WHEN t.group_id = '{GROUP}' THEN
             (SELECT count(*) FROM ({UPSERT_PLAN}) p WHERE action = 'insert') ELSE 0 END
             AS BIGINT) AS receivers,
           CAST(CASE WHEN t.group_id = '{GROUP}' THEN
             (SELECT count(*) FROM ({UPSERT_PLAN}) p WHERE action = 'insert') ELSE 0 END
             AS BIGINT) AS added,
           CAST(CASE WHEN t.group_id = '{GROUP}' THEN
             (SELECT count(*) FROM ({UPSERT_PLAN}) p) ELSE 0 END AS BIGINT) AS written
    FROM target_receivers t GROUP BY t.group_id"""

UNSUBSCRIBED_IN_TARGET_SQL = f"""
    SELECT g.receiver_id, g.email, g.source, g.active FROM ({GROUP_ROWS}) g
    WHERE g.email IN (SELECT email FROM shop_subscribers WHERE {NOT_BLANK})
      AND g.email NOT IN (SELECT email FROM shop_subscribers
                          WHERE mail_status = 1 AND email IS NOT NULL)"""

MARKETPLACE_ACCOUNTS_REPORT_SQL = f"""
    SELECT c.customer_id, c.email,
           (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.customer_id) AS orders,
           (SELECT count(*) FROM shop_subscribers s
            WHERE s.customer_id = c.customer_id AND s.mail_status = 1) AS confirmed_subscriptions
    FROM shop_customers c WHERE {is_relay('c.email')}"""

EMAIL_CASE_VARIANTS_SQL = f"""
    SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key,
           count(DISTINCT email) AS variants, count(*) AS records
    FROM ({FEEDS}) f WHERE {NOT_BLANK}
    GROUP BY lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))
    HAVING count(DISTINCT email) > 1"""

REVOKED_AFTER_CONFIRMATION_SQL = f"""
    SELECT c.email, c.confirmed_rows, c.last_confirmed_at, o.subscribed_at AS revoked_at,
           o.mail_status AS revoked_status
    FROM (SELECT email, count(*) FILTER (WHERE mail_status = 1) AS confirmed_rows,
                 max(subscribed_at) FILTER (WHERE mail_status = 1) AS last_confirmed_at
          FROM shop_subscribers WHERE {NOT_BLANK} GROUP BY email) c
    JOIN (SELECT email, subscribed_at, mail_status,
                 row_number() OVER (PARTITION BY email
                                    ORDER BY subscribed_at DESC, mail_status DESC) AS rn
          FROM shop_subscribers
          WHERE {NOT_BLANK} AND mail_status <> 1 AND subscribed_at IS NOT NULL) o
      ON o.email = c.email AND o.rn = 1
    WHERE o.subscribed_at > c.last_confirmed_at"""

CLASSIFY_RESPONSES_SQL = f"""
    SELECT request_id, group_id, email, http_status, http_status BETWEEN 200 AND 299 AS ok,
           CASE WHEN http_status BETWEEN 200 AND 299 THEN body END AS result,
           CASE WHEN {FAILED} THEN {MESSAGE} END AS message
    FROM delivery_log"""

EXPORT_SUMMARY_SQL = f"""
    SELECT count(*) AS requests, count(*) FILTER (WHERE {FAILED}) AS failed,
           CASE WHEN count(*) = 0 THEN 'no_data'
                WHEN count(*) FILTER (WHERE {FAILED}) > 0 THEN 'error' ELSE 'success' END AS outcome
    FROM delivery_log WHERE group_id = '{GROUP}'"""

DELIVERY_SUMMARY_BY_DAY_SQL = f"""
    SELECT group_id, CAST(ts AS DATE) AS day, count(*) AS requests,
           count(*) FILTER (WHERE {FAILED}) AS failed,
           CASE WHEN count(*) FILTER (WHERE {FAILED}) > 0 THEN 'error' ELSE 'success' END AS outcome
    FROM delivery_log GROUP BY group_id, CAST(ts AS DATE)"""

RETRY_CANDIDATES_SQL = f"""
    SELECT group_id, email, request_id, ts, method, path, http_status, {MESSAGE} AS message
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, email
                                       ORDER BY ts DESC, request_id DESC) AS rn
          FROM delivery_log) t
    WHERE rn = 1 AND {FAILED}"""

RECOVERY_AFTER_FAILURE_SQL = f"""
    SELECT f.group_id, f.email, f.failed, f.first_failed_at,
           (SELECT min(s.ts) FROM delivery_log s
            WHERE s.group_id = f.group_id AND s.email = f.email
              AND s.http_status BETWEEN 200 AND 299 AND s.ts > f.first_failed_at) AS recovered_at
    FROM (SELECT group_id, email, count(*) AS failed, min(ts) AS first_failed_at
          FROM delivery_log WHERE {FAILED} GROUP BY group_id, email) f"""

DELIVERY_ERRORS_BY_MESSAGE_SQL = f"""
    SELECT http_status, {MESSAGE} AS message, count(*) AS requests,
           count(DISTINCT email) AS emails, min(ts) AS first_ts, max(ts) AS last_ts
    FROM delivery_log WHERE {FAILED} GROUP BY http_status, {MESSAGE}"""

DELIVERY_OUTCOME_STREAM_SQL = f"""
    SELECT group_id, count(*) AS requests, count(*) FILTER (WHERE {FAILED}) AS failed,
           CASE WHEN count(*) FILTER (WHERE {FAILED}) > 0 THEN 'error' ELSE 'success' END AS outcome
    FROM delivery_log GROUP BY group_id"""

# Job name -> the statement of its result.
STATEMENT_BY_JOB: dict[str, str] = {
    "scan_shop_tables": SCAN_SHOP_TABLES_SQL,
    "scan_target_receivers": SCAN_TARGET_RECEIVERS_SQL,
    "confirmed_subscribers": CONFIRMED_SUBSCRIBERS_SQL,
    "exclude_marketplace_accounts": EXCLUDE_MARKETPLACE_ACCOUNTS_SQL,
    "exclude_marketplace_orders": EXCLUDE_MARKETPLACE_ORDERS_SQL,
    "non_cancelled_orders": NON_CANCELLED_ORDERS_SQL,
    "order_lines_join": ORDER_LINES_JOIN_SQL,
    "order_items": ORDER_ITEMS_SQL,
    "buyer_representative_line": BUYER_REPRESENTATIVE_LINE_SQL,
    "valid_order_count": VALID_ORDER_COUNT_SQL,
    "buyer_account_join": BUYER_ACCOUNT_JOIN_SQL,
    "buyer_order_count_join": BUYER_ORDER_COUNT_JOIN_SQL,
    "active_buyer_flags": ACTIVE_BUYER_FLAGS_SQL,
    "buyer_activation": BUYER_ACTIVATION_SQL,
    "buyer_attributes": BUYER_ATTRIBUTES_SQL,
    "buyer_receivers": BUYER_RECEIVERS_SQL,
    "buyer_receivers_order_filtered": BUYER_RECEIVERS_ORDER_FILTERED_SQL,
    "buyer_receivers_latest_line": BUYER_RECEIVERS_LATEST_LINE_SQL,
    "buyers_by_purchase_date": BUYERS_BY_PURCHASE_DATE_SQL,
    "paged_buyer_feed": PAGED_BUYER_FEED_SQL,
    "subscriber_order_history": SUBSCRIBER_ORDER_HISTORY_SQL,
    "subscriber_order_items": SUBSCRIBER_ORDER_ITEMS_SQL,
    "subscriber_order_join": SUBSCRIBER_ORDER_JOIN_SQL,
    "default_address_join": DEFAULT_ADDRESS_JOIN_SQL,
    "country_name_lookup": COUNTRY_NAME_LOOKUP_SQL,
    "subscriber_attributes": SUBSCRIBER_ATTRIBUTES_SQL,
    "subscriber_receivers": SUBSCRIBER_RECEIVERS_SQL,
    "epoch_seconds": EPOCH_SECONDS_SQL,
    "transcode_latin1": TRANSCODE_LATIN1_SQL,
    "page_slice": PAGE_SLICE_SQL,
    "paged_subscriber_feed": PAGED_SUBSCRIBER_FEED_SQL,
    "union_feeds": UNION_FEEDS_SQL,
    "feed_overlap": FEED_OVERLAP_SQL,
    "upsert_plan": UPSERT_PLAN_SQL,
    "sync_diff_counts": SYNC_DIFF_COUNTS_SQL,
    "stale_target_receivers": STALE_TARGET_RECEIVERS_SQL,
    "buyer_activation_changes": BUYER_ACTIVATION_CHANGES_SQL,
    "merged_group_sizes": MERGED_GROUP_SIZES_SQL,
    "unsubscribed_in_target": UNSUBSCRIBED_IN_TARGET_SQL,
    "marketplace_accounts_report": MARKETPLACE_ACCOUNTS_REPORT_SQL,
    "email_case_variants": EMAIL_CASE_VARIANTS_SQL,
    "revoked_after_confirmation": REVOKED_AFTER_CONFIRMATION_SQL,
    "classify_responses": CLASSIFY_RESPONSES_SQL,
    "export_summary": EXPORT_SUMMARY_SQL,
    "delivery_summary_by_day": DELIVERY_SUMMARY_BY_DAY_SQL,
    "retry_candidates": RETRY_CANDIDATES_SQL,
    "recovery_after_failure": RECOVERY_AFTER_FAILURE_SQL,
    "delivery_errors_by_message": DELIVERY_ERRORS_BY_MESSAGE_SQL,
    "delivery_outcome_stream": DELIVERY_OUTCOME_STREAM_SQL,
}
