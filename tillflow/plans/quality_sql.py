"""DuckDB SQL reference queries for the data quality reports."""

from tillflow.plans.shared_sql import (
    AS_OF,
    CLICK_MESSAGES,
    DATA_FILES,
    DATABASE_KEYS,
    ENVELOPE,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    RECORD_ARRAYS,
    XML_BLOCKS,
    count_if,
    field,
    parse_timestamp,
    raw_records,
    records,
    parse_valid_timestamp,
    to_utc,
)

_FEED_ARRAY_PATH_CASES = " ".join(
    f"WHEN '{feed}' THEN '$.{array}'" for feed, array in RECORD_ARRAYS.items()
)

AUDIT_ENVELOPE_FILES = f"""
SELECT *, CASE WHEN record_count IS NULL THEN 'broken'
    WHEN ends_with(path, '.json') AND declared_count IS DISTINCT FROM record_count THEN 'count_mismatch'
    WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM (
    SELECT path, feed,
        if(feed = 'web_events', {field("envelope", "event_count#")}, {field("envelope", "count#")}) AS declared_count,
        CASE WHEN envelope IS NOT NULL
            THEN coalesce(json_array_length(envelope, CASE feed {_FEED_ARRAY_PATH_CASES} END), 0)::BIGINT END AS record_count
    FROM (SELECT *, {ENVELOPE} AS envelope FROM {DATA_FILES} WHERE ends_with(path, '.json'))
    UNION ALL
    SELECT path, feed, NULL, len({XML_BLOCKS}) FROM {DATA_FILES} WHERE ends_with(path, '.xml'))"""

# Expected top-level fields of the three feeds checked for schema drift, grouped by JSON type.
_EXPECTED_FIELDS = {
    "shipments": {
        "text": """shipment_id carrier service tracking_number status shipped_at estimated_delivery delivered_at
            label_url created_at _source""",
        "number": "order_id weight_grams",
        "object": "shipping_address",
    },
    "image_events": {
        "text": """event_id event_type event_time event_source s3_bucket s3_key s3_etag s3_content_type product_sku
            image_position upload_source uploaded_by image_format colour_space thumbnail_key processing_status
            processing_error""",
        "number": "s3_size_bytes width_px height_px dpi compression_ratio",
        "boolean": "has_alpha is_valid_format meets_min_size has_white_background",
    },
    "competitor_prices": {
        "text": """record_id scraped_at competitor_id competitor_name competitor_domain product_sku competitor_sku
            product_title availability url promo_text currency _source""",
        "number": "price_pence our_price_pence price_difference_pct rating review_count",
        "boolean": "promo_active",
    },
}


def _build_drift_query(feed: str) -> str:
    expected_fields_sql = ", ".join(
        f"('{name}', '{json_type}')"
        for json_type, names in _EXPECTED_FIELDS[feed].items()
        for name in names.split()
    )
    return f"""(
    WITH agreed (field, kind) AS (VALUES {expected_fields_sql}), delivered AS {raw_records(feed)},
    members AS (
        SELECT path, modified_at, field, json_type(record, '/' || field) AS found
        FROM (SELECT *, unnest(json_keys(record)) AS field FROM delivered)),
    findings AS (
        SELECT path, modified_at, field, if(kind IS NULL, 'added', 'wrong_type') AS drift
        FROM members LEFT JOIN agreed USING (field)
        WHERE kind IS NULL OR kind <> CASE WHEN found = 'NULL' THEN kind WHEN found = 'VARCHAR' THEN 'text'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(found) END
        UNION ALL
        SELECT path, modified_at, field, 'missing'
        FROM (SELECT path, modified_at, coalesce(json_keys(record), []) AS present FROM delivered)
        JOIN agreed ON NOT list_contains(present, field))
    SELECT '{feed}' AS feed, field, drift, count(*) AS records, count(DISTINCT path) AS files,
        min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM findings GROUP BY field, drift)"""


SCHEMA_DRIFT_REPORT = " UNION ALL ".join(map(_build_drift_query, _EXPECTED_FIELDS))

_REQUIRED_COLUMNS = {
    "customers": "customer_id email account_status created_at updated_at",
    "orders": "order_id customer_id order_status total_amount_pence currency created_at updated_at",
    "order_items": "item_id order_id product_sku quantity unit_price_pence created_at",
    "payments": "payment_id order_id amount_pence currency payment_status created_at updated_at",
    "inventory": """inventory_id product_sku warehouse_id quantity_available quantity_reserved quantity_on_order
        reorder_threshold reorder_quantity updated_at""",
}
_MAX_LENGTHS = {
    "customers": {"email": 255, "postcode": 20, "country": 2},
    "orders": {"shipping_postcode": 20, "currency": 3, "shipping_country": 2},
    "order_items": {"product_name": 255, "product_sku": 50},
    "payments": {"card_last4": 4, "currency": 3},
    "inventory": {"product_sku": 50},
}
_VIOLATIONS = [
    *(
        (table, c, "not_null", f"{c} IS NULL")
        for table, columns in _REQUIRED_COLUMNS.items()
        for c in columns.split()
    ),
    *(
        (table, c, "length", f"length({c}) > {n}")
        for table, limits in _MAX_LENGTHS.items()
        for c, n in limits.items()
    ),
    (
        "customers",
        "account_status",
        "domain",
        "account_status NOT IN ('active', 'suspended', 'closed')",
    ),
    ("orders", "order_status", "domain", f"order_status NOT IN {ORDER_STATUSES}"),
    (
        "payments",
        "payment_status",
        "domain",
        f"payment_status NOT IN {PAYMENT_STATUSES}",
    ),
    (
        *("payments", "payment_method", "domain"),
        "payment_method NOT IN ('card', 'paypal', 'klarna', 'bank_transfer', 'gift_card')",
    ),
    ("order_items", "quantity", "range", "quantity < 1"),
    ("inventory", "quantity_available", "range", "quantity_available < 0"),
    ("customers", "email", "unique", "count(email) OVER (PARTITION BY email) > 1"),
    (
        "inventory",
        "product_sku",
        "unique",
        "count(*) OVER (PARTITION BY product_sku, warehouse_id) > 1",
    ),
]

CHECK_DATABASE_CONSTRAINTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {DATABASE_KEYS[table]} AS row_id, '{column}' AS column_name, '{rule}' AS rule,
        {column}::VARCHAR AS bad_value
    FROM (SELECT *, {condition} AS is_broken FROM shop_{table}) WHERE is_broken"""
    for table, column, rule, condition in _VIOLATIONS
)

ORPHAN_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{child_table}.{foreign_key}' AS child, count(*) AS child_rows, {count_if("child_key IS NULL")} AS null_keys,
        count(child_key) FILTER (parent_key IS NULL) AS orphan_rows,
        count(DISTINCT child_key) FILTER (parent_key IS NULL) AS orphan_keys
    FROM (SELECT {foreign_key} AS child_key FROM {child_table})
    LEFT JOIN (SELECT DISTINCT {parent_key} AS parent_key FROM {parent_table}) ON child_key = parent_key"""
    for child_table, foreign_key, parent_table, parent_key in (
        ("shop_orders", "customer_id", "shop_customers", "customer_id"),
        ("clickstream", "user_id", "shop_customers", "customer_id"),
        ("shop_order_items", "order_id", "shop_orders", "order_id"),
        ("shop_payments", "order_id", "shop_orders", "order_id"),
        ("clickstream", "order_id", "shop_orders", "order_id"),
        ("shop_order_items", "product_sku", "catalog_products", "product_sku"),
        ("shop_inventory", "product_sku", "catalog_products", "product_sku"),
        ("partner_sales", "product_sku", "catalog_products", "product_sku"),
    )
)

QUALITY_SCORECARD = f"""
WITH tested AS (
    SELECT received_at::DATE AS run_date, event_id IS NULL AS missing_id, event_type IS NULL AS missing_type,
        session_id IS NULL AS missing_session, is_duplicate AS duplicate, event_time IS NULL AS bad_time,
        (event_time > received_at + INTERVAL 5 MINUTE) IS TRUE AS future_time,
        (event_type = 'add_to_cart' AND product_sku IS NULL) IS TRUE AS cart_without_product,
        missing_id OR missing_type OR missing_session OR duplicate OR bad_time OR future_time OR cart_without_product
            AS "any"
    FROM {CLICK_MESSAGES})
SELECT run_date, rule, count(*) AS checked, {count_if("applies")} AS failed, failed / checked AS failure_rate,
    failed * 20 > checked AS alert
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (run_date)) INTO NAME rule VALUE applies)
GROUP BY run_date, rule"""

_TOPICS = [
    "order.events",
    "app.logs",
    *(f"postgres.public.{table}" for table in DATABASE_KEYS),
]
_FEEDS = [*RECORD_ARRAYS, "supplier_catalogs", "partner_drops", "log_batches"]
_TABLE_TIMES = (
    *(
        (t, to_utc("created_at" if t == "order_items" else "updated_at"), f"shop_{t}")
        for t in DATABASE_KEYS
    ),
    *((t, to_utc("received_at"), t) for t in ("clickstream", "sensor_readings")),
    ("products", parse_timestamp("updated_at"), "catalog_products"),
    (
        "price_history",
        parse_timestamp("changed_at"),
        "catalog_changes WHERE change_type = 'price'",
    ),
    ("catalog_changes", parse_valid_timestamp("changed_at"), "catalog_changes"),
    ("partner_sales", parse_valid_timestamp("updated_at"), "partner_sales"),
)
_TABLE_TIME_RANGES = " UNION ALL ".join(
    f"SELECT 'table', '{name}', count(*), min({ts}), max({ts}) FROM {relation}"
    for name, ts, relation in _TABLE_TIMES
)

SOURCE_FRESHNESS = f"""
SELECT *, (epoch_us({AS_OF}) - epoch_us(newest)) / 3600e6 AS lag_hours
FROM ({_TABLE_TIME_RANGES}
    UNION ALL SELECT 'topic', topic, count(message_no), min({to_utc("received_at")}), max({to_utc("received_at")})
        FROM topic_messages FULL JOIN (SELECT unnest({_TOPICS}) AS topic) USING (topic) GROUP BY topic
    UNION ALL SELECT 'feed', feed, count(path), min(modified_at), max(modified_at)
        FROM {DATA_FILES} FULL JOIN (SELECT unnest({_FEEDS}) AS feed) USING (feed) GROUP BY feed
) AS sources(kind, source, row_count, oldest, newest)"""

_PROFILED_VALUES = " UNION ALL ".join(
    f"SELECT '{source}.{column}' AS field, {column}::VARCHAR AS field_value FROM {relation}"
    for source, column, relation in (
        ("shop_orders", "order_status", "shop_orders"),
        ("catalog_products", "status", "catalog_products"),
        ("clickstream", "event_type", "clickstream"),
        ("clickstream", "search_term", "clickstream"),
        ("reviews", "rating", records("reviews", "rating#")),
        (
            "image_events",
            "processing_status",
            records("image_events", "processing_status"),
        ),
        (
            "competitor_prices",
            "availability",
            records("competitor_prices", "availability"),
        ),
        ("web_events", "event_name", records("web_events", "event_name")),
        ("email_events", "delivery_status", records("email_events", "delivery_status")),
    )
)

TOP_VALUES_REPORT = f"""
SELECT field, row_number() OVER (PARTITION BY field ORDER BY occurrences DESC, field_value NULLS FIRST)::INT AS row_no,
    field_value, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY field) AS share
FROM (SELECT field, field_value, count(*) AS occurrences FROM ({_PROFILED_VALUES}) GROUP BY ALL)
QUALIFY row_no <= 5"""
