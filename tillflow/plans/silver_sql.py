"""DuckDB SQL equivalents of the Silver jobs."""

from tillflow.plans.shared_sql import (
    CLICK_MESSAGES,
    INVOICE_RECORDS,
    LATEST_FILE_FIRST,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    SCRAPED_PRICES,
    WEB_EVENTS,
    parse_digits,
    field,
    parse_timestamp,
    latest,
    parse_pounds_to_pence,
    records,
    normalize_sku,
    parse_valid_timestamp,
    parse_valid_epoch,
    is_valid_email,
    is_valid_postcode,
    try_parse_json,
)

SILVER_CUSTOMERS = f"""
SELECT *, CASE WHEN NOT {is_valid_email("email")} THEN 'bad_email'
    WHEN account_status IS NULL THEN 'bad_status' END AS reason
FROM (
    SELECT customer_id, lower(trim(email, ' ')) AS email, NOT contains(email, '@') AS lacks_at,
        CASE WHEN {is_valid_postcode("postcode")} THEN packed[:-4] || ' ' || packed[-3:] END AS postcode,
        CASE WHEN status IN ('active', 'suspended', 'closed') THEN status END AS account_status
    FROM (SELECT *, replace(upper(postcode), ' ', '') AS packed, lower(trim(account_status, ' ')) AS status
          FROM shop_customers))"""

SILVER_ORDER_TABLES = f"""
SELECT table_name, row_id, if(is_listed, status, NULL) AS status, amount_pence,
    CASE WHEN NOT is_listed THEN 'bad_status' WHEN amount_pence NOT BETWEEN 1 AND 10000000 THEN 'bad_amount'
        WHEN quantity NOT BETWEEN 1 AND 998 THEN 'bad_quantity' WHEN NOT has_parent THEN 'orphan' END AS reason
FROM (
    SELECT 'orders', order_id, lower(trim(order_status, ' ')) AS status, status IN {ORDER_STATUSES},
        total_amount_pence, NULL, customer_id IN (SELECT customer_id FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', item_id, NULL, NULL, unit_price_pence, quantity,
        order_id IN (SELECT order_id FROM shop_orders)
    FROM shop_order_items
    UNION ALL
    SELECT 'payments', payment_id, lower(trim(payment_status, ' ')) AS status, status IN {PAYMENT_STATUSES},
        amount_pence, NULL, order_id IN (SELECT order_id FROM shop_orders)
    FROM shop_payments
) AS source_rows (table_name, row_id, status, is_listed, amount_pence, quantity, has_parent)"""

SILVER_CLICKSTREAM = f"""
SELECT message_no, event_id, event_type, event_time, session_id, user_id, product_sku,
    CASE WHEN event_id IS NULL THEN 'missing_id' WHEN is_duplicate THEN 'duplicate'
        WHEN (event_type IN ('page_view', 'product_view', 'search', 'add_to_cart', 'view_cart', 'begin_checkout',
            'purchase')) IS NOT TRUE THEN 'bad_type'
        WHEN event_time IS NULL THEN 'bad_time' WHEN event_time > received_at + INTERVAL 5 MINUTE THEN 'future_time'
        WHEN session_id IS NULL THEN 'missing_session'
        WHEN event_type = 'add_to_cart' AND product_sku IS NULL THEN 'cart_without_product' END AS reason
FROM {CLICK_MESSAGES}"""

_CHARGES = records(
    "charges",
    "id payment_intent_id metadata.order_id amount# currency status created# created_at",
)

SILVER_CHARGES = f"""
SELECT path, record_no, id AS charge_id, payment_intent_id, {parse_digits("order_id")} AS order_id, amount AS amount_pence,
    upper(currency) AS currency, status, coalesce(written, from_epoch) AS charged_at,
    written IS NULL AND from_epoch IS NOT NULL AS time_repaired,
    CASE WHEN id IS NULL THEN 'missing_id'
        WHEN row_number() OVER (PARTITION BY id ORDER BY {LATEST_FILE_FIRST}) > 1 THEN 'superseded'
        WHEN (amount BETWEEN 1 AND 10000000) IS NOT TRUE THEN 'bad_amount'
        WHEN charged_at IS NULL THEN 'bad_time' END AS reason
FROM (SELECT *, {parse_valid_timestamp("created_at")} AS written, {parse_valid_epoch("created", 1_000_000)} AS from_epoch
      FROM {_CHARGES})"""

_SHIPMENTS = latest(
    "shipments",
    "shipment_id order_id# carrier status shipped_at delivered_at tracking_number shipping_address.postcode label_url",
)

SILVER_SHIPMENTS = f"""
SELECT shipment_id, order_id, carrier, status, shipped_at, delivered_at,
    count(tracking_number) OVER (PARTITION BY tracking_number) > 1 AS tracking_reused,
    list_filter([
        CASE WHEN order_id IS NULL THEN 'missing_order' END,
        CASE WHEN shipped_at IS NULL THEN 'bad_time' END,
        CASE WHEN delivered_at < shipped_at THEN 'delivered_before_shipped' END,
        CASE WHEN NOT {is_valid_postcode("postcode")} THEN 'bad_postcode' END,
        CASE WHEN contains(label_url, ' ') OR NOT regexp_matches(label_url, '^https?://[A-Za-z0-9]') THEN 'bad_url' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM (SELECT * REPLACE ({parse_valid_timestamp("shipped_at")} AS shipped_at, {parse_valid_timestamp("delivered_at")} AS delivered_at)
    FROM {_SHIPMENTS})"""


def _pounds_to_pence(amount: str) -> str:
    return f"CASE WHEN round({amount} * 100) BETWEEN 1 AND 10000000 THEN round({amount} * 100)::BIGINT END"


SILVER_PARTNER_SALES = f"""
SELECT * EXCLUDE (updated), CASE WHEN product_sku IS NULL THEN 'bad_sku'
    WHEN sale_pence IS NULL OR commission_pence IS NULL THEN 'bad_amount'
    WHEN sold_at IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT sale_id, partner_id, {normalize_sku("product_sku")} AS product_sku, {_pounds_to_pence("sale_amount_gbp")} AS sale_pence,
        {_pounds_to_pence("commission_gbp")} AS commission_pence, sale_status, {parse_valid_timestamp("sale_date")} AS sold_at,
        {parse_timestamp("updated_at")} AS updated
    FROM partner_sales WHERE sale_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY updated DESC NULLS LAST,
    list_position(['refunded', 'cancelled', 'completed', 'pending'], sale_status) NULLS LAST,
    partner_id NULLS LAST, product_sku NULLS LAST, sale_pence NULLS LAST, commission_pence NULLS LAST,
    sale_status NULLS LAST, sold_at NULLS LAST) = 1"""

SILVER_INVOICES = f"""
SELECT invoice_number, order_id, {parse_timestamp("invoice_date")} AS invoiced_at, {parse_timestamp("due_date")} AS due_at, status,
    currency, subtotal_pence, tax_pence, total_pence, vendor_name, count(*) OVER versions AS copies,
    bool_or(ends_with(path, '.json')) OVER versions AS in_json,
    bool_or(ends_with(path, '.xml')) OVER versions AS in_xml,
    CASE WHEN order_id IS NULL THEN 'missing_order' WHEN {parse_valid_timestamp("invoice_date")} IS NULL THEN 'bad_time'
        WHEN (currency IN ('GBP', 'EUR', 'USD')) IS NOT TRUE THEN 'bad_currency'
        WHEN (subtotal_pence::HUGEINT + tax_pence = total_pence) IS NOT TRUE THEN 'unbalanced' END AS reason
FROM {INVOICE_RECORDS} WHERE invoice_number IS NOT NULL
WINDOW versions AS (PARTITION BY invoice_number)
QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY {LATEST_FILE_FIRST}) = 1"""

SILVER_COMPETITOR_PRICES = f"""
SELECT record_id, competitor_id, product_sku, price_pence, availability, scraped_at,
    CASE WHEN competitor_id IS NULL THEN 'missing_competitor' WHEN product_sku IS NULL THEN 'missing_sku'
        WHEN currency IS DISTINCT FROM 'GBP' THEN 'foreign_currency' WHEN price_pence IS NULL THEN 'bad_price'
        WHEN scraped_at IS NULL THEN 'bad_time' END AS reason
FROM {SCRAPED_PRICES}"""

_EMAILS = latest(
    "email_events",
    "message_id event_type customer_id# order_id# recipient sent_at delivery_status bounce.bounce_type",
)

SILVER_EMAIL_EVENTS = f"""
SELECT message_id, event_type, customer_id, order_id, recipient, sent_at, delivery_status,
    CASE WHEN delivery_status = 'bounced' THEN
        CASE bounce_type WHEN 'Permanent' THEN 'hard' WHEN 'Transient' THEN 'soft' ELSE 'unknown' END
    END AS bounce_class,
    CASE WHEN NOT {is_valid_email("recipient")} THEN 'bad_recipient' WHEN sent_at IS NULL THEN 'bad_time' END AS reason
FROM (SELECT * REPLACE (lower(trim(recipient, ' ')) AS recipient, {parse_valid_timestamp("sent_at")} AS sent_at) FROM {_EMAILS})"""

_UPLOADS = latest(
    "image_events",
    "event_id product_sku event_time processing_status image_format width_px# height_px# s3_size_bytes#",
)

SILVER_IMAGE_EVENTS = f"""
SELECT event_id, product_sku, {parse_valid_timestamp("event_time")} AS uploaded_at, processing_status,
    (image_format IN ('jpg', 'jpeg', 'png', 'webp')) IS TRUE AS valid_format,
    (width_px >= 800 AND height_px >= 800) IS TRUE AS large_enough,
    CASE WHEN product_sku IS NULL THEN 'missing_sku' WHEN NOT valid_format THEN 'bad_format'
        WHEN (width_px >= 1 AND height_px >= 1) IS NOT TRUE THEN 'bad_dimensions'
        WHEN (s3_size_bytes BETWEEN 1 AND 1000000000) IS NOT TRUE THEN 'bad_size'
        WHEN uploaded_at IS NULL THEN 'bad_time' END AS reason
FROM {_UPLOADS}"""

_VARIANT_NUMBERS = (
    "unnest(if(len(variants) > 0, range(1, len(variants) + 1), [0]))::INT AS variant_no"
)

SILVER_CATALOG_VARIANTS = f"""
SELECT doc_id, variant_no, product_sku, category, nullif({parse_digits("base_price_pence")}, 0) AS base_price_pence,
    chosen.sku_variant, chosen.colour, nullif({parse_digits("chosen.price_pence")}, 0) AS price_pence, chosen.stock,
    chosen.weight_grams,
    coalesce(list_transform(list_sort(json_keys(members)),
        lambda k: struct_pack(key := k, value := json_extract_string(members, '/' || k))), []) AS attributes,
    coalesce(len(images), 0)::INT AS image_count
FROM (SELECT *, variants[variant_no] AS chosen
      FROM (SELECT *, {try_parse_json("attributes")} AS members, {_VARIANT_NUMBERS} FROM catalog_products))"""

SILVER_STORE_VARIANTS = f"""
SELECT id AS product_id, variant_no,
    CASE WHEN regexp_full_match(handle, 'sku_[0-9]{{5}}') THEN 'SKU-' || handle[5:] END AS product_sku, status,
    {field("chosen", "node.id")} AS variant_id, {field("chosen", "node.sku")} AS variant_sku,
    {parse_pounds_to_pence(field("chosen", "node.price"))} AS price_pence,
    {field("chosen", "node.inventoryQuantity#")} AS inventory_quantity,
    coalesce(list_sort(list_distinct(list_transform(json_extract(collections, '$.edges[*]'),
        lambda edge: {field("edge", "node.title")}))), []) AS collections
FROM (SELECT *, variants[variant_no] AS chosen FROM (SELECT *, {_VARIANT_NUMBERS} FROM (
    SELECT * REPLACE (json_extract(variants, '$.edges[*]') AS variants)
    FROM {latest("store_products", "id handle status variants* collections*")})))"""

SILVER_WEB_EVENTS = f"SELECT * EXCLUDE (medium, source) FROM {WEB_EVENTS}"

SILVER_FEEDBACK_TEXT = rf"""
WITH texts AS (
    SELECT 'review' AS record_type, record_id, body FROM {latest("reviews", "record_id=review_id body")}
    UNION ALL SELECT 'ticket', record_id, body FROM {latest("tickets", "record_id=ticket_id body")})
SELECT record_type, record_id,
    body.regexp_replace('</?[A-Za-z][^>]*>', ' ', 'g')
        .replace('&nbsp;', ' ').replace('&#39;', chr(39)).replace('&quot;', '"').replace('&gt;', '>')
        .replace('&lt;', '<').replace('&amp;', '&')
        .regexp_replace('[\x00-\x1f\x7f]', ' ', 'g').regexp_replace(' +', ' ', 'g').trim(' ') AS clean_body,
    CASE WHEN coalesce(clean_body, '') = '' THEN 'missing' WHEN trim(clean_body, '?') = '' THEN 'garbled'
        WHEN ends_with(rtrim(clean_body, '?'), '...') THEN 'truncated' ELSE 'ok' END AS text_state
FROM texts"""
