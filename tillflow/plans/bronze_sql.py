"""Expected results of the Bronze jobs, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    FOLDER_DATE,
    INVOICE_RECORDS,
    delivery_no,
    field,
    parse_timestamp,
    raw_records,
    records,
    to_utc,
)


def _build_bronze_query(feed: str, field_specs: str) -> str:
    return f"""
    SELECT * EXCLUDE (path, modified_at, record_no), {delivery_no("modified_at")} AS load_no
    FROM {records(feed, field_specs)}"""


BRONZE_CHARGES = _build_bronze_query(
    "charges",
    """payment_intent_id amount# amount_captured# amount_refunded# currency status captured? description created#
    created_at metadata.customer_id metadata.order_id failure_code failure_message livemode? paid?
    billing_email=billing_details.email billing_name=billing_details.name billing_city=billing_details.address.city
    billing_country=billing_details.address.country billing_postcode=billing_details.address.postal_code
    dispute_id=dispute.id dispute_amount=dispute.amount# dispute_reason=dispute.reason""",
)

BRONZE_SHIPMENTS = _build_bronze_query(
    "shipments",
    """shipment_id order_id# carrier service source=_source created_at shipped_at delivered_at estimated_delivery
    label_url shipping_city=shipping_address.city shipping_country=shipping_address.country""",
)

BRONZE_STORE_PRODUCTS = _build_bronze_query(
    "store_products",
    "shopify_id=id handle product_type=productType status source=_source",
)

BRONZE_DISCOUNTS = _build_bronze_query(
    "discounts",
    "shopify_id=id title code status percentage_off% usage_count# applies_once_per_customer? created_at source=_source",
)

BRONZE_REVIEWS = _build_bronze_query(
    "reviews",
    """record_id=review_id order_id# product_sku customer_id# rating# title body helpful_votes# verified_purchase?
    created_at record_type source=_source""",
)

BRONZE_TICKETS = _build_bronze_query(
    "tickets",
    """record_id=ticket_id order_id# customer_id# title=subject body status priority category channel agent_id
    created_at resolved_at record_type source=_source""",
)

BRONZE_IMAGE_EVENTS = _build_bronze_query(
    "image_events",
    """event_id event_type event_source event_time product_sku image_format image_position colour_space dpi#
    height_px# width_px# compression_ratio% has_alpha? has_white_background? is_valid_format? meets_min_size?""",
)

BRONZE_COMPETITOR_PRICES = _build_bronze_query(
    "competitor_prices",
    """product_sku product_title our_price_pence# competitor_id competitor_name competitor_domain competitor_sku
    price_pence price_difference_pct% currency availability promo_active? source=_source""",
)

BRONZE_EMAIL_EVENTS = _build_bronze_query(
    "email_events",
    """message_id event_type sent_at delivered_at delivery_status customer_id# order_id# recipient sender subject
    ses_message_id ses_region sending_account_id configuration_set bounce.bounce_type bounce.bounce_subtype
    bounce.bounced_at bounce_status=bounce.status complaint.complaint_type complaint.complained_at
    complaint_feedback_id=complaint.feedback_id engagement.clicked? engagement.opened? engagement.unsubscribed?""",
)

_WEB_EVENTS_WITH_JSON_PARAMETERS = _build_bronze_query(
    "web_events",
    """event_name event_date event_timestamp# event_value_in_usd% event_bundle_sequence_id# platform stream_id user_id
    user_pseudo_id device_browser=device.browser device_category=device.category device_language=device.language
    device_os=device.operating_system geo_city=geo.city geo_country=geo.country traffic_medium=traffic_source.medium
    traffic_source=traffic_source.source user_ltv_revenue=user_ltv.revenue% user_ltv_currency=user_ltv.currency
    event_params*""",
)

BRONZE_WEB_EVENTS = f"""
SELECT * REPLACE (
    CASE WHEN json_type(event_params) = 'ARRAY' THEN list_transform(json_extract(event_params, '$[*]'), lambda entry:
        CASE WHEN json_type(entry) = 'OBJECT' THEN struct_pack(
            key := {field("entry", "key")},
            value := CASE WHEN json_type(entry, '$.value') = 'OBJECT' THEN struct_pack(
                string_value := {field("entry", "value.string_value")},
                int_value := {field("entry", "value.int_value#")},
                float_value := {field("entry", "value.float_value%")}) END) END) END AS event_params)
FROM ({_WEB_EVENTS_WITH_JSON_PARAMETERS})"""

BRONZE_INVOICES = f"""
SELECT invoice_number, order_id, invoice_date, due_date, status, currency, subtotal_pence, tax_pence,
    if(is_xml, total_pence, NULL) AS total_pence, cost_centre, gl_account, payment_terms,
    if(is_xml, vendor_id, NULL) AS vendor_id, if(is_xml, vendor_name, NULL) AS vendor_name,
    _source AS source, _format AS format, {delivery_no("modified_at")} AS load_no
FROM (SELECT *, ends_with(path, '.xml') AS is_xml FROM {INVOICE_RECORDS})"""

BRONZE_ORDER_DATABASE = f"""
SELECT table_name, row_id, label, amount_pence, {to_utc("changed")} AS cursor_at, {delivery_no("cursor_at")} AS load_no
FROM (
    SELECT 'customers', customer_id, email, NULL, updated_at FROM shop_customers
    UNION ALL SELECT 'orders', order_id, order_status, total_amount_pence, updated_at FROM shop_orders
    UNION ALL SELECT 'order_items', item_id, product_sku, unit_price_pence, created_at FROM shop_order_items
    UNION ALL SELECT 'payments', payment_id, payment_status, amount_pence, updated_at FROM shop_payments
    UNION ALL SELECT 'inventory', inventory_id, product_sku, unit_cost_pence, updated_at FROM shop_inventory
) AS source_rows (table_name, row_id, label, amount_pence, changed)"""

BRONZE_CATALOG = f"""
SELECT *, {delivery_no(parse_timestamp("cursor_text"))} AS load_no
FROM (
    SELECT 'products', doc_id, product_sku, base_price_pence, updated_at, len(variants)::INT FROM catalog_products
    UNION ALL
    SELECT 'price_history', change_id, product_sku, price_pence::VARCHAR, changed_at, NULL
    FROM catalog_changes WHERE change_type = 'price'
) AS documents (collection, doc_id, product_sku, price_text, cursor_text, variant_count)"""

BRONZE_BACKFILL_DATES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, {FOLDER_DATE} AS folder_date, count(DISTINCT path) AS files, count(*) AS rows_stored,
        if(folder_date BETWEEN DATE '2026-03-20' AND DATE '2026-04-10', 2, 1) AS load_no
    FROM {raw_records(feed)} GROUP BY folder_date"""
    for feed in ("web_events", "reviews", "tickets")
)
