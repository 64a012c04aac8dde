"""Expected results of the order reports, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    CATALOG_ENTRIES,
    LATEST_INVOICES,
    count_if,
    decoded,
    parse_digits,
    deduplicate_messages,
    latest,
    parse_valid_timestamp,
    total,
    to_utc,
)

ORDER_PAYMENT_MATRIX = """
SELECT order_status, payment_status, count(*) AS payments,
    row_number() OVER (ORDER BY count(*) DESC, order_status, payment_status)::INT AS row_no
FROM shop_orders JOIN shop_payments USING (order_id) GROUP BY order_status, payment_status"""

ORDER_TOTAL_AUDIT = f"""
SELECT order_id, count(item_id) AS line_count,
    coalesce(shipping_amount_pence, 0) + {total("(unit_price_pence - coalesce(discount_pence, 0)) * quantity")}
        AS computed_pence,
    total_amount_pence AS stored_pence, stored_pence - computed_pence AS difference_pence,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference_pence = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id, shipping_amount_pence, total_amount_pence"""

ORDER_LIFECYCLE = f"""
WITH events AS (
    SELECT order_id, {parse_valid_timestamp("event_ts")} AS event_time, event_type[7:] AS status,
        list_position(['order.placed', 'order.confirmed', 'order.shipped', 'order.delivered', 'order.cancelled',
            'order.refunded'], event_type) AS step
    FROM {deduplicate_messages(decoded("order.events", "message_id order_id# event_ts event_type"), "message_id")}),
steps AS (
    SELECT *, lag(step) OVER history AS previous, bool_or(step IN (3, 4)) OVER history AS has_shipped
    FROM events WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND step IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY event_time, step))
SELECT order_id, count(*) AS events, min(event_time) AS first_at, max(event_time) AS last_at,
    last(status ORDER BY event_time, step) AS current_status,
    {count_if("step <= previous OR previous IN (3, 4) AND status = 'cancelled'")} AS illegal_steps,
    bool_or(status = 'cancelled' AND has_shipped) AS cancelled_after_shipped
FROM steps GROUP BY order_id"""

ORDER_FULFILMENT = f"""
WITH parcels AS (
    SELECT * FROM {latest("shipments", "shipment_id order_id# status shipped_at delivered_at")}
    WHERE order_id IS NOT NULL),
known AS (SELECT order_id, lower(trim(order_status, ' ')) AS order_status FROM shop_orders)
SELECT order_id, order_status, count(shipment_id) AS shipments, {count_if("status = 'delivered'")} AS delivered,
    min({parse_valid_timestamp("shipped_at")}) AS first_shipped_at, max({parse_valid_timestamp("delivered_at")}) AS last_delivered_at,
    CASE WHEN order_status IS NULL THEN 'unknown_order'
        WHEN order_status IN ('shipped', 'delivered') THEN if(shipments = 0, 'missing_shipment', 'ok')
        ELSE if(shipments > 0, 'unexpected_shipment', 'ok') END AS verdict
FROM known FULL JOIN parcels USING (order_id) GROUP BY order_id, order_status"""

ORDER_FACT_TABLE = f"""
WITH charges AS (
    SELECT {parse_digits("order_id")} AS order_id, coalesce(amount_captured, 0) - coalesce(amount_refunded, 0) AS net
    FROM {latest("charges", "id metadata.order_id amount_captured# amount_refunded# status currency")}
    WHERE status = 'succeeded' AND lower(currency) = 'gbp'),
parcels AS {latest("shipments", "shipment_id order_id#")}, bills AS {LATEST_INVOICES},
requests AS {latest("tickets", "ticket_id order_id#")}, ratings AS {latest("reviews", "review_id order_id# rating#")}
SELECT order_id, {to_utc("created_at")}::DATE AS order_day, customer_id, lower(trim(order_status, ' ')) AS order_status,
    total_amount_pence,
    (SELECT count(*) FROM shop_order_items WHERE order_id = o.order_id) AS line_count,
    (SELECT {total("quantity")} FROM shop_order_items WHERE order_id = o.order_id) AS units,
    (SELECT count(*) FROM shop_payments WHERE order_id = o.order_id) AS payments,
    (SELECT {total("net")} FROM charges WHERE order_id = o.order_id) AS charged_pence,
    (SELECT count(*) FROM parcels WHERE order_id = o.order_id) AS shipments,
    (SELECT count(*) FROM bills WHERE order_id = o.order_id) AS invoices,
    (SELECT count(*) FROM requests WHERE order_id = o.order_id) AS tickets,
    (SELECT avg(rating) FROM ratings WHERE order_id = o.order_id) AS mean_rating
FROM shop_orders o"""

ELIGIBLE_KEYS = f"""
SELECT 'customer' AS kind, customer_id::VARCHAR AS key FROM shop_customers WHERE account_status = 'active'
UNION SELECT 'order', order_id::VARCHAR FROM shop_orders
    WHERE order_status IN ('shipped', 'delivered') AND total_amount_pence > 0
UNION SELECT 'payment_intent', stripe_payment_intent_id FROM shop_payments WHERE stripe_payment_intent_id IS NOT NULL
UNION SELECT 'product', product_sku FROM {CATALOG_ENTRIES} WHERE product_sku IS NOT NULL AND list_price_pence > 0"""

SAMPLE_ORDER_LINES = """
SELECT item_id, row_number() OVER (ORDER BY md5('42:' || item_id), item_id)::INT AS draw_no, order_id, product_sku,
    customer_id
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE order_status IN ('shipped', 'delivered') AND total_amount_pence > 0 AND account_status = 'active'
QUALIFY draw_no <= 1000"""

CHECK_ORDER_LINKS = f"""
WITH linked AS (
    SELECT 'review' AS record_type, * FROM {latest("reviews", "record_id=review_id order_id# product_sku")}
    UNION ALL BY NAME
    SELECT 'ticket' AS record_type, * FROM {latest("tickets", "record_id=ticket_id order_id# customer_id#")}
    UNION ALL BY NAME
    SELECT 'email' AS record_type, *
    FROM {latest("email_events", "record_id=message_id order_id# customer_id# event_type")})
SELECT record_type, record_id, r.order_id,
    CASE WHEN event_type IN ('marketing_weekly', 'marketing_promo', 'password_reset') THEN
            CASE WHEN r.order_id IS NOT NULL THEN 'unexpected_order'
                WHEN r.customer_id IS NOT NULL AND r.customer_id NOT IN (SELECT customer_id FROM shop_customers)
                THEN 'unknown_customer' ELSE 'ok' END
        WHEN r.order_id IS NULL OR if(record_type = 'review', product_sku IS NULL, r.customer_id IS NULL)
            THEN 'missing_key'
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN record_type = 'review' AND NOT EXISTS (
            SELECT 1 FROM shop_order_items WHERE order_id = r.order_id AND product_sku = r.product_sku)
            THEN 'wrong_product'
        WHEN r.customer_id <> o.customer_id THEN 'wrong_customer' ELSE 'ok' END AS verdict
FROM linked r LEFT JOIN shop_orders o ON r.order_id = o.order_id"""
