"""Expected results of the revenue and reconciliation reports, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    LATEST_INVOICES,
    count_if,
    parse_timestamp,
    latest,
    normalize_sku,
    parse_valid_epoch,
    total,
    to_utc,
)

_CHARGES = latest(
    "charges",
    """id payment_intent_id amount# amount_captured# amount_refunded# currency status created#
    method=payment_method_details.type disputed=dispute.amount#""",
)
_BOOKABLE_CHARGES = f"""(
    SELECT * REPLACE (upper(currency) AS currency), {parse_valid_epoch("created", 1_000_000)}::DATE AS day FROM {_CHARGES}
    WHERE day IS NOT NULL AND amount BETWEEN 1 AND 10000000)"""

CHARGES_TO_DAILY_REVENUE = f"""
SELECT day, currency, count(*) AS charges, {total("amount_captured")} AS captured_pence,
    {total("amount_refunded")} AS refunded_pence, captured_pence - refunded_pence AS net_pence
FROM {_BOOKABLE_CHARGES} WHERE status = 'succeeded' GROUP BY day, currency"""

REVENUE_SUMMARY = f"""
WITH bookable AS {_BOOKABLE_CHARGES}
SELECT level, currency, day, method, count(*) AS charges,
    {total("amount_captured", "status = 'succeeded'")} AS captured_pence,
    {total("amount_refunded", "status = 'succeeded'")} AS refunded_pence,
    {total("disputed", "status = 'disputed'")} AS disputed_pence, captured_pence - refunded_pence AS net_pence,
    {count_if("status = 'failed'")} / count(*) AS failure_rate
FROM (
    SELECT 'method' AS level, * FROM bookable
    UNION ALL SELECT 'day', * REPLACE (NULL AS method) FROM bookable
    UNION ALL SELECT 'currency', * REPLACE (NULL AS method, NULL AS day) FROM bookable)
GROUP BY level, currency, day, method"""

RECONCILE_CHARGES = f"""
WITH ours AS (
    SELECT stripe_payment_intent_id AS intent, count(*) AS n, {total("amount_pence")} AS pence,
        list(lower(currency)) AS currencies
    FROM shop_payments GROUP BY intent),
theirs AS (
    SELECT payment_intent_id AS intent, count(*) AS n, {total("amount")} AS pence, list(lower(currency)) AS currencies
    FROM {_CHARGES} GROUP BY intent)
SELECT coalesce(ours.intent, theirs.intent) AS payment_intent_id, coalesce(ours.n, 0) AS payments,
    coalesce(theirs.n, 0) AS charges, coalesce(ours.pence, 0) AS payment_pence,
    coalesce(theirs.pence, 0) AS charge_pence,
    CASE WHEN payment_intent_id IS NULL THEN 'no_intent' WHEN charges = 0 THEN 'missing_charge'
        WHEN payments = 0 THEN 'missing_payment' WHEN charges > payments THEN 'duplicate_charge'
        WHEN list_unique(ours.currencies || theirs.currencies) > 1 THEN 'currency_mismatch'
        WHEN payment_pence <> charge_pence THEN 'amount_mismatch' ELSE 'matched' END AS verdict
FROM ours FULL JOIN theirs ON ours.intent IS NOT DISTINCT FROM theirs.intent"""

RECONCILE_INVOICES = f"""
SELECT invoice_number, order_id, order_pence, expected_tax_pence, expected_total_pence,
    list_filter([
        CASE WHEN order_pence IS NULL THEN 'no_order' END,
        CASE WHEN order_pence IS NOT NULL AND subtotal_pence IS DISTINCT FROM order_pence THEN 'subtotal_mismatch' END,
        CASE WHEN (tax_pence = expected_tax_pence) IS NOT TRUE THEN 'tax_mismatch' END,
        CASE WHEN (total_pence = expected_total_pence) IS NOT TRUE THEN 'total_mismatch' END,
        CASE WHEN {parse_timestamp("invoice_date")} < {to_utc("created_at")} THEN 'before_order' END
    ], lambda problem: problem IS NOT NULL) AS problems
FROM (
    SELECT i.*, created_at, total_amount_pence AS order_pence, subtotal_pence // 5 AS expected_tax_pence,
        (subtotal_pence::HUGEINT * 6 // 5)::BIGINT AS expected_total_pence
    FROM {LATEST_INVOICES} i LEFT JOIN shop_orders USING (order_id))"""

ATTRIBUTE_PARTNER_SALES = f"""
WITH sales AS (
    SELECT DISTINCT sale_id, {normalize_sku("product_sku")} AS product_sku, {parse_timestamp("sale_date")} AS sold_at
    FROM partner_sales WHERE sale_id IS NOT NULL),
ordered AS (
    SELECT DISTINCT order_id, product_sku, {to_utc("o.created_at")} AS ordered_at
    FROM shop_orders o JOIN shop_order_items USING (order_id)),
pairs AS (
    SELECT sales.*, order_id, epoch_us(sold_at) - epoch_us(ordered_at) AS gap
    FROM sales LEFT JOIN ordered ON sales.product_sku = ordered.product_sku
        AND ordered_at BETWEEN sold_at - INTERVAL 24 HOUR AND sold_at + INTERVAL 24 HOUR)
SELECT sale_id, product_sku, sold_at, count(order_id) AS candidates,
    first(order_id ORDER BY abs(gap), order_id) AS order_id,
    first(gap ORDER BY abs(gap), order_id) / 1e6 AS gap_seconds, 1 / nullif(candidates, 0) AS confidence
FROM pairs GROUP BY sale_id, product_sku, sold_at"""
