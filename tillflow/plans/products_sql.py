"""Expected results of the product reports, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    AS_OF,
    CATALOG_ENTRIES,
    LATEST_FILE_FIRST,
    SCRAPED_PRICES,
    count_if,
    parse_timestamp,
    latest,
    parse_pounds_to_pence,
    parse_valid_timestamp,
    total,
    to_utc,
)

_IS_VALID_LINE = (
    "quantity BETWEEN 1 AND 998 AND unit_price_pence BETWEEN 1 AND 10000000"
)
_UNITS_BY_SKU = f"""(
    SELECT product_sku, {total("quantity", "quantity BETWEEN 1 AND 998")} AS units FROM shop_order_items GROUP BY 1)"""

PRODUCT_SALES = f"""
SELECT product_sku, doc_id IS NOT NULL AS in_catalog, name, category, brand, count(*) AS line_count,
    count(DISTINCT order_id) AS orders, {total("quantity", _IS_VALID_LINE)} AS units,
    {total("quantity * (unit_price_pence - coalesce(discount_pence, 0))", _IS_VALID_LINE)} AS revenue_pence
FROM shop_order_items LEFT JOIN {CATALOG_ENTRIES} USING (product_sku) GROUP BY ALL"""

ORDER_LINE_PRICES = f"""
WITH history AS (SELECT *, {parse_timestamp("changed_at")} AS valid_from FROM catalog_changes WHERE change_type = 'price')
SELECT item_id, order_id, i.product_sku, category, brand, unit_price_pence, price_pence AS price_in_force_pence,
    unit_price_pence - price_pence AS difference_pence
FROM shop_order_items i LEFT JOIN {CATALOG_ENTRIES} USING (product_sku)
LEFT JOIN history h ON h.product_sku = i.product_sku AND price_pence IS NOT NULL AND valid_from <= {to_utc("i.created_at")}
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY valid_from DESC, change_id DESC) = 1"""

PRODUCT_STATUS = f"""
SELECT doc_id, product_sku, coalesce(list_sum(list_transform(variants, lambda v: v.stock)), 0)::BIGINT AS stock,
    floor((epoch_us({AS_OF}) - epoch_us({parse_timestamp("created_at")})) / 86400e6)::BIGINT AS age_days,
    CASE WHEN stock = 0 THEN 'out_of_stock' WHEN stock < 10 THEN 'low_stock' WHEN age_days < 14 THEN 'new'
        ELSE 'active' END AS derived_status,
    status IS DISTINCT FROM derived_status AS is_stale
FROM catalog_products"""

INVENTORY_POSITION = f"""
SELECT inventory_id, product_sku, warehouse_id, coalesce(units, 0) AS ordered_units,
    greatest(quantity_available - ordered_units, 0) AS available_after,
    quantity_reserved + ordered_units AS reserved_after, available_after <= reorder_threshold AS needs_reorder
FROM shop_inventory LEFT JOIN {_UNITS_BY_SKU} USING (product_sku)"""

STOREFRONT_VS_SALES = f"""
WITH listings AS (
    SELECT 'SKU-' || handle[5:] AS product_sku, id, status AS store_status, {parse_pounds_to_pence("price")} AS store_price_pence
    FROM {latest("store_products", "id handle status variants.edges[0].node.price")}
    WHERE regexp_full_match(handle, 'sku_[0-9]{{5}}')
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY {LATEST_FILE_FIRST}) = 1)
SELECT product_sku, id IS NOT NULL AS listed, store_status, store_price_pence, list_price_pence,
    store_price_pence = list_price_pence AS price_matches, coalesce(units, 0) AS units_sold
FROM (SELECT * FROM listings FULL JOIN {_UNITS_BY_SKU} USING (product_sku)) LEFT JOIN {CATALOG_ENTRIES} USING (product_sku)"""

COMPETITOR_PRICE_POSITION = f"""
SELECT product_sku, day, quotes, lowest_pence, cheapest_competitor, promo_share, list_price_pence,
    sign(excess) * ((abs(excess) * 100000 // (quotes * list_price_pence) + 5) // 10) / 100 AS mean_gap_pct,
    if(list_price_pence IS NULL, NULL, stale) AS stale_quotes
FROM (
    SELECT product_sku, scraped_at::DATE AS day, list_price_pence, count(*) AS quotes, min(price_pence) AS lowest_pence,
        first(competitor_id ORDER BY price_pence, competitor_id) AS cheapest_competitor,
        {count_if("promo_active")} / count(*) AS promo_share, sum(price_pence - list_price_pence) AS excess,
        {count_if("our_price_pence IS DISTINCT FROM list_price_pence")} AS stale
    FROM {SCRAPED_PRICES} LEFT JOIN {CATALOG_ENTRIES} USING (product_sku)
    WHERE competitor_id IS NOT NULL AND product_sku IS NOT NULL AND currency = 'GBP' AND scraped_at IS NOT NULL
        AND price_pence > 0
    GROUP BY ALL)"""

IMAGE_COVERAGE = f"""
WITH images AS (
    SELECT *, image_format IN ('jpg', 'jpeg', 'png', 'webp') AND width_px >= 800 AND height_px >= 800 AS usable
    FROM {latest("image_events", "event_id product_sku image_format width_px# height_px# event_time")})
SELECT product_sku, count(event_id) AS uploads, {count_if("usable")} AS usable_uploads,
    max({parse_valid_timestamp("event_time")}) FILTER (usable) AS last_usable_at,
    CASE WHEN uploads = 0 THEN 'no_image' WHEN usable_uploads = 0 THEN 'no_usable_image' ELSE 'covered' END AS verdict
FROM (SELECT DISTINCT product_sku FROM catalog_products WHERE product_sku IS NOT NULL)
LEFT JOIN images USING (product_sku) GROUP BY product_sku"""

EXPIRED_ACTIVE_DISCOUNTS = f"""
SELECT id AS discount_id, code, ended AS ends_at, (epoch_us({AS_OF}) - epoch_us(ended)) // 86400000000 AS days_overdue,
    usage_count
FROM (SELECT *, {parse_timestamp("ends_at")} AS ended FROM {latest("discounts", "id code status ends_at usage_count#")})
WHERE status = 'ACTIVE' AND ended < {AS_OF}"""
