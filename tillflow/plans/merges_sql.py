"""Expected results of the merge jobs, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    DATABASE_KEYS,
    field,
    parse_timestamp,
    to_utc,
    select_latest_changes,
)


def _build_merge_query(table: str, label_column: str, amount_column: str | None) -> str:
    primary_key = DATABASE_KEYS[table]
    stored_amount, changed_amount = (
        (amount_column, field("after", f"{amount_column}#"))
        if amount_column
        else ("NULL", "NULL")
    )
    return f"""
    SELECT '{table}' AS table_name, coalesce({primary_key}, row_id) AS row_id,
        CASE WHEN op = 'd' THEN 'deleted' WHEN op IS NULL THEN 'unchanged' WHEN {primary_key} IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome,
        lsn,
        CASE WHEN op IS NULL THEN {label_column} WHEN op <> 'd' THEN {field("after", label_column)} END AS label,
        CASE WHEN op IS NULL THEN {stored_amount} WHEN op <> 'd' THEN {changed_amount} END::BIGINT AS amount
    FROM shop_{table} FULL JOIN {select_latest_changes(table, primary_key)} ON {primary_key} = row_id"""


MERGE_DATABASE_CHANGES = " UNION ALL ".join(
    [
        _build_merge_query("customers", "account_status", None),
        _build_merge_query("orders", "order_status", "total_amount_pence"),
        _build_merge_query("order_items", "product_sku", "quantity"),
        _build_merge_query("payments", "payment_status", "refunded_amount_pence"),
        _build_merge_query("inventory", "product_sku", "quantity_available"),
    ]
)

UPSERT_CATALOG_CHANGES = f"""
WITH edited AS (
    SELECT product_sku AS edited_id, count(*) AS n, max(edited_at) AS last_edit,
        last(price_pence ORDER BY edited_at, change_id) FILTER (change_type = 'price') AS new_price,
        last(status ORDER BY edited_at, change_id) FILTER (change_type = 'status') AS new_status,
        (sum(stock_delta) FILTER (change_type = 'stock'))::BIGINT AS added
    FROM (SELECT *, {parse_timestamp("changed_at")} AS edited_at FROM catalog_changes)
    WHERE product_sku IS NOT NULL AND edited_at IS NOT NULL
        AND CASE change_type WHEN 'price' THEN price_pence IS NOT NULL
        WHEN 'stock' THEN stock_delta IS NOT NULL WHEN 'status' THEN status IS NOT NULL END
    GROUP BY product_sku)
SELECT coalesce(p.doc_id, edited_id) AS doc_id, p.doc_id IS NULL AS inserted, coalesce(n, 0) AS edits, name,
    coalesce(new_price::VARCHAR, base_price_pence) AS base_price_pence, coalesce(new_status, status) AS status,
    list_transform(variants, lambda v, i: if(i = 1 AND added IS NOT NULL, coalesce(v.stock, 0) + added, v.stock))
        AS variant_stocks,
    coalesce(last_edit, {parse_timestamp("updated_at")}) AS updated_at
FROM catalog_products p FULL JOIN edited ON p.doc_id = edited_id"""

INSERT_NEW_CUSTOMERS = f"""
SELECT email, customer_id, account_status, {to_utc("created_at")} AS created_at, false AS inserted FROM shop_customers
UNION ALL
SELECT customer_email, NULL, 'active', min({parse_timestamp("sale_date")}), true
FROM partner_sales WHERE customer_email <> '' AND customer_email NOT IN (SELECT email FROM shop_customers)
GROUP BY customer_email"""
