"""Schema definitions for the order database, the product catalog and the stream archives."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import StructType

ACCOUNT_STATUSES = ("active", "suspended", "closed")
ORDER_STATUSES = (
    "pending",
    "confirmed",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "refunded",
    "failed",
)
PAYMENT_STATUSES = (
    "pending",
    "processing",
    "succeeded",
    "failed",
    "refunded",
    "partially_refunded",
    "disputed",
)
PAYMENT_METHODS = ("card", "paypal", "klarna", "bank_transfer", "gift_card")
CLICK_TYPES = (
    "page_view",
    "product_view",
    "search",
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "purchase",
)

MESSAGE_TABLES = ("clickstream", "sensor_readings", "topic_messages")
# A replay duplicates the entire message; a producer retry duplicates the payload with a new `message_no`.
ARRIVAL_ORDER_COLUMNS = ("received_at", "message_no")

SCHEMAS = {
    "shop_customers": """
        customer_id bigint, email string, first_name string, last_name string, phone string, country string,
        city string, postcode string, marketing_opt_in boolean, account_status string, created_at timestamp,
        updated_at timestamp""",
    "shop_orders": """
        order_id bigint, customer_id bigint, order_status string, channel string, total_amount_pence bigint,
        discount_amount_pence bigint, shipping_amount_pence bigint, currency string, shipping_address string,
        shipping_city string, shipping_postcode string, shipping_country string, shopify_order_id string,
        notes string, created_at timestamp, updated_at timestamp""",
    "shop_order_items": """
        item_id bigint, order_id bigint, product_sku string, product_name string, quantity int,
        unit_price_pence bigint, discount_pence bigint, created_at timestamp""",
    "shop_payments": """
        payment_id bigint, order_id bigint, stripe_payment_intent_id string, amount_pence bigint, currency string,
        payment_status string, payment_method string, card_last4 string, card_brand string, failure_code string,
        refunded_amount_pence bigint, processed_at timestamp, created_at timestamp, updated_at timestamp""",
    "shop_inventory": """
        inventory_id bigint, product_sku string, warehouse_id string, quantity_available int, quantity_reserved int,
        quantity_on_order int, reorder_threshold int, reorder_quantity int, unit_cost_pence bigint,
        last_counted_at timestamp, updated_at timestamp""",
    "catalog_products": """
        doc_id string, product_sku string, name string, category string, subcategory string, brand string,
        description string, base_price_pence string, cost_price_pence bigint,
        variants array<struct<
            colour: string, sku_variant: string, price_pence: string, stock: bigint, weight_grams: bigint>>,
        attributes string, images array<string>, tags array<string>, status string, rating double,
        review_count bigint, created_at string, updated_at string""",
    "catalog_changes": """
        change_id string, product_sku string, change_type string, price_pence bigint, stock_delta bigint,
        status string, changed_at string, reason string""",
    "partner_sales": """
        partner_id string, partner_name string, partner_type string, sale_id string, product_sku string,
        sale_amount_gbp double, commission_gbp double, currency string, sale_status string, channel string,
        customer_email string, sale_date string, created_at string, updated_at string, click_id string,
        campaign_id string, is_first_purchase boolean""",
    "clickstream": """
        message_no bigint, received_at timestamp, event_id string, event_type string, event_ts string,
        session_id string, user_id bigint, anonymous_id string, page string, referrer string, device string,
        browser string, traffic_source string, ip string, country string, product_sku string, product_price double,
        search_term string, order_id bigint, revenue double, currency string""",
    "sensor_readings": """
        message_no bigint, received_at timestamp, event_id string, sensor_id string, warehouse_id string,
        sensor_type string, reading double, unit string, battery_pct double, signal_rssi bigint, firmware string,
        ts string, ts_ms bigint""",
    "topic_messages": "message_no bigint, received_at timestamp, topic string, msg_key string, msg_value string",
    "drop_files": "path string, feed string, modified_at timestamp, content binary",
}


@cache
def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


@dataclass(frozen=True)
class DatabaseTable:
    """An order database table. `cursor` increases with every change, and `label` is its main descriptive column."""

    name: str
    key: str
    cursor: str
    label: str

    @property
    def source_table(self) -> str:
        return f"shop_{self.name}"

    @property
    def schema(self) -> StructType:
        return schema_of(self.source_table)


DATABASE = {
    table.name: table
    for table in (
        DatabaseTable(
            "customers", key="customer_id", cursor="updated_at", label="account_status"
        ),
        DatabaseTable(
            "orders", key="order_id", cursor="updated_at", label="order_status"
        ),
        DatabaseTable(
            "order_items", key="item_id", cursor="created_at", label="product_sku"
        ),
        DatabaseTable(
            "payments", key="payment_id", cursor="updated_at", label="payment_status"
        ),
        DatabaseTable(
            "inventory", key="inventory_id", cursor="updated_at", label="product_sku"
        ),
    )
}
