"""Silver-layer jobs. Each job writes its valid and quarantined rows, and returns both in one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tillflow.functions.columns import total
from tillflow.operators.schemas import union_all
from tillflow.quality.rules import version_counts
from tillflow.session import run_concurrently
from tillflow.silver import activity, finance, logistics, orders, products
from tillflow.sources import feeds
from tillflow.sources.records import filter_records
from tillflow.sources.shop import Shop, ShopData, open_shop


def _publish_versions(
    shop: Shop, name: str, checked: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Publish deduplicated records with counts that reconcile to the input, and return one row per non-null key."""
    published_df = shop.lake.publish_checked(
        f"silver/{name}", checked, counts=version_counts(key)
    )
    return published_df.where(col(key).isNotNull()).select(key, *columns)


def silver_customers(spark: SparkSession, data: ShopData) -> DataFrame:
    """Clean customers' emails, postcodes and statuses, and quarantine rows that cannot be repaired."""
    shop = open_shop(spark, data)
    published_df = shop.lake.publish_checked(
        "silver/customers", orders.check_customers(shop.table("shop_customers"))
    )
    return published_df.select(
        "customer_id", "email", "lacks_at", "postcode", "account_status", "reason"
    )


def silver_order_tables(spark: SparkSession, data: ShopData) -> DataFrame:
    """Clean orders, order items and payments: normalize statuses, and quarantine placeholder amounts and orphans."""
    shop = open_shop(spark, data)
    orders_df = shop.table("shop_orders")
    checked = {
        "orders": orders.check_orders(orders_df, shop.table("shop_customers")),
        "order_items": orders.check_order_items(
            shop.table("shop_order_items"), orders_df
        ),
        "payments": orders.check_payments(shop.table("shop_payments"), orders_df),
    }
    columns = {
        "orders": ("order_id", "order_status", "total_amount_pence"),
        "order_items": ("item_id", lit(None).cast("string"), "unit_price_pence"),
        "payments": ("payment_id", "payment_status", "amount_pence"),
    }

    def publish_table(name: str) -> DataFrame:
        df = shop.lake.publish_checked(f"silver/{name}", checked[name]).select(
            lit(name), *columns[name], "reason"
        )
        return df.toDF("table_name", "row_id", "status", "amount_pence", "reason")

    return union_all(run_concurrently(spark, publish_table, checked))


def silver_clickstream(spark: SparkSession, data: ShopData) -> DataFrame:
    """Validate and deduplicate the stored clickstream, recording a reason for each rejected message."""
    shop = open_shop(spark, data)
    published_df = shop.lake.publish_checked(
        "silver/clickstream", activity.check_clicks(shop.table("clickstream"))
    )
    return published_df.select(
        "message_no",
        "event_id",
        "event_type",
        "event_time",
        "session_id",
        "user_id",
        "product_sku",
        "reason",
    )


def silver_charges(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate charges, repair their timestamps from the epoch field, and quarantine placeholder amounts."""
    shop = open_shop(spark, data)
    checked = finance.check_charges(
        shop.reusable(shop.records(feeds.CHARGES)), shop.as_of
    )
    return shop.lake.publish_checked("silver/charges", checked).select(
        *(
            "path",
            "record_no",
            "charge_id",
            "payment_intent_id",
            "order_id",
            "amount_pence",
            "currency",
            "status",
        ),
        *("charged_at", "time_repaired", "reason"),
    )


def silver_shipments(spark: SparkSession, data: ShopData) -> DataFrame:
    """Keep each shipment's latest state, and flag invalid dates, postcodes and links, and reused tracking numbers."""
    shop = open_shop(spark, data)
    checked = logistics.check_shipments(
        shop.reusable(shop.records(feeds.SHIPMENTS)), shop.as_of
    )
    columns = [
        "order_id",
        "carrier",
        "status",
        "shipped_at",
        "delivered_at",
        "tracking_reused",
        "reasons",
    ]
    return _publish_versions(shop, "shipments", checked, "shipment_id", *columns)


def silver_supplier_catalog(spark: SparkSession, data: ShopData) -> DataFrame:
    """Normalize supplier layouts to one typed schema, quarantine invalid rows, and dead-letter malformed files."""
    shop = open_shop(spark, data)
    decoded_df = shop.reusable(shop.decoded(feeds.SUPPLIER_CATALOGS))
    malformed_df = decoded_df.dropna(subset="finding").select(
        "path", "modified_at", col("finding").alias("reason")
    )
    shop.lake.publish(
        "dead_letters/supplier_files",
        malformed_df.withColumn("rejected_at", current_timestamp()),
    )
    checked = logistics.check_supplier_rows(filter_records(decoded_df))
    df = shop.lake.publish_checked("silver/supplier_catalog", checked)
    return df.select(
        "supplier_id",
        "file_date",
        "product_sku",
        "cost_pence",
        "stock_qty",
        "lead_days",
        "reason",
    )


def silver_partner_sales(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate partner sales, normalize SKUs, convert amounts to pence, and quarantine invalid rows."""
    shop = open_shop(spark, data)
    checked = finance.check_partner_sales(shop.table("partner_sales"), shop.as_of)
    return _publish_versions(
        shop, "partner_sales", checked, "sale_id", *finance.SALE_COLUMNS, "reason"
    )


def silver_invoices(spark: SparkSession, data: ShopData) -> DataFrame:
    """Merge the JSON and XML copies of each invoice, and quarantine invoices that do not balance."""
    shop = open_shop(spark, data)
    checked = finance.check_invoices(shop.records(feeds.INVOICES), shop.as_of)
    columns = [
        *(
            "order_id",
            "invoiced_at",
            "due_at",
            "status",
            "currency",
            "subtotal_pence",
            "tax_pence",
            "total_pence",
        ),
        *("vendor_name", "copies", "in_json", "in_xml", "reason"),
    ]
    return _publish_versions(shop, "invoices", checked, "invoice_number", *columns)


def silver_competitor_prices(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate scraped prices, convert them to pence, and quarantine non-numeric prices and foreign currencies."""
    shop = open_shop(spark, data)
    checked = products.check_competitor_prices(
        shop.records(feeds.COMPETITOR_PRICES), shop.as_of
    )
    columns = [
        "competitor_id",
        "product_sku",
        "price_pence",
        "availability",
        "scraped_at",
        "reason",
    ]
    return _publish_versions(shop, "competitor_prices", checked, "record_id", *columns)


def silver_email_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate email events, classify bounces as hard or soft, and quarantine invalid addresses and timestamps."""
    shop = open_shop(spark, data)
    checked = activity.check_email_events(shop.records(feeds.EMAIL_EVENTS), shop.as_of)
    columns = [
        "event_type",
        "customer_id",
        "order_id",
        "recipient",
        "sent_at",
        "delivery_status",
        "bounce_class",
    ]
    return _publish_versions(
        shop, "email_events", checked, "message_id", *columns, "reason"
    )


def silver_image_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate image uploads, and validate their format, dimensions and size."""
    shop = open_shop(spark, data)
    checked = products.check_image_events(shop.records(feeds.IMAGE_EVENTS), shop.as_of)
    columns = [
        "product_sku",
        "uploaded_at",
        "processing_status",
        "valid_format",
        "large_enough",
        "reason",
    ]
    return _publish_versions(shop, "image_events", checked, "event_id", *columns)


def silver_catalog_variants(spark: SparkSession, data: ShopData) -> DataFrame:
    """Flatten product documents into one typed row per variant, and log the number of unparseable prices."""
    shop = open_shop(spark, data)
    variants_df = products.catalog_variants(shop.table("catalog_products"))
    counts = {"unread_prices": total("unread_prices")}
    return shop.lake.publish(
        "silver/catalog_variants", variants_df, counts=counts
    ).drop("unread_prices")


def silver_store_variants(spark: SparkSession, data: ShopData) -> DataFrame:
    """Flatten the storefront's nested connections into one row per listed variant."""
    shop = open_shop(spark, data)
    return shop.lake.publish(
        "silver/store_variants",
        products.store_variants(shop.latest(feeds.STORE_PRODUCTS)),
    )


def silver_web_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate web events, extract their parameters and item lists into columns, and partition the output by day."""
    shop = open_shop(spark, data)
    checked = activity.check_web_events(shop.latest(feeds.WEB_EVENTS), shop.as_of)
    return shop.lake.publish_checked(
        "silver/web_events", checked, partition_by=["event_day"]
    ).select(
        *feeds.WEB_EVENTS.key,
        *(
            "event_time",
            "page_location",
            "search_term",
            "engagement_time_msec",
            "event_value",
            "order_id",
            "item_skus",
        ),
    )


def silver_feedback_text(spark: SparkSession, data: ShopData) -> DataFrame:
    """Clean the text of reviews and tickets, and flag truncated or garbled bodies."""
    shop = open_shop(spark, data)

    def publish_feedback(record_type: str) -> DataFrame:
        feed = feeds.FEEDBACK[record_type]
        published_df = shop.lake.publish(
            f"silver/{feed.name}", activity.clean_feedback(shop.latest(feed))
        )
        return published_df.select(
            lit(record_type).alias("record_type"),
            "record_id",
            "clean_body",
            "text_state",
        )

    return union_all(run_concurrently(spark, publish_feedback, feeds.FEEDBACK))
