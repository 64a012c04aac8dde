"""Raw-to-Bronze ingestion jobs. Each job lands and loads the shop's history one delivery at a time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, json_array_length, lit

from tillflow.ingest.bronze import (
    backfill,
    bronze_table,
    load_extracts,
    load_feeds,
    read_load_log,
    read_standard_view,
    ingest_feed,
)
from tillflow.ingest.extract import (
    CATALOG_COLLECTIONS,
    DATABASE_TABLES,
    PRICE_HISTORY,
    PRODUCTS,
    Entity,
    extract,
)
from tillflow.ingest.landing import land_files
from tillflow.operators.schemas import union_all
from tillflow.plans.deliveries import plan_deliveries, last_month_start
from tillflow.session import run_concurrently
from tillflow.sources import feeds
from tillflow.sources.feeds import FEEDS, Feed
from tillflow.sources.shop import Shop, ShopData, open_shop
from tillflow.sources.tables import DATABASE

# The (label, amount) columns shown for each table in the order database overview.
OVERVIEW_COLUMNS = {
    "customers": ("email", None),
    "orders": ("order_status", "total_amount_pence"),
    "order_items": ("product_sku", "unit_price_pence"),
    "payments": ("payment_status", "amount_pence"),
    "inventory": ("product_sku", "unit_cost_pence"),
}


def _load_feed(
    spark: SparkSession, data: ShopData, feed: Feed, *extra_columns: str
) -> DataFrame:
    shop = open_shop(spark, data)
    for delivery in plan_deliveries(shop):
        land_files(shop.lake, delivery.staging.of_feeds([feed]))
        load_feeds(shop.lake, [feed], delivery.number)
    return read_standard_view(shop.lake, feed, *extra_columns)


def _load_entities(shop: Shop, entities: Sequence[Entity]) -> None:
    for delivery in plan_deliveries(shop):
        extract(shop.lake, delivery.rows(entities), delivery.run_date)
        load_extracts(shop.lake, entities, delivery.number)


def _read_stored_rows(
    shop: Shop, selected_feeds: Iterable[Feed], *columns: str
) -> DataFrame:
    tables = {
        feed.name: bronze_table(shop.lake, feed.name).read() for feed in selected_feeds
    }
    return union_all(
        df.select(lit(name).alias("feed"), *columns) for name, df in tables.items()
    )


def bronze_charges(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load payment charges from hourly JSON envelopes, with billing and dispute details flattened."""
    return _load_feed(spark, data, feeds.CHARGES)


def bronze_shipments(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load shipments from daily JSON envelopes."""
    return _load_feed(spark, data, feeds.SHIPMENTS)


def bronze_store_products(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load every version of the storefront's products from GraphQL responses."""
    return _load_feed(spark, data, feeds.STORE_PRODUCTS)


def bronze_discounts(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load the storefront's discount codes from GraphQL responses."""
    return _load_feed(spark, data, feeds.DISCOUNTS)


def bronze_reviews(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load product reviews, preserving the raw text."""
    return _load_feed(spark, data, feeds.REVIEWS)


def bronze_tickets(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load support tickets, preserving the raw text."""
    return _load_feed(spark, data, feeds.TICKETS)


def bronze_image_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load product image upload events."""
    return _load_feed(spark, data, feeds.IMAGE_EVENTS)


def bronze_competitor_prices(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load scraped competitor prices, keeping the price as a string."""
    return _load_feed(spark, data, feeds.COMPETITOR_PRICES)


def bronze_web_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load web analytics events, keeping their parameters as an array."""
    return _load_feed(spark, data, feeds.WEB_EVENTS)


def bronze_email_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load email events, with bounce, complaint and engagement details flattened."""
    return _load_feed(spark, data, feeds.EMAIL_EVENTS)


def bronze_supplier_catalog(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load supplier CSV files and workbooks into one table, using each file's own header and encoding."""
    return _load_feed(spark, data, feeds.SUPPLIER_CATALOGS)


def bronze_partner_sales(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load partner Parquet and Avro files into one table, evolving its schema as new columns appear."""
    return _load_feed(spark, data, feeds.PARTNER_DROPS, "coupon_code")


def bronze_invoices(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load the nightly JSON and XML invoice exports into one table."""
    return _load_feed(spark, data, feeds.INVOICES)


def bronze_log_batches(spark: SparkSession, data: ShopData) -> DataFrame:
    """Decompress gzip log batches and load their JSON, plain-text and other lines."""
    lines = _load_feed(spark, data, feeds.LOG_BATCHES, "path")
    return lines.select("path", *lines.drop("path").columns)


def bronze_order_database(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load the raw extracts of the five database tables unchanged, and return an overview of every stored row."""
    shop = open_shop(spark, data)
    _load_entities(shop, DATABASE_TABLES)
    return union_all(
        bronze_table(shop.lake, name)
        .read()
        .select(
            lit(name).alias("table_name"),
            col(DATABASE[name].key).alias("row_id"),
            col(label_col).alias("label"),
            (col(amount_col) if amount_col else lit(None).cast("bigint")).alias(
                "amount_pence"
            ),
            col(DATABASE[name].cursor).alias("cursor_at"),
            "load_no",
        )
        for name, (label_col, amount_col) in OVERVIEW_COLUMNS.items()
    )


def bronze_catalog(spark: SparkSession, data: ShopData) -> DataFrame:
    """Load the raw catalog extracts into the product and price history tables, and list every stored document."""
    shop = open_shop(spark, data)
    _load_entities(shop, CATALOG_COLLECTIONS)

    def read_documents(
        entity: Entity, key_col: str, price_col: str, variant_count: Column
    ) -> DataFrame:
        bronze_df = bronze_table(shop.lake, entity.name).read()
        return bronze_df.select(
            lit(entity.name).alias("collection"),
            col(key_col).alias("doc_id"),
            "product_sku",
            col(price_col).cast("string").alias("price_text"),
            col(entity.cursor).alias("cursor_text"),
            variant_count.cast("int").alias("variant_count"),
            "load_no",
        )

    products = read_documents(
        PRODUCTS, "doc_id", "base_price_pence", json_array_length("variants")
    )
    return union_all(
        [products, read_documents(PRICE_HISTORY, "change_id", "price_pence", lit(None))]
    )


def bronze_all_feeds_with_restart(
    spark: SparkSession, data: ShopData, interrupted_load: int = 2
) -> DataFrame:
    """Load all feeds with a simulated failure, and return the load log with the actual table row counts.

    One load is interrupted after writing its rows but before logging them, and is then retried.
    """
    shop = open_shop(spark, data)
    lake = shop.lake
    for delivery in plan_deliveries(shop, last_month_start(shop) + timedelta(days=15)):
        land_files(lake, delivery.staging)
        if delivery.number == interrupted_load:
            run_concurrently(
                spark,
                lambda feed: ingest_feed(lake, feed, interrupted_load),
                FEEDS.values(),
            )
        load_feeds(lake, load_no=delivery.number)

    bronze_df = _read_stored_rows(shop, FEEDS.values(), "load_no")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("feed").orderBy("load_no")
    )
    row_counts = (
        bronze_df.groupBy("feed", "load_no")
        .count()
        .withColumn("table_rows", cumulative_count)
    )
    load_log = (
        read_load_log(lake, FEEDS)
        .withColumnRenamed("source", "feed")
        .join(row_counts, ["feed", "load_no"], "left")
    )
    return load_log.select(
        "feed", "load_no", "rows_loaded", "last_file_ts", "table_rows"
    )


def bronze_backfill_dates(
    spark: SparkSession,
    data: ShopData,
    selected_feeds: Sequence[Feed] = (feeds.WEB_EVENTS, feeds.REVIEWS, feeds.TICKETS),
    start_date: date = date(2026, 3, 20),
    end_date: date = date(2026, 4, 10),
) -> DataFrame:
    """Load the selected feeds, backfill a range of date partitions twice, and return daily file and row counts."""
    shop = open_shop(spark, data)
    land_files(shop.lake, shop.staging.of_feeds(selected_feeds))
    load_feeds(shop.lake, selected_feeds, load_no=1)
    for _ in range(2):
        backfill(shop.lake, selected_feeds, start_date, end_date, load_no=2)
    bronze_df = _read_stored_rows(
        shop, selected_feeds, "folder_date", "path", "load_no"
    )
    return bronze_df.groupBy("feed", "folder_date").agg(
        count_distinct("path").alias("files"),
        count("*").alias("rows_stored"),
        F.max("load_no").alias("load_no"),
    )
