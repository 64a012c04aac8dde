"""Raw-zone ingestion jobs. The extract and landing jobs replay the shop's history as incremental deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at, lit, size
from pyspark.sql.types import StructType

from tillflow.functions.columns import total
from tillflow.ingest import landing
from tillflow.ingest.export import pack_envelopes, read_envelopes, write_envelopes
from tillflow.ingest.extract import (
    CATALOG_COLLECTIONS,
    DATABASE_TABLES,
    PRICE_HISTORY,
    PRODUCTS,
    Entity,
    extract,
    read_extract_log,
    read_extracts,
)
from tillflow.operators.schemas import conform_to_schema, union_all
from tillflow.plans.deliveries import plan_deliveries
from tillflow.sources.feeds import CHARGES
from tillflow.sources.shop import ShopData, open_shop


def extract_order_database(spark: SparkSession, data: ShopData) -> DataFrame:
    """Incrementally extract the five database tables by cursor, and return the extract log per run and table."""
    shop = open_shop(spark, data)
    for delivery in plan_deliveries(shop):
        extract(shop.lake, delivery.rows(DATABASE_TABLES), delivery.run_date)
    return read_extract_log(shop.lake, DATABASE_TABLES)


def extract_catalog_documents(spark: SparkSession, data: ShopData) -> DataFrame:
    """Extract changed products and price history, and return the raw documents with nested fields as JSON strings."""
    shop = open_shop(spark, data)
    for delivery in plan_deliveries(shop):
        extract(shop.lake, delivery.rows(CATALOG_COLLECTIONS), delivery.run_date)

    def read_documents(
        entity: Entity, key_column: str, *nested_columns: str
    ) -> DataFrame:
        return read_extracts(shop.lake, entity).select(
            lit(entity.name).alias("collection"),
            col(key_column).alias("doc_id"),
            "product_sku",
            entity.cursor_time().alias("cursor_at"),
            "run_no",
            *(col(name).alias(f"{name}_json") for name in nested_columns),
        )

    products_df = read_documents(
        PRODUCTS, "doc_id", "variants", "attributes", "images", "tags"
    )
    return union_all([products_df, read_documents(PRICE_HISTORY, "change_id")])


def land_source_files(spark: SparkSession, data: ShopData) -> DataFrame:
    """Copy each new data file into the date-partitioned raw zone, and return the manifest."""
    shop = open_shop(spark, data)
    for delivery in plan_deliveries(shop):
        landing.land_files(shop.lake, delivery.staging)
    return landing.read_manifest(shop.lake).select(
        "path", "feed", "raw_key", "size_bytes", "md5", "run_no"
    )


def land_charge_files(spark: SparkSession, data: ShopData) -> DataFrame:
    """Land the charge files, and record the date range of each file's charges in the manifest."""
    shop = open_shop(spark, data)
    get_date_ranges = partial(landing.charge_date_ranges, run_date=shop.as_of.date())
    for delivery in plan_deliveries(shop):
        landing.land_files(
            shop.lake, delivery.staging.of_feeds([CHARGES]), get_date_ranges
        )
    date_range_schema = StructType.fromDDL(landing.DATE_RANGE_SCHEMA)
    manifest_df = landing.read_manifest(shop.lake).where(col("feed") == CHARGES.name)
    return conform_to_schema(manifest_df, date_range_schema).select(
        "path", *date_range_schema.names
    )


def plan_landing_dry_run(spark: SparkSession, data: ShopData) -> DataFrame:
    """Report per feed what the next landing run would copy and skip, without writing anything."""
    shop = open_shop(spark, data)
    return landing.plan_landing(shop.lake, shop.staging)


def verify_raw_zone(spark: SparkSession, data: ShopData) -> DataFrame:
    """Land new files, read back every raw file, and count the intact, altered and missing files per feed."""
    shop = open_shop(spark, data)
    landing.land_files(shop.lake, shop.staging)
    grouped_files = landing.verify_landing(shop.lake).groupBy("feed", "verdict")
    return grouped_files.agg(
        count("*").alias("files"), total("size_bytes").alias("bytes")
    )


def export_hourly_envelopes(spark: SparkSession, data: ShopData) -> DataFrame:
    """Export the clickstream as hourly JSON envelopes of up to 100 records, then read back and summarize each one."""
    shop = open_shop(spark, data)
    clicks_df = shop.table("clickstream")
    target = shop.lake.table("exports/clickstream")
    write_envelopes(target, pack_envelopes(clicks_df))
    return read_envelopes(target, StructType([clicks_df.schema["message_no"]])).select(
        "hour",
        col("page").alias("page_no"),
        col("count").alias("declared_count"),
        size("events").cast("bigint").alias("record_count"),
        element_at("events.message_no", 1).alias("first_message_no"),
        element_at("events.message_no", -1).alias("last_message_no"),
    )
