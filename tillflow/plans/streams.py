"""Streaming jobs that run to completion over the shop's message archives. Reruns on the same lake are incremental."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_trunc, lit

from tillflow.functions.paths import file_format
from tillflow.operators.schemas import union_all
from tillflow.silver.changes import start_from_snapshot
from tillflow.sources.feeds import PARTNER_DROPS
from tillflow.sources.shop import Shop, ShopData, open_shop
from tillflow.sources.tables import DATABASE, schema_of
from tillflow.sources.topics import (
    APP_LOGS,
    CHANGE_TOPIC_PREFIX,
    ORDER_EVENTS,
    classify_changes,
)
from tillflow.storage.lake import Lake
from tillflow.streaming import clicks, monitoring, orders
from tillflow.streaming.files import stream_feed_to_bronze
from tillflow.streaming.runner import StreamJob, read_parquet_stream, sized_for_archive


def _run_stream_to_completion(
    shop: Shop,
    table: str,
    messages_df: DataFrame,
    build_job: Callable[[Lake, DataFrame], StreamJob],
) -> DataFrame:
    """Run a job over a table's entire stream, publish its rejected row counts by reason, and return its result."""
    job = build_job(shop.lake, messages_df)
    job.run(starting=sized_for_archive(shop.spark, shop.location(table)))
    if job.set_aside:
        shop.lake.publish(
            f"quality/{build_job.__name__}_set_aside", job.set_aside_counts()
        )
    return job.result()


def _read_archive_stream(shop: Shop, table: str) -> DataFrame:
    return read_parquet_stream(shop.spark, shop.location(table), schema_of(table))


def _read_topic_stream(shop: Shop, topic: str) -> DataFrame:
    return _read_archive_stream(shop, "topic_messages").where(col("topic") == topic)


def stream_land_clickstream(spark: SparkSession, data: ShopData) -> DataFrame:
    """Ingest the clickstream into the raw zone as Parquet, by event type and hour, and return the row counts."""
    shop = open_shop(spark, data)
    landed_df = _run_stream_to_completion(
        shop,
        "clickstream",
        _read_archive_stream(shop, "clickstream"),
        clicks.land_clicks,
    )
    return landed_df.groupBy(
        "event_type", date_trunc("hour", "received_at").alias("hour")
    ).agg(
        count("*").alias("rows_landed"),
        count_distinct("message_no").alias("messages"),
        F.min("message_no").alias("first_message_no"),
        F.max("message_no").alias("last_message_no"),
    )


def stream_land_changes(spark: SparkSession, data: ShopData) -> DataFrame:
    """Ingest the CDC topics by table and day, and count the ingested messages by kind."""
    shop = open_shop(spark, data)
    messages_df = _read_archive_stream(shop, "topic_messages").where(
        col("topic").startswith(CHANGE_TOPIC_PREFIX)
    )
    landed_df = _run_stream_to_completion(
        shop, "topic_messages", messages_df, orders.land_changes
    )
    classified_df = union_all(
        classify_changes(landed_df, table).drop("body") for table in DATABASE.values()
    )
    return classified_df.groupBy("table_name", "day", "kind").agg(
        count("*").alias("rows_landed"),
        F.min("lsn").alias("min_lsn"),
        F.max("lsn").alias("max_lsn"),
    )


def stream_order_events(spark: SparkSession, data: ShopData) -> DataFrame:
    """Decode and deduplicate the order event topic into Bronze, dead-lettering invalid messages."""
    shop = open_shop(spark, data)
    return _run_stream_to_completion(
        shop,
        "topic_messages",
        _read_topic_stream(shop, ORDER_EVENTS),
        orders.order_events,
    ).select(
        *(
            "message_id",
            "message_no",
            "event_type",
            "event_time",
            "order_id",
            "customer_id",
            "order_status",
        ),
        *(
            "amount_pence",
            "currency",
            "channel",
            "tracking_number",
            "carrier",
            "refund_amount_pence",
            "refund_reason",
        ),
    )


def stream_sync_orders(spark: SparkSession, data: ShopData) -> DataFrame:
    """Apply the CDC stream to the orders table, handling duplicates, out-of-order events and deletes."""
    shop = open_shop(spark, data)
    start_from_snapshot(shop.lake, DATABASE["orders"], shop.table("shop_orders"))
    return _run_stream_to_completion(
        shop,
        "topic_messages",
        _read_topic_stream(shop, f"{CHANGE_TOPIC_PREFIX}orders"),
        orders.sync_table,
    ).select(
        *(
            "order_id",
            "customer_id",
            "order_status",
            "channel",
            "total_amount_pence",
            "currency",
            "notes",
        ),
        *("updated_at", "lsn"),
    )


def stream_dedup_clicks(spark: SparkSession, data: ShopData) -> DataFrame:
    """Deduplicate retried and replayed clickstream events without losing valid events to clock skew."""
    shop = open_shop(spark, data)
    passthrough_columns = [
        "message_no",
        "received_at",
        "event_type",
        "session_id",
        "user_id",
        "product_sku",
        "order_id",
    ]
    messages_df = _read_archive_stream(shop, "clickstream").select(
        "event_id", "event_ts", *passthrough_columns
    )
    return _run_stream_to_completion(
        shop, "clickstream", messages_df, clicks.dedup_clicks
    ).select("event_id", "event_time", *passthrough_columns)


def stream_click_sessions(spark: SparkSession, data: ShopData) -> DataFrame:
    """Sessionize each signed-in user's clicks with a 30-minute inactivity gap."""
    shop = open_shop(spark, data)
    required_columns = [
        "message_no",
        "received_at",
        "user_id",
        "event_id",
        "event_type",
        "event_ts",
    ]
    return _run_stream_to_completion(
        shop,
        "clickstream",
        _read_archive_stream(shop, "clickstream").select(*required_columns),
        clicks.click_sessions,
    )


def stream_sensor_alerts(spark: SparkSession, data: ShopData) -> DataFrame:
    """Emit one alert for each warehouse reading that exceeds the temperature or humidity threshold."""
    shop = open_shop(spark, data)
    alerts_df = _run_stream_to_completion(
        shop,
        "sensor_readings",
        _read_archive_stream(shop, "sensor_readings"),
        monitoring.sensor_alerts,
    )
    return alerts_df.select(
        "event_id", "sensor_id", "warehouse_id", "alert_type", "reading", "read_at"
    )


def stream_sensor_windows(spark: SparkSession, data: ShopData) -> DataFrame:
    """Aggregate each sensor's readings in one-minute tumbling windows, allowing 60 seconds of clock drift or delay."""
    shop = open_shop(spark, data)
    return _run_stream_to_completion(
        shop,
        "sensor_readings",
        _read_archive_stream(shop, "sensor_readings"),
        monitoring.sensor_windows,
    )


def stream_service_errors(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute each service's error rate over five-minute windows that slide every minute."""
    shop = open_shop(spark, data)
    return _run_stream_to_completion(
        shop,
        "topic_messages",
        _read_topic_stream(shop, APP_LOGS),
        monitoring.service_errors,
    )


def stream_partner_files(spark: SparkSession, data: ShopData) -> DataFrame:
    """Ingest each new file in the partner drop folder exactly once, and summarize the Bronze rows per file."""
    shop = open_shop(spark, data)
    job = stream_feed_to_bronze(shop.lake, shop.list_staging, PARTNER_DROPS)
    job.run()
    bronze_df = job.result()
    coupon_count = (
        count("coupon_code")
        if "coupon_code" in bronze_df.columns
        else lit(0).cast("bigint")
    )
    return bronze_df.groupBy("path", file_format("path").alias("file_format")).agg(
        count("*").alias("rows_loaded"),
        count_distinct("sale_id").alias("distinct_sales"),
        coupon_count.alias("rows_with_coupon"),
    )
