"""Readers for the live source systems. Each requires its Spark connector on the classpath."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from tillflow.functions.json_values import Field, flatten_record, build_record_schema
from tillflow.sources.tables import ARRIVAL_ORDER_COLUMNS, DatabaseTable, schema_of
from tillflow.sources.topics import with_body

# `message_no` packs the Kafka partition into the low bits and the offset into the high bits.
PARTITION_BITS = 16


def read_database_table(
    spark: SparkSession,
    url: str,
    table: DatabaseTable,
    connections: int = 16,
    **properties: str,
) -> DataFrame:
    """Read an order database table over JDBC, partitioned by key range. Filters are pushed down to the database."""
    properties = {"fetchsize": "10000", **properties}
    bounds_query = f"(SELECT MIN({table.key}) AS lowest, MAX({table.key}) AS highest FROM {table.name}) key_range"
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=properties).first()
    return spark.read.jdbc(
        url,
        table.name,
        table.key,
        min_key or 0,
        (max_key or 0) + 1,
        connections,
        None,
        properties,
    )


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Read Kafka topics as a stream with the `topic_messages` schema."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
        **options,
    }
    return convert_kafka_rows(
        spark.readStream.format("kafka")
        .options(subscribe=",".join(topics), **options)
        .load()
    )


def convert_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `topic_messages` schema. Topics should use `LogAppendTime` timestamps."""
    return kafka_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_no"),
        col("timestamp").alias("received_at"),
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def parse_messages(messages_df: DataFrame, table: str) -> DataFrame:
    """Parse JSON messages into `clickstream` or `sensor_readings` rows. Malformed messages yield null body fields."""
    fields = [
        Field(f.name, f.name, f.dataType)
        for f in schema_of(table)
        if f.name not in ARRIVAL_ORDER_COLUMNS
    ]
    return with_body(messages_df, build_record_schema(fields)).select(
        "message_no", "received_at", *flatten_record("body", fields)
    )
