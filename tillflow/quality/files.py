"""Audit source files for corruption, record count mismatches and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    map_entries,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillflow.functions.columns import (
    with_pushdown_barrier,
    first_matching_label,
    zero_if_null,
    map_lookup,
)
from tillflow.functions.json_values import JSON_OBJECT_TYPE, json_type
from tillflow.sources.envelopes import (
    build_envelope_schema,
    parse_envelope,
    extract_records,
    extract_xml_blocks,
)
from tillflow.sources.feeds import COMPETITOR_PRICES, FEEDS, Feed

ENVELOPE_FEEDS = [feed for feed in FEEDS.values() if feed.array]
# Fields that are numeric in the data contract but are loaded as strings to preserve malformed values.
NUMBERS_READ_AS_TEXT = {COMPETITOR_PRICES.name: ("price_pence",)}


def is_envelope() -> Column:
    return col("path").endswith(".json") | col("path").endswith(".xml")


def audit_envelopes(files_df: DataFrame) -> DataFrame:
    """Return the JSON and XML files of any feed with their declared and actual record counts and a `verdict`.

    Unregistered feeds are assumed to have the default count field and no record array.
    """
    is_json = col("path").endswith(".json")
    is_xml = col("path").endswith(".xml")
    # Only the record count is needed, so parse records as structs with a single placeholder field.
    placeholder_array_type = ArrayType(StructType().add("unused", BooleanType()))
    field_types = {f.count_field: LongType() for f in ENVELOPE_FEEDS} | {
        f.array: placeholder_array_type for f in ENVELOPE_FEEDS
    }
    envelope = parse_envelope(
        StructType([StructField(*field) for field in field_types.items()])
    )
    files_df = files_df.where(is_envelope()).withColumn(
        "envelope", when(is_json, envelope)
    )

    is_unregistered_feed = ~col("feed").isin(*FEEDS) & col("envelope").isNotNull()
    declared_counts = [when(is_unregistered_feed, col(f"envelope.{Feed.count_field}"))]
    actual_counts = [
        when(is_xml, array_size(extract_xml_blocks())),
        when(is_unregistered_feed, 0),
    ]
    for feed in ENVELOPE_FEEDS:
        is_parsed = (col("feed") == feed.name) & col("envelope").isNotNull()
        declared_counts.append(when(is_parsed, col(f"envelope.{feed.count_field}")))
        actual_counts.append(
            when(is_parsed, zero_if_null(array_size(f"envelope.{feed.array}")))
        )
    count_columns = {
        "declared_count": coalesce(*declared_counts),
        "record_count": coalesce(*actual_counts).cast("bigint"),
    }
    record_count = col("record_count")
    verdict_conditions = {
        "broken": record_count.isNull(),
        "count_mismatch": is_json & ~record_count.eqNullSafe(col("declared_count")),
        "empty": record_count == 0,
    }
    return (
        files_df.withColumns(count_columns)
        .withColumn("verdict", first_matching_label(verdict_conditions, "ok"))
        .drop("envelope")
    )


def get_expected_types(feed: Feed) -> dict[str, str]:
    """Return the expected JSON type of each top-level field in a feed's records."""
    types = {}
    for field in feed.fields:
        name, is_nested, _ = field.path.partition(".")
        leaf_type = {
            StringType: "text",
            BooleanType: "boolean",
            ArrayType: "array",
        }.get(type(field.type), "number")
        types[name] = "object" if is_nested else leaf_type
    return types | dict.fromkeys(NUMBERS_READ_AS_TEXT.get(feed.name, ()), "number")


def detect_schema_drift(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Report `added`, `missing` and `wrong_type` top-level fields, with record and file counts and first/last seen."""
    expected_types = get_expected_types(feed)
    record_schema = map_entries(
        transform_values(
            coalesce("record", create_map()), lambda _, value: json_type(value)
        )
    )
    files_df = files_df.withColumn(
        "envelope",
        with_pushdown_barrier(
            parse_envelope(build_envelope_schema(feed, JSON_OBJECT_TYPE))
        ),
    )
    records_df = files_df.select(
        "path",
        "modified_at",
        explode(extract_records("envelope", feed)).alias("record"),
    )
    # A file has few distinct record schemas, so group by schema and compare each with the expected one only once.
    schemas_df = records_df.groupBy(
        "path", "modified_at", record_schema.alias("shape")
    ).agg(count("*").alias("records"))

    def has_type_mismatch(entry: Column) -> Column:
        return entry["value"] != map_lookup(entry["key"], expected_types)

    actual_fields = col("shape.key")
    expected_fields = lit(list(expected_types))
    fields_by_drift_type = create_map(
        *(lit("added"), array_except(actual_fields, expected_fields)),
        *(lit("missing"), array_except(expected_fields, actual_fields)),
        *(lit("wrong_type"), F.filter("shape", has_type_mismatch)["key"]),
    )
    drift_df = schemas_df.select(
        "*", explode(fields_by_drift_type).alias("drift", "fields")
    ).withColumn("field", explode("fields"))
    return drift_df.groupBy(lit(feed.name).alias("feed"), "field", "drift").agg(
        F.sum("records").alias("records"),
        count_distinct("path").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
