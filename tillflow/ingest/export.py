"""Export stored messages as hourly JSON envelopes, the inverse of a Bronze load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_format,
    date_trunc,
    from_json,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tillflow.functions.columns import floor_divide
from tillflow.functions.json_values import to_json_text
from tillflow.operators.running import with_row_numbers
from tillflow.sources.topics import without_replays
from tillflow.storage.table import LogEntry, Table

PAGE_SIZE = 100
# Each hour is numbered and packed in chunks of at most this many pages, to limit skew from high-volume hours.
PAGES_PER_RUN = 2_000
FOLDER_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}


def pack_envelopes(messages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate messages into one row per arrival hour and page, with a `count` and `events` ordered by `message_no`."""
    # Sort only the message keys, then shuffle the wide rows directly to the task that packs them.
    message_keys = messages.select(
        "message_no", date_trunc("hour", "received_at").alias("_hour")
    ).distinct()
    block = floor_divide(col("message_no"), page_size * PAGES_PER_RUN)
    numbered_keys = with_row_numbers(
        message_keys, ["_hour"], ["message_no"], block, "_position"
    )
    page = (floor_divide(col("_position") - 1, page_size) + 1).cast("int")
    page_assignments = numbered_keys.withColumns(
        {"_page": page, "_run": floor_divide(page, PAGES_PER_RUN)}
    )
    records = (
        without_replays(messages)
        .join(page_assignments, "message_no")
        .repartition("_hour", "_run")
    )
    sorted_events = sort_array(
        collect_list(struct("_position", struct(*messages.columns).alias("event")))
    )
    pages = records.groupBy("_hour", "_run", "_page").agg(
        count("*"), sorted_events["event"]
    )
    return pages.drop("_run").toDF("hour", "page", "count", "events")


def write_envelopes(target: Table, envelopes: DataFrame) -> LogEntry:
    """Overwrite a text table with one JSON line per envelope, partitioned by year, month, day and hour."""
    partition_cols = [
        date_format("hour", pattern).alias(name)
        for name, pattern in FOLDER_FORMATS.items()
    ]
    json_lines = envelopes.select(
        to_json_text(struct(*envelopes.columns)).alias("value"), *partition_cols
    )
    return target.replace(
        target.stage(json_lines, partition_by=list(FOLDER_FORMATS), clustered=True)
    )


def read_envelopes(source: Table, event_schema: StructType) -> DataFrame:
    schema = StructType.fromDDL("hour timestamp, page int, count bigint").add(
        "events", ArrayType(event_schema)
    )
    return source.read().select(inline(array(from_json("value", schema))))
