"""Incremental loads from the raw zone into flat, append-only Bronze tables. No cleaning is applied here.

Each table has a watermark (`mark`): the latest modification time of its ingested files. A load stages the rows of
files newer than the watermark, then commits a log entry. The commit atomically makes the rows visible and advances
the watermark, so an interrupted load can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when

from tillflow.functions.paths import folder_date
from tillflow.functions.times import timestamp_literal
from tillflow.ingest.extract import (
    Entity,
    list_extract_runs,
    list_external_extract_folders,
    filter_modified_after,
    read_extracts,
)
from tillflow.ingest.landing import read_manifest, last_run_no, read_landed
from tillflow.operators.schemas import conform_to_schema, create_literal_df, union_all
from tillflow.session import run_concurrently
from tillflow.sources.feeds import FEEDS, INVOICES, Feed
from tillflow.sources.records import decode
from tillflow.sources.staging import get_bytes_by_day
from tillflow.sources.tables import schema_of
from tillflow.storage.lake import Lake
from tillflow.storage.table import Batch, LogEntry, Table

# The standard view populates these columns only from the XML copy of an invoice.
XML_ONLY_COLUMNS = ("total_pence", "vendor_id", "vendor_name")


def bronze_table(lake: Lake, name: str) -> Table:
    return lake.table(f"bronze/{name}")


@dataclass(frozen=True)
class PendingLoad:
    """A staged batch that is not visible to readers until it is committed to the table log."""

    table: Table
    batch: Batch
    load_no: int
    mark: int
    progress: dict[str, int] = field(default_factory=dict)

    def log(self) -> LogEntry:
        """Commit the load. An empty load only quarantines corrupt files; the watermark and load log are unchanged."""
        entry = (
            {"load_no": self.load_no, "mark": self.mark}
            if self.batch.counts["rows"]
            else {}
        )
        return self.table.append(self.batch, self.progress | entry, **entry)


def ingest_feed(
    lake: Lake, feed: Feed, load_no: int | None = None, stragglers: bool = False
) -> PendingLoad | None:
    """Stage records from landed files modified strictly after the feed's watermark. Return None if there are none.

    Files can land out of order, for example when the first copy attempt failed. Set `stragglers` to also ingest
    these late-arriving files, exactly once.
    """
    table = bronze_table(lake, feed.name)
    head = table.head()
    landing_run = last_run_no(lake)
    watermark = head.state.get("mark", 0)
    load_no = load_no or head.state.get("load_no", 0) + 1
    files = _read_feed_manifest(lake, feed).where(
        col("run_no").between(head.state.get("landing_run", 0) + 1, landing_run)
    )
    if not stragglers:
        files = files.where(col("modified_at") > timestamp_literal(watermark))
    bytes_by_day = get_bytes_by_day(files)
    if not bytes_by_day and head.number:
        return None
    batch = stage_files(
        table, read_landed(lake, files, day_bytes=bytes_by_day), feed, load_no
    )
    return PendingLoad(
        table,
        batch,
        load_no,
        max(watermark, batch.counts["newest_file"] or 0),
        {"landing_run": landing_run},
    )


def load_feeds(
    lake: Lake,
    feeds: Iterable[Feed] = FEEDS.values(),
    load_no: int | None = None,
    stragglers: bool = False,
) -> None:
    """Incrementally load the given feeds (all by default) into Bronze, creating any missing tables."""

    def load_feed(feed: Feed) -> None:
        if pending := ingest_feed(lake, feed, load_no, stragglers):
            pending.log()

    run_concurrently(lake.spark, load_feed, feeds)


def stage_files(table: Table, files: DataFrame, feed: Feed, load_no: int) -> Batch:
    """Decode files and stage their records partitioned by folder date, in one pass and without a shuffle.

    One row is quarantined per corrupt file and per envelope with a record count mismatch. Records in mismatched
    envelopes are still loaded. The batch reports the total file count as `delivered` and corrupt files as `failed`.
    """
    file_metrics = Observation()
    df = decode(files, feed).withColumnRenamed("finding", "reason")
    df = df.observe(
        file_metrics,
        count_if(col("record_no") == 0).alias("delivered"),
        count_if(col("reason") != "count_mismatch").alias("failed"),
        unix_micros(F.max("modified_at")).alias("newest_file"),
    )
    has_error = col("reason").isNotNull()
    df = df.where((col("record_no") > 0) | has_error).withColumns(
        {
            "payload": when(has_error, col("path")),
            "load_no": lit(load_no),
            "folder_date": folder_date("path"),
        }
    )
    return table.stage(
        df, partition_by=["folder_date"], clustered=True, checked=True
    ).counting(**file_metrics.get)


def backfill(
    lake: Lake,
    feeds: Iterable[Feed],
    start_date: date,
    end_date: date,
    load_no: int | None = None,
) -> None:
    """Reprocess the raw files in an inclusive date range and overwrite the matching Bronze partitions.

    Other partitions, raw files and watermarks are unchanged. Files not yet reached by a load are left for the next one.
    """
    partitions = [
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]

    def backfill_feed(feed: Feed) -> None:
        table = bronze_table(lake, feed.name)
        state = table.head().state
        backfill_load_no = load_no or state.get("load_no", 0) + 1
        files = _read_feed_manifest(lake, feed).where(
            col("run_no") <= state.get("landing_run", 0)
        )
        files = files.where(folder_date("path").between(start_date, end_date))
        batch = stage_files(table, read_landed(lake, files), feed, backfill_load_no)
        table.replace_partitions(batch, partitions, {"load_no": backfill_load_no})

    run_concurrently(lake.spark, backfill_feed, feeds)


def ingest_extracts(
    lake: Lake, entity: Entity, load_no: int | None = None, stragglers: bool = False
) -> PendingLoad | None:
    """Stage rows as is from an entity's raw Parquet files modified strictly after its watermark.

    Some storage systems record modification times only to the second. Set `stragglers` to ingest new extract runs
    regardless of their modification time.
    """
    table = bronze_table(lake, entity.name)
    head = table.head()
    watermark = head.state.get("mark", 0)
    load_no = load_no or head.state.get("load_no", 0) + 1
    scans = [
        filter_modified_after(scan, watermark)
        for scan in _scan_by_schema(lake, list_external_extract_folders(lake, entity))
    ]
    if not entity.is_collection:
        scans = [
            conform_to_schema(scan, schema_of(entity.source_table)) for scan in scans
        ]
    progress = {}
    if runs := list_extract_runs(lake, entity, after=head.state.get("extract_run", 0)):
        scans.append(
            read_extracts(lake, entity, runs, 0 if stragglers else watermark).drop(
                "run_no"
            )
        )
        progress = {"extract_run": runs[-1]["run_no"]}
    if not scans:
        return None
    df = union_all(scans).withColumn("load_no", lit(load_no))
    if head.number and df.isEmpty():
        return None
    batch = table.stage(
        df, counts={"newest_file": unix_micros(F.max("file_modified_at"))}
    )
    return PendingLoad(
        table,
        batch,
        load_no,
        max(watermark, batch.counts["newest_file"] or 0),
        progress,
    )


def load_extracts(
    lake: Lake,
    entities: Iterable[Entity],
    load_no: int | None = None,
    stragglers: bool = False,
) -> None:
    """Incrementally load extracted tables or collections into Bronze."""

    def load_entity(entity: Entity) -> None:
        if pending := ingest_extracts(lake, entity, load_no, stragglers):
            pending.log()

    run_concurrently(lake.spark, load_entity, entities)


def read_standard_view(lake: Lake, feed: Feed, *extra_columns: str) -> DataFrame:
    """Read a feed's Bronze table, selecting its standard columns, any `extra_columns` and `load_no`."""
    df = bronze_table(lake, feed.name).read()
    if feed is INVOICES:
        is_xml = col("path").endswith(".xml")
        df = df.withColumns(
            {name: when(is_xml, col(name)) for name in XML_ONLY_COLUMNS}
        )
    optional_cols = [
        name if name in df.columns else lit(None).cast("string").alias(name)
        for name in extra_columns
    ]
    return df.select(
        *(field.name for field in feed.standard), *optional_cols, "load_no"
    )


def read_load_log(lake: Lake, table_names: Iterable[str]) -> DataFrame:
    """Return the load time, new watermark and row count for each non-empty load of each Bronze table (`source`)."""
    entries = [
        (
            name,
            metadata["load_no"],
            datetime.fromisoformat(entry["logged_at"]),
            metadata["mark"],
            metadata["rows"],
        )
        for name in table_names
        for entry in bronze_table(lake, name).log.entries()
        if "load_no" in (metadata := entry["notes"])
    ]
    schema = "source string, load_no int, loaded_at timestamp, last_file_ts timestamp, rows_loaded bigint"
    return create_literal_df(lake.spark, entries, schema)


def _read_feed_manifest(lake: Lake, feed: Feed) -> DataFrame:
    return read_manifest(lake).where(col("feed") == feed.name)


def _scan_by_schema(lake: Lake, folders: list[str]) -> list[DataFrame]:
    """Read the folders with one scan per distinct schema. Schemas vary by writer, e.g. in timestamp precision."""
    schemas = run_concurrently(
        lake.spark,
        lambda folder: lake.spark.read.parquet(folder, mergeSchema=True).schema,
        folders,
    )
    return [
        lake.spark.read.schema(schema).parquet(
            *(
                folder
                for folder, folder_schema in zip(folders, schemas)
                if folder_schema == schema
            )
        )
        for schema in dict.fromkeys(schemas)
    ]
