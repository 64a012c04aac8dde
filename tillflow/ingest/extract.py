"""Incremental extracts of the order database and the product catalog into the raw zone.

A run writes each entity's new rows to a separate folder, reads them back to verify them, and only then commits
one journal entry with all folders and cursors. Readers rely on the journal, so partial output is never visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.types import StructType

from tillflow.functions.times import compact_date, timestamp_literal, parse_timestamp
from tillflow.operators.schemas import (
    create_empty_df,
    create_literal_df,
    serialize_nested,
    union_all,
    widen_schema,
)
from tillflow.session import run_concurrently
from tillflow.sources.shop import Shop
from tillflow.sources.tables import DATABASE
from tillflow.storage.folder import Folder
from tillflow.storage.lake import Lake


class VerificationError(RuntimeError):
    """Raised when the stored data does not match what was written."""


@dataclass(frozen=True)
class Entity:
    """A table or document collection whose `cursor` column increases with every change."""

    source: str
    name: str
    source_table: str
    cursor: str
    is_collection: bool = False

    @property
    def folder_name(self) -> str:
        return f"{'collection' if self.is_collection else 'table'}={self.name}"

    def cursor_time(self) -> Column:
        """Return the cursor as a timestamp. Collections store it as a string, which must be parsed for comparison."""
        return parse_timestamp(self.cursor) if self.is_collection else col(self.cursor)


DATABASE_TABLES = [
    Entity("order_database", t.name, t.source_table, t.cursor)
    for t in DATABASE.values()
]
PRODUCTS = Entity(
    "catalog", "products", "catalog_products", "updated_at", is_collection=True
)
PRICE_HISTORY = Entity(
    "catalog", "price_history", "catalog_changes", "changed_at", is_collection=True
)
CATALOG_COLLECTIONS = [PRODUCTS, PRICE_HISTORY]
ENTITIES = {entity.name: entity for entity in DATABASE_TABLES + CATALOG_COLLECTIONS}


def read_source_rows(shop: Shop, entity: Entity) -> DataFrame:
    """Read an entity in its raw zone format: tables unchanged, documents with nested fields serialized as JSON."""
    df = shop.table(entity.source_table)
    if entity == PRICE_HISTORY:
        return df.where(col("change_type") == "price")
    return (
        serialize_nested(df, already_json=["attributes"]) if entity == PRODUCTS else df
    )


def extract(
    lake: Lake,
    sources: Mapping[Entity, DataFrame],
    run_date: date,
    full_load: bool = False,
) -> dict[str, Any]:
    """Write the rows after the stored cursors, or all rows in a full load, and return the run's journal entry.

    All entities must belong to one source. A cursor is the maximum extracted value, never the wall-clock time, and
    the cursors advance only if every entity succeeds.
    """
    (source,) = {entity.source for entity in sources}
    journal = lake.journal(f"extracts_{source}")
    last_run = journal.last() or {"run_no": 0, "cursors": {}}
    run_no = last_run["run_no"] + 1
    cursors = last_run["cursors"]

    def write_entity(entity: Entity) -> dict[str, Any]:
        df = (
            sources[entity]
            if full_load
            else _filter_after_cursor(sources[entity], entity, cursors)
        )
        folder = f"{run_date:year=%Y/month=%m/day=%d}/{entity.folder_name}/run_no={run_no}/attempt={uuid.uuid4().hex}"
        return _write_batch(df, entity, _source_folder(lake, entity), folder)

    batches = dict(
        zip(
            (entity.name for entity in sources),
            run_concurrently(lake.spark, write_entity, sources),
        )
    )
    for name, batch in batches.items():
        candidates = [
            value
            for value in (cursors.get(name), batch.get("greatest"))
            if value is not None
        ]
        cursors[name] = max(candidates, default=None)
    run = {
        "run_no": run_no,
        "run_date": run_date.isoformat(),
        "cursors": cursors,
        "batches": batches,
    }
    journal.write(run_no, run)
    return run


def plan_extract(
    lake: Lake, sources: Mapping[Entity, DataFrame], full_load: bool = False
) -> DataFrame:
    """Dry-run the next extract, returning the row count and date range it would write for each entity."""
    plans = []
    for entity, df in sources.items():
        last_run = (
            None if full_load else lake.journal(f"extracts_{entity.source}").last()
        )
        df = _filter_after_cursor(df, entity, last_run["cursors"] if last_run else {})
        plans.append(
            df.agg(
                lit(entity.name).alias("table_name"),
                *_batch_stats_columns(entity, "rows_to_write"),
            )
        )
    return union_all(plans)


def list_extract_runs(
    lake: Lake, entity: Entity, after: int = 0
) -> list[dict[str, Any]]:
    """Return the journal entries of an entity's completed runs with a run number greater than `after`."""
    return [
        run
        for run in lake.journal(f"extracts_{entity.source}").entries(after)
        if entity.name in run["batches"]
    ]


def read_extracts(
    lake: Lake, entity: Entity, runs: list[dict] | None = None, after_micros: int = 0
) -> DataFrame:
    """Read the files of `runs` (default: all) modified after `after_micros`, adding `run_no` and `file_modified_at`."""
    batches = [
        run["batches"][entity.name] for run in runs or list_extract_runs(lake, entity)
    ]
    schema = reduce(
        widen_schema,
        (StructType.fromJson(batch["schema"]) for batch in batches),
        StructType(),
    )
    schema = schema.add("run_no", "integer")
    root = _source_folder(lake, entity)
    folders = [
        (root / batch["folder"]).url
        for batch in batches
        if batch.get("newest_file", 0) > after_micros
    ]
    if not folders:
        return create_empty_df(lake.spark, schema.add("file_modified_at", "timestamp"))
    df = lake.spark.read.schema(schema).option("basePath", root.url).parquet(*folders)
    return filter_modified_after(df, after_micros).select(
        *schema.names, "file_modified_at"
    )


def list_external_extract_folders(lake: Lake, entity: Entity) -> list[str]:
    """List an entity's date partition folders in a raw zone populated by an external tool, which has no journal."""
    root = _source_folder(lake, entity)
    files = root.find(f"year=*/month=*/day=*/{entity.folder_name}/*.parquet")
    return sorted({(root / file.rpartition("/")[0]).url for file in files})


def filter_modified_after(scan_df: DataFrame, after_micros: int) -> DataFrame:
    """Filter a file scan to files modified strictly after `after_micros`. Spark skips the rest without opening them."""
    modified_at = col("_metadata.file_modification_time")
    return scan_df.where(modified_at > timestamp_literal(after_micros)).withColumn(
        "file_modified_at", modified_at
    )


def read_extract_log(lake: Lake, entities: Sequence[Entity]) -> DataFrame:
    """Return one row per entity and run, with statistics computed from the raw zone and the cursor after the run."""
    entries = [
        (e.name, run["run_no"], run["cursors"][e.name])
        for e in entities
        for run in list_extract_runs(lake, e)
    ]
    runs_df = create_literal_df(
        lake.spark, entries, "table_name string, run_no int, cursor_after timestamp"
    )
    stats_df = union_all(
        read_extracts(lake, e)
        .groupBy(lit(e.name).alias("table_name"), "run_no")
        .agg(*_batch_stats_columns(e, "rows_written"))
        for e in entities
    )
    log_df = runs_df.join(stats_df, ["table_name", "run_no"], "left").fillna(
        0, "rows_written"
    )
    return log_df.select(
        "table_name", "run_no", "rows_written", "data_start", "data_end", "cursor_after"
    )


def _source_folder(lake: Lake, entity: Entity) -> Folder:
    return lake.raw / f"source={entity.source}"


def _batch_stats_columns(entity: Entity, count_alias: str) -> list[Column]:
    return [
        count("*").alias(count_alias),
        compact_date(F.min(entity.cursor_time())).alias("data_start"),
        compact_date(F.max(entity.cursor_time())).alias("data_end"),
    ]


def _filter_after_cursor(
    df: DataFrame, entity: Entity, cursors: Mapping[str, int | None]
) -> DataFrame:
    """Keep rows after the stored cursor. Null or unparseable cursors can't be tracked and load on the first run only."""
    if entity.name not in cursors:
        return df
    last_cursor = cursors[entity.name]
    cursor = entity.cursor_time()
    return df.where(
        cursor.isNotNull()
        if last_cursor is None
        else cursor > timestamp_literal(last_cursor)
    )


def _write_batch(
    df: DataFrame, entity: Entity, root: Folder, folder: str
) -> dict[str, Any]:
    batch = {"schema": df.schema.jsonValue(), "rows": 0}
    if df.isEmpty():
        return batch
    write_metrics = Observation()
    sorted_df = df.sortWithinPartitions(entity.cursor_time()).observe(
        write_metrics,
        count("*").alias("rows"),
        unix_micros(F.min(entity.cursor_time())).alias("least"),
        unix_micros(F.max(entity.cursor_time())).alias("greatest"),
    )
    sorted_df.write.parquet((root / folder).url, compression="snappy")
    file_stats = verify_batch(
        df.sparkSession, root / folder, df.schema, write_metrics.get["rows"]
    )
    return {**batch, "folder": folder, **write_metrics.get, **file_stats}


def verify_batch(
    spark: SparkSession, folder: Folder, schema: StructType, rows_written: int
) -> dict[str, int]:
    """Verify a folder's row count, and return its size in bytes and latest file modification time.

    This also checks file sizes: the Parquet footer holds the row count and is only found if the file is complete.
    """
    stored_df = (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", "true")
        .parquet(folder.url)
    )
    row_count, max_mtime = stored_df.agg(
        count("*"), unix_micros(F.max("_metadata.file_modification_time"))
    ).first()
    if row_count != rows_written:
        raise VerificationError(
            f"{folder.url} holds {row_count} readable rows, but {rows_written} were written"
        )
    return {"bytes": folder.size(), "newest_file": max_mtime}
