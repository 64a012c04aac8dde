"""Copy new files unchanged from staging into the date-partitioned raw zone.

The manifest is a table with one row per landed file. It records the source modification time, which an object
store would not preserve. Failed copies go to the manifest's quarantine and are retried on the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    desc,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    row_number,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tillflow.functions.columns import (
    is_not_true,
    first_matching_label,
    zero_if_null,
    total,
)
from tillflow.functions.keys import stable_id
from tillflow.functions.paths import file_format, file_name, folder_date, top_folder
from tillflow.functions.times import (
    compact_date,
    from_epoch,
    timestamp_literal,
    parse_timestamp,
)
from tillflow.operators.joins import broadcast_if_small
from tillflow.operators.schemas import create_empty_df
from tillflow.sources.envelopes import (
    build_envelope_schema,
    parse_envelope,
    extract_records,
)
from tillflow.sources.feeds import CHARGES, FEEDS
from tillflow.sources.staging import (
    Staging,
    read_file_content,
    is_data_file,
    repartition_files_by_size,
)
from tillflow.storage.lake import Lake
from tillflow.storage.scratch import materialize
from tillflow.storage.table import LogEntry

MANIFEST_TABLE = "control/landed_files"
MANIFEST_SCHEMA = """
    path string, feed string, modified_at timestamp, raw_key string, size_bytes bigint, md5 string, source string,
    file_format string, ingested_at timestamp, run_no int"""
DATE_RANGE_SCHEMA = (
    "data_start string, data_end string, range_from string, charges bigint"
)
# An overwritten file has a new modification time, so it lands again as a new version.
FILE_VERSION_KEY = ["path", "modified_at"]
DATED_PATH_PATTERN = r"\A[^/]+/(\d{4})/(\d\d)/(\d\d)/(?:(\d\d)/)?[^/]+\z"


@cache
def raw_folder(path: str) -> Column:
    """Build `source=FOLDER/year=/month=/day=/`, plus `hour=/` for hourly sources. Undated paths get only the source."""
    year, month, day, hour = (
        regexp_extract(path, DATED_PATH_PATTERN, group) for group in range(1, 5)
    )
    is_dated = col(path).rlike(DATED_PATH_PATTERN)
    is_hourly = top_folder(path).isin(
        [feed.folder for feed in FEEDS.values() if feed.hourly]
    )
    return concat_ws(
        "",
        format_string("source=%s/", top_folder(path)),
        when(is_dated, format_string("year=%s/month=%s/day=%s/", year, month, day)),
        when(is_dated & is_hourly, format_string("hour=%s/", lpad(hour, 2, "0"))),
    )


def land_files(
    lake: Lake,
    staging: Staging,
    describe: Callable[[DataFrame], DataFrame] | None = None,
) -> LogEntry:
    """Copy data files not yet in the manifest. The log entry's notes count `rows` (copied), `rejected` and `bytes`.

    `describe` may add columns, computed from a file's `content`, to its manifest row.
    """
    manifest = lake.table(MANIFEST_TABLE)
    state = {"run_no": last_run_no(lake) + 1}
    pending = _find_new_files(lake, staging.data_files())
    if pending is None:
        return manifest.save_state(state, bytes=0)
    if describe:
        pending = Staging(describe(pending.with_content()))
    copies_df = _build_manifest_rows(pending.copy_to(lake.raw.url), state["run_no"])
    copies_df = copies_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("path"))
    )
    copied_bytes = total("size_bytes", where=col("reason").isNull())
    return manifest.append(
        manifest.stage(copies_df, checked=True, counts={"bytes": copied_bytes}), state
    )


def record_as_landed(lake: Lake, staging: Staging) -> LogEntry:
    """Register files in the manifest without copying them, to migrate a raw zone populated by an external tool."""
    manifest = lake.table(MANIFEST_TABLE)
    state = {"run_no": last_run_no(lake) + 1}
    pending = _find_new_files(lake, staging.data_files())
    if pending is None:
        return manifest.save_state(state)
    files = pending.files.drop("content").withColumn("md5", lit(None).cast("string"))
    return manifest.append(_build_manifest_rows(files, state["run_no"]), state)


def plan_landing(lake: Lake, staging: Staging) -> DataFrame:
    """Dry-run the next landing, returning per-feed counts of what it would copy and skip."""
    known_df = read_manifest(lake).select(*FILE_VERSION_KEY, lit(True).alias("known"))
    files = (
        staging.files.drop("content")
        .join(known_df, FILE_VERSION_KEY, "left")
        .withColumn("is_data", is_data_file())
    )
    is_new = col("is_data") & is_not_true("known")
    return files.groupBy("feed").agg(
        count("*").alias("files_seen"),
        count_if(~col("is_data")).alias("files_stray"),
        count_if(col("is_data") & col("known")).alias("files_known"),
        count_if(is_new).alias("files_new"),
        total("size_bytes", where=is_new).alias("bytes_new"),
    )


def read_manifest(lake: Lake) -> DataFrame:
    """Read the manifest, or return an empty DataFrame if no file has landed yet."""
    manifest = lake.table(MANIFEST_TABLE)
    return (
        manifest.read()
        if manifest.head().written
        else create_empty_df(lake.spark, StructType.fromDDL(MANIFEST_SCHEMA))
    )


def last_run_no(lake: Lake) -> int:
    return lake.table(MANIFEST_TABLE).head().state.get("run_no", 0)


def read_landed(
    lake: Lake,
    manifest_df: DataFrame,
    missing_ok: bool = False,
    day_bytes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the `content` of the raw file referenced by each manifest row, without listing the raw zone."""
    content = read_file_content(lake.raw.url, "raw_key", missing_ok)
    return repartition_files_by_size(manifest_df, day_bytes).withColumn(
        "content", content
    )


def verify_landing(lake: Lake) -> DataFrame:
    """Check every landed file against the manifest, setting `verdict` to `missing`, `wrong_size`, `altered` or `ok`."""
    landed_df = read_landed(lake, read_manifest(lake), missing_ok=True)
    failures = {
        "missing": col("content").isNull(),
        "wrong_size": length("content") != col("size_bytes"),
        "altered": md5("content") != col("md5"),
    }
    return landed_df.select(
        "path",
        "feed",
        "raw_key",
        "size_bytes",
        first_matching_label(failures, "ok").alias("verdict"),
    )


def charge_date_ranges(files: DataFrame, run_date: date) -> DataFrame:
    """Add each charge file's record count (`charges`) and date range.

    The range comes from the records, falling back to the date in the path and then to the run date.
    """
    time_schema = StructType().add("created_at", "string").add("created", "long")
    files = files.withColumn(
        "_envelope", parse_envelope(build_envelope_schema(CHARGES, time_schema))
    )

    def parse_charge_date(charge: Column) -> Column:
        from_epoch_field = from_epoch(
            when(charge["created"] != 0, charge["created"]), "seconds"
        )
        has_created_at = charge["created_at"] != ""
        return (
            when(has_created_at, parse_timestamp(charge["created_at"]))
            .otherwise(from_epoch_field)
            .cast("date")
        )

    files = files.withColumn(
        "_days", transform(extract_records("_envelope", CHARGES), parse_charge_date)
    )
    min_date = array_min("_days")
    max_date = array_max("_days")
    path_date = folder_date("path")
    stats_columns = {
        "data_start": compact_date(coalesce(min_date, path_date, lit(run_date))),
        "data_end": compact_date(coalesce(max_date, path_date, lit(run_date))),
        "range_from": first_matching_label(
            {"records": min_date.isNotNull(), "path": path_date.isNotNull()}, "run_date"
        ),
        "charges": zero_if_null(array_size("_days")).cast("bigint"),
    }
    return files.withColumns(stats_columns).drop("_envelope", "_days")


def _find_new_files(lake: Lake, staging: Staging) -> Staging | None:
    """Return the files not in the manifest, each with an unused raw key as its `target`, or None if there are none.

    Most new files are newer than every known file and use their default key, so a filter finds them. Only late
    arrivals and key collisions need a join, so file content is normally not shuffled, regardless of its size.
    """
    versions_df = _compare_with_manifest(lake, staging)
    modified_at = col("modified_at")
    is_new = ~col("known")
    key_stats_df = versions_df.groupBy("raw_key").agg(
        F.min(when(is_new, modified_at)).alias("oldest_new"),
        F.max(when(~is_new & col("staged"), modified_at)).alias("newest_known"),
        (bool_or(is_new) & (count("*") > 1)).alias("is_contested"),
    )
    oldest_new, newest_known, has_collisions = key_stats_df.agg(
        unix_micros(F.min("oldest_new")),
        unix_micros(F.max("newest_known")),
        bool_or("is_contested"),
    ).first()
    if oldest_new is None:
        return None
    files = staging.files.where(modified_at >= timestamp_literal(oldest_new))
    name = file_name("path")
    if newest_known is not None and oldest_new <= newest_known:
        is_after_watermark = modified_at > timestamp_literal(newest_known)
        files = _join_overrides(
            files,
            versions_df.where(is_new & ~is_after_watermark).select("path", "known"),
        )
        files = files.where(is_after_watermark | is_new)
    if has_collisions:
        collisions_df = versions_df.join(
            key_stats_df.where("is_contested"), "raw_key", "left_semi"
        )
        files = _join_overrides(files, _resolve_key_collisions(collisions_df))
        name = coalesce("spare_name", name)
    target = concat(raw_folder("path"), name).alias("target")
    return replace(staging, files=files.select(*staging.files.columns, target))


def _compare_with_manifest(lake: Lake, staging: Staging) -> DataFrame:
    """Return each file version of the staged sources with its default `raw_key` and `known` and `staged` flags."""
    landed_df = read_manifest(lake)
    if staging.feeds:
        names, folders = zip(*((feed.name, feed.folder) for feed in staging.feeds))
        landed_df = landed_df.where(
            col("feed").isin(*names) | col("source").isin(*folders)
        )
    landed_df = landed_df.select(*FILE_VERSION_KEY, lit(True).alias("landed"))
    files = landed_df.union(staging.files.select(*FILE_VERSION_KEY, lit(False)))
    keyed_df = files.withColumn(
        "raw_key", concat(raw_folder("path"), file_name("path"))
    ).repartition("raw_key")
    return keyed_df.groupBy("raw_key", *FILE_VERSION_KEY).agg(
        bool_or("landed").alias("known"), bool_or(~col("landed")).alias("staged")
    )


def _resolve_key_collisions(collisions_df: DataFrame) -> DataFrame:
    """Rename files that share a raw key. The first keeps its name; the rest are prefixed with the MD5 of their path.

    Later versions of the same path are prefixed with a hash of the path and modification time instead.
    """
    order_by = [desc("known"), "path", "modified_at"]
    key_rank = row_number().over(Window.partitionBy("raw_key").orderBy(*order_by))
    version_no = row_number().over(
        Window.partitionBy("raw_key", "path").orderBy(*order_by)
    )
    prefix = when(version_no > 1, stable_id("path", unix_micros("modified_at"))).when(
        key_rank > 1, md5("path")
    )
    renamed_df = collisions_df.withColumn(
        "spare_name", concat(prefix, lit("_"), file_name("path"))
    )
    return renamed_df.where(~col("known")).select("path", "spare_name")


def _join_overrides(files: DataFrame, overrides_df: DataFrame) -> DataFrame:
    overrides_df = materialize(overrides_df)
    return files.join(
        broadcast_if_small(overrides_df, overrides_df.count()), "path", "left"
    )


def _build_manifest_rows(files: DataFrame, run_no: int) -> DataFrame:
    metadata = {
        "source": top_folder("path"),
        "file_format": file_format("path"),
        "ingested_at": current_timestamp(),
    }
    return files.withColumnRenamed("target", "raw_key").withColumns(
        {**metadata, "run_no": lit(run_no)}
    )
