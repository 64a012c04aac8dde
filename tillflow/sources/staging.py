"""Staging area for incoming source files, backed by a folder or a table with one row per file."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tillflow.functions.columns import first_matching_label
from tillflow.functions.paths import file_name, folder_date, top_folder
from tillflow.functions.times import timestamp_literal
from tillflow.session import apply_default_settings
from tillflow.sources.feeds import FEEDS, DEFAULT_SUFFIXES, Feed
from tillflow.storage import file_io
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import materialize

IGNORED_PATH_PATTERN = "quarantine|_metadata"
# Tasks list the source, year and month folders one level at a time, then each day folder recursively.
DATE_FOLDER_DEPTH = 4
LEAST_TASK_BYTES = 512 << 10
MOST_TASK_BYTES = 32 << 20
FILE_OPEN_COST_BYTES = 16 << 10
# Each staging table row holds an entire file, so thousands of rows would not fit in one reader batch.
STAGING_TABLE_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


@cache
def is_data_file() -> Column:
    """Check whether `path` is an input file for the row's `feed`, excluding non-data files such as partial uploads."""
    feed = col("feed")
    suffix = regexp_extract("path", r"\.[^.]*+\z", 0)
    custom_suffixes = {
        f.name: f.suffixes for f in FEEDS.values() if f.suffixes != DEFAULT_SUFFIXES
    }
    has_custom_suffix = concat(feed, suffix).isin(
        [name + ext for name, suffixes in custom_suffixes.items() for ext in suffixes]
    )
    has_valid_suffix = when(feed.isin(*custom_suffixes), has_custom_suffix).otherwise(
        feed.isNotNull() & suffix.isin(*DEFAULT_SUFFIXES)
    )
    return has_valid_suffix & ~col("path").rlike(IGNORED_PATH_PATTERN)


def get_filename_prefix(feed: Feed) -> str:
    """Return the feed name if the feed shares its folder with another feed, otherwise an empty prefix."""
    return (
        feed.name
        if sum(other.folder == feed.folder for other in FEEDS.values()) > 1
        else ""
    )


def get_feed_from_path(path_col: str) -> Column:
    """Return the name of the feed a path belongs to, or null if no feed matches."""
    folder = top_folder(path_col)
    name = file_name(path_col)
    return first_matching_label(
        {
            f.name: (folder == f.folder) & name.startswith(get_filename_prefix(f))
            for f in FEEDS.values()
        }
    )


def _folder_date_or_empty() -> Column:
    return coalesce(folder_date("path").cast("string"), lit(""))


def get_bytes_by_day(files: DataFrame) -> dict[str, int]:
    """Return the read cost in bytes per date folder, including file open cost. Empty if there are no files."""
    return dict(
        files.groupBy(_folder_date_or_empty())
        .agg(F.sum(col("size_bytes") + FILE_OPEN_COST_BYTES))
        .collect()
    )


def repartition_files_by_size(
    files: DataFrame, bytes_by_day: Mapping[str, int] | None = None
) -> DataFrame:
    """Repartition a file listing into partitions of roughly equal byte size, each covering as few days as possible.

    Days are assigned consecutive byte ranges, and the total range is split into partitions. Each path is hashed to an
    offset in its day's range, so a large day spans many partitions. Pass `bytes_by_day` to avoid recomputing it.
    """
    byte_ranges, total_bytes = {}, 0
    for day, size in sorted(
        (get_bytes_by_day(files) if bytes_by_day is None else bytes_by_day).items()
    ):
        byte_ranges[day] = {"start": total_bytes, "size": size}
        total_bytes += size
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, total_bytes // LEAST_TASK_BYTES),
        math.ceil(total_bytes / MOST_TASK_BYTES),
    )
    byte_range = from_json(
        lit(json.dumps(byte_ranges)), "map<string, struct<start: bigint, size: bigint>>"
    )[_folder_date_or_empty()]
    offset = byte_range["start"] + pmod(xxhash64("path"), byte_range["size"])
    return files.repartitionById(
        num_partitions, (offset * (num_partitions / max(total_bytes, 1))).cast("int")
    )


def read_file_content(
    folder_url: str, path_col: str, missing_ok: bool = False
) -> Column:
    """Read the bytes of the file named by `path_col`, within the task that processes the row."""
    read_files = partial(file_io.read_files, folder_url, missing_ok)

    @arrow_udf(BinaryType())
    def read_content(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return read_files(paths)

    return read_content(path_col)


def list_files(spark: SparkSession, folder_url: str) -> DataFrame:
    """List files recursively on the executors, returning their relative `path`, `modified_at` and `size_bytes`."""
    schema = from_arrow_schema(file_io.LISTING_SCHEMA)
    null_bigint = lit(None).cast("bigint")
    entries_df = (
        spark.range(1, numPartitions=1)
        .select(lit(""), lit(True), null_bigint, null_bigint)
        .toDF(*schema.names)
    )
    for _ in range(DATE_FOLDER_DEPTH):
        entries_df = entries_df.mapInArrow(
            partial(file_io.expand_folders, folder_url, False), schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    files = entries_df.mapInArrow(
        partial(file_io.expand_folders, folder_url, True), schema
    ).where(~col("is_folder"))
    return files.select(
        "path", timestamp_micros("modified_micros").alias("modified_at"), "size_bytes"
    )


@dataclass(frozen=True)
class Staging:
    """A listing of staged `files`, with `path`, `feed`, `modified_at` and `size_bytes` columns.

    File content is read from `folder_url` if set, otherwise from the `content` column. `feeds` holds the feeds the
    listing was filtered to, if any.
    """

    files: DataFrame
    folder_url: str | None = None
    feeds: tuple[Feed, ...] = ()

    @classmethod
    def from_table(cls, files: DataFrame) -> Staging:
        apply_default_settings(files.sparkSession, STAGING_TABLE_SETTINGS)
        return cls(files.withColumn("size_bytes", length("content").cast("bigint")))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Staging:
        """Materialize the folder listing so all steps of a run see the same files."""
        url = Folder(spark, folder).url
        return cls(
            materialize(
                list_files(spark, url).withColumn("feed", get_feed_from_path("path"))
            ),
            url,
        )

    def where(self, condition: Column) -> Staging:
        return replace(self, files=self.files.where(condition))

    def of_feeds(self, feeds: Iterable[Feed]) -> Staging:
        feeds = tuple(feeds)
        return replace(self, feeds=feeds).where(
            col("feed").isin([feed.name for feed in feeds])
        )

    def until(self, cutoff: datetime | None) -> Staging:
        """Filter to files modified at or before `cutoff`, or keep all files if it is None."""
        return (
            self
            if cutoff is None
            else self.where(col("modified_at") <= timestamp_literal(cutoff))
        )

    def data_files(self) -> Staging:
        return self.where(is_data_file())

    def with_content(self) -> DataFrame:
        """Return the files with their content. Content is never shuffled: the task that reads a file also decodes it."""
        if self.folder_url:
            return repartition_files_by_size(self.files).withColumn(
                "content", read_file_content(self.folder_url, "path")
            )
        return self.files

    def copy_to(self, folder_url: str) -> DataFrame:
        """Copy each file to its `target` path under `folder_url`. Executors copy lazily, when the result is evaluated.

        The result contains each file's stored `size_bytes` and `md5`, plus a `reason` if the copy failed.
        """
        files = (
            self.files
            if self.folder_url is None
            else repartition_files_by_size(self.files)
        )
        files = files.withColumnRenamed("size_bytes", "source_bytes")
        schema = StructType(
            [*files.drop("content").schema, *from_arrow_schema(file_io.COPY_SCHEMA)]
        )
        return files.mapInArrow(
            partial(file_io.copy_files, self.folder_url, folder_url), schema
        ).drop("source_bytes")
