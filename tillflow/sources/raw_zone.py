"""Read a feed directly from the date partitions of a raw zone, with or without a manifest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tillflow.sources.feeds import Feed
from tillflow.sources.records import decode, filter_records
from tillflow.sources.staging import get_filename_prefix


def read_raw_records(
    spark: SparkSession,
    raw_dir: str,
    feed: Feed,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read a feed's raw records, optionally within an inclusive date range. Only matching files are opened."""
    source_dir = f"{raw_dir}/source={feed.folder}"
    filename_glob = (
        f"*{get_filename_prefix(feed)}*{{{','.join(feed.suffixes)}}}".replace("**", "*")
    )
    files = spark.read.load(
        f"{source_dir}/year=*",
        "binaryFile",
        basePath=source_dir,
        pathGlobFilter=filename_glob,
    )
    if "year" in files.columns:
        partition_date = concat_ws("-", "year", "month", "day").try_cast("date")
        files = files.where(partition_date >= start_date) if start_date else files
        files = files.where(partition_date <= end_date) if end_date else files
    return filter_records(
        decode(files.withColumnRenamed("modificationTime", "modified_at"), feed)
    )
