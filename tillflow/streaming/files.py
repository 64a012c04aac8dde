"""Exactly-once streaming ingestion of new files from a drop folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.ingest.bronze import bronze_table, stage_files
from tillflow.ingest.landing import (
    MANIFEST_TABLE,
    land_files,
    read_manifest,
    read_landed,
)
from tillflow.sources.feeds import Feed
from tillflow.sources.staging import Staging
from tillflow.storage.lake import Lake
from tillflow.streaming.runner import MicroBatchTracker, StreamJob, for_each_batch


def stream_feed_to_bronze(
    lake: Lake, list_staging: Callable[[], Staging], feed: Feed
) -> StreamJob:
    """Build a job that polls `list_staging` and appends each new file's records to Bronze, with the file's `path`.

    Spark's file source skips empty files and names that start with an underscore, so new files are landed first and
    the stream reads the manifest's commit log. Files with identical timestamps or in old date folders are still
    picked up. Malformed files are quarantined and do not fail the stream.
    """
    landing_runs_df = lake.spark.readStream.json(
        f"{lake.table(MANIFEST_TABLE).log.folder.url}/*.json",
        "state struct<run_no: int>",
    )
    table = bronze_table(lake, f"{feed.name}_watched")

    def load_batch(runs_df: DataFrame, tracker: MicroBatchTracker) -> None:
        if tracker.is_new_to(table):
            is_new = col("run_no").isin([row.state.run_no for row in runs_df.collect()])
            files = read_landed(
                lake, read_manifest(lake).where(is_new & (col("feed") == feed.name))
            )
            table.append(
                stage_files(table, files, feed, load_no=tracker.batch_id + 1),
                tracker.state,
            )

    writer = for_each_batch(lake, f"watch/{feed.name}", landing_runs_df, load_batch)
    return StreamJob(
        [writer],
        table.read,
        table.read_quarantine,
        lambda: land_files(lake, list_staging().of_feeds([feed])),
    )
