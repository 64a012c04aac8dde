"""Streaming query execution and sinks."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillflow.storage.folder import Folder
from tillflow.storage.lake import Lake
from tillflow.storage.table import Table

LIVE_TRIGGER_INTERVAL = timedelta(seconds=30)
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ARCHIVE_BYTES_PER_PARTITION = 16 << 20

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that run together, with readers for their output (`result`) and rejected rows (`set_aside`).

    `fetch` pulls new input for sources that must be polled.
    """

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    set_aside: Callable[[], DataFrame] | None = None
    fetch: Callable[[], object] = lambda: None

    def run(
        self,
        every: timedelta | None = None,
        starting: AbstractContextManager | None = None,
    ) -> None:
        """Run with `every` as the trigger interval or, if it is omitted, process all available input and stop.

        If one query fails, all are stopped. Rerunning the job resumes from its checkpoints. The queries start inside
        the `starting` context manager and retain the session configuration in effect there.
        """
        trigger = (
            {"processingTime": format_duration(every)}
            if every
            else {"availableNow": True}
        )
        queries = []
        try:
            self.fetch()
            with starting or nullcontext():
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
            active_queries, last_fetch_time = queries, time.monotonic()
            while active_queries := [
                query for query in active_queries if not query.awaitTermination(1)
            ]:
                if (
                    every
                    and time.monotonic() - last_fetch_time >= every.total_seconds()
                ):
                    last_fetch_time = time.monotonic()
                    self.fetch()
        finally:
            for query in queries:
                query.stop()

    def set_aside_counts(self) -> DataFrame:
        """Return the number of rejected `rows` for each `reason`."""
        return self.set_aside().groupBy("reason").agg(count("*").alias("rows"))


def format_duration(length: timedelta) -> str:
    return f"{length // timedelta(milliseconds=1)} milliseconds"


def get_checkpoint_folder(lake: Lake, name: str) -> Folder:
    return lake.root / "checkpoints" / name


class FileSink:
    """An append-only Parquet sink. Spark's metadata log in the output folder guarantees exactly-once writes."""

    def __init__(
        self, lake: Lake, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ):
        self.folder = lake.root / name
        self.checkpoint = get_checkpoint_folder(lake, name)
        self.rows = rows
        self.partition_by = partition_by

    def writer(self) -> DataStreamWriter:
        """Build a writer that rebalances each micro-batch: small partitions get one file, large ones span many tasks."""
        df = (
            self.rows.hint("rebalance", *self.partition_by)
            if self.partition_by
            else self.rows
        )
        writer = df.writeStream.format("parquet").partitionBy(*self.partition_by)
        return writer.options(
            path=self.folder.url, checkpointLocation=self.checkpoint.url
        )

    def read(self) -> DataFrame:
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            self.folder.url
        )


def create_raw_sink(
    lake: Lake, source: str, messages_df: DataFrame, *partition_columns: str
) -> FileSink:
    """Create a raw zone sink for unmodified messages, partitioned by `partition_columns` and then by arrival date."""
    with_day_df = messages_df.withColumn("day", to_date("received_at"))
    return FileSink(
        lake, f"raw/source={source}", with_day_df, [*partition_columns, "day"]
    )


class MicroBatchTracker:
    """Tracks whether a table has already committed a micro-batch, as Spark may replay the last one after a restart."""

    def __init__(self, query_id: str, batch_id: int):
        self.key = f"stream_{query_id}"
        self.batch_id = batch_id

    def is_new_to(self, table: Table) -> bool:
        return table.head().state.get(self.key, -1) < self.batch_id

    @property
    def state(self) -> dict[str, int]:
        """The state to save in the log entry that commits this micro-batch."""
        return {self.key: self.batch_id}

    def append_once(
        self,
        table: Table,
        rows: DataFrame,
        *,
        checked: bool = False,
        observation: Observation | None = None,
    ) -> None:
        """Append `rows` with any metrics from `observation`, unless this micro-batch is already committed."""
        if self.is_new_to(table):
            batch = table.stage(rows, checked=checked)
            table.append(
                batch.counting(**observation.get) if observation else batch, self.state
            )
        else:
            # The query's state store only advances if the micro-batch is evaluated.
            rows.write.format("noop").mode("append").save()


def for_each_batch(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handle: Callable[[DataFrame, MicroBatchTracker], None],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, MicroBatchTracker(query_id, batch_id))

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", get_checkpoint_folder(lake, name).url
    )


def append_stream(lake: Lake, name: str, stream_df: DataFrame) -> DataStreamWriter:
    """Build a writer that appends a stream to a table that batch jobs can read incrementally."""
    return for_each_batch(
        lake,
        name,
        stream_df,
        lambda batch_df, tracker: tracker.append_once(lake.table(name), batch_df),
    )


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Stream a Parquet file or folder in place, reading existing files first and then new files as they arrive."""
    # The file source only accepts a single file if its path is a glob pattern.
    return spark.readStream.schema(schema).parquet(f"{location[:-1]}[{location[-1]}]")


@contextmanager
def sized_for_archive(spark: SparkSession, location: str) -> Iterator[None]:
    """Cap shuffle partitions for queries started in the block, based on the core count and the archive's size.

    Spark never coalesces a stateful operator's partitions: each opens and commits a state store in every micro-batch,
    however few rows it has. A checkpoint pins the initial partition count, so no cap is applied to an empty archive.
    """
    archive = Folder(spark, location)
    num_cores = spark.sparkContext.defaultParallelism
    partitions_per_core = (
        math.ceil(archive.size() / (ARCHIVE_BYTES_PER_PARTITION * num_cores))
        if archive.exists()
        else 0
    )
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        if partitions_per_core:
            spark.conf.set(
                SHUFFLE_PARTITIONS_KEY,
                min(partitions_per_core * num_cores, int(original_partitions)),
            )
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
