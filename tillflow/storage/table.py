"""A table stored as plain Parquet batches, with a commit log that records which batches are complete.

A job writes a batch to the next unused folder, then commits it with one small log entry that also stores the job's
progress. If the job fails before the commit, the batch is never read, so a restart neither loses nor duplicates rows.
A table consists of its latest snapshot and all later batches. Readers need only the latest log entry.

    <table>/log/0000000001.json
    <table>/data/batch_no=<n>/section=rows/[<partition>=<value>/]part-*.parquet
    <table>/data/batch_no=<n>/section=quarantine/...
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    from_json,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillflow.functions.columns import alias_columns, zero_if_null
from tillflow.operators.schemas import create_empty_df, widen_schema
from tillflow.storage.folder import Folder, Journal

ROWS, QUARANTINE = "rows", "quarantine"
QUARANTINE_COLUMNS = ("reason", "payload", "rejected_at")
# Metrics summed across a table's loads. A job may report its input count as `delivered` and its failures as `failed`.
CUMULATIVE_METRICS = ("rows", "rejected", "delivered", "failed")


@dataclass(frozen=True)
class Batch:
    """A batch of rows that has been staged but not yet committed."""

    number: int
    schema: StructType
    partition_by: list[str]
    checked: bool
    counts: dict[str, Any]

    def counting(self, **counts: Any) -> Batch:
        return replace(self, counts=self.counts | counts)


@dataclass(frozen=True)
class LogEntry:
    """Table metadata as of a commit. `state` carries over to later entries; `notes` apply to this commit only.

    `abandoned` lists the uncommitted batches of interrupted jobs. `redone` maps each overwritten partition to the
    batch that overwrote it.
    """

    number: int = 0
    logged_at: str | None = None
    schema: dict[str, Any] = field(default_factory=lambda: StructType().jsonValue())
    partition_by: list[str] = field(default_factory=list)
    checked: bool = False
    first_batch: int = 1
    last_batch: int = 0
    abandoned: list[int] = field(default_factory=list)
    redone: dict[str, int] = field(default_factory=dict)
    totals: dict[str, int] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def written(self) -> int:
        """The number of valid and rejected rows written in the latest snapshot and all later batches."""
        return self.totals.get("rows", 0) + self.totals.get("rejected", 0)

    @property
    def content_mark(self) -> list[int]:
        """A fingerprint for change detection that stays the same while the table's rows are unchanged."""
        return [self.first_batch, self.written, max(self.redone.values(), default=0)]


def to_partition_name(column: str) -> Column:
    """Cast a partition column to string, mapping null to the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


class Table:
    """A table of valid rows, with a quarantine for rejected rows. Assumes a single writer."""

    def __init__(
        self, spark: SparkSession, folder: Folder, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.log = Journal(folder / "log")
        self._data = folder / "data"

    def exists(self) -> bool:
        return len(self.log) > 0

    def head(self) -> LogEntry:
        """Return the latest log entry, or a default entry numbered 0 if the log is empty."""
        return LogEntry(**(self.log.last() or {}))

    def read(self) -> DataFrame:
        return self.read_since(0)[0]

    def read_since(self, batch_no: int) -> tuple[DataFrame, int]:
        """Return the valid rows committed after `batch_no` and the latest batch number, for incremental reads."""
        head = self.head()
        df = self._scan(head, col("section") == ROWS, batch_no)
        return df.drop(*QUARANTINE_COLUMNS) if head.checked else df, head.last_batch

    def read_quarantine(self) -> DataFrame:
        """Return the rejected rows, with `reason`, `payload` (the original record) and `rejected_at`."""
        return self._scan(self.head(), col("section") == QUARANTINE)

    def read_with_quarantine(self) -> DataFrame:
        return self._scan(self.head(), lit(True))

    def stage(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        clustered: bool = False,
        checked: bool = False,
        counts: Mapping[str, Column] | None = None,
    ) -> Batch:
        """Write `df` as an uncommitted batch, collecting row counts and the aggregates in `counts` in the same pass.

        If `checked`, `df` has `reason` and `payload` columns, and rows with a reason are quarantined. Unless already
        `clustered` by partition, rows are rebalanced so that small partitions get one file and large ones get several.
        """
        batch_no = next(
            candidate
            for candidate in count(self.head().last_batch + 1)
            if not self._batch(candidate).exists()
        )
        is_rejected = col("reason").isNotNull() if checked else lit(False)
        if checked:
            prior_rejected_at = (
                [col("rejected_at")] if "rejected_at" in df.columns else []
            )
            df = df.withColumn(
                "rejected_at",
                when(is_rejected, coalesce(*prior_rejected_at, current_timestamp())),
            )
        schema = df.schema
        if partition_by and not clustered:
            df = df.hint("rebalance", *partition_by)
        metrics = {
            "rows": count_if(~is_rejected),
            "rejected": count_if(is_rejected),
            **(counts or {}),
        }
        observation = Observation()
        df = df.observe(observation, *alias_columns(metrics))
        if checked:
            df = df.withColumn("section", when(is_rejected, QUARANTINE).otherwise(ROWS))
            writer = df.write.partitionBy("section", *partition_by)
            target = self._batch(batch_no)
        else:
            writer = df.write.partitionBy(*partition_by)
            target = self._batch(batch_no) / f"section={ROWS}"
        writer.format(self.file_format).save(target.url)
        return Batch(batch_no, schema, list(partition_by), checked, observation.get)

    def append(
        self, batch: Batch | DataFrame, state: Mapping | None = None, **notes: Any
    ) -> LogEntry:
        """Append rows with schema evolution: new columns are added to the table and are null in existing rows."""
        head = self.head()
        batch = (
            batch
            if isinstance(batch, Batch)
            else self.stage(batch, partition_by=head.partition_by)
        )
        return self._write_entry(
            _add_batch_to_entry(head, batch), state, batch.counts | notes
        )

    def replace(
        self, batch: Batch | DataFrame, state: Mapping | None = None
    ) -> LogEntry:
        """Overwrite the table by committing the batch as a full snapshot."""
        head = self.head()
        batch = batch if isinstance(batch, Batch) else self.stage(batch)
        empty_entry = LogEntry(
            head.number,
            first_batch=batch.number,
            last_batch=batch.number - 1,
            state=head.state,
        )
        return self._write_entry(
            _add_batch_to_entry(empty_entry, batch), state, batch.counts
        )

    def replace_partitions(
        self, batch: Batch, partitions: Collection[str], state: Mapping | None = None
    ) -> LogEntry:
        """Overwrite `partitions`, identified by `to_partition_name` of the first partition column, with the batch."""
        entry = _add_batch_to_entry(self.head(), batch)
        overwritten_by = entry.redone | dict.fromkeys(partitions, batch.number)
        return self._write_entry(
            replace(entry, redone=overwritten_by), state, batch.counts
        )

    def save_state(self, state: Mapping, **notes: Any) -> LogEntry:
        """Commit job state without adding rows."""
        return self._write_entry(
            self.head(), state, {"rows": 0, "rejected": 0, **notes}
        )

    def compact(self) -> LogEntry:
        """Rewrite the table as a single snapshot. Incremental consumers will reread all of its rows."""
        head = self.head()
        df = self.read_with_quarantine().hint("rebalance", *head.partition_by)
        batch_no = self.stage(
            df, partition_by=head.partition_by, clustered=True, checked=head.checked
        ).number
        return self._write_entry(
            replace(head, first_batch=batch_no, last_batch=batch_no, abandoned=[]),
            None,
            {},
        )

    def unused_batches(self) -> list[str]:
        """Return the URLs of unreferenced batches: those before the latest snapshot and those never committed."""
        active_urls = set(self._folders(self.head()))
        return [
            url
            for name in self._data.find()
            if (url := (self._data / name).url) not in active_urls
        ]

    def _batch(self, batch_no: int) -> Folder:
        return self._data / f"batch_no={batch_no}"

    def _folders(self, entry: LogEntry, after_batch: int = 0) -> list[str]:
        batch_numbers = range(
            max(entry.first_batch, after_batch + 1), entry.last_batch + 1
        )
        return [
            self._batch(batch_no).url
            for batch_no in batch_numbers
            if batch_no not in entry.abandoned
        ]

    def _write_entry(
        self, entry: LogEntry, state: Mapping | None, notes: dict[str, Any]
    ) -> LogEntry:
        now = datetime.now(UTC).isoformat()
        state = {**entry.state, **(state or {})}
        entry = replace(
            entry, number=entry.number + 1, logged_at=now, state=state, notes=notes
        )
        self.log.write(entry.number, asdict(entry))
        return entry

    def _scan(
        self, entry: LogEntry, section_filter: Column, after_batch: int = 0
    ) -> DataFrame:
        """Read committed batches. All filters are on partition columns, so Spark prunes non-matching files."""
        if not entry.number:
            raise FileNotFoundError(f"There is no table at {self.folder.url}")
        schema = StructType.fromJson(entry.schema)
        folders = self._folders(entry, after_batch)
        if not (entry.written and folders):
            return create_empty_df(self.spark, schema)
        read_schema = (
            StructType([*schema]).add("batch_no", "integer").add("section", "string")
        )
        df = self.spark.read.load(
            folders, self.file_format, read_schema, basePath=self._data.url
        ).where(section_filter)
        if entry.redone:
            overwritten_by = from_json(
                lit(json.dumps(entry.redone)), "map<string, int>"
            )
            df = df.where(
                col("batch_no")
                >= zero_if_null(
                    overwritten_by[to_partition_name(entry.partition_by[0])]
                )
            )
        return df.to(schema)


def _add_batch_to_entry(entry: LogEntry, batch: Batch) -> LogEntry:
    if entry.written and batch.partition_by != entry.partition_by:
        raise ValueError(
            f"The table is partitioned by {entry.partition_by}, not {batch.partition_by}"
        )
    totals = Counter(entry.totals)
    totals.update(
        {
            name: batch.counts[name]
            for name in CUMULATIVE_METRICS
            if name in batch.counts
        }
    )
    return replace(
        entry,
        schema=widen_schema(
            StructType.fromJson(entry.schema), batch.schema
        ).jsonValue(),
        partition_by=batch.partition_by,
        checked=entry.checked or batch.checked,
        last_batch=batch.number,
        abandoned=[*entry.abandoned, *range(entry.last_batch + 1, batch.number)],
        totals=dict(totals),
    )
