"""Single entry point to a shop's source data and the data lake that jobs write to."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import configure
from tillflow.sources.feeds import Feed
from tillflow.sources.records import decode, get_latest_records, filter_records
from tillflow.sources.staging import Staging
from tillflow.sources.tables import schema_of
from tillflow.storage.lake import Lake
from tillflow.storage.scratch import materialize

# Default end of the trading period that jobs report on.
PERIOD_CLOSE = datetime(2026, 5, 1, tzinfo=UTC)
STAGING_TABLE = "drop_files"


class Shop:
    """Provides access to the source tables in `data_dir`, each stored as `<name>.parquet`.

    Jobs write to the lake at `lake_dir`, or to a new one in the session's shared folder. Timestamps after `as_of`
    are treated as clock errors. Files are staged in `staging_dir` if set, otherwise in the `drop_files` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str | None = None,
        as_of: datetime = PERIOD_CLOSE,
        staging_dir: str | None = None,
    ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.lake_dir = lake_dir
        self.as_of = as_of
        self.staging_dir = staging_dir

    @cached_property
    def lake(self) -> Lake:
        return (
            Lake(self.spark, self.lake_dir) if self.lake_dir else Lake.fresh(self.spark)
        )

    @cached_property
    def staging(self) -> Staging:
        """The staging file listing, cached on first access so all steps of a run see the same files."""
        return self.list_staging()

    def list_staging(self) -> Staging:
        if self.staging_dir:
            return Staging.from_folder(self.spark, self.staging_dir)
        return Staging.from_table(self.table(STAGING_TABLE))

    def location(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(self.location(name))

    def files(self, *feeds: Feed) -> DataFrame:
        """Return the feeds' data files with their content, including corrupt files."""
        return self.staging.of_feeds(feeds).data_files().with_content()

    def decoded(self, feed: Feed) -> DataFrame:
        """Return a feed's decoded records and the status rows that report file-level findings."""
        return decode(self.files(feed), feed)

    def records(self, feed: Feed) -> DataFrame:
        """Return all of a feed's records without cleaning or deduplication."""
        return filter_records(self.decoded(feed))

    def latest(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest record per key. If columns are given, decode only those and the key."""
        return get_latest_records(
            self.records(feed.narrowed(*columns) if columns else feed), feed
        )

    def latest_with(
        self, feed: Feed, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest record per key, applying `transform` first so large input columns need not be shuffled."""
        return get_latest_records(transform(self.records(feed)), feed)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize records for reuse so their source files are decoded only once."""
        return materialize(df)


ShopData = str | Shop


def open_shop(spark: SparkSession, data: ShopData) -> Shop:
    return data if isinstance(data, Shop) else Shop(spark, str(data))
