"""The data lake that stores all job output."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillflow.session import configure
from tillflow.storage.folder import Folder, Journal
from tillflow.storage.scratch import get_shared_folder
from tillflow.storage.table import Table

# Rejection reasons that are expected in normal delivery and do not indicate a data quality problem in the source.
DEDUPLICATION_REASONS = ("duplicate", "superseded")


class Lake:
    """A data lake with unmodified source files in `raw/` and tables named `<layer>/<name>`, such as `bronze/charges`.

    `opened` tracks the names of the tables accessed through this instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self.raw = self.root / "raw"
        self.opened: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared folder."""
        return cls(spark, (get_shared_folder(spark) / "lakes" / uuid.uuid4().hex).url)

    def table(self, name: str) -> Table:
        """Return the named table. Tables in `exports/` use text format for external systems; all others use Parquet."""
        self.opened.add(name)
        return Table(
            self.spark,
            self.root / name,
            "text" if name.startswith("exports/") else "parquet",
        )

    def table_names(self, layer: str = "*") -> list[str]:
        return [path.removesuffix("/log") for path in self.root.find(f"{layer}/*/log")]

    def journal(self, name: str) -> Journal:
        return Journal(self.root / "journals" / name)

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        counts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        table = self.table(name)
        table.replace(table.stage(df, partition_by=partition_by, counts=counts))
        return table.read()

    def publish_checked(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        counts: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Overwrite a table with the valid rows and its quarantine with the rejected rows, and return their union.

        The log records both row counts, plus a `failed` count of rows rejected for reasons other than deduplication.
        """
        table = self.table(name)
        counts = {
            "failed": count_if(~col("reason").isin(*DEDUPLICATION_REASONS)),
            **(counts or {}),
        }
        table.replace(
            table.stage(df, partition_by=partition_by, checked=True, counts=counts)
        )
        return table.read_with_quarantine()
