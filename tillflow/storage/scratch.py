"""Materialization and caching of intermediate results that are reused within a job."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_local
from tillflow.storage.folder import Folder, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the library's subfolder of the directory shared by all executors."""
    location = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not location:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        location = _get_local_temp_folder()
    return Folder(spark, location) / "tillflow"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillflow-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(get_shared_folder(spark) / "scratch")
    rows.write.parquet(f"{folder.url}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.url}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def delete_materialized(rows: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. This is a no-op for any other DataFrame."""
    if folder := _MATERIALIZED_FOLDERS.pop(rows, None):
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
