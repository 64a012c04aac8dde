"""Helpers for reading corpus tables and filtering documents by an operator's results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, min_by, struct

from tillflow.operators.joins import broadcast_if_small
from tillflow.session import configure, apply_default_settings
from tillflow.storage.scratch import materialize

# A row may hold a whole book, so cap batches by bytes or a low row count. Existing session settings take precedence.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
NUM_FOLDS = 5


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure an existing session for long texts and hot keys."""
    apply_default_settings(spark, BATCH_SETTINGS)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name), lit(""))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id, replacing null text with an empty string."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def is_held_out() -> Column:
    """Return true for the fifth of all ids held out from training, and for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True))


def keep_documents(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return one full row of `docs` per `doc_id` in `ids_to_keep`, choosing the row whose text sorts first."""
    matched_df = docs.select("doc_id", struct("*").alias("row")).join(
        ids_to_keep.select("doc_id"), "doc_id", "left_semi"
    )
    return (
        matched_df.groupBy("doc_id")
        .agg(min_by("row", text_or_empty("row.text")).alias("row"))
        .select("row.*")
    )


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids_to_drop`, using null-safe equality."""
    ids = materialize(ids_to_drop.select("doc_id"))
    nested_df = docs.select(struct("*").alias("row"))
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id"))
    return nested_df.join(
        broadcast_if_small(ids, ids.count()), join_condition, "left_anti"
    ).select("row.*")
