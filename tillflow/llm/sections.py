"""Split groups that are too large for one task into ordered sections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillflow.functions.columns import floor_divide
from tillflow.operators.joins import join_dimension
from tillflow.operators.running import with_row_numbers
from tillflow.storage.scratch import delete_materialized, materialize


def with_sections(
    df: DataFrame, key: str, order_by: Sequence[str], max_rows: int
) -> tuple[DataFrame, bool]:
    """Add a `section` index that splits each group into chunks of up to `max_rows` rows, ordered by `order_by`.

    Returns the DataFrame and whether any group was split. `key` must not be null. Only oversized groups are sorted.
    A materialized row id breaks ties, so that rows with equal sort keys are also distributed across tasks.
    """
    hot_keys = materialize(
        df.groupBy(key).count().where(col("count") > max_rows).select(key)
    )
    unsplit_df = df.withColumn("section", lit(0).cast("long"))
    if hot_keys.isEmpty():
        return unsplit_df, False
    row_id = monotonically_increasing_id()
    skewed_df = materialize(
        join_dimension(df, hot_keys, key, "left_semi").withColumn("serial", row_id)
    )
    sorted_df = skewed_df.orderBy(key, *order_by, "serial").withColumn("serial", row_id)
    numbered_df = with_row_numbers(
        sorted_df, [key], ["serial"], floor_divide(col("serial"), max_rows), "number"
    )
    delete_materialized(skewed_df)
    split_df = numbered_df.select(
        *df.columns, floor_divide(col("number") - 1, max_rows).alias("section")
    )
    return (
        join_dimension(unsplit_df, hot_keys, key, "left_anti").unionByName(split_df),
        True,
    )
