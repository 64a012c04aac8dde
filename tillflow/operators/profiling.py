"""Data profiling: row counts, frequent values and samples."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from tillflow.functions.keys import stable_id
from tillflow.operators.schemas import create_literal_df, union_all


def summarize_time_ranges(df: DataFrame, expected_sources: Iterable[str]) -> DataFrame:
    """Aggregate (source name, time) rows into a `row_count` and the `oldest` and `newest` time per `source`.

    All `expected_sources` are included, even those with no rows.
    """
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in expected_sources],
        "source string, rows int",
    )
    by_source = union_all(
        [df.toDF("source", "time").withColumn("rows", lit(1)), zero_counts]
    ).groupBy("source")
    return by_source.agg(
        F.sum("rows").alias("row_count"),
        F.min("time").alias("oldest"),
        F.max("time").alias("newest"),
    )


def value_counts(source: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `occurrences` of each `field_value` (cast to string, nulls included) per `field`, named `source.column`."""
    values = [
        struct(
            lit(f"{source}.{name}").alias("field"),
            col(name).cast("string").alias("field_value"),
        )
        for name in columns
    ]
    unpivoted = df.select(inline(array(*values)))
    return unpivoted.groupBy("field", "field_value").agg(
        count("*").alias("occurrences")
    )


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each field's top `k` values from `value_counts` with their share of its total, breaking ties by value."""
    totals = counts.groupBy("field").agg(F.sum("occurrences").alias("total"))
    by_frequency = Window.partitionBy("field").orderBy(
        desc("occurrences"), asc_nulls_first("field_value")
    )
    top_k = counts.withColumn("row_no", row_number().over(by_frequency)).where(
        col("row_no") <= k
    )
    share = col("occurrences") / col("total")
    return top_k.join(totals, "field").select(
        "field", "row_no", "field_value", "occurrences", share.alias("share")
    )


def repeatable_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` random rows, numbered in `draw_no`. The sample depends only on the seed and the unique key."""
    order_by = ["_draw", key]
    sampled = (
        df.withColumn("_draw", stable_id(lit(seed), key)).orderBy(*order_by).limit(size)
    )
    return sampled.withColumn(
        "draw_no", row_number().over(Window.orderBy(*order_by))
    ).drop("_draw")
