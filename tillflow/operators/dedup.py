"""Deduplicate rows by key.

Each task deduplicates its own partition first, so even a heavily skewed key shuffles at most one row per task.
Null keys compare equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillflow.functions.columns import ColumnOrName, is_true
from tillflow.operators.joins import BROADCAST_ROW_LIMIT, join_dimension
from tillflow.storage.scratch import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key.

    Spark runs a filter on `row_number` as a partial group limit before the shuffle. Unlike `min_by` over the
    whole row, this still allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    return keep_first(df, keys, [desc(name) for name in order_by])


def deduplicate_versions(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
    selector: Callable[[Column, Column], Column] = max_by,
) -> DataFrame:
    """Keep one row per key, by default the last by `order_by`, with the key's input row count in `copies`.

    Rows with a null key are not versions of the same record, so they are kept. `copies` sums to the input row count.
    """
    sort_key = struct(*order_by)
    groups = df.groupBy(key, when(col(key).isNull(), sort_key).alias("_keyless"))
    payload = struct(*(name for name in df.columns if name != key))
    deduplicated = groups.agg(
        selector(payload, sort_key).alias("_row"),
        count("*").alias("copies"),
        *aggregates,
    )
    return deduplicated.select(key, "_row.*", *deduplicated.columns[3:])


def flag_duplicates(
    df: DataFrame, reference_df: DataFrame, key: str, order_by: Sequence[str], keep: str
) -> DataFrame:
    """Add `is_repeat`, flagging all but each key's `first` or `last` row in `reference_df`, as selected by `keep`.

    Only duplicated keys are joined back. Rows with a null key are never flagged.
    """
    sort_key = struct(*order_by)
    bounds = (
        reference_df.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )
    originals = bounds.where(col("first") != col("last")).select(
        key, col(keep).alias("_original")
    )
    return (
        join_dimension(df, originals, key)
        .withColumn("is_repeat", is_true(sort_key != col("_original")))
        .drop("_original")
    )


def split_unique_rows(
    df: DataFrame, keys: Sequence[str], num_buckets: int = BROADCAST_ROW_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those guaranteed unique in each of `keys` and possible duplicates, without shuffling either.

    Only hashes are counted. Each duplicate hash sets a bit in a broadcast bitmap of at most `num_buckets` words.
    A collision can mark a unique row as a possible duplicate, but true duplicates are never missed.
    """

    def bucket_id(hash_value: Column) -> Column:
        return pmod(hash_value, lit(num_buckets))

    def bit_mask(hash_value: Column) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftrightunsigned(hash_value, 58).cast("int"),
        )

    hashes = [xxhash64(lit(key), key) for key in keys]
    hash_col = col("hash")
    hash_counts = (
        df.select(explode(array(*hashes)).alias("hash")).groupBy("hash").count()
    )
    by_bucket = hash_counts.where(col("count") > 1).groupBy(
        bucket_id(hash_col).alias("_slot")
    )
    bitmap = broadcast(
        materialize(by_bucket.agg(bit_or(bit_mask(hash_col)).alias("_word")))
    )
    flagged = df.withColumn("_may_repeat", lit(False))
    maybe_duplicate = col("_may_repeat")
    for hash_value in hashes:
        flagged = flagged.withColumn("_slot", bucket_id(hash_value)).join(
            bitmap, "_slot", "left"
        )
        is_set = is_true(col("_word").bitwiseAND(bit_mask(hash_value)) != 0)
        flagged = flagged.withColumn("_may_repeat", maybe_duplicate | is_set).drop(
            "_slot", "_word"
        )
    return flagged.where(~maybe_duplicate).drop("_may_repeat"), flagged.where(
        maybe_duplicate
    ).drop("_may_repeat")
