"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

BROADCAST_ROW_LIMIT = 500_000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
) -> DataFrame:
    """Join facts to a dimension, many-to-one on `keys`. Null keys never match.

    Adaptive query execution (AQE) broadcasts a dimension that is small at runtime, and otherwise splits skewed fact
    partitions across tasks. Skew handling requires both join sides to come directly from a shuffle, which is not true
    of a side just grouped by the join key. Joining on null-safe equality forces a separate shuffle for that side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    dimension = dimension.dropna(subset=keys).withColumnsRenamed(key_aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(dimension, join_conditions, how).drop(*key_aliases.values())


def flag_known_keys(facts: DataFrame, unique_keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column indicating whether each fact matches `unique_keys`, whose columns form the join key."""
    return join_dimension(
        facts, unique_keys.withColumn(flag, lit(True)), unique_keys.columns
    ).fillna(False, flag)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is within the limit; otherwise leave it for a shuffle join."""
    return broadcast(df) if row_count <= BROADCAST_ROW_LIMIT else df
