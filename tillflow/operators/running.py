"""Running aggregates over groups of any size.

A standard window sorts an entire group in one task. These operators split each group into ordered blocks, run the
window within each block, and use one summary row per block to carry the aggregate across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit, struct

from tillflow.storage.scratch import materialize


def _add_ignoring_nulls(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


MERGE_FUNCTIONS = {F.sum: _add_ignoring_nulls, F.min: least, F.max: greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative `F.sum`, `F.min` or `F.max` over the current and preceding rows, or following rows if `backward`."""

    aggregate: Callable[[Column], Column]
    value: Column
    backward: bool = False

    def over(
        self,
        value: Column,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        up_to: int,
    ) -> Column:
        direction = desc if self.backward else asc
        window: WindowSpec = Window.partitionBy(*partition_by).orderBy(
            *map(direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, up_to)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates within each group of `keys`, including groups with null keys.

    `order_by` must be unique within each group, and `block` must be non-decreasing in that order.
    """
    df = materialize(df).withColumn(
        "_block", struct(struct(*keys).alias("key"), block.alias("number"))
    )
    block_summaries = df.groupBy("_block").agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    carryover_cols = [
        m.over(col(name), ["_block.key"], ["_block.number"], up_to=-1).alias(
            f"_carried_{name}"
        )
        for name, m in measures.items()
    ]
    local_cols = {
        name: m.over(m.value, ["_block"], order_by, up_to=Window.currentRow)
        for name, m in measures.items()
    }
    merged_cols = {
        name: MERGE_FUNCTIONS[m.aggregate](col(name), col(f"_carried_{name}"))
        for name, m in measures.items()
    }
    return (
        df.withColumns(local_cols)
        .join(block_summaries.select("_block", *carryover_cols), "_block")
        .withColumns(merged_cols)
        .drop("_block", *(f"_carried_{name}" for name in measures))
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add row numbers within each group, starting at 1."""
    return with_running_aggregates(
        df, keys, order_by, block, {output_col: RunningAggregate(F.sum, lit(1))}
    )
