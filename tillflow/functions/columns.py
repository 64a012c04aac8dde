"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    pmod,
    try_divide,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_not_true(condition: ColumnOrName) -> Column:
    """Return true if the condition is false or null, so a null counts as a failed check."""
    return ~is_true(condition)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching the optional `where` condition, returning 0 if there is nothing to sum."""
    return zero_if_null(F.sum(value if where is None else when(where, column(value))))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that match the condition."""
    return try_divide(count_if(condition), count("*"))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def map_lookup(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), column(key)
    )


def position_in_list(value: ColumnOrName, items: Sequence[str]) -> Column:
    """Return the 1-based position of the value in `items`, or null if it is not found."""
    return map_lookup(
        value, {item: position for position, item in enumerate(items, start=1)}
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it.

    Spark pushes filters below a projection by inlining its expressions, but cannot push them below a generator.
    """
    return explode(array(expr))
