"""Helpers for running SQL over a folder of Parquet tables and comparing results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def plain(value):
    """Normalize a value for comparison, converting containers to nested tuples and timestamps to naive UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(result) -> list[tuple]:
    """Return the sorted rows of a DataFrame, an Arrow table or a list."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    return sorted(
        map(plain, result.to_pylist() if isinstance(result, pa.Table) else result),
        key=_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    if isinstance(expected, pa.Table):
        columns = (
            actual.column_names if isinstance(actual, pa.Table) else actual.columns
        )
        assert (
            columns == expected.column_names
        ), f"{columns} are not {expected.column_names}"
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
