"""Helpers for parsing staged file paths of the form `FOLDER/YYYY/MM/DD/[HH/]NAME`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index, translate

from tillflow.functions.columns import ColumnOrName


def top_folder(path: ColumnOrName) -> Column:
    return substring_index(path, "/", 1)


def file_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def file_format(path: ColumnOrName) -> Column:
    """Return the file extension without the leading dot."""
    return substring_index(path, ".", -1)


def folder_date(path: ColumnOrName) -> Column:
    """Extract the fetch date from the path. Return null if no valid date follows the top-level folder."""
    date_str = regexp_extract(path, r"\A[^/]*/(\d{4}/\d\d/\d\d)/", 1)
    return translate(date_str, "/", "-").try_cast("date")
