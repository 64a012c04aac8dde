"""Column expressions for removing spans from text and for case-insensitive word matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    substring,
    translate,
    when,
    zip_with,
)

from tillflow.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text uses the much faster `lower`."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_around_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Return the slices of a binary value before, between and after ascending spans, as strings with unchanged bytes.

    Spans use byte offsets, because character offsets would require a scan of the text for each slice.
    """
    return zip_with(
        array_prepend(ends.cast("array<int>"), 0),
        array_append(starts.cast("array<int>"), octet_length(data)),
        lambda start, end: substring(
            data, start + 1, greatest(end - start, lit(0))
        ).cast("string"),
    )
