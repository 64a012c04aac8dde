"""Parse JSON envelopes and XML exports from the `content` column using built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from tillflow.functions.json_values import Field, parse_json
from tillflow.sources.feeds import Feed

XML_ROOT, XML_RECORD = "Invoices", "Invoice"


def parse_envelope(envelope_schema: StructType) -> Column:
    """Parse `content` with the given schema, returning null unless it is one complete UTF-8 JSON object."""
    text_expr = "cast(content AS string)"
    return when(is_valid_utf8(expr(text_expr)), parse_json(text_expr, envelope_schema))


def build_envelope_schema(feed: Feed, record_schema: DataType) -> StructType:
    element_type = (
        StructType().add("node", record_schema) if feed.is_graphql else record_schema
    )
    return (
        StructType()
        .add(feed.count_field, LongType())
        .add(feed.array, ArrayType(element_type))
    )


def extract_records(envelope_col: str, feed: Feed) -> Column:
    """Extract the record array from a column whose schema comes from `build_envelope_schema`."""
    return col(
        f"{envelope_col}.{feed.array}.node"
        if feed.is_graphql
        else f"{envelope_col}.{feed.array}"
    )


def extract_xml_blocks() -> Column:
    """Extract the text of each XML record, returning null if the file does not end with the closing root tag.

    The exports contain repeated XML declarations and unescaped ampersands. An XML parser would reject them, so
    elements are matched by regex and their text is not unescaped.
    """
    text = col("content").cast("string")
    blocks = regexp_extract_all(text, lit(_build_element_pattern(XML_RECORD)))
    return when(text.endswith(f"</{XML_ROOT}>"), blocks)


def extract_xml_field(block_col: str, field: Field) -> Column:
    text = regexp_extract(block_col, _build_element_pattern(field.path), 1)
    if field.type == LongType():
        return regexp_extract(text, r"\A-?[0-9]+\z", 0).try_cast("bigint")
    return nullif(text, lit(""))


def _build_element_pattern(tag: str) -> str:
    return f"(?s)<{tag}>(.*?)</{tag}>"
