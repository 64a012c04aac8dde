"""Helpers for aligning DataFrames to a common schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    timestamp_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, MapType, StructType, TimestampType

from tillflow.functions.columns import floor_divide
from tillflow.functions.json_values import to_json_text

NESTED_TYPES = (ArrayType, MapType, StructType)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows, such as settings or log entries."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return (
        spark.createDataFrame(table, schema) if rows else create_empty_df(spark, schema)
    )


def widen_schema(stored: StructType, new: StructType) -> StructType:
    """Append new columns to the stored schema. Raise `TypeError` if an existing column changes type."""
    for field in new:
        if (
            field.name in stored.names
            and field.simpleString() != stored[field.name].simpleString()
        ):
            raise TypeError(
                f"Column {stored[field.name].simpleString()} cannot become {field.simpleString()}"
            )
    fields = stored.fields + [field for field in new if field.name not in stored.names]
    widened = StructType()
    for field in fields:
        widened.add(field.name, field.dataType)
    return widened.toNullable()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`, keeping any extra columns after them.

    Missing columns become typed nulls. Spark reads Parquet's nanosecond timestamps as longs, so a long column
    declared as a timestamp is interpreted as epoch nanoseconds.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_cols = []
    for field in schema:
        value = df[field.name] if field.name in source_types else lit(None)
        if (source_types.get(field.name), field.dataType) == (
            LongType(),
            TimestampType(),
        ):
            value = timestamp_micros(floor_divide(value, 1000))
        target_cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(
        *target_cols,
        *(f"`{name}`" for name in source_types if name not in schema.names),
    )


def serialize_nested(df: DataFrame, already_json: Sequence[str] = ()) -> DataFrame:
    """Serialize array, struct and map columns to JSON so that documents of any structure share one flat schema.

    Nulls become the string `null`, including in the `already_json` columns.
    """
    nested_names = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    json_cols = {name: to_json_text(name) for name in nested_names} | {
        name: col(name) for name in already_json
    }
    return df.withColumns(
        {name: coalesce(text, lit("null")) for name, text in json_cols.items()}
    )


def parse_nested(
    df: DataFrame, schema: StructType, already_json: Sequence[str] = ()
) -> DataFrame:
    """Deserialize the output of `serialize_nested` and select the columns in `schema`."""
    nested_fields = [
        field for field in schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    parsed_cols = {
        field.name: from_json(nullif(col(field.name), lit("null")), field.dataType)
        for field in nested_fields
    }
    json_cols = {name: nullif(col(name), lit("null")) for name in already_json}
    return df.withColumns(parsed_cols | json_cols).select(*schema.names)
