"""Strict, typed parsing of JSON that may be truncated, have trailing content or contain type mismatches.

Numbers in string fields are cast to strings. Any other mismatched value becomes null, and the record is kept.

`from_json` alone is not enough: it accepts text after the closing brace, coerces objects and booleans to strings,
and drops a whole array if one element is invalid. However, it is about four times faster than variant parsing, so
every input goes through `from_json` first, and only ambiguous results fall back to per-value variant parsing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    map_entries,
    map_zip_with,
    regexp_replace,
    schema_of_variant,
    sort_array,
    substring,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillflow.functions.columns import ColumnOrName, map_lookup
from tillflow.functions.times import TIMESTAMP_FORMAT

# A JSON object whose keys are not known in advance.
JSON_OBJECT_TYPE = MapType(StringType(), VariantType())

# JSON type names, keyed by the first three letters of the `schema_of_variant` result.
JSON_TYPES = {
    "STR": "text",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}
ACCEPTED_TYPES = {
    StringType: "'STR', 'BIG', 'DEC', 'DOU'",
    LongType: "'BIG'",
    DoubleType: "'BIG', 'DEC', 'DOU'",
    BooleanType: "'BOO'",
}
CONTENT_KEY = uuid.uuid4().hex
END_KEY = uuid.uuid4().hex
STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# Matches a boolean, array or object that `from_json` coerced to a string. Its output has no space after a key.
MAYBE_NON_STRING_PATTERN = r'\A(?:true\z|false\z|[\[{](?!.*?\w": ))'
# Matches decimal types, except those of integers too large for a bigint.
FRACTIONAL_TYPE_PATTERN = r"\ADECIMAL\((?!(19|[23][0-9]),0)"
# Captures everything up to the next number outside a string literal, then the number itself.
NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


@dataclass(frozen=True)
class Field:
    """An output column and the dotted path to its value in the source record."""

    name: str
    path: str
    type: DataType


def declare_fields(data_type: DataType, *names: str, **paths: str) -> list[Field]:
    """Declare fields of one type. Each of `names` is also its own path; keywords map column names to paths."""
    return [
        Field(name, path, data_type)
        for name, path in ({name: name for name in names} | paths).items()
    ]


def string_fields(*names: str, **paths: str) -> list[Field]:
    return declare_fields(StringType(), *names, **paths)


def integers(*names: str, **paths: str) -> list[Field]:
    return declare_fields(LongType(), *names, **paths)


def double_fields(*names: str, **paths: str) -> list[Field]:
    return declare_fields(DoubleType(), *names, **paths)


def boolean_fields(*names: str, **paths: str) -> list[Field]:
    return declare_fields(BooleanType(), *names, **paths)


def build_record_schema(fields: Iterable[Field]) -> StructType:
    """Build a nested record schema from the fields' dotted paths."""
    schema, nested_fields = StructType(), {}
    for field in fields:
        name, _, subpath = field.path.partition(".")
        if subpath:
            nested_fields.setdefault(name, []).append(replace(field, path=subpath))
        else:
            schema.add(name, field.type)
    for name, children in nested_fields.items():
        schema.add(name, build_record_schema(children))
    return schema


def flatten_record(record_col: str, fields: Iterable[Field]) -> list[Column]:
    """Extract one column per field from a struct column that matches `build_record_schema(fields)`."""
    return [expr(f"{record_col}.{field.path} AS {field.name}") for field in fields]


def parse_json(json_col: str, data_type: StructType | ArrayType | MapType) -> Column:
    """Parse a string column as `data_type`. Return null unless it is exactly one complete JSON value of that type."""
    # The wrapper has exactly these two keys only if the input is one complete value. Random keys cannot be spoofed.
    wrapped = f"""concat('{{"frame":{{"{CONTENT_KEY}":', {json_col}, ',"{END_KEY}":null}}}}')"""
    fallback_schema = f"struct<frame: map<string, {_variant_schema(data_type)}>>"

    def from_json_sql(target_type: DataType) -> str:
        schema = (
            f"struct<frame: map<string, {target_type.simpleString()}>, fault: string>"
        )
        return f"from_json({wrapped}, '{schema}', map({STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"

    def unwrap(parsed: str) -> str:
        is_complete = f"size({parsed}.frame) = 2 AND map_contains_key({parsed}.frame, '{END_KEY}')"
        return f"CASE WHEN {is_complete} THEN {parsed}.frame['{CONTENT_KEY}'] END"

    variant_sql = _bind_variable(
        f"try_cast(try_parse_json({wrapped}) AS {fallback_schema})",
        "slow",
        unwrap("slow"),
    )
    fallback_sql = _bind_variable(
        variant_sql, "loose", _strict_cast_sql("loose", data_type)
    )
    # A mistyped scalar also marks the record corrupt, but is correctly null. Reparse without scalars to rule that out.
    is_malformed = f"fast.fault IS NOT NULL AND {from_json_sql(_container_schema(data_type))}.fault IS NOT NULL"
    needs_fallback = f"{is_malformed} OR {_may_be_mistyped('map_values(fast.frame)', ArrayType(data_type))}"
    result_sql = (
        f"CASE WHEN {needs_fallback} THEN {fallback_sql} ELSE {unwrap('fast')} END"
    )
    return expr(_bind_variable(from_json_sql(data_type), "fast", result_sql))


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: `text`, `number`, `boolean`, `object` or `array`, or null for a JSON null."""
    return map_lookup(substring(schema_of_variant(variant), 1, 3), JSON_TYPES)


def members_as_text(json_col: str) -> Column:
    """Convert a flat JSON object to sorted key-value string pairs, preserving the original number formatting."""
    quoted = try_parse_json(regexp_replace(json_col, NEXT_NUMBER_PATTERN, '$1"$2"'))
    members = map_zip_with(
        parse_json(json_col, JSON_OBJECT_TYPE),
        quoted.try_cast("map<string,string>"),
        lambda _, value, raw_text: when(
            json_type(value) == "number", raw_text
        ).otherwise(value.try_cast("string")),
    )
    return coalesce(sort_array(map_entries(members)), array())


def to_json_text(value: ColumnOrName) -> Column:
    """Serialise an array, struct or map to JSON, preserving null fields and microsecond precision."""
    return to_json(
        value, {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
    )


def _bind_variable(value: str, name: str, expression: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `expression`."""
    return f"get(transform(array({value}), {name} -> {expression}), 0)"


def _container_schema(data_type: DataType) -> DataType:
    """Recursively remove scalar struct fields from a schema."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_container_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        nested_fields = [
            field for field in data_type if type(field.dataType) not in ACCEPTED_TYPES
        ]
        return StructType(
            [
                StructField(field.name, _container_schema(field.dataType))
                for field in nested_fields
            ]
        )
    return data_type


def _may_be_mistyped(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_may_be_mistyped('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        return " OR ".join(
            _may_be_mistyped(f"{value}.{field.name}", field.dataType)
            for field in data_type
        )
    return (
        f"{value} RLIKE r'{MAYBE_NON_STRING_PATTERN}'"
        if isinstance(data_type, StringType)
        else "false"
    )


def _variant_schema(data_type: DataType) -> str:
    """Return the schema as a DDL string, with each scalar type replaced by variant."""
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{field.name}: {_variant_schema(field.dataType)}" for field in data_type
        )
        return f"struct<{fields}>"
    return "variant" if type(data_type) in ACCEPTED_TYPES else data_type.simpleString()


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a value from `_variant_schema(data_type)` to `data_type`."""
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {_strict_cast_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{f.name}', {_strict_cast_sql(f'{value}.{f.name}', f.dataType)}"
            for f in data_type
        )
        return f"CASE WHEN {value} IS NOT NULL THEN named_struct({fields}) END"
    if accepted_types := ACCEPTED_TYPES.get(type(data_type)):
        cast_sql = f"try_cast({value} AS {data_type.simpleString()})"
        if isinstance(data_type, StringType):
            # Variants lose the original formatting of fractional numbers, so match the output of `from_json`.
            is_fractional = (
                f"schema_of_variant({value}) RLIKE r'{FRACTIONAL_TYPE_PATTERN}'"
            )
            cast_sql = f"CASE WHEN {is_fractional} THEN string(try_cast({value} AS double)) ELSE {cast_sql} END"
        return f"CASE WHEN left(schema_of_variant({value}), 3) IN ({accepted_types}) THEN {cast_sql} END"
    return value
