"""Boundary value tests for column functions. The addresses and garbled text are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tests.support.builders import make_timestamp
from tests.support.comparison import plain
from tillflow.functions import json_values, keys, money, times
from tillflow.operators.schemas import create_literal_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_literal_df(
            spark, list(enumerate(values)), f"position int, value {data_type}"
        )
        results = (
            df.select("position", column_fn("value").alias("result"))
            .toArrow()
            .sort_by("position")
        )
        return [plain(result) for result in results["result"].to_pylist()]

    return evaluate


def test_out_of_range_epoch_values_return_null(apply):
    as_of = make_timestamp("05-01")
    max_epoch = int(as_of.timestamp())
    epochs = [0, max_epoch, max_epoch + 1, -1, 2**63 - 1, -(2**63), None]
    results = apply(
        lambda col: times.valid_timestamp_or_null(
            times.from_epoch(col, "seconds"), as_of
        ),
        epochs,
        "bigint",
    )
    assert results == [datetime(1970, 1, 1), datetime(2026, 5, 1), *[None] * 5]


def test_money_arithmetic_is_exact(apply):
    assert apply(
        lambda col: money.percent_of(col, 120), [9, -9, 10**18], "bigint"
    ) == [10, -10, 12 * 10**17]
    assert apply(
        money.pounds_to_pence, [0.29, float("nan"), float("inf"), 1e300], "double"
    ) == [29, None, None, None]
    rounded = apply(
        lambda col: money.divide_half_up(money.to_decimal(col), lit(10)),
        [15, -15, 14, 0],
        "bigint",
    )
    assert rounded == [2, -2, 1, 0]


def reference_strict_cast(value, data_type):
    """Strictly cast a parsed JSON value to `data_type` in pure Python."""
    match data_type, value:
        case StructType(), dict():
            return tuple(
                reference_strict_cast(value.get(field.name), field.dataType)
                for field in data_type
            )
        case ArrayType(), list():
            return tuple(
                reference_strict_cast(item, data_type.elementType) for item in value
            )
        case _, bool():
            return value if data_type == BooleanType() else None
        case (StringType(), str() | int() | float()):
            return str(value)
        case (LongType(), int()) | (DoubleType(), int() | float()):
            return value
    return None


def test_parse_json_matches_strict_reference_parser(apply):
    schema = StructType.fromDDL(
        "a string, b bigint, c double, d boolean, e struct<a: string>, f array<struct<b: bigint>>"
    )
    rng = random.Random(5)
    leaves = [
        None,
        True,
        False,
        7,
        -2.5,
        "",
        "x",
        "7",
        "true",
        "NaN",
        "[1]",
        '{"a": 1}',
        {"a": 1},
        [{"a": ": "}],
        [],
    ]

    def generate_value(depth: int):
        kind = rng.choice(["leaf", "leaf", "object", "array"] if depth else ["leaf"])
        if kind == "object":
            return {
                name: generate_value(depth - 1) for name in rng.sample("abcdefg", 2)
            }
        return (
            [generate_value(depth - 1), generate_value(depth - 1)]
            if kind == "array"
            else rng.choice(leaves)
        )

    valid_docs = [
        {name: generate_value(2) for name in rng.sample("abcdefg", size)}
        for size in (1, 1, 2, 5)
        for _ in range(250)
    ]
    malformed = [
        '{"a": "x"} x',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"}, {"a": "y"}',
        '{"a": "x"',
        "{'a': 'x'}",
        '{"c": NaN}',
    ]
    malformed += [
        '{"e": {"a": tru}, "b": 1}',
        '{"a": "x",}',
        '[{"a": "x"}]',
        '{"a": "\t"}',
        "null",
        "7",
        '""',
        "",
        None,
    ]
    results = apply(
        lambda col: json_values.parse_json(col, schema),
        [*map(json.dumps, valid_docs), *malformed],
    )
    assert results == [
        reference_strict_cast(document, schema) for document in valid_docs
    ] + [None] * len(malformed)


def test_parse_json_detects_corrupt_documents(apply):
    schema = StructType.fromDDL(
        "a string, b bigint, c double, f array<struct<b: bigint, d: boolean>>"
    )
    valid_json = '{"a": "x\\n", "b": "word", "c": {"k": [1, 2]}, "f": [{"b": 12, "d": true}, {"b": [null]}], "z": "end"}'
    offsets = range(len(valid_json))
    corrupted = [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in offsets
        for replacement in ["", *'"\\{}[],:x\t']
    ]
    corrupted += [valid_json[:i] for i in offsets] + [valid_json[i:] for i in offsets]

    def reference_parse(document: str):
        try:
            return reference_strict_cast(json.loads(document), schema)
        except ValueError:
            return None

    results = apply(lambda col: json_values.parse_json(col, schema), corrupted)
    assert [
        document
        for document, result in zip(corrupted, results)
        if result != reference_parse(document)
    ] == []


def test_parse_json_keeps_last_value_for_duplicate_keys(apply):
    schema = StructType.fromDDL("a string, b bigint")
    documents = ['{"a": "x", "a": "y"}', '{"a": "x", "a": "y", "b": "mistyped"}']
    assert (
        apply(lambda col: json_values.parse_json(col, schema), documents)
        == [("y", None)] * 2
    )


def test_number_to_string_cast_is_independent_of_other_fields(apply):
    schema = StructType.fromDDL("price string, title string")
    numbers = [
        "1299",
        "1299.0",
        "12.5",
        "-0.25",
        "0.0",
        "1.50",
        "1e3",
        "12345678.9",
        "1" * 25,
    ]
    prices = []
    for title in ("lamp", "[NEW] lamp"):
        documents = [f'{{"price": {number}, "title": "{title}"}}' for number in numbers]
        prices.append(
            [
                price
                for price, _ in apply(
                    lambda col: json_values.parse_json(col, schema), documents
                )
            ]
        )
    assert prices[0] == prices[1]
    assert prices[0][:5] == numbers[:5]


def test_parse_json_rejects_trailing_content(apply):
    suffixes = [
        '],"x":[1',
        ',"x":1',
        '},"x":{"y":1',
        "}}",
        ',"ended":null}}',
        '},"frame":{"x":{}',
    ]
    documents = ['{"a": "x"}' + suffix for suffix in suffixes]
    assert not any(
        apply(
            lambda col: json_values.parse_json(col, StructType.fromDDL("a string")),
            documents,
        )
    )
