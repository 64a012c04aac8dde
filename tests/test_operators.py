"""Compare the generic operators with brute-force implementations on random data with key skew, nulls and ties."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.support.brute_force import find_connected_components
from tests.support.builders import make_timestamp
from tests.support.comparison import assert_same_rows
from tillflow.operators.components import connected_components
from tillflow.operators.dedup import deduplicate_versions, split_unique_rows
from tillflow.operators.joins import join_dimension
from tillflow.operators.profiling import summarize_time_ranges, repeatable_sample
from tillflow.operators.running import RunningAggregate, with_running_aggregates
from tillflow.operators.schemas import create_literal_df

MINUTE = timedelta(minutes=1)


@pytest.fixture
def dice():
    return random.Random(11)


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", "a", "b", None])


def test_running_aggregates_span_block_boundaries(spark, dice):
    rows = [
        (random_skewed_key(dice), position, dice.randint(-9, 9))
        for position in range(-100, 200)
    ]
    aggregates = {
        "so_far": RunningAggregate(F.sum, col("value")),
        "least_ahead": RunningAggregate(F.min, col("value"), backward=True),
    }
    df = create_literal_df(spark, rows, "key string, position int, value int")
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        values = [row[2] for row in group]
        expected += [
            (*row, total, min(values[i:]))
            for i, (row, total) in enumerate(zip(group, accumulate(values)))
        ]
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], ["position"], floor(col("position") / 16), aggregates
        ),
        expected,
    )


@pytest.mark.parametrize("slots", [1, 100_000])
def test_rows_with_duplicate_keys_are_never_classified_as_unique(spark, dice, slots):
    rows = [
        (
            dice.randrange(2000),
            random_skewed_key(dice) if dice.random() < 0.2 else f"own{n}",
        )
        for n in range(300)
    ]
    rows += [(None, "x"), (None, "y"), rows[0]]
    number_counts, name_counts = (Counter(values) for values in zip(*rows))
    expected_unique = {
        row for row in rows if number_counts[row[0]] == name_counts[row[1]] == 1
    }
    unique_df, remaining_df = split_unique_rows(
        create_literal_df(spark, rows, "number int, name string"),
        ["number", "name"],
        slots,
    )
    assert_same_rows(unique_df.union(remaining_df), rows)
    actual_unique = set(map(tuple, unique_df.collect()))
    assert (
        actual_unique < expected_unique
        if slots == 1
        else actual_unique == expected_unique
    )


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    chain_edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star_edges = [("hub", f"leaf{n}") for n in range(200)]
    random_edges = [
        (f"t{dice.randrange(200)}", f"t{dice.randrange(200)}") for _ in range(150)
    ]
    edges = (
        chain_edges + star_edges + star_edges[:5] + random_edges + [("alone", "alone")]
    )
    components_df = connected_components(
        create_literal_df(spark, [*edges, ("hub", None)], "a string, b string")
    )
    assert_same_rows(components_df, find_connected_components(edges))


def test_deduplicate_versions_keeps_distinct_null_key_rows(spark):
    df = create_literal_df(
        spark,
        [("a", 1), ("a", 3), ("a", 3), (None, 1), (None, 2), (None, 2)],
        "key string, version int",
    )
    assert_same_rows(
        deduplicate_versions(df, "key", ["version"]),
        [("a", 3, 3), (None, 1, 1), (None, 2, 2)],
    )


def test_join_dimension_does_not_match_null_keys(spark):
    fact_df = create_literal_df(spark, [("a",), (None,), ("b",)], "key string")
    dimension_df = create_literal_df(
        spark, [("a", 1), (None, 2)], "key string, value int"
    )
    assert_same_rows(
        join_dimension(fact_df, dimension_df, "key"),
        [("a", 1), (None, None), ("b", None)],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(num_partitions: int, seed: int) -> list:
        return sorted(
            repeatable_sample(
                spark.range(500).repartition(num_partitions), "id", 20, seed
            ).collect()
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )


def test_time_ranges_count_null_timestamps_and_include_empty_sources(spark):
    timestamps_df = create_literal_df(
        spark,
        [(make_timestamp("03-02"),), (None,), (make_timestamp("03-01"),)],
        "changed timestamp",
    )
    expected = [
        ("full", 3, make_timestamp("03-01"), make_timestamp("03-02")),
        ("empty", 0, None, None),
    ]
    assert_same_rows(
        summarize_time_ranges(
            timestamps_df.selectExpr("'full'", "changed"), ["full", "empty"]
        ),
        expected,
    )
