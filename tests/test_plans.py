"""Tests for the physical plan optimizations that keep jobs efficient on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from tillflow import Shop, configure
from tillflow.operators.dedup import keep_first
from tillflow.operators.joins import join_dimension
from tillflow.sources.feeds import CHARGES


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds, so small data is planned like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return configure(session)


def test_feed_filter_is_pushed_down_and_unused_fields_are_pruned(spark, sample_dir):
    plan = get_executed_plan(Shop(spark, sample_dir()).latest(CHARGES, "amount"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(feed,charges\)", plan)
    assert "amount" in plan
    assert "billing_details" not in plan


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_executed_plan(
        keep_first(spark.range(9).withColumn("key", col("id") % 2), ["key"], ["id"])
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_join_splits_skewed_key_even_with_aggregated_dimension(without_broadcasts):
    skewed_key = when(col("id") % 3 == 0, 7).when(col("id") > 0, col("id") % 5000)
    fact_df = without_broadcasts.range(300_000, numPartitions=16).select(
        skewed_key.alias("key"), xxhash64("id").alias("load")
    )
    joined_df = join_dimension(fact_df, fact_df.groupBy("key").count(), "key")
    by_task = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    task_stats = by_task.agg(
        count("*").alias("rows"), F.max("load"), F.max("count")
    ).collect()
    assert sum(task.rows for task in task_stats) == 300_000
    assert max(task.rows for task in task_stats) < 30_000
