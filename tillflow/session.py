"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correct results or for handling data skew.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance tuning only. Values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Lets a task write valid and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# At planning time, Spark uses compressed file sizes, which greatly underestimate the data. Keep the static broadcast
# threshold low and let AQE broadcast larger tables based on runtime statistics.
BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# Batch jobs benefit more from GC throughput than from short pauses. A session that runs many jobs also needs extra
# metaspace and code cache for generated classes.
LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for this library. All of the settings can be changed at runtime."""
    apply_default_settings(spark, PREFERRED_SETTINGS)
    if all(spark.conf.get(key, None) is None for key in BROADCAST_SETTINGS):
        apply_default_settings(spark, BROADCAST_SETTINGS)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings. Spark's defaults give small inputs too many shuffle partitions and too few splits."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }


def local_session(
    cores: int | str = "*", memory: str = "8g", **settings: str
) -> SparkSession:
    """Get or create a configured local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillflow")
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": LOCAL_JAVA_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = builder.config(map=defaults | settings).getOrCreate()
    apply_default_settings(spark, _get_local_settings(spark))
    return configure(spark)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that small tables do not leave the cluster idle.

    If any job fails, the first exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
