"""Tests for cursor-based incremental extracts and their downstream Bronze loads."""

import json
import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import raise_error

from tests.support.builders import make_timestamp
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tillflow.ingest import bronze, extract
from tillflow.ingest.extract import ENTITIES, PRODUCTS
from tillflow.plans import raw
from tillflow.sources.connectors import read_database_table
from tillflow.sources.tables import DATABASE

RUN_DATE = date(2026, 5, 1)
ORDERS = ENTITIES["orders"]
PAYMENTS = ENTITIES["payments"]


def make_orders(*days: str) -> list[dict]:
    return [
        {"order_id": order_id, "updated_at": make_timestamp(day)}
        for order_id, day in enumerate(days)
    ]


def run(shop, *entities, **options):
    sources = {entity: extract.read_source_rows(shop, entity) for entity in entities}
    return extract.extract(shop.lake, sources, RUN_DATE, **options)


def test_same_day_runs_write_separate_sorted_snappy_files(make_shop, tmp_path):
    run(make_shop(shop_orders=make_orders("03-05", "03-01", "03-03")), ORDERS)
    run(make_shop(shop_orders=make_orders("03-05", "03-01", "03-03", "03-06")), ORDERS)
    partition_dir = (
        tmp_path
        / "lake/raw/source=order_database/year=2026/month=05/day=01/table=orders"
    )
    files = [
        pq.ParquetFile(path) for path in sorted(partition_dir.rglob("part-*.parquet"))
    ]
    assert [file.read()["order_id"].to_pylist() for file in files] == [[1, 2, 0], [3]]
    assert files[0].metadata.row_group(0).column(0).compression == "SNAPPY"


def test_cursors_advance_only_if_all_tables_succeed(make_shop):
    shop = make_shop(
        shop_orders=make_orders("03-01"),
        shop_payments=[{"payment_id": 1, "updated_at": make_timestamp("03-02")}],
    )
    failing_df = shop.table("shop_payments").withColumn(
        "currency", raise_error("connection lost").cast("string")
    )
    with pytest.raises(Exception, match="connection lost"):
        extract.extract(
            shop.lake,
            {ORDERS: shop.table("shop_orders"), PAYMENTS: failing_df},
            RUN_DATE,
        )
    assert extract.list_extract_runs(shop.lake, ORDERS) == []
    run(shop, ORDERS, PAYMENTS)
    assert extract.read_extracts(shop.lake, ORDERS).count() == 1


def test_truncated_file_fails_verification(spark, lake, tmp_path):
    df = spark.range(10, numPartitions=1)
    df.write.parquet((lake.raw / "batch").url)
    (file,) = (tmp_path / "lake/raw/batch").glob("part-*")
    assert (
        extract.verify_batch(spark, lake.raw / "batch", df.schema, 10)["bytes"]
        == file.stat().st_size
    )
    (tmp_path / "lake/raw/short").mkdir()
    (tmp_path / "lake/raw/short" / file.name).write_bytes(file.read_bytes()[:-1])
    with pytest.raises(extract.VerificationError):
        extract.verify_batch(spark, lake.raw / "short", df.schema, 10)


def test_dry_run_uses_cursors_and_full_load_preserves_other_table_cursors(make_shop):
    shop = make_shop(
        shop_orders=make_orders("03-01", "03-02"),
        shop_payments=[{"payment_id": 1, "updated_at": make_timestamp("03-09")}],
    )
    cursors = run(shop, ORDERS, PAYMENTS)["cursors"]
    sources = {ORDERS: shop.table("shop_orders")}
    assert_same_rows(
        extract.plan_extract(shop.lake, sources), [("orders", 0, None, None)]
    )
    assert_same_rows(
        extract.plan_extract(shop.lake, sources, full_load=True),
        [("orders", 2, "20260301", "20260302")],
    )
    full_run = run(shop, ORDERS, full_load=True)
    assert (
        full_run["run_no"],
        full_run["batches"]["orders"]["rows"],
        full_run["cursors"],
    ) == (2, 2, cursors)


def test_jdbc_read_is_partitioned_by_key_range(spark, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(_, *args, **kwargs):
        jdbc_calls.append(args)
        return spark.range(1).selectExpr("5 AS lowest", "90 AS highest")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    read_database_table(spark, "jdbc:example", DATABASE["orders"], connections=4)
    assert jdbc_calls[1][:6] == ("jdbc:example", "orders", "order_id", 5, 91, 4)


def test_documents_with_unparseable_cursor_are_extracted_once(make_shop):
    shop = make_shop(catalog_products=[{"doc_id": "a", "updated_at": "soon"}])
    assert [run(shop, PRODUCTS)["batches"]["products"]["rows"] for _ in range(2)] == [
        1,
        0,
    ]


def test_interrupted_bronze_load_is_retried_without_duplicates(make_shop):
    shop = make_shop(shop_orders=make_orders("03-01", "03-02"))
    run(shop, ORDERS)
    assert bronze.ingest_extracts(shop.lake, ORDERS).batch.counts["rows"] == 2
    for _ in range(2):
        bronze.load_extracts(shop.lake, [ORDERS])
    assert collect_sorted_rows(
        bronze.bronze_table(shop.lake, "orders").read().select("order_id")
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        bronze.read_load_log(shop.lake, ["orders"]).select("load_no", "rows_loaded")
    ) == [(1, 2)]


def test_extract_with_same_mtime_as_previous_is_late_arriving(
    make_shop, lake, tmp_path
):
    for days in (["03-01"], ["03-01", "03-02"]):
        run(make_shop(shop_orders=make_orders(*days)), ORDERS)
        for file in (tmp_path / "lake/raw").rglob("part-*"):
            os.utime(file, (make_timestamp("05-01").timestamp(),) * 2)
        bronze.load_extracts(lake, [ORDERS])
    assert bronze.bronze_table(lake, "orders").read().count() == 1
    for _ in range(2):
        bronze.load_extracts(lake, [ORDERS], stragglers=True)
    assert bronze.bronze_table(lake, "orders").read().count() == 2


def test_loads_external_extracts_with_nanosecond_timestamps_and_new_columns(
    lake, tmp_path
):
    def write_extract(day: int, unit: str, **extra_columns):
        partition_dir = (
            tmp_path
            / f"lake/raw/source=order_database/year=2026/month=03/day={day}/table=orders"
        )
        partition_dir.mkdir(parents=True)
        timestamps = pa.array(
            [datetime(2026, 3, day, microsecond=7)], pa.timestamp(unit, "UTC")
        )
        pq.write_table(
            pa.table({"order_id": [day], "updated_at": timestamps, **extra_columns}),
            partition_dir / "orders.parquet",
        )

    write_extract(10, "ns")
    write_extract(11, "us")
    bronze.load_extracts(lake, [ORDERS])
    write_extract(12, "ns", gift_note=["hello"])
    for _ in range(2):
        bronze.load_extracts(lake, [ORDERS])
    bronze_df = (
        bronze.bronze_table(lake, "orders")
        .read()
        .select("updated_at", "gift_note", "load_no")
    )
    timestamps = [datetime(2026, 3, day, microsecond=7) for day in (10, 11, 12)]
    assert_same_rows(bronze_df, list(zip(timestamps, [None, None, "hello"], [1, 1, 2])))
