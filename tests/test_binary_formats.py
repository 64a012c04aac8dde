"""Tests comparing the CSV, XLSX, Parquet, Avro and gzip jobs with brute-force reference implementations."""

import gzip
from collections import Counter
from datetime import datetime

import pytest

from tests.support import brute_force
from tests.support.builders import (
    make_avro_file,
    make_parquet_file,
    make_staged_file,
    make_workbook,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tillflow.plans import bronze, silver, streams
from tillflow.plans.shared_sql import INVOICE_RECORDS, RECORD_ARRAYS, raw_records
from tillflow.sources.feeds import FEEDS, LOG_BATCHES, PARTNER_DROPS, SUPPLIER_CATALOGS
from tillflow.sources.records import CSV_HEADERS, WORKBOOK_HEADERS


def edge_case_files(spark) -> list[dict]:
    """Build staged files covering edge cases. All of them, including the corrupt ones, are synthetic."""
    csv_rows = (
        'SKU-00001,"Café, 27""\r\nwide",£3.50,007,2,0123\r\n,,,,,\r\nSKU-00002,cut\r\n'
    )
    csv_rows += (
        " sku-00002_old,x,6.51,many,,\r\n" * 2
        + "UNKNOWN,x,1,1,1,1\nSKU-00003,x,-1,1,1,1"
    )
    sheet = [
        WORKBOOK_HEADERS[0].split(","),
        ["SKU-00001", "A & <B>", "9", 6.5, 4],
        [],
        ["SKU-00002", None, None, "3.49", " 5"],
    ]
    supplier_files = {
        f"S{i}_202603{10 + i % 2}_catalog.csv": f"{header}\r\n{csv_rows}".encode(
            encoding
        )
        for i, (header, encoding) in enumerate(
            zip(CSV_HEADERS, ["utf-8"] * 4 + ["latin-1"])
        )
    } | {
        "S0_20260312_catalog.xlsx": make_workbook(sheet, shared_strings=True),
        "prices.xlsx": make_workbook(sheet + sheet[1:], shared_strings=False),
        "S8_20260310_catalog.xlsx": make_workbook(sheet, shared_strings=True)[:150],
        "headless.csv": csv_rows.encode(),
        "only_header.csv": CSV_HEADERS[0].encode(),
        "empty.csv": b"",
    }

    sales = [
        {
            "sale_id": "é1",
            "sale_amount_gbp": -1.5,
            "is_first_purchase": True,
            "product_sku": "",
        }
    ] * 2 + [{}]
    types = {
        "is_first_purchase": "boolean",
        "sale_amount_gbp": "double",
        "sale_id": "string",
        "product_sku": "string",
    }
    added_types = {
        "coupon_code": "string",
        "path": "long",
        "Tag_List": {"type": "array", "items": "string"},
    }
    evolved_sale = {
        "sale_id": "2",
        "coupon_code": "SPRING",
        "path": -(2**40),
        "Tag_List": ["a", "b"],
    }
    partner_files = {
        "1.avro": make_avro_file(spark, types, sales),
        "1.parquet": make_parquet_file(sales),
        "cut.avro": make_avro_file(spark, types, sales)[:-3],
        "cut.parquet": make_parquet_file(sales)[:-3],
        "no_rows.avro": make_avro_file(spark, types, []),
        "empty.parquet": b"",
    }
    late_files = {
        "2.avro": make_avro_file(spark, types | added_types, [evolved_sale], "deflate"),
        "2 b%.parquet": make_parquet_file([evolved_sale]),
    }

    lines = [
        '{"timestamp_ms": 1772788399173, "log_level": "INFO", "source": "web", "message": "a\\nb"}',
        ' {"timestamp_ms": "soon"}\r',
        '{"message": "cut',
        "2026-03-06T09:34:58+01:00 WARN edge GET /a 200 3ms\r",
        "2026-03-06T09:34:58 ERROR edge ",
        *(
            "2026-03-06T09:34:58 ERROR edge",
            "yesterday INFO edge hello",
            "",
            "\tat frame\x0b\u2028\x00",
            "[1]",
        ),
    ]
    compressed = gzip.compress("\n".join(lines).encode())
    log_files = {
        "1.gz": compressed + gzip.compress(b"\nsecond member"),
        "cut.gz": compressed[:-5],
        "empty.gz": b"",
        "text.gz": b"plain",
    }
    groups = [
        (SUPPLIER_CATALOGS, supplier_files),
        (PARTNER_DROPS, partner_files),
        (LOG_BATCHES, log_files),
    ]
    files = [
        make_staged_file(feed, content, name=name)
        for feed, group in groups
        for name, content in group.items()
    ]
    return files + [
        make_staged_file(PARTNER_DROPS, content, "03-01", name, modified="04-20")
        for name, content in late_files.items()
    ]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir()
    catalog = [
        {"doc_id": sku, "product_sku": sku, "base_price_pence": "1000"}
        for sku in ("SKU-00001", "SKU-00002")
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        {"drop_files": edge_case_files(spark), "catalog_products": catalog},
    )


def test_bronze_preserves_raw_supplier_values(spark, data_dir):
    expected = []
    for file in brute_force.data_files(data_dir, SUPPLIER_CATALOGS.name):
        for row in brute_force.supplier_rows(file):
            if file["path"].endswith(".csv"):
                expected.append((*(row + [None] * 9)[:9], "csv", file["load_no"]))
            else:
                sku, name, rrp, cost, stock, warehouse, updated = row
                expected.append(
                    (
                        sku,
                        name,
                        cost,
                        stock,
                        None,
                        None,
                        rrp,
                        warehouse,
                        updated,
                        "xlsx",
                        file["load_no"],
                    )
                )
    assert_same_rows(bronze.bronze_supplier_catalog(spark, data_dir), expected)


def expected_supplier_rows(data_dir: str) -> list[tuple]:
    files = brute_force.data_files(data_dir, SUPPLIER_CATALOGS.name)
    return [row for file in files for row in brute_force.parse_supplier_rows(file)]


def test_supplier_rows_are_cast_and_validated(spark, data_dir):
    assert_same_rows(
        silver.silver_supplier_catalog(spark, data_dir),
        expected_supplier_rows(data_dir),
    )


def test_partner_columns_are_matched_by_name(spark, data_dir):
    columns = [field.name for field in PARTNER_DROPS.fields] + ["coupon_code"]
    files = brute_force.data_files(data_dir, PARTNER_DROPS.name)
    expected = [
        (*map(row.get, columns), file["load_no"])
        for file in files
        for row in brute_force.read_partner_rows(spark, file)
    ]
    assert_same_rows(bronze.bronze_partner_sales(spark, data_dir), expected)


def test_stream_loads_each_partner_file_once(spark, data_dir):
    expected = []
    for file in brute_force.data_files(data_dir, PARTNER_DROPS.name):
        if rows := brute_force.read_partner_rows(spark, file):
            sale_ids = {row["sale_id"] for row in rows} - {None}
            coupon_count = sum(row.get("coupon_code") is not None for row in rows)
            expected.append(
                (
                    file["path"],
                    file["path"].rpartition(".")[2],
                    len(rows),
                    len(sale_ids),
                    coupon_count,
                )
            )
    assert_same_rows(streams.stream_partner_files(spark, data_dir), expected)


def test_log_lines_are_parsed_by_format(spark, data_dir):
    files = brute_force.data_files(data_dir, LOG_BATCHES.name)
    expected = [
        (file["path"], *row, file["load_no"])
        for file in files
        for row in brute_force.log_rows(file)
    ]
    assert_same_rows(bronze.bronze_log_batches(spark, data_dir), expected)


def test_load_log_for_all_feeds_is_unaffected_by_restart(spark, data_dir):
    queries = [
        INVOICE_RECORDS if feed == "invoices" else raw_records(feed)
        for feed in RECORD_ARRAYS
    ]
    text_row_counts = Counter(
        path
        for query in queries
        for (path,) in collect_sorted_rows(
            run_sql(f"SELECT path FROM {query}", data_dir)
        )
    )
    readers = {
        SUPPLIER_CATALOGS.name: brute_force.supplier_rows,
        LOG_BATCHES.name: brute_force.log_rows,
        PARTNER_DROPS.name: lambda file: brute_force.read_partner_rows(spark, file),
    }
    expected = []
    for feed in FEEDS:
        files, watermark, total_rows = (
            brute_force.data_files(data_dir, feed),
            datetime(1970, 1, 1),
            0,
        )
        for load_no, cutoff in enumerate(
            [datetime(2026, 4, 1), datetime(2026, 4, 16), datetime.max], start=1
        ):
            new_files = [
                file for file in files if watermark < file["modified_at"] <= cutoff
            ]
            if rows_loaded := sum(
                (
                    len(readers[feed](file))
                    if feed in readers
                    else text_row_counts[file["path"]]
                )
                for file in new_files
            ):
                watermark, total_rows = (
                    max(file["modified_at"] for file in new_files),
                    total_rows + rows_loaded,
                )
                expected.append((feed, load_no, rows_loaded, watermark, total_rows))
    assert_same_rows(bronze.bronze_all_feeds_with_restart(spark, data_dir), expected)


@pytest.mark.parametrize("name", ["/1.avro", "/1.parquet", "/prices.xlsx"])
def test_truncation_is_detected_and_corruption_does_not_fail_job(
    spark, make_shop, name
):
    (valid_file,) = (
        file for file in edge_case_files(spark) if file["path"].endswith(name)
    )
    content = valid_file["content"]
    offsets = range(len(valid_file["content"]))
    # An Avro file truncated at a block boundary is still valid, so skip those offsets.
    variants = {
        f"cut/{i}": content[:i]
        for i in offsets
        if not content[:i].endswith(content[-16:])
    }
    variants |= {
        f"flipped/{i}": content[:i] + bytes([content[i] ^ 0x55]) + content[i + 1 :]
        for i in offsets
    }
    shop = make_shop(
        drop_files=[
            valid_file | {"path": path + name, "content": data}
            for path, data in variants.items()
        ]
    )
    decoded_rows = (
        shop.decoded(FEEDS[valid_file["feed"]])
        .select("path", "record_no", "finding")
        .collect()
    )
    assert sum(row.record_no == 0 for row in decoded_rows) == len(variants)
    assert all(row.finding for row in decoded_rows if row.path.startswith("cut/"))


def test_new_partner_columns_are_kept_and_corrupt_files_quarantined(spark, make_shop):
    shop = make_shop(drop_files=edge_case_files(spark))
    bronze.bronze_partner_sales(spark, shop)
    table = shop.lake.table("bronze/partner_drops")
    new_columns_df = (
        table.read()
        .where("load_no = 2")
        .select("coupon_code", "partner_path", "tag_list")
    )
    assert_same_rows(new_columns_df, [("SPRING", str(-(2**40)), '["a","b"]')] * 2)
    assert_same_rows(
        table.read_quarantine().select("reason"),
        [("broken_avro",), *[("broken_parquet",)] * 2],
    )


def test_type_mismatch_nulls_only_the_invalid_value(make_shop):
    file = make_parquet_file(
        [{"sale_amount_gbp": amount} for amount in ("1.5", "N/A", "2.5")]
    )
    sales_df = make_shop(
        drop_files=[make_staged_file(PARTNER_DROPS, file, name="1.parquet")]
    ).records(PARTNER_DROPS)
    assert_same_rows(
        sales_df.select("record_no", "sale_amount_gbp"), [(1, 1.5), (2, None), (3, 2.5)]
    )


def test_standard_avro_codecs_load_and_unknown_codec_is_reported(spark, make_shop):
    types = {
        "sale_id": "string",
        "currency": {"type": "fixed", "name": "Code", "size": 3},
        "channel": "Code",
    }
    codecs = ["null", "deflate", "snappy", "bzip2", "xz", "zstandard"]
    files = {
        codec: make_avro_file(
            spark,
            types,
            [{"sale_id": codec * 99, "currency": "GBP", "channel": "web"}],
            codec,
        )
        for codec in codecs
    }
    files["future"] = files["snappy"].replace(b"snappy", b"future", 1)
    shop = make_shop(
        drop_files=[
            make_staged_file(PARTNER_DROPS, file, name=f"{codec}.avro")
            for codec, file in files.items()
        ]
    )
    decoded_df = (
        shop.decoded(PARTNER_DROPS)
        .select("finding", "sale_id", "currency", "channel")
        .dropna("all")
    )
    valid_rows = [(None, codec * 99, "GBP", "web") for codec in codecs]
    assert_same_rows(decoded_df, [*valid_rows, ("unsupported_avro", None, None, None)])


def test_additional_sheets_are_read_or_reported(make_shop):
    header = WORKBOOK_HEADERS[0].split(",")
    workbook = make_workbook(
        [header, ["SKU-00001"]],
        True,
        further_sheets=([["Notes"], ["none"]], [], [header, ["SKU-00002"]]),
    )
    decoded_df = make_shop(
        drop_files=[make_staged_file(SUPPLIER_CATALOGS, workbook, name="1.xlsx")]
    ).decoded(SUPPLIER_CATALOGS)
    expected = [
        (0, "unknown_sheet", None),
        (1, None, "SKU-00001"),
        (2, None, "SKU-00002"),
    ]
    assert_same_rows(decoded_df.select("record_no", "finding", "product_sku"), expected)
