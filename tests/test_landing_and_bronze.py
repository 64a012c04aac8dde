"""Tests for landing and Bronze ingestion: failures, restarts, late-arriving files and backfills."""

import hashlib
import os
from datetime import date, datetime

import pytest

from tests.support.builders import (
    make_timestamp,
    make_envelope,
    make_staged_file,
    write_files,
)
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tillflow.ingest import bronze, landing
from tillflow.operators import joins
from tillflow.plans import raw
from tillflow.sources.feeds import CHARGES, INVOICES, REVIEWS, TICKETS
from tillflow.sources.raw_zone import read_raw_records
from tillflow.sources.staging import Staging
from tillflow.storage.table import Table


def make_review_file(review_id: str, day: str, modified: str | None = None) -> dict:
    return make_staged_file(
        REVIEWS, [{"review_id": review_id}], day, f"{review_id}.json", modified
    )


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def land(make_shop, lake):
    return lambda *files: landing.land_files(
        lake, make_shop(drop_files=list(files)).staging
    ).notes


def read_bronze_reviews(lake) -> list[tuple]:
    return collect_sorted_rows(
        bronze.bronze_table(lake, REVIEWS.name).read().select("record_id", "load_no")
    )


def test_landing_copies_feed_files_unchanged_and_ignores_other_files(
    spark, lake, tmp_path
):
    raw_key_by_path = {
        "charges/2026/03/06/07/a.json": "source=charges/year=2026/month=03/day=06/hour=07/a.json",
        "logs/2026/03/06/b.gz": "source=logs/year=2026/month=03/day=06/hour=00/b.gz",
        "feedback/2026/03/06/07/tickets_1.json": "source=feedback/year=2026/month=03/day=06/tickets_1.json",
        "suppliers/_new prices.csv": "source=suppliers/_new prices.csv",
    }
    ignored_paths = [
        "charges/quarantine/c.json",
        "charges/_metadata/d.json",
        "charges/2026/03/06/e.json.tmp",
        "notes.json",
    ]
    files = [
        {"path": path, "content": b"x" * size, "modified_at": make_timestamp("03-07")}
        for size, path in enumerate([*raw_key_by_path, *ignored_paths])
    ]
    staging = Staging.from_folder(spark, write_files(tmp_path / "staging", files))
    assert landing.land_files(lake, staging).notes == {
        "rows": 4,
        "rejected": 0,
        "bytes": 6,
    }
    assert read_folder_contents(tmp_path / "lake/raw") == {
        key: b"x" * size for size, key in enumerate(raw_key_by_path.values())
    }
    ticket_manifest_df = (
        landing.read_manifest(lake)
        .where("feed = 'tickets'")
        .select("source", "file_format", "modified_at")
    )
    assert_same_rows(
        ticket_manifest_df, [("feedback", "json", make_timestamp("03-07"))]
    )
    assert landing.land_files(lake, staging).notes["rows"] == 0


def test_failed_copy_is_counted_and_retried(spark, lake, tmp_path):
    files = [
        make_review_file("a", "03-01"),
        make_review_file("b", "03-02"),
        make_review_file("c", "03-03"),
    ]
    staging = Staging.from_folder(spark, write_files(tmp_path / "staging", files))
    os.remove(tmp_path / "staging" / files[0]["path"])
    (tmp_path / "staging" / files[1]["path"]).write_bytes(b"{")
    metrics = landing.land_files(lake, staging).notes
    assert (metrics["rows"], metrics["rejected"]) == (1, 2)
    bronze.load_feeds(lake, [REVIEWS], stragglers=True)

    restored_staging = Staging.from_folder(
        spark, write_files(tmp_path / "staging", files)
    )
    assert landing.land_files(lake, restored_staging).notes["rows"] == 2
    bronze.load_feeds(lake, [REVIEWS], stragglers=True)
    assert read_bronze_reviews(lake) == [("a", 2), ("b", 2), ("c", 1)]


def test_key_collisions_and_modified_files_do_not_overwrite_raw_files(land, tmp_path):
    first, second = (
        make_staged_file(TICKETS, name.encode())
        | {"path": f"feedback/{name}/tickets.json"}
        for name in ("x", "y")
    )
    land(first, second)
    land(
        first | {"content": b"x again", "modified_at": make_timestamp("04-01")}, second
    )
    raw_files = read_folder_contents(tmp_path / "lake/raw")
    assert raw_files["source=feedback/tickets.json"] == b"x"
    assert (
        raw_files[
            f"source=feedback/{hashlib.md5(second['path'].encode()).hexdigest()}_tickets.json"
        ]
        == b"y"
    )
    assert sorted(raw_files.values()) == [b"x", b"x again", b"y"]


def test_landing_does_not_overwrite_externally_written_raw_file(land, tmp_path):
    key = "source=feedback/year=2026/month=03/day=01/reviews_a.json"
    write_files(
        tmp_path / "lake/raw",
        [{"path": key, "content": b"theirs", "modified_at": make_timestamp("03-01")}],
    )
    assert land(make_review_file("a", "03-01"))["rejected"] == 1
    assert read_folder_contents(tmp_path / "lake/raw") == {key: b"theirs"}


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_late_arriving_files_land_with_new_files(
    land, lake, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    files = [
        make_review_file(name, day)
        for name, day in zip("abcde", ["03-02", "03-03", "03-01", "03-03", "03-04"])
    ]
    land(*files[:2])
    land(*files)
    expected = [(file["path"], run_no) for file, run_no in zip(files, [1, 1, 2, 2, 2])]
    assert_same_rows(landing.read_manifest(lake).select("path", "run_no"), expected)


def test_dry_run_does_not_modify_lake(spark, make_shop, land, tmp_path):
    landed_file = make_review_file("a", "03-01")
    new_file = make_review_file("b", "03-02")
    land(landed_file)
    contents_before = read_folder_contents(tmp_path / "lake")
    plan_df = raw.plan_landing_dry_run(
        spark, make_shop(drop_files=[landed_file, new_file])
    )
    assert_same_rows(plan_df, [("reviews", 2, 0, 1, 1, len(new_file["content"]))])
    assert read_folder_contents(tmp_path / "lake") == contents_before


def test_externally_landed_files_can_be_registered_in_manifest(
    make_shop, lake, tmp_path
):
    file = make_review_file("a", "03-01")
    write_files(
        tmp_path / "lake/raw",
        [file | {"path": "source=feedback/year=2026/month=03/day=01/reviews_a.json"}],
    )
    staging = make_shop(drop_files=[file]).staging
    assert [
        landing.record_as_landed(lake, staging).notes["rows"] for _ in range(2)
    ] == [1, 0]
    bronze.load_feeds(lake, [REVIEWS])
    assert read_bronze_reviews(lake) == [("a", 1)]
    assert landing.verify_landing(lake).first().verdict == "ok"


def test_verification_detects_missing_truncated_and_altered_files(land, lake, tmp_path):
    land(*(make_review_file(name, "03-01") for name in "abcd"))
    missing_path, truncated_path, altered_path, _ = sorted(
        (tmp_path / "lake/raw").rglob("*.json")
    )
    missing_path.unlink()
    truncated_path.write_bytes(b"")
    altered_path.write_bytes(altered_path.read_bytes().upper())
    results = landing.verify_landing(lake).orderBy("path").collect()
    assert [row.verdict for row in results] == [
        "missing",
        "wrong_size",
        "altered",
        "ok",
    ]


def test_read_raw_records_filters_by_date_partition_and_file_name(spark, land, lake):
    land(
        *(make_review_file(day, day) for day in ("03-01", "03-31", "04-02")),
        make_staged_file(TICKETS, [{}], "03-31"),
    )
    filtered_df = read_raw_records(
        spark, lake.raw.url, REVIEWS, date(2026, 3, 2), date(2026, 4, 1)
    )
    assert collect_sorted_rows(filtered_df.select("record_id")) == [("03-31",)]
    assert read_raw_records(spark, lake.raw.url, REVIEWS).count() == 3


def test_strict_watermark_skips_file_with_equal_timestamp(land, lake):
    for files in (
        [make_review_file("a", "03-02")],
        [make_review_file("tie", "03-02"), make_review_file("b", "03-01", "03-03")],
    ):
        land(*files)
        bronze.load_feeds(lake, [REVIEWS])
    assert read_bronze_reviews(lake) == [("a", 1), ("b", 2)]


def test_crash_between_write_and_commit_does_not_lose_or_duplicate_rows(land, lake):
    land(make_review_file("a", "03-01"))
    bronze.load_feeds(lake, [REVIEWS])
    land(make_review_file("b", "03-02"))
    assert bronze.ingest_feed(lake, REVIEWS).batch.counts["rows"] == 1
    assert read_bronze_reviews(lake) == [("a", 1)]
    land(make_review_file("c", "03-03"))
    bronze.load_feeds(lake, [REVIEWS])
    assert read_bronze_reviews(lake) == [("a", 1), ("b", 2), ("c", 2)]


def test_malformed_files_and_count_mismatches_are_quarantined_once(land, lake):
    # The truncated file is synthetic test data.
    land(make_staged_file(INVOICES, b"<Invoices><Invoice>", "03-01", "1.xml"))
    bronze.load_feeds(lake, [INVOICES])
    assert bronze.read_load_log(lake, [INVOICES.name]).isEmpty()
    land(
        make_staged_file(
            INVOICES,
            make_envelope(INVOICES, [{"invoice_number": "A"}], count=2),
            "03-02",
        )
    )
    bronze.load_feeds(lake, [INVOICES])
    table = bronze.bronze_table(lake, INVOICES.name)
    assert collect_sorted_rows(table.read_quarantine().select("reason")) == [
        ("broken_xml",),
        ("count_mismatch",),
    ]
    assert collect_sorted_rows(table.read().select("invoice_number")) == [("A",)]


def test_backfill_replaces_date_range_and_defers_unloaded_files_to_next_load(
    land, lake
):
    land(make_review_file("a", "03-01"), make_review_file("b", "03-02"))
    bronze.load_feeds(lake, [REVIEWS])
    land(make_review_file("late", "03-02", modified="03-09"))
    bronze.backfill(lake, [REVIEWS], date(2026, 3, 2), date(2026, 3, 5))
    assert read_bronze_reviews(lake) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(
        bronze.read_load_log(lake, [REVIEWS.name]).select("last_file_ts")
    ) == [(datetime(2026, 3, 2),)]
    bronze.load_feeds(lake, [REVIEWS])
    assert read_bronze_reviews(lake) == [("a", 1), ("b", 2), ("late", 3)]


def make_charge(charge_id: str | None, day: str, amount_pence: int) -> dict:
    amounts = {"amount": amount_pence, "amount_captured": amount_pence}
    return {
        "id": charge_id,
        "created": int(make_timestamp(day).timestamp()),
        "status": "succeeded",
        "currency": "gbp",
        **amounts,
    }
