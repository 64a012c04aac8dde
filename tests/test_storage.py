"""Tests for table storage and the visibility of writes to readers."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, trim

from tests.support.comparison import assert_same_rows
from tillflow.operators.schemas import create_literal_df
from tillflow.quality.rules import repair_and_validate
from tillflow.storage import scratch


def test_staged_rows_are_invisible_until_committed(spark, lake):
    table = lake.table("test/numbers")
    table.append(spark.range(2))
    uncommitted_batch = table.stage(spark.range(5))
    assert uncommitted_batch.counts["rows"] == 5
    assert table.read().count() == 2
    table.append(spark.range(1))
    assert table.read().count() == 3
    assert len(table.unused_batches()) == 1


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, lake):
    before_df = lake.publish("test/numbers", spark.range(2))
    after_df = lake.publish("test/numbers", spark.range(5))
    assert (before_df.count(), after_df.count()) == (2, 5)


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, lake):
    table = lake.table("test/growing")
    table.append(create_literal_df(spark, [(1,)], "id int"))
    table.append(create_literal_df(spark, [("x", 2)], "note string, id int"))
    assert_same_rows(table.read(), [(1, None), (2, "x")])
    with pytest.raises(TypeError, match="id"):
        table.append(create_literal_df(spark, [("3",)], "id string"))


def test_replace_partitions_preserves_other_partitions(spark, lake):
    day1, day2, day3 = (date(2026, 3, day) for day in (1, 2, 3))
    table = lake.table("test/days")
    schema = "day date, value string"
    lake.publish(
        "test/days",
        create_literal_df(
            spark, [(day, "old") for day in (day1, day2, day3, None)], schema
        ),
        ["day"],
    )
    batch = table.stage(
        create_literal_df(spark, [(day1, "new"), (None, "new")], schema),
        partition_by=["day"],
    )
    table.replace_partitions(batch, [str(day1), str(day2), ""])
    assert_same_rows(table.read(), [(day1, "new"), (day3, "old"), (None, "new")])


def test_rejected_rows_are_quarantined_with_original_payload(spark, lake):
    df = create_literal_df(spark, [(" a",), (" b",), (" b",)], "name string")
    lake.publish_checked(
        "test/names",
        repair_and_validate(df, {"name": trim("name")}, {"is_a": col("name") == "a"}),
    )
    table = lake.table("test/names")
    assert_same_rows(table.read(), [("b",), ("b",)])
    (rejected,) = table.read_quarantine().collect()
    assert (rejected.reason, rejected.payload) == ("is_a", '{"name":" a"}')
    assert rejected.rejected_at is not None
    assert table.head().notes == {"rows": 2, "rejected": 1, "failed": 1}


def test_incremental_read_returns_only_new_batches_and_compaction_preserves_rows_and_state(
    spark, lake
):
    table = lake.table("test/numbers")
    for start in (0, 3):
        table.append(spark.range(start, start + 3), {"position": start})
    incremental_df, last_batch = table.read_since(1)
    assert (incremental_df.count(), last_batch) == (3, 2)
    entry = table.compact()
    assert (entry.first_batch, entry.last_batch, entry.state) == (3, 3, {"position": 3})
    assert_same_rows(table.read(), [(i,) for i in range(6)])


def test_journal_finds_latest_entry_and_rejects_conflicting_write(lake):
    for entry_no in range(1, 12):
        assert len(lake.journal("test")) == entry_no - 1
        lake.journal("test").write(entry_no, {"number": entry_no})
    assert lake.journal("test").entries(after=9) == [{"number": 10}, {"number": 11}]
    with pytest.raises(FileExistsError):
        lake.journal("test").write(11, {})


def test_corrupt_journal_entry_raises_instead_of_resetting_progress(lake, tmp_path):
    lake.journal("test").write(1, {})
    # Simulate a corrupt journal entry.
    (tmp_path / "lake/journals/test/0000000002.json").write_text("{")
    with pytest.raises(ValueError):
        lake.journal("test").last()


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, str(tmp_path))
    files = scratch.materialize(session.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(tmp_path) for file in files
    )


def test_delete_materialized_removes_only_materialized_results(spark, lake):
    materialized_df = scratch.materialize(spark.range(3))
    published_df = lake.publish("test/numbers", spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (materialized_df, published_df)
    ]
    scratch.delete_materialized(materialized_df)
    scratch.delete_materialized(published_df)
    assert [file.exists() for file in files] == [False, True]


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR_KEY, "")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.materialize(session.range(3)).count() == 3
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
