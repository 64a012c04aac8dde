"""Tests for streaming jobs across micro-batch boundaries and restarts."""

import re
import threading
import time

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    make_timestamp,
    make_message,
    make_parquet_file,
    make_staged_file,
)
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tillflow.operators.schemas import create_literal_df
from tillflow.plans import streams, streams_sql
from tillflow.sources import connectors
from tillflow.sources.feeds import PARTNER_DROPS
from tillflow.sources.tables import schema_of
from tillflow.storage.table import Table
from tillflow.streaming import runner


class StreamHarness:
    """A Parquet streaming source that tests write to one batch at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema_of(table)
        folder.mkdir()
        self.stream = spark.readStream.schema(self.schema).parquet(self.folder)

    def send(self, *rows: dict) -> None:
        values = [[row.get(name) for name in self.schema.names] for row in rows]
        create_literal_df(self.spark, values, self.schema.toDDL()).write.mode(
            "append"
        ).parquet(self.folder)


@pytest.fixture
def feeder(spark, tmp_path):
    return lambda table: StreamHarness(spark, tmp_path / "inbox", table)


def make_click(
    message_no: int,
    received_at: str,
    event_time: str,
    event_id: str | None = None,
    user_id: int = 1,
) -> dict:
    event = {
        "event_id": event_id or f"e{message_no}",
        "event_ts": make_timestamp(event_time).isoformat(),
        "user_id": user_id,
    }
    return {
        "message_no": message_no,
        "received_at": make_timestamp(received_at),
        **event,
    }


def make_order_change(
    message_no: int, op: str, lsn: int, status: str | None = None, order_id: int = 1
) -> dict:
    payload = {
        "op": op,
        "source": {"lsn": lsn},
        "before" if op == "d" else "after": {
            "order_id": order_id,
            "order_status": status,
        },
    }
    return make_message(message_no, "05-02", "postgres.public.orders", payload)


ARCHIVE_JOBS = {
    streams.stream_land_clickstream: (
        "clickstream",
        streams_sql.STREAM_LAND_CLICKSTREAM,
    ),
    streams.stream_dedup_clicks: ("clickstream", streams_sql.STREAM_DEDUP_CLICKS),
    streams.stream_click_sessions: ("clickstream", streams_sql.STREAM_CLICK_SESSIONS),
    streams.stream_sensor_alerts: ("sensor_readings", streams_sql.STREAM_SENSOR_ALERTS),
    streams.stream_sensor_windows: (
        "sensor_readings",
        streams_sql.STREAM_SENSOR_WINDOWS,
    ),
    streams.stream_land_changes: ("topic_messages", streams_sql.STREAM_LAND_CHANGES),
    streams.stream_order_events: ("topic_messages", streams_sql.STREAM_ORDER_EVENTS),
    streams.stream_sync_orders: ("topic_messages", streams_sql.STREAM_SYNC_ORDERS),
    streams.stream_service_errors: (
        "topic_messages",
        streams_sql.STREAM_SERVICE_ERRORS,
    ),
}


def remove_last_commits(lake_dir) -> None:
    """Delete each query's last checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in lake_dir.glob("checkpoints/**/commits"):
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def test_watched_files_of_any_name_and_size_load_exactly_once_across_restarts(
    spark, make_shop, lake, tmp_path
):
    sale_content = make_parquet_file([{"sale_id": "1"}])
    initial_files = [
        make_staged_file(PARTNER_DROPS, sale_content, name="_b.parquet"),
        make_staged_file(PARTNER_DROPS, b"", name="empty.avro"),
    ]
    late_files = [
        make_staged_file(PARTNER_DROPS, sale_content, "03-01", "old_folder.parquet")
    ]
    streams.stream_partner_files(spark, make_shop(drop_files=initial_files))
    remove_last_commits(tmp_path / "lake")
    for _ in range(2):
        loaded_df = streams.stream_partner_files(
            spark, make_shop(drop_files=initial_files + late_files)
        )
    assert_same_rows(
        loaded_df.select("path", "rows_loaded"),
        [(initial_files[0]["path"], 1), (late_files[0]["path"], 1)],
    )
    assert collect_sorted_rows(
        lake.table("bronze/partner_drops_watched").read_quarantine().select("reason")
    ) == [("broken_avro",)]


def test_shuffle_partitions_scale_with_archive_size_up_to_session_setting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "ARCHIVE_BYTES_PER_PARTITION", 10)
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    archive = tmp_path / "archive"
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    for bytes_per_core, partitions_per_core in ((0, 5), (1, 1), (25, 3), (900, 5)):
        archive.write_bytes(bytes(bytes_per_core * cores))
        with runner.sized_for_archive(session, str(archive)):
            assert session.conf.get("spark.sql.shuffle.partitions") == str(
                partitions_per_core * cores
            )


def test_kafka_rows_are_parsed_into_typed_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [
        (
            b"k",
            b'{"reading": 21, "ts_ms": "soon"}',
            "iot",
            2,
            1,
            make_timestamp("03-10"),
        ),
        (None, None, "iot", 1, 2, make_timestamp("03-10")),
    ]
    parsed_df = connectors.parse_messages(
        connectors.convert_kafka_rows(create_literal_df(spark, rows, schema)),
        "sensor_readings",
    )
    assert (
        parsed_df.schema.simpleString() == schema_of("sensor_readings").simpleString()
    )
    assert_same_rows(
        parsed_df.select("message_no", "reading", "ts_ms"),
        [(65538, 21.0, None), (131073, None, None)],
    )
