"""End-to-end CLI tests, each running a sequence of commands against a single lake."""

import pytest

from tests.support.builders import (
    make_timestamp,
    make_parquet_file,
    make_staged_file,
    write_files,
)
from tillflow import cli
from tillflow.operators.schemas import create_literal_df
from tillflow.sources.feeds import CHARGES, PARTNER_DROPS


@pytest.fixture
def run(spark, sample_dir, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns stdout, with spaces removed to ignore table padding."""

    def run_command(command: str) -> str:
        cli.main(
            [
                *command.split(),
                "--lake",
                str(tmp_path / "lake"),
                "--data",
                sample_dir("0.001"),
                "--as-of",
                "2026-05-01",
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_extracts_single_table(run, tmp_path):
    assert "|orders|50|" in run("extract database --only orders --dry-run")
    assert not (tmp_path / "lake").exists()
    assert "|orders|1|50|" in run("extract database --only orders")
    assert "|orders|2|0|" in run("extract database --only orders")
    assert "|orders|3|50|" in run("extract database --only orders --full-load")
    assert "|100|" in run("bronze --only orders")
    assert run("compact bronze/orders").count("batch_no=") == 1
    assert "|bronze|orders|100|0|" in run("show")


def test_processes_input_folder_through_all_layers(run, tmp_path):
    charge = {
        "id": "a",
        "created": int(make_timestamp("03-10").timestamp()),
        "status": "succeeded",
        "amount": 7,
        "amount_captured": 7,
    }
    files = [
        make_staged_file(CHARGES, [charge]),
        make_staged_file(CHARGES, b"", name="2.json"),
    ]
    files.append(
        make_staged_file(
            PARTNER_DROPS,
            make_parquet_file([{"sale_id": "first-sale"}]),
            name="1.parquet",
        )
    )
    folder_arg = f"--input-folder {write_files(tmp_path / 'staging', files)}"
    assert "|charges|2|0|0|2|" in run(f"land --dry-run {folder_arg}")
    assert run(f"land --feeds charges {folder_arg}").startswith("2filescopied")
    assert "charges" not in run("verify")
    assert "|succeeded|" in run("peek charges --first-day 2026-03-10")
    assert "|2026-03-10|NULL|1|7|0|7|" in run(f"revenue {folder_arg}")
    run("backfill 2026-03-01 2026-03-31 --feeds charges")
    assert "|2026-03-10|NULL|1|7|0|7|" in run(f"revenue {folder_arg}")
    assert run("show bronze/charges --quarantine").count("broken_json") == 1
    assert "|currency|NULL|NULL|NULL|1|7|" in run(
        "report revenue_summary --layer bronze"
    )
    assert "|broken|" in run(f"report audit_envelope_files {folder_arg}")
    assert "first-sale" in run(f"watch partner_drops {folder_arg}")


def test_show_displays_exported_table(run):
    assert "first_message_no" in run("export")
    assert '{"hour":"2026-' in run("show exports/clickstream")


def test_streams_process_available_data_and_stop(run):
    assert "window_start" in run("stream sensor_windows")
    assert "payment_status" in run("sync payments")


def test_sentiment_report_requires_lexicon_table(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="--lexicon"):
        run("report review_sentiment_lexicon")
    create_literal_df(spark, [("great", 1)], "word string, weight int").write.parquet(
        str(tmp_path / "lexicon")
    )
    assert "mean_score" in run(
        f"report review_sentiment_lexicon --lexicon {tmp_path / 'lexicon'}"
    )
