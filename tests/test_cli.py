"""Tests for the command-line interface."""

import inspect

import pytest

from gatesight import cli
from gatesight.sources import feeds
from gatesight.sources.tables import read_feeds, table_path
from gatesight.streaming.monitors import FailedSignIns
from tests.support import assert_same_rows, run_duckdb_query, column, collect_records

COMMANDS = cli.BATCH_COMMANDS | cli.LIVE_COMMANDS


@pytest.mark.parametrize("command", COMMANDS)
def test_help_lists_required_arguments(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    _, *parameters = inspect.signature(COMMANDS[command]).parameters.values()
    help_text = capsys.readouterr().out
    assert all(
        param.name in help_text for param in parameters if param.default is param.empty
    )


def test_detect_then_investigate(spark, awkward_dir, tmp_path, capsys):
    options = [
        "--tree-count",
        "5",
        "--sample-size",
        "32",
        "--seed",
        "3",
        "--contamination",
        "0.25",
    ]
    cli.main(
        ["detect", table_path(awkward_dir, "feature_rows"), str(tmp_path), *options]
    )
    assert "precision_rate" in capsys.readouterr().out
    (settings,) = collect_records(
        spark.read.parquet(str(tmp_path / "model" / "settings"))
    )
    assert (settings["tree_count"], settings["sample_size"], settings["seed"]) == (
        5,
        32,
        3,
    )

    cli.main(
        [
            "investigate",
            str(tmp_path / "scored"),
            str(tmp_path),
            "--flagged-only",
            "--source",
            "vpn",
        ]
    )
    scored = collect_records(spark.read.parquet(str(tmp_path / "scored")), "event_id")
    flagged = [row for row in scored if row["predicted_anomaly"]]
    assert len(flagged) / len(scored) == pytest.approx(0.25, abs=0.03)
    for table in ("findings", "explanations"):
        event_ids = column(
            spark.read.parquet(str(tmp_path / table)), "event_id", "event_id"
        )
        assert event_ids == [
            row["event_id"] for row in flagged if row["source"] == "vpn"
        ]


def test_query_command_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    cli.main(["query", "kpi_summary", awkward_dir, str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "kpi_summary")),
        run_duckdb_query("kpi_summary", awkward_dir),
    )


def test_streaming_job_processes_available_data_and_stops(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    feeds.write_csv(read_feeds(spark, awkward_dir), input_dir)
    cli.main(["live-failed-sign-ins", input_dir, output_dir])
    assert_same_rows(
        FailedSignIns(spark, input_dir, output_dir).result(),
        run_duckdb_query("stream_failed_signins", awkward_dir),
    )
