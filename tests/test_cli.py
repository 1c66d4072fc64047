"""Test the CLI end to end, from raw messages to the dashboard tables."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from linkgauge.cli import main
from linkgauge.cli.commands import MONITORS
from linkgauge.cli.parser import build_parser
from linkgauge.reports.dashboard import PAGES
from linkgauge.session import session_settings, with_settings
from linkgauge.sources.serving import CatalogDatabase
from tests.build import at, payload


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the shared session and return its JSON output and exit code."""

    def run_command(*args) -> dict:
        with with_settings(spark, session_settings()):
            exit_code = main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out.splitlines()[-1]) | {
            "exit": exit_code
        }

    return run_command


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Path:
    """Build a lake with 12 closed windows each for a healthy and a slow device, and 1 for a third."""
    root = tmp_path_factory.mktemp("lake")
    lines = [payload(at(minute)) for minute in range(15)] + [
        payload(at(0), equipement_id="gone")
    ]
    lines += [
        payload(
            at(minute),
            equipement_id="slow",
            latence_ms=200 + minute,
            est_anomalie=minute != 5,
        )
        for minute in range(15)
    ]
    (root / "inbox").mkdir()
    (root / "inbox/messages.txt").write_bytes(b"\n".join([*lines, b"made-up noise"]))
    with with_settings(spark, session_settings()):
        main(
            [
                "ingest",
                "--message-folder",
                f"{root}/inbox",
                "--lake",
                str(root),
                "--once",
            ]
        )
    return root


def test_refresh_steps_run_individually(spark, run, lake):
    assert run("gold", "--lake", lake)["clients"] == 1
    assert run("outliers", "--lake", lake) == {
        "windows": 25,
        "flagged_windows": 2,
        "exit": 0,
    }
    assert run("forecast", "--lake", lake)["alerting_rows"] == 30
    assert (
        run("forecast", "--lake", lake, "--limit", "latency:above:10")["alerting_rows"]
        == 60
    )
    database = CatalogDatabase.in_scratch(spark).name
    assert (
        run("publish", "--lake", lake, "--database", database)["total"]
        == 25 + 1 + 25 + 60
    )


def test_refresh_writes_to_a_separate_lake(spark, run, lake, tmp_path):
    database = CatalogDatabase.in_scratch(spark).name
    location_args = [
        "--lake",
        tmp_path,
        "--silver",
        lake / "silver/kpi-windows",
        "--database",
        database,
    ]
    audit = run("refresh", *location_args, "--run-time", "2025-03-18T01:00:00")
    assert audit["ml_predictions"] == {"rows": 60, "flagged": 30}
    timestamps = spark.table(f"{database}.gold_resume_client").toArrow()["computed_at"]
    assert timestamps.to_pylist() == [at(60)]


@pytest.mark.parametrize("command", ["gold", "outliers", "forecast", "save-models"])
def test_full_overwrite_commands_reject_since_option(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--lake", "x", "--since", "2025-03-19"])


def test_dashboard_reads_tables_published_by_refresh(spark, run, lake, tmp_path):
    serving_args = ["--serving-folder", tmp_path / "served"]
    run(
        "refresh",
        "--lake",
        tmp_path,
        "--silver",
        lake / "silver/kpi-windows",
        *serving_args,
    )
    report_args = [*serving_args, "--client", "c", "--metric", "throughput"]
    row_counts = {
        page: run("report", page, *report_args, "--save", tmp_path / page)
        for page in PAGES
    }
    assert (row_counts["overview"]["clients"], row_counts["anomalies"]["scatter"]) == (
        1,
        25,
    )
    assert row_counts["devices"] == {
        "report": 3,
        "observed": 25,
        "forecast": 60,
        "exit": 0,
    }
    series_df = spark.read.parquet(str(tmp_path / "supervision/series"))
    assert {value for (value,) in series_df.select("metric_value").collect()} == {100.0}
    assert (
        run("report", "supervision", *serving_args, "--client", "unknown")["devices"]
        == 0
    )
    assert run("describe", "--lake", lake) == {"profile": 5, "preview": 10, "exit": 0}


def test_maintenance_commands(run, lake):
    assert run("backfill", "--lake", lake)["windows"] == 31
    for _ in range(2):
        assert run("repair", "--lake", lake) == {"kept": 25, "inserted": 6, "exit": 0}
    assert run("compact", "--lake", lake) == {
        "rows_before": 25,
        "rows_after": 25,
        "exit": 0,
    }
    assert run("rollups", "--lake", lake) == {"hour": 3, "day": 3, "exit": 0}


def test_retention_archives_old_windows_as_of_current_date(run, lake, tmp_path):
    result = run("retire", "--lake", tmp_path, "--silver", lake / "silver/kpi-windows")
    assert result == {"kept_count": 0, "archived_count": 25, "exit": 0}


def test_replayed_messages_can_be_ingested_again(run, lake, tmp_path):
    folder_args = ["--message-folder", tmp_path / "replayed"]
    assert run("replay", "--lake", lake, *folder_args)["messages"] == 32
    assert run("catch-up", "--lake", tmp_path, *folder_args)["clients"] == 1
    assert Path(
        run("quarantine", "--lake", tmp_path, *folder_args, "--once")["quarantine"]
    ).exists()


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_stream_from_stored_layers(spark, run, lake, name):
    if name == "outlying-windows":
        run("save-models", "--lake", lake)
    table_path = run("monitor", name, "--lake", lake, "--once", "--cutoff", 0.5)[
        "table"
    ]
    assert not spark.read.parquet(table_path).isEmpty()


def test_freshness_check_fails_on_missing_or_stale_data(run, lake, awkward_dir):
    def check_freshness(*args) -> tuple:
        result = run("check-freshness", *args)
        return result["status"], result["exit"]

    assert check_freshness(
        "silver", "--folder", lake / "silver", "--run-time", at(0)
    ) == ("fresh", 0)
    assert check_freshness("gold", "--folder", lake / "absent") == ("missing", 1)
    assert check_freshness(
        "gold", "--listing", f"{awkward_dir}/store_objects.parquet"
    ) == ("stale", 1)


def test_named_query_can_be_saved(spark, run, awkward_dir, tmp_path):
    assert (
        run("query", "silver_preview", awkward_dir, "--save", tmp_path / "out")["rows"]
        == 10
    )


def test_live_job_defaults():
    options = build_parser().parse_args(
        ["live", "--topic", "broker:9092", "kpis", "--lake", "x"]
    )
    assert options.format == "delta"
    assert (options.trigger, options.watermark) == ("30 seconds", "2 minutes")


def test_malformed_limit_is_rejected():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["forecast", "--lake", "x", "--limit", "latency:over:1"]
        )
