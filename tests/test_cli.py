"""End-to-end CLI tests covering feed ingestion, mart builds and ad hoc SQL."""

from __future__ import annotations

import pytest

from roomtally.cli import main
from tests.records import booking, click, event, impression, message
from tests.support import NOON, assert_rows, append_records


@pytest.fixture
def data_dir(spark, tmp_path):
    append_records(tmp_path, "bookings", [booking("b1")])
    append_records(tmp_path, "ad_impressions", [impression("i1")])
    append_records(tmp_path, "ad_clicks", [click("c1", "i1", "b2")])
    metadata = {"feed_id": 1, "delivered_at": NOON}
    append_records(
        tmp_path, "booking_feed", [booking("b2", "250", room_type="Tent", **metadata)]
    )
    append_records(tmp_path, "ad_feed_lines", [])
    append_records(tmp_path, "booking_events", [message(1, NOON, event())])
    return str(tmp_path)


def test_load_and_daily_commands_build_queryable_marts(spark, data_dir, capsys):
    raw_dir, marts_dir, result_dir = (
        f"{data_dir}/{name}" for name in ("raw", "marts", "result")
    )
    assert main(["load", "--input", data_dir, "--output", raw_dir]) == 0

    daily_args = ["daily", "--input", raw_dir, "--output", marts_dir]
    assert main(daily_args) == 1
    assert "skipped" in capsys.readouterr().out
    assert main([*daily_args, "--warn-only", "--fact", "late"]) == 0

    query = "SELECT revenue, (SELECT count(*) FROM stg_bookings) AS n FROM fct_ad_performance"
    assert (
        main(["sql", query, "--input", raw_dir, marts_dir, "--output", result_dir]) == 0
    )
    assert_rows(spark.read.parquet(result_dir), [(250, 2)])


def test_lists_and_runs_jobs_by_name(data_dir, capsys):
    main(["jobs"])
    assert "partner_ctr_roas" in capsys.readouterr().out
    main(["run", "slugify_names", "--input", data_dir])
    assert "harbour_inn" in capsys.readouterr().out


def test_parses_job_settings_using_default_value_types(spark, data_dir):
    range_args = [
        "--set",
        "start=2024-01-10T12:00",
        "--set",
        "end=2024-01-10T15:00+01:00",
    ]
    main(
        [
            "run",
            "date_spine_fill",
            "--input",
            data_dir,
            "--output",
            f"{data_dir}/out",
            *range_args,
        ]
    )
    periods_df = spark.read.parquet(f"{data_dir}/out").select("grain", "impressions")
    assert_rows(periods_df, [("hour", 1), ("hour", 0), ("day", 1), ("month", 1)])


@pytest.mark.parametrize("setting", ["day=soon", "week=2024-03-01"])
def test_rejects_invalid_setting(data_dir, capsys, setting):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "warehouse_refresh_day", "--input", data_dir, "--set", setting])
    assert setting.partition("=")[0] in capsys.readouterr().err


def test_lists_superseded_table_version_as_unused(data_dir, capsys):
    for _ in range(2):
        main(
            ["run", "dim_hotels", "--input", data_dir, "--output", f"{data_dir}/marts"]
        )
    capsys.readouterr()
    main(["unused", f"{data_dir}/marts"])
    assert capsys.readouterr().out.startswith(f"{data_dir}/marts/dim_hotels/write=v1-")


def test_runs_only_selected_services(data_dir, capsys):
    main(
        [
            "services",
            "--input",
            data_dir,
            "--output",
            data_dir,
            "--only",
            "analytics-service",
        ]
    )
    stdout = capsys.readouterr().out
    assert "analytics-service" in stdout and "warehouse-service" not in stdout


@pytest.mark.parametrize("command", [["daily"], ["run", "dim_hotels"]])
def test_reports_missing_input_without_stack_trace(spark, tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--input", str(tmp_path), "--output", str(tmp_path / "marts")])
    assert "bookings.parquet" in capsys.readouterr().err
