"""Tests for multi-stage builds and the CLI."""

import pytest

from roadtally.cli import discover_jobs, main
from roadtally.marts import tables
from tests.support import run_sql


def test_failed_refresh_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["refresh", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "stage load_raw_layer failed: no file of kind 'annual'" in caplog.text


def test_cli_runs_job_and_shows_output_table(spark, small_dir, warehouse, capsys):
    assert (
        main(
            [
                "run",
                "canton_deep_dive",
                small_dir,
                "--destination",
                warehouse.root,
                "--canton",
                "GE",
            ]
        )
        == 0
    )
    assert (
        main(["show", warehouse.root])
        == main(["show", warehouse.root, tables.DEEP_DIVE_TABLE])
        == 0
    )
    assert (
        main(
            [
                "sql",
                warehouse.root,
                f"SELECT concat(count(*) div 12, ' stations') FROM {tables.DEEP_DIVE_TABLE}",
            ]
        )
        == 0
    )
    assert main(["show", warehouse.root, "mart.absent"]) == 1

    query = "SELECT DISTINCT station_id FROM annual_results WHERE canton = 'GE' AND metric_type = 'ADT'"
    output = capsys.readouterr().out
    assert f"|{run_sql(query, small_dir).num_rows} stations" in output
    assert "month_busy_rank: long" in output


@pytest.mark.parametrize(
    "command", [["refresh"], ["run"], ["run", "features_as_of_cutoff"]]
)
def test_help_is_printed(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: roadtally" in capsys.readouterr().out


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
