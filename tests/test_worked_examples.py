"""Hand-computed examples covering ties, nulls and edge cases for each job. All data is synthetic."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from roadtally.cli import discover_jobs, main
from roadtally.sources.schemas import INPUT_TABLES
from tests.samples import (
    HEADER,
    TITLE_LINES,
    make_file_entry,
    make_forecast,
    lines,
    make_message,
    station,
    table,
    make_monthly_readings,
)
from tests.support import collect_by_key


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job, forwarding any other keyword arguments."""

    def run_job(job_name: str, **kwargs):
        for name in INPUT_TABLES.keys() & kwargs.keys():
            pq.write_table(
                table(spark, name, kwargs.pop(name)).toArrow(),
                tmp_path / f"{name}.parquet",
            )
        return discover_jobs()[job_name](spark, str(tmp_path), **kwargs)

    return run_job


def bulletins(*files: list[str], days: list[int] | None = None) -> dict:
    """Build input tables for one office's annual bulletins, with file IDs from 1. Pass each file's lines starting at its header."""
    file_entries = [
        make_file_entry(file_id, "annual", day)
        for file_id, day in enumerate(days or range(len(files)), start=1)
    ]
    line_rows = [
        line
        for file_id, file_lines in enumerate(files, start=1)
        for line in lines(file_id, [*TITLE_LINES, *file_lines])
    ]
    return {"bulletin_files": file_entries, "bulletin_lines": line_rows}


def collect_row_set(df, *columns: str) -> set[tuple]:
    return set(map(tuple, df.select(*columns or "*").collect()))


def test_preview_includes_values_with_blank_headers(run):
    preview_df = run(
        "bulletin_preview",
        **bulletins([",,,,,,01,,03", ',,,,,,10,20,"3,0",,"a ""b"""']),
    )
    expected = {(7, "01", "10"), (8, None, "20"), (9, "03", "3,0"), (11, None, 'a "b"')}
    assert collect_row_set(preview_df, "cell_no", "title", "first_value") == expected


def test_wide_header_does_not_affect_other_files(run):
    wide_file = [
        "Nr.,,,,," + ",x" * 1000 + ",01",
        "1,A,,VD,A 1,ADT" + "," * 1000 + ',"1,234" ',
    ]
    ingested_df = run(
        "ingest_bulletins", **bulletins(wide_file, [HEADER, "2,B,,VD,A 1,ADT,5"])
    )
    assert collect_row_set(ingested_df, "station_id", "adt_01", "adt_02") == {
        (1, 1234.0, None),
        (2, 5.0, None),
    }


def test_header_check_reports_status_per_file(run):
    tables = bulletins([HEADER], ["01,,,,,, MAI ,2031,Year,february"], [])
    tables["bulletin_files"].append(make_file_entry(4, "classes"))
    assert {
        file_id: row[2:]
        for file_id, row in collect_by_key(
            run("bulletin_header_check", **tables), "file_id"
        ).items()
    } == {
        1: (6, "ok", [], 19),
        2: (6, "incomplete", [1, 3, 4, *range(6, 13)], 8),
        3: (5, "no_header", None, None),
        4: (0, "missing", None, None),
    }


def test_quarantine_reports_invalid_station_ids_and_values(run):
    data_lines = [
        ",,,,,ADT,x",
        "012a,A,,,,ADT,x",
        ",,,,,,x",
        '7,B,,,,ADT,-,,"7,100*", N/A ' + ",1" * 9 + ",untitled",
    ]
    assert collect_row_set(
        run("bulletin_quarantine", **bulletins([HEADER, *data_lines])).drop("file_id")
    ) == {
        (7, "station_id", "bad_station_number", None),
        (8, "station_id", "bad_station_number", "012a"),
        (10, "adt_03", "bad_value", "7,100*"),
        (10, "adt_04", "bad_value", "N/A"),
    }


def test_edition_changes_skip_empty_and_duplicate_files(run):
    revised_file = [HEADER, "1,A,,VD,A 1,ADT,9,9,9", ",,,,,ADT,1,,4"]
    changes_df = run(
        "bulletin_edition_changes",
        **bulletins(
            [HEADER, "1,A,,VD,A 1,ADT,0,2"], [HEADER], revised_file, revised_file
        ),
    )
    assert collect_row_set(
        changes_df,
        "file_id",
        "previous_file_id",
        "month_num",
        "old_value",
        "new_value",
        "change_type",
    ) == {
        (3, 1, 1, 0.0, 1.0, "revised"),
        (3, 1, 2, 2.0, None, "removed"),
        (3, 1, 3, None, 4.0, "added"),
    }


def test_revision_history_skips_unchanged_values_and_breaks_timestamp_ties(run):
    readings = [
        (1, 5.0, 0),
        (1, 5.0, 0),
        (2, 9.0, 1),
        (3, 5.0, 1),
        (4, None, 2),
        (5, None, 3),
        (6, 5.0, 4),
    ]
    history_df = run(
        "feed_revision_history",
        monthly_feed=[
            make_message(reading_id, 1, value, day)
            for reading_id, value, day in readings
        ],
    )
    days_valid_expr = "datediff(valid_until, valid_from)"
    versions_df = history_df.selectExpr(
        "version_no", "adt_value", "reading_id", days_valid_expr, "is_current"
    )
    assert collect_row_set(versions_df) == {
        (1, 5.0, 1, 2, False),
        (2, None, 4, 2, False),
        (3, 5.0, 6, None, True),
    }


def test_rollup_distinguishes_null_canton_from_grand_total(run):
    rows = [
        station(1, [10.0] * 12),
        station(1, [10.0] * 12),
        station(2, make_monthly_readings([40.0] * 12, m1=None), canton=None),
    ]
    rows_by_group = collect_by_key(
        run("dashboard_rollup", annual_results=rows),
        "grouping_level",
        "canton",
        "road_category",
        "season",
    )
    assert len(rows_by_group) == 3 * 2 * 5
    assert rows_by_group[7, None, None, None][-5:] == (
        2,
        23,
        1,
        pytest.approx(560 / 23),
        40.0,
    )
    assert rows_by_group[3, None, None, None][-5:] == (1, 11, 1, 40.0, 40.0)
    assert rows_by_group[6, None, None, "Winter"][-5:] == (2, 5, 1, 22.0, 40.0)


def test_freight_corridors_rank_ties_equally_and_skip_empty_months(run):
    hgv_by_station = {
        1: ("A 1", 10.0),
        2: ("A 1", 10.0),
        3: ("A 2", 10.0),
        4: ("H 1", 1.0),
        5: (None, 50.0),
    }
    rows = [
        station(key, make_monthly_readings([100.0] * 12, m1=0.0), road=road)
        for key, (road, _) in hgv_by_station.items()
    ]
    rows += [
        station(
            key, make_monthly_readings([hgv] * 12, m2=None), "ADT HGV", road="other"
        )
        for key, (_, hgv) in hgv_by_station.items()
    ]
    expected = {
        ("A 1", 2, 20, 10.0, 1, 1),
        ("A 2", 1, 10, 10.0, 1, 3),
        ("H 1", 1, 10, 1.0, 3, 4),
    }
    assert (
        collect_row_set(run("freight_corridors", adtwithclasses=rows * 2)) == expected
    )


def test_version_comparison_uses_common_stations_and_per_version_actuals(run):
    rows = [
        make_forecast(1, 10.0, 12.0, "B"),
        make_forecast(2, 10.0, 11.0, "B"),
        make_forecast(3, 10.0, 99.0, "B"),
    ]
    rows += [
        make_forecast(1, 20.0, 18.0, "a"),
        make_forecast(2, 10.0, 15.0, "a"),
        make_forecast(3, None, 1.0, "a"),
    ]
    comparison_df = run(
        "model_version_comparison",
        past_forecasts=[*rows, rows[0], make_forecast(9, 1.0, 1.0, "c")],
    )
    assert collect_row_set(comparison_df) == {
        ("adt_oct", "B", "a", 2, 1.5, 3.5, 1, 0, 1)
    }


def test_quality_gate_export_skips_malformed_json(run):
    valid_json = json.dumps(
        {"gates": {"adt_oct": {"r2": {"value": 0.9, "pass": "True"}}}}
    )
    suffixes = [
        " \n",
        ',"x":1',
        ',"complete":true} junk',
        "}",
        f",{valid_json}",
        ',"x"] junk',
        valid_json,
    ]
    reports = [
        {"report_id": report_id, "report_json": valid_json + suffix}
        for report_id, suffix in enumerate(suffixes)
    ]
    exported_df = run("export_quality_gates", gate_reports=reports)
    assert collect_row_set(exported_df) == {
        (0, "adt_oct", "r2", "PASS", None, 0.9, "", None)
    }


def test_audit_trail_and_deployment_check(run, tmp_path, either_plan):
    cases = {
        1: (False, "01T00:00:00"),
        5: (True, "02T00:00:00.5"),
        6: (False, "02T00:00:00.5"),
    }
    cases |= {
        2: (False, "03T00:00:00"),
        7: ("True", "04T00:00:00"),
        8: (True, "30T00:00:00"),
        9: (True, "04T00:00:00Z"),
    }
    payloads = {
        key: json.dumps({"overall_pass": passed, "generated_at": f"2025-02-{day}"})
        for key, (passed, day) in cases.items()
    }
    payloads |= {10: None, 11: f"[{payloads[5]}]", 12: payloads[5] + "x"}
    reports = [
        {"report_id": key, "report_json": payload} for key, payload in payloads.items()
    ]

    audit_df = run("deployment_gate_audit", gate_reports=reports)
    assert collect_row_set(
        audit_df, "report_id", "decision", "live_report_id", "failures_in_row", "alert"
    ) == {
        (1, "block", None, 1, False),
        (5, "deploy", 5, 0, False),
        (6, "block", 5, 1, False),
        (2, "block", 5, 2, True),
        *((key, "unreadable", None, None, None) for key in range(7, 13)),
    }
    assert set(audit_df.toArrow()["live_since"].to_pylist()) == {
        None,
        datetime(2025, 2, 2, 0, 0, 0, 500_000, UTC),
    }
    assert main(["check-deployment", str(tmp_path)]) == 1
    run(
        "deployment_gate_audit",
        gate_reports=[
            report for report in reports if report["report_id"] not in (2, 6)
        ],
    )
    assert main(["check-deployment", str(tmp_path)]) == 0
