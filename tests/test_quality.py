"""Test gap analysis, station notes and the data quality report on small, hand-checkable datasets."""

from datetime import date

import pytest

from roadtally.marts import staging, tables
from roadtally.quality import gaps, jobs, profile, reconciliation
from roadtally.sources.warehouse import MissingTableError, Warehouse
from tests.samples import note, station, table, make_monthly_readings


def test_outage_periods_merge_overlapping_and_adjacent_intervals_only(spark):
    notes = [
        *[note(1, "01.01.2025", "31.01.2025")] * 2,
        note(1, "05.01.2025", "06.01.2025"),
        note(1, "01.02.2025", "10.02.2025", "Winter closing"),
        note(1, "12.02.2025", "12.02.2025"),
        note(1, "29.02.2025", "01.03.2025"),
    ]
    assert sorted(
        gaps.outage_periods(table(spark, "station_notes", notes)).collect()
    ) == [
        (1, date(2025, 1, 1), date(2025, 2, 10), 41, 3, True),
        (1, date(2025, 2, 12), date(2025, 2, 12), 1, 1, False),
    ]


def test_day_covered_by_multiple_notes_is_counted_once(spark):
    readings_df = staging.station_readings(
        table(
            spark,
            "annual_results",
            [station(1, make_monthly_readings(m1=None, m2=None, m3=None))],
        )
    )
    notes = [
        note(1, "01.12.2024", "10.01.2025", "Winter closing"),
        note(1, "05.01.2025", "03.02.2025"),
    ]
    causes_df = gaps.classify_missing_months(
        readings_df, table(spark, "station_notes", notes)
    )
    assert sorted(causes_df.select("month_num", "covered_days", "cause").collect()) == [
        (1, 31, "winter closing"),
        (2, 3, "noted outage"),
        (3, 0, "unexplained"),
    ]


def test_winter_closure_runs_wrap_around_year_boundary(spark):
    rows = [
        station(1, make_monthly_readings(m12=None, m1=None, m2=None)),
        station(2, make_monthly_readings(m11=None, m12=None, m2=None, m3=None)),
    ]
    runs_df = gaps.find_winter_closure_runs(
        table(spark, "annual_results", rows), table(spark, "station_notes", [])
    )
    assert runs_df.collect() == [(1, "VD", 12, 3, 7, False)]


def test_only_interior_gaps_of_open_roads_are_interpolated(spark):
    annual_df = table(
        spark,
        "annual_results",
        [
            station(station_id, make_monthly_readings(m1=None, m4=None, m5=None))
            for station_id in (1, 2)
        ],
    )
    filled_df = gaps.interpolate_missing_months(
        annual_df, table(spark, "station_notes", [note(2, None, None, "winter")])
    )
    assert sorted(filled_df.filter("value_source != 'measured'").collect()) == [
        (1, 1, None, "missing"),
        (1, 4, 400.0, "interpolated"),
        (1, 5, 500.0, "interpolated"),
        *((2, month, None, "missing") for month in (1, 4, 5)),
    ]


def test_annual_average_tolerance_is_one_percent_or_one_vehicle(spark):
    published = {
        1: (1000.0, 1010.0),
        2: (1000.0, 1011.0),
        3: (10.0, 11.0),
        4: (10.0, 8.0),
        5: (10.0, None),
    }
    rows = [
        station(station_id, [monthly_value] * 12, annual_avg=annual_avg)
        for station_id, (monthly_value, annual_avg) in published.items()
    ]
    findings = reconciliation.find_annual_average_discrepancies(
        table(spark, "annual_results", rows)
    ).collect()
    assert {row.station_id: row.finding for row in findings} == {
        2: "mismatch",
        4: "mismatch",
        5: "not published",
    }


def test_profile_reports_actual_columns_under_schema_drift(spark):
    drifted_df = spark.sql(
        "VALUES (1, 0.0D, DATE '2025-01-01'), (1, -0.0D, NULL) AS t(station_id, `adt 01`, loaded)"
    )
    assert profile.profile_columns("t", drifted_df).orderBy(
        "ordinal_position"
    ).collect() == [
        ("t", "station_id", 1, "int", 2, 0, 1),
        ("t", "adt 01", 2, "double", 2, 0, 1),
        ("t", "loaded", 3, "date", 2, 1, 1),
    ]


def test_report_requires_staging_tables_and_writes_nine_tables_without_modifying_inputs(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse.open(spark, str(tmp_path), small_dir)
    with pytest.raises(MissingTableError, match=tables.MONTHLY_TABLE):
        jobs.data_quality_report(spark, small_dir, warehouse.root)
    tables.build_stations(warehouse)
    tables.build_monthly(warehouse)
    staged_versions = {name: warehouse.current(name) for name in warehouse.names()}

    jobs.data_quality_report(spark, small_dir, warehouse.root)
    assert sum(name.startswith("quality.") for name in warehouse.names()) == 9
    assert {
        name: warehouse.current(name) for name in staged_versions
    } == staged_versions
