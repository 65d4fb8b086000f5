"""Tests for the business rules in staging tables and marts, using inputs small enough to verify by hand."""

import pytest

from roadtally.marts import features, health, jobs, staging, tables
from roadtally.sources.warehouse import Warehouse
from tests.samples import note, station, table, make_monthly_readings
from tests.support import assert_same_rows, collect_by_key

NULL_MONTHS = [None] * 12


@pytest.fixture
def annual(spark):
    return lambda *rows: table(spark, "annual_results", rows)


def test_station_dimension_derives_names_road_types_and_flags(spark, annual):
    annual_df = annual(
        station(1, station_name="BYPASS (AR)", road="A 9"),
        station(
            2,
            make_monthly_readings(m1=0.0, m2=None),
            station_name="A (x) B (y)",
            road="H1",
            canton="vd",
        ),
        station(3, station_name="A (x) B", road=None, canton=None),
        station(4, metric="AWT"),
    )
    notes = [
        note(2, "", "", "WINTER closing"),
        note(2, "", "", "estimated"),
        note(3, "", ""),
    ]
    stations_df = staging.stations(annual_df, table(spark, "station_notes", notes))
    assert sorted(
        stations_df.drop("station_name", "canton", "road", "annual_adt").collect()
    ) == [
        (1, "BYPASS", "Motorway", True, 12, False, False, False),
        (2, "A", "National Road", False, 11, True, True, True),
        (3, "A (x) B", "Other", False, 12, True, False, False),
    ]


def test_station_view_matches_and_replaces_table(spark, awkward_dir, warehouse):
    table_df = jobs.stage_stations(spark, awkward_dir, warehouse.root)
    assert_same_rows(
        jobs.stage_stations(spark, awkward_dir, warehouse.root, as_view=True), table_df
    )
    assert spark.catalog.getTable(tables.STATIONS_TABLE).tableType == "VIEW"
    assert_same_rows(spark.table(tables.STATIONS_TABLE), table_df)
    assert_same_rows(
        Warehouse.open(spark, warehouse.root).read(tables.STATIONS_TABLE), table_df
    )


def test_fact_table_keeps_null_readings_and_drops_unknown_rows(annual):
    annual_df = annual(
        station(1, make_monthly_readings(m3=None)),
        station(1, metric="ADT Fr"),
        station(2, metric="AWT"),
    )
    rows_by_month = collect_by_key(staging.monthly_traffic(annual_df), "month_num")
    actual = {
        month: (row.month_name, row.quarter, row.season, row.adt_value)
        for month, row in rows_by_month.items()
    }
    assert len(actual) == 12
    assert actual[3] == ("March", "Q1", "Spring", None)
    assert actual[12] == ("December", "Q4", "Winter", 1200.0)


def test_feature_ratios_handle_nulls_zeros_and_rounding_ties(annual):
    flat_readings = [100.0] * 12
    annual_df = annual(
        station(1, make_monthly_readings(flat_readings, m7=150.0)),
        station(1, make_monthly_readings(flat_readings, m7=165.0), "AWT"),
        station(2, make_monthly_readings(flat_readings, m7=None)),
        station(3, make_monthly_readings(flat_readings, m1=None), canton="SH"),
        station(4, make_monthly_readings(flat_readings, m1=0.0), canton="ZZ"),
        station(
            5,
            make_monthly_readings(
                flat_readings, m1=2000.0, m7=2001.0, m8=None, m9=None
            ),
        ),
        station(6, make_monthly_readings(flat_readings, m1=None, m2=None, m3=None)),
    )
    columns = [
        "station_id",
        *features.ENGINEERED_FEATURES[:4],
        "canton_code",
        "trough_month_adt",
    ]
    assert sorted(features.feature_matrix(annual_df).select(columns).collect()) == [
        (1, 1.5, 1.1, 0.0, 0.947, 1, 100.0),
        (2, 0.0, None, None, 1.0, 1, 100.0),
        (3, None, 0.0, 0.0, 0.0, 18, 100.0),
        (4, None, 0.0, 0.0, 0.0, 0, 0.0),
        (5, 1.001, 0.0, 0.0, 3.11, 1, 100.0),
    ]


def test_hgv_share_falls_back_to_class_bulletin_when_provided(annual):
    annual_df = annual(
        station(1), station(2), station(2, [7.0] * 12, "ADT HGV"), station(3)
    )
    classes_df = annual(
        station(1, [70.0] * 12, "ADT HGV"), station(2, [70.0] * 12, "ADT HGV")
    )
    hgv_share_df = features.feature_matrix(annual_df, classes_df).select(
        "station_id", "hgv_pct_jul"
    )
    assert dict(hgv_share_df.collect()) == {1: 10.0, 2: 1.0, 3: 0.0}


def test_health_score_penalizes_unexplained_gaps_but_not_planned_closures(
    spark, annual
):
    first_quarter_missing = make_monthly_readings(m1=None, m2=None, m3=None)
    annual_df = annual(
        station(1),
        *(station(n, first_quarter_missing) for n in (2, 3, 4)),
        station(5, [7.0] * 12)
    )
    notes = [
        note(2, "01.01.2025", "31.03.2025", "Winter closing"),
        note(3, "01.01.2025", "31.03.2025"),
    ]
    health_df = health.station_health(
        staging.station_readings(annual_df), table(spark, "station_notes", notes)
    )
    assert sorted(
        health_df.select(
            "station_id", "health_score", "health_rating", "maintenance_action"
        ).collect()
    ) == [
        (1, 100.0, "good", "none"),
        (2, 100.0, "good", "none"),
        (3, 81.3, "fair", "confirm repair"),
        (4, 75.0, "poor", "inspect on site"),
        (5, 0.0, "critical", "replace counter"),
    ]
