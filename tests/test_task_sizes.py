"""Test that task size stays bounded as the station count grows, even with few shuffle partitions configured."""

import re

import pytest

from roadtally.domain import MONTH_COLUMNS
from roadtally.marts import tables
from roadtally.ml import prediction
from roadtally.ml.bundle import Bundle
from roadtally.sources.warehouse import Warehouse
from tests.support import assert_same_rows, physical_plan

STATIONS, METRICS = 120, ("ADT", "AWT", "ADT Su")
HELD_ROWS_CONF = "spark.roadtally.heldRows"


@pytest.fixture
def network(spark, tmp_path, configure):
    """Return a warehouse of synthetic stations with every row duplicated, and set shuffle partitions to one."""
    stations_df = spark.range(2 * STATIONS, numPartitions=1).selectExpr(
        f"id % {STATIONS} AS station_id"
    )
    attribute_exprs = [
        "'Made up' AS station_name",
        "'VD' AS canton",
        "'A 1' AS road",
        f"explode(array{METRICS}) AS metric_type",
    ]
    value_exprs = (
        f"double(1 + pmod(hash(station_id, '{name}'), 900)) AS {name}"
        for name in [*MONTH_COLUMNS, "annual_avg"]
    )
    stations_df.selectExpr("*", *attribute_exprs, *value_exprs).write.parquet(
        str(tmp_path / "annual_results.parquet")
    )
    stations_df.limit(5).selectExpr("*", "'Made up' AS notes").write.parquet(
        str(tmp_path / "station_notes.parquet")
    )
    configure("spark.sql.shuffle.partitions", 1)
    return Warehouse.open(spark, str(tmp_path / "warehouse"), str(tmp_path))


@pytest.fixture
def assert_spread(network, configure):
    """Assert that with tasks capped at 1/6 of the rows, each writes under 1/3 of the stations and output is unchanged."""

    def check(build, rows: int = 2 * STATIONS * len(METRICS)) -> None:
        expected_df = build(network)
        configure(HELD_ROWS_CONF, rows // 6)
        stored_df = build(network)
        stations_per_file_df = (
            stored_df.selectExpr("input_file_name() AS file", "station_id")
            .distinct()
            .groupBy("file")
            .count()
        )
        assert max(count for _, count in stations_per_file_df.collect()) < STATIONS / 3
        assert_same_rows(stored_df, expected_df, tolerance=0)

    return check


@pytest.mark.parametrize("build", [tables.build_stations, tables.build_monthly])
def test_staging_task_size_is_bounded(assert_spread, build):
    assert_spread(build)


def test_deep_dive_task_size_is_bounded(assert_spread):
    assert_spread(tables.build_deep_dive)


def test_region_summary_aggregation_task_size_is_bounded(
    network, configure, monkeypatch
):
    expected_df = tables.build_region_summary(network)
    configure(HELD_ROWS_CONF, STATIONS)
    monkeypatch.setattr(Warehouse, "publish", lambda self, name, df: df)
    summary_df = tables.build_region_summary(network)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(station_id#\w+, (\d+)\)", physical_plan(summary_df)
    )
    assert int(num_partitions) >= 2 * len(METRICS)
    assert_same_rows(summary_df, expected_df)


def test_feature_task_size_is_bounded(assert_spread):
    assert_spread(tables.build_features)


def test_prediction_task_size_is_bounded(network, assert_spread):
    tables.build_features(network)
    Bundle({}).save(network)
    assert_spread(
        lambda warehouse: prediction.write_predictions(warehouse).drop(
            "prediction_date"
        ),
        rows=STATIONS,
    )


def test_mart_task_size_is_bounded_when_built_from_stored_facts(network, assert_spread):
    tables.build_monthly(network)
    assert_spread(tables.build_deep_dive)
