"""Test the report and export stages and the forecast datasets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtally.marts import tables
from roadtally.reports import jobs
from roadtally.sources.warehouse import MissingTableError, Warehouse
from tests.brute_force import predict_least_squares
from tests.support import collect_by_key, run_sql


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    """Return a warehouse with staging tables and marts, an empty deep-dive table and no models."""
    warehouse = Warehouse.open(
        spark, str(tmp_path_factory.mktemp("built")), awkward_dir
    )
    for build in (
        tables.build_stations,
        tables.build_monthly,
        tables.build_features,
        tables.build_region_summary,
    ):
        build(warehouse)
    tables.build_deep_dive(warehouse, canton="no such canton")
    return warehouse


def busiest(data_dir: str, cantons: str, limit: int) -> list[int]:
    query = f"""
        SELECT station_id FROM (SELECT DISTINCT * FROM annual_results)
        WHERE metric_type = 'ADT' AND canton IN ({cantons}) AND list_count([*COLUMNS('^adt_0')]) >= 7
        ORDER BY annual_avg DESC NULLS LAST, station_id"""
    return run_sql(query, data_dir)["station_id"].to_pylist()[:limit]


@pytest.mark.parametrize("job", [jobs.historical_report, jobs.export_dashboard_tables])
def test_stage_fails_without_staging_tables(spark, small_dir, warehouse, job):
    with pytest.raises(MissingTableError, match="staging.stg_stations"):
        job(spark, small_dir, warehouse.root)
    assert warehouse.names() == []


def test_single_export_requires_only_the_stored_table(spark, built, tmp_path):
    assert jobs.export_stations(
        spark, str(tmp_path), built.root
    ).count() == built.row_count(tables.STATIONS_TABLE)


def test_export_is_empty_when_predictions_are_missing(spark, small_dir, warehouse):
    exported_df = jobs.export_predictions(spark, small_dir, warehouse.root)
    assert (exported_df.count(), len(exported_df.columns), warehouse.names()) == (
        0,
        14,
        [],
    )


def test_top_station_forecasts_use_models_trained_on_all_cantons(
    spark, small_dir, features
):
    rankings = (
        jobs.top_station_forecasts(spark, small_dir)
        .toPandas()
        .sort_values(["list_name", "list_position"])
    )
    station_ids = busiest(
        small_dir, "'VD', 'GE', 'NE', 'FR', 'JU', 'VS'", 20
    ) + busiest(small_dir, "'VD'", 5)
    assert rankings.station_id.tolist() == station_ids
    assert rankings.list_position.tolist() == [*range(1, 21), *range(1, 6)]
    stations = features.toPandas().set_index("station_id")
    assert (
        rankings.pred_nov.tolist()
        == predict_least_squares(stations, "adt_nov", stations.loc[station_ids])
        .round()
        .tolist()
    )


def test_timeline_switches_to_forecasts_in_october(spark, small_dir, features):
    stations = features.toPandas().set_index("station_id")
    timeline = collect_by_key(
        jobs.forecast_timeline(spark, small_dir), "station_id", "month_num"
    )
    station_ids = busiest(small_dir, "'VD'", 4)
    assert set(timeline) == {
        (station_id, month) for station_id in station_ids for month in range(1, 13)
    }
    for station_id, october_forecast in zip(
        station_ids,
        predict_least_squares(stations, "adt_oct", stations.loc[station_ids]).round(),
    ):
        assert timeline[station_id, 9][3:] == (
            "actual",
            stations.adt_sep[station_id],
            None,
        )
        assert timeline[station_id, 10][3:] == (
            "predicted",
            stations.adt_oct[station_id],
            october_forecast,
        )
