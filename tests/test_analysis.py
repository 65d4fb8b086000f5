"""Tests for analyses with no SQL equivalent, checked against brute-force references or their error bounds."""

import numpy as np
import pandas as pd
import pytest

from roadtally.analysis import jobs, seasonality
from roadtally.domain import MONTH_COLUMNS
from tests import awkward
from tests.brute_force import load_normalized_profiles, load_stations
from tests.samples import station, table, make_monthly_readings
from tests.support import collect_by_key, run_sql


def test_seasonal_factors_match_per_station_reference_fit(spark, awkward_dir):
    expected = {}
    for canton, stations in load_stations(awkward_dir).groupby("canton"):
        readings = stations[list(MONTH_COLUMNS)].where(lambda months: months > 0)
        readings = readings.dropna(how="all").dropna(how="all", axis="columns")
        factors = pd.Series(1.0, readings.columns)
        for _ in range(20):
            levels = readings.sum(axis=1) / (readings.notna() * factors).sum(axis=1)
            factors = readings.sum() / readings.notna().mul(levels, axis=0).sum()
        for column in readings:
            naive_factor = readings[column].mean() / readings.mean().mean()
            expected[canton, int(column[-2:])] = (
                readings[column].count(),
                factors[column] / factors.mean(),
                naive_factor,
            )

    actual = collect_by_key(
        jobs.seasonal_factor_fit(spark, awkward_dir), "canton", "month_num"
    )
    assert {
        key: pytest.approx(row[2:], rel=1e-12) for key, row in actual.items()
    } == expected


def test_shape_clusters_are_compact_converged_and_deterministic(
    spark, medium_dir, warehouse
):
    shapes = load_normalized_profiles(medium_dir)
    result = (
        jobs.seasonal_shape_clusters(spark, medium_dir, warehouse.root)
        .toPandas()
        .set_index("station_id")
    )
    labels = result.cluster_id[shapes.index]
    centroids = shapes.groupby(labels).mean()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        shapes - centroids.loc[labels].to_numpy(), axis=1
    )

    assert len(result) == len(shapes) and len(centroids) == 4
    for cluster_id, members in result.groupby("cluster_id"):
        assert cluster_id == members.index.min() and set(members.cluster_size) == {
            len(members)
        }
    np.testing.assert_allclose(result.distance[shapes.index], assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum() / 2

    saved_centroids = warehouse.read(jobs.CLUSTER_MEANS).orderBy("cluster_id").collect()
    np.testing.assert_allclose([row.mean_shape for row in saved_centroids], centroids)
    rerun_df = jobs.seasonal_shape_clusters(spark, medium_dir).select(
        "station_id", "cluster_id"
    )
    assert dict(rerun_df.collect()) == labels.to_dict()


@pytest.mark.parametrize("distinct_shapes", [0, 1, 4])
def test_one_cluster_per_shape_with_few_distinct_shapes(spark, distinct_shapes):
    flat_readings = [100.0] * 12
    rows = [
        station(i, make_monthly_readings(flat_readings, m7=100.0 + i))
        for i in range(distinct_shapes)
    ]
    rows += [station(100 + i, flat_readings) for i in range(50 * distinct_shapes)]
    assignments_df, _ = seasonality.cluster_shapes(
        seasonality.compute_seasonal_shapes(table(spark, "annual_results", rows))
    )
    assert {row.cluster_id for row in assignments_df.collect()} == set(
        range(distinct_shapes)
    )


def test_clusters_tiny_dataset_with_fewer_shapes_than_clusters(spark):
    assignments_df, centroids_df = seasonality.cluster_shapes(
        seasonality.compute_seasonal_shapes(
            table(spark, "annual_results", awkward.ANNUAL)
        )
    )
    assert sorted(row.cluster_size for row in centroids_df.collect()) == [1, 1, 2]
    assert {row.distance for row in assignments_df.collect()} == {0}


def test_similar_stations_match_exact_nearest_neighbours(spark, awkward_dir):
    shapes = load_normalized_profiles(awkward_dir)
    actual = jobs.approx_similar_stations(spark, awkward_dir).toPandas()
    actual = actual.pivot(
        index="station_id", columns="neighbour_rank", values="distance"
    ).loc[shapes.index]
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - shapes.to_numpy(), axis=2)
    np.testing.assert_allclose(actual, np.sort(distances)[:, 1:6], atol=1e-9)


def test_density_cluster_neighbour_counts_match_brute_force(spark, small_dir, features):
    points = (
        features.toPandas()
        .set_index("station_id")[["summer_peak_ratio", "weekday_weekend_ratio"]]
        .dropna()
    )
    expected_counts = (
        np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2) <= 0.0305
    ).sum(axis=1)
    actual_df = jobs.station_density_clusters(spark, small_dir).select(
        "station_id", "n_neighbours"
    )
    assert dict(actual_df.collect()) == dict(zip(points.index, expected_counts))


def test_approximate_quantiles_are_within_rank_error(spark, medium_dir):
    query = """
        SELECT canton, metric_type, list(value ORDER BY value) AS pool
        FROM (SELECT *, unnest([*COLUMNS('^adt_')]) AS value FROM (SELECT DISTINCT * FROM annual_results))
        WHERE value IS NOT NULL GROUP BY ALL"""
    values_by_key = {
        (row["canton"], row["metric_type"]): row["pool"]
        for row in run_sql(query, medium_dir).to_pylist()
    }
    actual = collect_by_key(
        jobs.approx_traffic_quantiles(spark, medium_dir), "canton", "metric_type"
    )
    assert actual.keys() == values_by_key.keys()
    for key, sorted_values in values_by_key.items():
        assert actual[key].n_values == len(sorted_values)
        for quantile, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), actual[key][3:]):
            ranks = np.flatnonzero(np.equal(sorted_values, value)) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.002 * len(sorted_values) + 1
            )


def test_approximate_station_counts_are_within_tolerance(spark, medium_dir):
    query = """
        SELECT metric_type, period, count(*) AS n_rows, count(DISTINCT station_id) AS stations
        FROM (SELECT *, unnest([strftime(received_at, '%Y-%m-%d'), strftime(received_at, '%Y-%m'), 'all']) AS period
              FROM monthly_feed WHERE adt_value IS NOT NULL)
        GROUP BY ALL"""
    expected = {
        (row["metric_type"], row["period"]): row
        for row in run_sql(query, medium_dir).to_pylist()
    }
    actual = collect_by_key(
        jobs.approx_reporting_stations(spark, medium_dir), "metric_type", "period_label"
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row.grain == {10: "day", 7: "month", 3: "all"}[len(row.period_label)]
        assert row.n_rows == expected[key]["n_rows"]
        assert row.approx_stations == pytest.approx(expected[key]["stations"], rel=0.03)
