"""Tests for the feed's year-end close and for backtesting the previous year's models against it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadtally.feed import closing
from roadtally.marts import staging
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS, feature_matrix
from roadtally.ml import jobs, next_year
from roadtally.sources.tables import read_table
from tests.brute_force import predict_least_squares, scores
from tests.samples import make_message, station, table
from tests.support import collect_by_key, run_sql


@pytest.fixture(scope="module")
def live(spark, small_dir) -> pd.DataFrame:
    """Compute next year's reference features independently: aggregate the feed year, then build its feature matrix."""
    feed_df = read_table(spark, small_dir, "monthly_feed")
    annual_df = read_table(spark, small_dir, "annual_results")
    year_end_df = closing.aggregate_feed_year(feed_df, annual_df, 2026).join(
        staging.get_station_adt_rows(annual_df), "station_id", "semi"
    )
    return feature_matrix(year_end_df).toPandas().set_index("station_id")


def test_close_year_writes_one_table_per_year(spark, warehouse):
    warehouse.publish(
        "raw.annual_results",
        table(spark, "annual_results", [station(1, annual_avg=5.0)] * 2),
    )
    values = {
        (year, month): 1000.0 * (month == 2)
        for year in (2027, 2028)
        for month in range(1, 13)
    }
    messages = [
        make_message(n, 1, values[key], 0, traffic_year=key[0], month_num=key[1])
        for n, key in enumerate(values)
    ]
    feed_df = table(
        spark,
        "monthly_feed",
        [*messages, make_message(99, 2, 7.0, 0, traffic_year=2027)],
    )
    columns = [
        "station_id",
        "canton",
        "annual_avg",
        "previous_annual_avg",
        "projected_avg",
        "growth_pct",
    ]

    def close_and_collect(year: int) -> list:
        return sorted(
            closing.close_year(warehouse, feed_df, year, growth_rate=0.5)
            .select(columns)
            .collect()
        )

    assert close_and_collect(2027) == [
        (1, "VD", 77.0, 5.0, 8.0, 1440.0),
        (2, None, None, None, None, None),
    ]
    version_2027 = warehouse.current(closing.get_year_table_name(2027))
    assert (
        close_and_collect(2028)
        == close_and_collect(2028)
        == [(1, "VD", 79.0, 77.0, 116.0, pytest.approx(200 / 77))]
    )
    assert warehouse.current(closing.get_year_table_name(2027)) == version_2027
    assert (
        staging.monthly_traffic(
            warehouse.read(closing.get_year_table_name(2028))
        ).count()
        == 12
    )


def test_backtest_evaluates_both_methods_on_same_stations(
    spark, small_dir, features, live
):
    actual = collect_by_key(
        jobs.next_year_backtest(spark, small_dir), "target", "method"
    )
    last_year = run_sql(
        "SELECT DISTINCT * FROM annual_results WHERE metric_type = 'ADT'", small_dir
    ).to_pandas()
    for month, target in enumerate(TARGETS, start=10):
        growth_baseline = 1.008 * last_year.set_index("station_id")[f"adt_{month}"]
        predictions = live.assign(
            model=predict_least_squares(features.toPandas(), target, live),
            growth=growth_baseline,
        )
        predictions = predictions.dropna(subset=[target, "growth"])
        for method, other_method in (("model", "growth"), ("growth", "model")):
            row = actual[target, method]
            pct_errors = (
                100 * (1 - predictions[method] / predictions[target].replace(0, np.nan))
            ).abs()
            assert (row.mae, row.rmse, row.r2) == pytest.approx(
                scores(predictions[target], predictions[method])
            )
            max_errors = (
                pct_errors.groupby(predictions.canton).mean().max(),
                pct_errors.max(),
            )
            assert (row.worst_canton_mape, row.worst_station_error) == pytest.approx(
                max_errors
            )
            assert row.n_stations == len(predictions) and row.is_better == (
                row.mae < actual[target, other_method].mae
            )


def test_drift_report_matches_brute_force_ks_statistic(
    spark, small_dir, features, live, either_plan
):
    actual = collect_by_key(jobs.feature_drift_report(spark, small_dir), "feature")
    train = features.toPandas()
    assert set(actual) == set(FEATURE_COLUMNS)
    for name, row in actual.items():
        train_values, live_values = train[name].dropna(), live[name].dropna()
        ks_statistic = max(
            abs((train_values <= value).mean() - (live_values <= value).mean())
            for value in {*train_values, *live_values}
        )
        counts = (
            len(train_values),
            len(live_values),
            len(train) - len(train_values),
            len(live) - len(live_values),
        )
        out_of_range_count = (
            ~live_values.between(train_values.min(), train_values.max())
        ).sum()
        assert row[1:] == pytest.approx(
            (
                *counts,
                train_values.mean(),
                live_values.mean(),
                out_of_range_count,
                ks_statistic,
            )
        )


def test_drift_handles_empty_inputs_and_all_null_features(features):
    empty_input_rows = next_year.drift(features.limit(0), features.limit(0)).collect()
    assert len(empty_input_rows) == 17 and {row[1:] for row in empty_input_rows} == {
        (0,) * 4 + (None,) * 4
    }
    actual = collect_by_key(
        next_year.drift(features, features.withColumn("adt_jan", F.lit(None))),
        "feature",
    )
    assert (actual["adt_jan"][-2:], actual["adt_feb"][-2:]) == ((None, None), (0, 0.0))
