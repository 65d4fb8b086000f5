"""Test the training, approval and prediction stages, which exchange data through warehouse tables."""

import json
from datetime import date

import numpy as np
import pytest

from roadtally.domain import MODEL_TYPES
from roadtally.marts import tables
from roadtally.marts.features import TARGETS
from roadtally.ml import jobs, prediction
from roadtally.ml.bundle import BEST_MODELS_TABLE, PREDICTION_COLUMNS
from roadtally.reports import jobs as report_jobs
from roadtally.sources.warehouse import MissingTableError, Warehouse
from tests.brute_force import predict_least_squares, scores
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    """Run one training session and return the warehouse and the runs keyed by target and model type."""
    warehouse = Warehouse.open(
        spark, str(tmp_path_factory.mktemp("trained")), small_dir
    )
    tables.build_features(warehouse)
    return warehouse, collect_by_key(
        jobs.train_models(spark, small_dir, warehouse.root, draws=2),
        "target",
        "model_type",
    )


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        (jobs.train_models, tables.FEATURES_TABLE),
        (jobs.evaluate_models, BEST_MODELS_TABLE),
        (jobs.predict_traffic, BEST_MODELS_TABLE),
    ],
)
def test_stage_error_names_missing_input_table(
    spark, small_dir, warehouse, job, missing
):
    with pytest.raises(MissingTableError, match=missing):
        job(spark, small_dir, warehouse.root)


def test_training_evaluates_every_model_type_and_flags_the_best(trained, features):
    _, runs = trained
    stations = features.toPandas()
    labelled_stations = stations.dropna(subset=list(TARGETS))
    assert list(runs) == [
        (target, model_type) for target in TARGETS for model_type in MODEL_TYPES
    ]
    for target in TARGETS:
        linear_run, *tree_runs = target_runs = [
            runs[target, model_type] for model_type in MODEL_TYPES
        ]
        assert {(run.n_train, run.n_test) for run in target_runs} == {
            (stations[target].count(), len(labelled_stations))
        }
        assert [run for run in target_runs if run.is_best] == [
            max(target_runs, key=lambda run: run.r2)
        ]
        assert (linear_run.params, linear_run.cv_mae) == ("{}", None)
        expected = scores(
            labelled_stations[target],
            predict_least_squares(stations, target, labelled_stations),
        )
        assert (linear_run.mae, linear_run.rmse, linear_run.r2) == pytest.approx(
            expected
        )
        assert all(
            run.cv_mae > run.mae and "n_estimators" in json.loads(run.params)
            for run in tree_runs
        )


def test_predictions_are_published_for_all_stations_and_exported(
    spark, small_dir, trained, features
):
    warehouse, _ = trained
    stored_df = jobs.predict_traffic(spark, small_dir, warehouse.root, growth_rate=0.5)
    predictions = stored_df.toPandas().set_index("station_id")
    forecasts = predictions[list(PREDICTION_COLUMNS.values())]
    common_columns = [
        column for column in stored_df.columns if column in features.columns
    ]
    assert_same_rows(stored_df.select(common_columns), features.select(common_columns))
    assert (forecasts == forecasts.round()).all(axis=None)
    for target, column in PREDICTION_COLUMNS.items():
        assert (
            scores(
                *(predictions.dropna(subset=target)[name] for name in (target, column))
            )[2]
            > 0.9
        )
    np.testing.assert_array_equal(
        predictions.pred_q4_avg, forecasts.mean(axis=1).round()
    )
    np.testing.assert_array_equal(
        predictions.adt_2026_est, (predictions.annual_adt_2025 * 1.5).round()
    )
    assert set(predictions.prediction_date) == {date.today().isoformat()}
    assert_same_rows(
        warehouse.read(prediction.REGION_PREDICTIONS_TABLE),
        stored_df.where("is_romandy"),
        tolerance=0,
    )

    exported = (
        report_jobs.export_predictions(spark, small_dir, warehouse.root)
        .toPandas()
        .set_index("station_id")
    )
    abs_error = (predictions.pred_q4_avg - predictions.annual_adt_2025).abs()
    np.testing.assert_array_equal(
        exported.abs_error_vs_annual[predictions.index], abs_error
    )
    pct_error = (
        np.floor(
            1000 * abs_error / predictions.annual_adt_2025.replace(0, np.nan) + 0.5
        )
        / 10
    )
    np.testing.assert_allclose(
        exported.pct_error_vs_annual[predictions.index], pct_error
    )


def test_stages_complete_without_error_given_too_few_stations(
    spark, small_dir, features, warehouse
):
    warehouse.publish(tables.FEATURES_TABLE, features.limit(9))
    assert jobs.retrain_on_gate_failure(spark, small_dir, warehouse.root).count() == 0
    predictions_df = jobs.predict_traffic(spark, small_dir, warehouse.root).select(
        "pred_oct", "pred_q4_avg"
    )
    assert predictions_df.collect() == [(None, None)] * 9
