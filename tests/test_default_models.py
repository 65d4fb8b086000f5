"""The jobs that fit full-size ensembles with the default settings."""

import numpy as np
import pytest

from roadtally.concurrency import map_concurrently
from roadtally.domain import BOOSTING, FOREST, MODEL_TYPES
from roadtally.marts import tables
from roadtally.marts.features import KNOWN_MONTHS, TARGETS
from roadtally.ml import jobs
from roadtally.ml.bundle import Bundle
from roadtally.sources.warehouse import Warehouse
from tests.brute_force import scores

KEY_COLUMNS = ["station_id", "target"]


@pytest.fixture(scope="module")
def fitted(spark, small_dir, tmp_path_factory):
    """By job, its own warehouse and its rows. The jobs mostly wait for short Spark stages, so they run side by side."""
    folder = tmp_path_factory.mktemp("fitted")

    def run(job):
        warehouse = Warehouse.open(spark, str(folder / job.__name__), small_dir)
        if job is jobs.train_and_reload_runs:
            tables.build_features(warehouse)
        destination = [] if job is jobs.holdout_model_comparison else [warehouse.root]
        return warehouse, job(spark, small_dir, *destination).toPandas()

    slowest_first = [
        jobs.train_and_reload_runs,
        jobs.holdout_model_comparison,
        jobs.boosted_forecast,
    ]
    return map_concurrently(
        spark, run, [*slowest_first, jobs.forest_forecast, jobs.feature_importance]
    )


def test_saved_models_have_the_default_settings(fitted):
    for model in Bundle.load(
        fitted[jobs.forest_forecast][0], jobs.DEFAULT_MODEL_TABLES[FOREST]
    ).models.values():
        forest = model.ensemble
        assert (
            forest.getNumTrees,
            forest.getMaxDepth(),
            forest.getMinInstancesPerNode(),
        ) == (200, 8, 3)
        assert (
            forest.getFeatureSubsetStrategy(),
            forest.getBootstrap(),
            forest.getSeed(),
        ) == ("all", True, 42)
    for model in Bundle.load(
        fitted[jobs.boosted_forecast][0], jobs.DEFAULT_MODEL_TABLES[BOOSTING]
    ).models.values():
        boosted = model.ensemble
        assert (
            boosted.getNumTrees,
            boosted.getMaxDepth(),
            boosted.getSubsamplingRate(),
        ) == (150, 4, 0.8)
        assert (2 * boosted.getStepSize(), boosted.getSeed()) == (0.08, 42)


@pytest.mark.parametrize(
    ("job", "model_type"),
    [(jobs.forest_forecast, FOREST), (jobs.boosted_forecast, BOOSTING)],
)
def test_forecasts_explain_the_known_months_and_a_second_fit_repeats_them(
    fitted, features, job, model_type
):
    (_, forecasts), (_, runs) = fitted[job], fitted[jobs.train_and_reload_runs]
    assert (
        len(forecasts) == 3 * features.count()
        and np.isfinite(forecasts.predicted).all()
    )
    for _, own in forecasts.groupby("target"):
        assert scores(own.dropna().actual, own.dropna().predicted)[2] >= 0.8
        assert (
            model_type == BOOSTING
            or own.predicted.between(own.actual.min(), own.actual.max()).all()
        )
    again = runs[runs.model_type == model_type]
    np.testing.assert_allclose(
        again.sort_values(KEY_COLUMNS).predicted,
        forecasts.sort_values(KEY_COLUMNS).predicted,
        rtol=1e-9,
    )


def test_all_families_explain_held_out_stations(fitted):
    _, rows = fitted[jobs.holdout_model_comparison]
    assert len(rows) == 9 and rows.is_winner.sum() == 3 and (rows.r2 >= 0.8).all()


def test_reloaded_runs_reproduce_their_logged_scores(fitted):
    warehouse, rows = fitted[jobs.train_and_reload_runs]
    complete = rows[~rows.station_id.isin(rows.station_id[rows.actual.isna()])]
    best = Bundle.load(warehouse).scores
    assert rows.run_id.nunique() == len(TARGETS) * len(MODEL_TYPES)
    for (target, model_type), run in complete.groupby(["target", "model_type"]):
        mae, rmse, r2 = scores(run.actual, run.predicted)
        assert run.iloc[0][["logged_mae", "logged_rmse"]].tolist() == pytest.approx(
            [mae, rmse], abs=0.0051
        )
        assert (
            run.logged_r2.iloc[0] == pytest.approx(r2, abs=0.000051)
            and r2 <= best[target]["r2"] + 1e-12
        )
        assert set(run.is_best) == {model_type == best[target]["model_type"]}
