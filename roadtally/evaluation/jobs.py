"""Jobs that read the ``past_forecasts``, ``training_runs`` and ``gate_reports`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.evaluation import deployments, errors, gates, runs
from roadtally.settings import DEFAULTS, Thresholds
from roadtally.sources.scratch import materialize
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse

DEPLOYMENT_AUDIT_TABLE = "reports.deployment_audit"
PAST_GATE_REPORTS_TABLE = "reports.past_gate_reports"


def _read_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.scored_rows(read_table(spark, data_dir, "past_forecasts"))


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and a rating for every model version and target month."""
    return errors.rated_error_figures(_read_scored_forecasts(spark, data_dir))


def forecast_quality_gates(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Apply the four quality gates to every model version and write one JSON report for each."""
    gate_results_df = materialize(
        gates.verdicts(_read_scored_forecasts(spark, data_dir), thresholds)
    )
    Warehouse.open(spark, destination).publish(
        PAST_GATE_REPORTS_TABLE, gates.gate_reports(gate_results_df, thresholds), "json"
    )
    return gates.gate_rows(gate_results_df, thresholds)


def forecast_error_by_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's forecast error by canton."""
    return errors.errors_by_canton(_read_scored_forecasts(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the residuals of each model and target month, to reveal bias and fat tails."""
    return errors.residual_histogram(_read_scored_forecasts(spark, data_dir))


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stations with the largest forecast error for each model and target month."""
    return errors.worst_forecasts(_read_scored_forecasts(spark, data_dir))


def forecast_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual values, labelling the three worst forecasts for each model and target month."""
    return errors.actual_against_predicted(_read_scored_forecasts(spark, data_dir))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the stations that both have forecast."""
    return errors.version_comparison(read_table(spark, data_dir, "past_forecasts"))


def best_run_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run for each training session and target month."""
    return runs.best_runs(read_table(spark, data_dir, "training_runs"))


def hyperparameter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which hyperparameter values gave the lowest cross-validated error."""
    return runs.parameter_leaderboard(read_table(spark, data_dir, "training_runs"))


def run_metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each model's error changes from one training run to the next."""
    return runs.error_trend(read_table(spark, data_dir, "training_runs"))


def deployment_gate_audit(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish an audit trail of blocked deployments, active approvals and alerts from the archived gate reports."""
    audit_trail_df = deployments.build_audit_trail(
        read_table(spark, data_dir, "gate_reports")
    )
    return Warehouse.open(spark, destination).publish(
        DEPLOYMENT_AUDIT_TABLE, audit_trail_df
    )
