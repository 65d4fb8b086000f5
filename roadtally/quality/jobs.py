"""Data quality jobs that run on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.stations import in_region
from roadtally.marts import staging, tables
from roadtally.operators.reshape import union_all
from roadtally.quality import checks, gaps, profile, reconciliation, report
from roadtally.settings import DEFAULTS
from roadtally.sources.tables import read_table, table_path


def _read_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annual_results")


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_notes")


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Write the results of all nine checks on the staging tables and return the one-row verdict."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, tables.build_stations, tables.build_monthly
    )
    return report.write_quality_report(warehouse, canton)


def dq_overall_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and completeness of the monthly readings."""
    return checks.overall_completeness(
        staging.station_profiles(_read_annual(spark, data_dir))
    )


def dq_missing_by_canton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing readings per canton and flag cantons above the threshold."""
    return checks.missing_by_canton(
        staging.station_profiles(_read_annual(spark, data_dir))
    )


def dq_missing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing readings per month across all stations."""
    return checks.missing_by_month(
        staging.station_readings(_read_annual(spark, data_dir))
    )


def dq_incomplete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations with missing months and their closure category."""
    return checks.incomplete_stations(
        staging.stations(_read_annual(spark, data_dir), _read_notes(spark, data_dir))
    )


def dq_flagged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations flagged for estimated values or data gaps."""
    return checks.flagged_stations(
        staging.stations(_read_annual(spark, data_dir), _read_notes(spark, data_dir))
    )


def dq_region_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Romandy stations by canton and road category, with annual ADT statistics."""
    return checks.region_inventory(
        staging.station_profiles(_read_annual(spark, data_dir).filter(in_region()))
    )


def dq_top_canton_stations(
    spark: SparkSession, data_dir: str, *, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Show completeness and quality flags for a canton's ten busiest stations."""
    canton_rows = _read_annual(spark, data_dir).filter(F.col("canton") == canton)
    return checks.top_canton_stations(
        staging.stations(canton_rows, _read_notes(spark, data_dir)), canton
    )


def dq_training_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per canton how many stations have enough months for training."""
    return checks.training_sufficiency(
        staging.station_profiles(_read_annual(spark, data_dir))
    )


def dq_winter_closure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely winter closures and flag whether a note confirms them."""
    return gaps.find_winter_closure_runs(
        _read_annual(spark, data_dir), _read_notes(spark, data_dir)
    )


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each station's overlapping or adjacent notes into continuous outage periods."""
    return gaps.outage_periods(_read_notes(spark, data_dir))


def missing_month_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each missing month from the notes, to help decide whether to impute or drop it."""
    return gaps.classify_missing_months(
        staging.station_readings(_read_annual(spark, data_dir)),
        _read_notes(spark, data_dir),
    )


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill sensor gaps by linear interpolation, skipping stations with a winter closing."""
    return gaps.interpolate_missing_months(
        _read_annual(spark, data_dir), _read_notes(spark, data_dir)
    )


def class_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals shared by the main and vehicle-class bulletins."""
    return reconciliation.reconcile_class_table(
        _read_annual(spark, data_dir), read_table(spark, data_dir, "adtwithclasses")
    )


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose published annual average is missing or inconsistent with their monthly values."""
    return reconciliation.find_annual_average_discrepancies(
        _read_annual(spark, data_dir)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables' columns using the stored schema rather than the declared one, to detect schema drift."""
    return union_all(
        profile.profile_columns(
            table_name, spark.read.parquet(table_path(data_dir, table_name))
        )
        for table_name in ("annual_results", "adtwithclasses", "station_notes")
    )
