"""Report and export jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.domain import MONTH_COLUMNS
from roadtally.functions.numbers import count_non_null
from roadtally.functions.stations import in_region
from roadtally.marts import features, staging, tables
from roadtally.ml import baselines, prediction, training
from roadtally.reports import dashboard, history, lists, outlook, publishing
from roadtally.settings import DEFAULTS, ExportTarget
from roadtally.sources import schemas
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.scratch import materialize
from roadtally.sources.tables import has_table, read_table
from roadtally.sources.warehouse import Warehouse


def _read_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annual_results")


def _load_regional_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.station_readings(_read_annual(spark, data_dir).filter(in_region()))


def _baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    annual = _read_annual(spark, data_dir)
    matrix = materialize(features.feature_matrix(annual))
    return prediction.predictions(
        matrix, staging.station_profiles(annual), baselines.fit_linear_bundle(matrix)
    )


def _prepare_predictions(warehouse: Warehouse) -> None:
    training.prepare_baseline(warehouse)
    prediction.write_predictions(warehouse)


def _read_gate_reports(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return (
        read_table(spark, data_dir, "gate_reports")
        if has_table(spark, data_dir, "gate_reports")
        else None
    )


def _run_export(warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite one export from its stored source table (including corrections), falling back to the raw tables."""
    source_table, _ = publishing.EXPORTS[name]
    return publishing.export(
        warehouse, name, tables.read_or_derive_table(warehouse, source_table)
    )


def _run_optional_export(
    warehouse: Warehouse,
    name: str,
    source_schema: schemas.Schema,
    gate_reports: DataFrame | None = None,
) -> DataFrame:
    """Overwrite one export and return it. If its source is missing, skip the write and return an empty DataFrame."""
    if publishing.write_exports(
        warehouse, names=[name], gate_reports=gate_reports
    ).isEmpty():
        _, transform = publishing.EXPORTS[name]
        return transform(
            create_small_dataframe(warehouse.spark, [], schemas.to_ddl(source_schema))
        )
    return warehouse.read(f"exports.{name}")


def historical_report(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    focus_station: int = DEFAULTS.focus_station,
) -> DataFrame:
    """Write all historical report datasets from the staging tables and return the report's headline metrics."""
    builders = tables.build_stations, tables.build_monthly, tables.build_deep_dive
    warehouse = tables.open_prepared_warehouse(spark, data_dir, destination, *builders)
    return publishing.write_historical_report(warehouse, focus_station)


def ordered_report_files(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    canton: str = DEFAULTS.focus_canton,
) -> DataFrame:
    """Publish the canton summary and data quality lists as sorted CSV files and return each row's position and key."""
    builders = tables.build_stations, tables.build_monthly, tables.build_region_summary
    return lists.write_lists(
        tables.open_prepared_warehouse(spark, data_dir, destination, *builders), canton
    )


def canton_station_months(
    spark: SparkSession, data_dir: str, *, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Return the monthly readings of every station in a canton, for the first chart of the historical report."""
    stations = _read_annual(spark, data_dir).filter(F.col("canton") == canton)
    return history.station_monthly_values(staging.station_readings(stations))


def canton_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean, total, minimum and maximum across stations for each canton in the region."""
    return history.seasonal_curves(_load_regional_readings(spark, data_dir))


def station_heat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region's station-by-month heatmap matrix, with each row scaled from 0 to 100 to show seasonality."""
    return history.heatmap_matrix(_load_regional_readings(spark, data_dir))


def canton_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of monthly traffic for each canton in the region."""
    return history.box_plot_summary(_load_regional_readings(spark, data_dir))


def canton_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly station readings that fall outside their canton's box plot fences."""
    return history.box_plot_outliers(_load_regional_readings(spark, data_dir))


def canton_average_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stations and mean traffic for each canton in the region, ranked by descending traffic."""
    return history.canton_averages(_load_regional_readings(spark, data_dir))


def canton_growth_projection(
    spark: SparkSession, data_dir: str, *, growth_rate: float = DEFAULTS.growth_rate
) -> DataFrame:
    """Project mean annual traffic one year ahead for each canton in the region, using stations with enough data."""
    is_usable = (
        count_non_null(MONTH_COLUMNS[: len(features.KNOWN_MONTHS)])
        >= features.MIN_KNOWN_MONTHS
    )
    stations = staging.station_profiles(
        _read_annual(spark, data_dir).filter(in_region() & is_usable)
    )
    return outlook.project_canton_growth(
        stations.withColumnRenamed("annual_adt", "annual_adt_2025"), growth_rate
    )


def top_station_forecasts(
    spark: SparkSession, data_dir: str, *, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Return baseline forecasts and annual traffic for the region's top 20 stations and a canton's top 5."""
    return outlook.top_stations(_baseline_predictions(spark, data_dir), canton)


def forecast_timeline(
    spark: SparkSession, data_dir: str, *, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Build a time series of nine actual months and three baseline forecasts for a canton's four busiest stations."""
    return outlook.build_forecast_timeline(
        _baseline_predictions(spark, data_dir), canton
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard metrics for every combination of the canton, road class and season filters."""
    return dashboard.rollup(staging.monthly_traffic(_read_annual(spark, data_dir)))


def export_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    outlet: ExportTarget = DEFAULTS.outlet,
    export_to: str | None = None,
) -> DataFrame:
    """Overwrite all six dashboard tables in the warehouse or the ``export_to`` directory and return their sizes."""
    builders = (
        tables.build_stations,
        tables.build_monthly,
        tables.build_region_summary,
        _prepare_predictions,
    )
    warehouse = tables.open_prepared_warehouse(spark, data_dir, destination, *builders)
    target = Warehouse.open(spark, export_to) if export_to else None
    return publishing.write_exports(
        warehouse,
        outlet,
        gate_reports=_read_gate_reports(spark, data_dir),
        target=target,
    )


def export_monthly_traffic(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the monthly fact table with display labels, a date and a flag for missing readings."""
    return _run_export(Warehouse.open(spark, destination, data_dir), "monthly_traffic")


def export_stations(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the station dimension with canton labels."""
    return _run_export(Warehouse.open(spark, destination, data_dir), "stations")


def export_region_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the region summary with canton labels."""
    return _run_export(Warehouse.open(spark, destination, data_dir), "romandy_summary")


def export_traffic_features(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the readings and engineered features of the usable stations."""
    return _run_export(Warehouse.open(spark, destination, data_dir), "traffic_features")


def export_predictions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the stored predictions with their deviation from the published annual value."""
    warehouse = tables.open_prepared_warehouse(
        spark, data_dir, destination, _prepare_predictions
    )
    return _run_optional_export(
        warehouse, "predictions", schemas.WAREHOUSE_TABLES[tables.PREDICTIONS_TABLE]
    )


def export_quality_gates(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export archived gate reports as one row per target and gate, falling back to the warehouse's latest report."""
    warehouse = Warehouse.open(spark, destination)
    archived_reports = _read_gate_reports(spark, data_dir)
    return _run_optional_export(
        warehouse,
        "quality_gates",
        schemas.INPUT_TABLES["gate_reports"],
        archived_reports,
    )
