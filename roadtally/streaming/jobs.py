"""Streaming jobs. Each processes the available input and returns its output table; reruns resume from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.domain import VALUE_COLUMNS
from roadtally.marts.tables import open_prepared_warehouse
from roadtally.ml.bundle import Bundle
from roadtally.ml.training import prepare_baseline
from roadtally.settings import DEFAULTS
from roadtally.sources.deliveries import Deliveries
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming import bulletins, monitors, values
from roadtally.streaming.runner import DEFAULT_TRIGGER, TriggerOptions, read_feed


def stream_bulletin_ingest(
    spark: SparkSession,
    input_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest bulletin files as they arrive and keep the latest record for each station and metric."""
    warehouse = Warehouse.open(spark, destination)
    bulletins.upsert_raw_tables(Deliveries(spark, input_dir), warehouse, pace)
    columns = [
        *bulletins.UPSERT_KEY,
        "station_name",
        "canton",
        "road",
        *VALUE_COLUMNS,
        "file_id",
        "n_files",
    ]
    return bulletins.read_current_rows(warehouse).select(*columns)


def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the current monthly values, handling duplicates, revisions and late-arriving messages."""
    warehouse = Warehouse.open(spark, destination)
    values.upsert_current_values(read_feed(spark, data_dir, pace), warehouse, pace)
    return warehouse.read(values.CURRENT_VALUES_TABLE)


def stream_feed_validation(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate and validate the feed, quarantine invalid messages and return the daily counts."""
    warehouse = Warehouse.open(spark, destination)
    annual_df = read_table(spark, data_dir, "annual_results")
    monitors.validate_messages(
        read_feed(spark, data_dir, pace), annual_df, warehouse, pace
    )
    return warehouse.read(monitors.DAILY_COUNTS_TABLE)


def stream_canton_monthly(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Update each canton's monthly mean traffic as values arrive and are revised."""
    warehouse = Warehouse.open(spark, destination)
    annual_df = read_table(spark, data_dir, "annual_results")
    values.update_canton_months(
        read_feed(spark, data_dir, pace), annual_df, warehouse, pace
    )
    return warehouse.read(values.CANTON_MONTHS_TABLE)


def stream_projection_monitor(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
    growth_rate: float = DEFAULTS.growth_rate,
) -> DataFrame:
    """Monitor each canton's live traffic for drift from the growth projection over sliding four-week windows."""
    warehouse = Warehouse.open(spark, destination)
    annual_df = read_table(spark, data_dir, "annual_results")
    monitors.monitor_drift(
        read_feed(spark, data_dir, pace), annual_df, warehouse, pace, growth_rate
    )
    return warehouse.read(monitors.DRIFT_WINDOWS_TABLE).drop("error_sum")


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Detect stations that stop reporting for more than 45 days, and when they resume."""
    warehouse = Warehouse.open(spark, destination)
    monitors.monitor_silences(read_feed(spark, data_dir, pace), warehouse, pace)
    return warehouse.read(monitors.SILENCES_TABLE)


def stream_score_stations(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Forecast the upcoming fourth quarter from the feed with the saved models. Trial runs use the linear baseline."""
    warehouse = open_prepared_warehouse(spark, data_dir, destination, prepare_baseline)
    feed_df = read_feed(spark, data_dir, pace)
    annual_df = read_table(spark, data_dir, "annual_results")
    values.maintain_forecasts(
        feed_df, annual_df, Bundle.load(warehouse), warehouse, pace
    )
    return warehouse.read(values.FORECASTS_TABLE)
