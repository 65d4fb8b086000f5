"""Staging and mart table names, and the read and write helpers shared by several jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtally.concurrency import map_concurrently
from roadtally.domain import MONTH_COLUMNS
from roadtally.ingest.loading import ANNUAL_TABLE, NOTES_TABLE, current_bulletin
from roadtally.ingest.parsing import PROVENANCE_COLUMNS
from roadtally.marts import deep_dive, features, health, region, staging
from roadtally.operators.layout import repartition_by_row_count
from roadtally.settings import DEFAULTS
from roadtally.sources.warehouse import Warehouse

STATIONS_TABLE = "staging.stg_stations"
MONTHLY_TABLE = "staging.stg_monthly_traffic"
FEATURES_TABLE = "mart.traffic_features"
DEEP_DIVE_TABLE = "mart.canton_deep_dive"
REGION_SUMMARY_TABLE = "mart.region_summary"
STATION_HEALTH_TABLE = "mart.station_health"
PREDICTIONS_TABLE = "mart.predictions"


def _read_raw_by_station(warehouse: Warehouse) -> DataFrame:
    return repartition_by_row_count(
        current_bulletin(warehouse), "station_id", warehouse.read(ANNUAL_TABLE).count()
    )


def build_stations(warehouse: Warehouse, *, as_view: bool = False) -> DataFrame:
    """Rebuild the station dimension, as a table or as a view over the raw tables."""
    if as_view:
        query = staging.stations_view_sql(
            [
                name
                for name in PROVENANCE_COLUMNS
                if name in warehouse.read(ANNUAL_TABLE).columns
            ]
        )
        return warehouse.publish_view(
            STATIONS_TABLE, query, {"annual": ANNUAL_TABLE, "notes": NOTES_TABLE}
        )
    return warehouse.publish(
        STATIONS_TABLE,
        staging.stations(_read_raw_by_station(warehouse), warehouse.read(NOTES_TABLE)),
    )


def build_monthly(warehouse: Warehouse) -> DataFrame:
    """Rebuild the monthly fact table from the raw layer."""
    return write_monthly_facts(
        warehouse, staging.monthly_traffic(_read_raw_by_station(warehouse))
    )


def write_monthly_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write the fact table, partitioned by metric because most readers only need ``ADT``."""
    return warehouse.publish(MONTHLY_TABLE, facts, partition_by=["metric_type"])


def staged_bulletin(warehouse: Warehouse) -> DataFrame:
    """Return the source for the marts: the stored facts including corrections, or the raw rows if nothing is staged."""
    return (
        staging.pivot_to_bulletin(warehouse.read(MONTHLY_TABLE))
        if warehouse.exists(MONTHLY_TABLE)
        else current_bulletin(warehouse)
    )


def _read_staged_by_station(warehouse: Warehouse) -> DataFrame:
    if not warehouse.exists(MONTHLY_TABLE):
        return _read_raw_by_station(warehouse)
    num_series = warehouse.row_count(MONTHLY_TABLE) // len(MONTH_COLUMNS)
    return repartition_by_row_count(
        staged_bulletin(warehouse), "station_id", num_series
    )


def read_or_derive_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a staging or mart table, or derive it from its source if it is missing. Derived stations lack note flags."""
    if warehouse.exists(name):
        return warehouse.read(name)
    transform, read_source = {
        STATIONS_TABLE: (staging.station_profiles, current_bulletin),
        MONTHLY_TABLE: (staging.monthly_traffic, current_bulletin),
        FEATURES_TABLE: (features.feature_matrix, staged_bulletin),
        REGION_SUMMARY_TABLE: (region.summary_of_bulletin, staged_bulletin),
    }[name]
    df = transform(read_source(warehouse))
    return (
        staging.refresh_completeness(df, warehouse.read(MONTHLY_TABLE))
        if name == STATIONS_TABLE and warehouse.exists(MONTHLY_TABLE)
        else df
    )


def build_features(warehouse: Warehouse, *, with_classes: bool = False) -> DataFrame:
    """Rebuild the feature table."""
    classes = current_bulletin(warehouse, "classes") if with_classes else None
    return warehouse.publish(
        FEATURES_TABLE,
        features.feature_matrix(_read_staged_by_station(warehouse), classes),
    )


def build_deep_dive(
    warehouse: Warehouse, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Rebuild the deep-dive table for one canton."""
    return warehouse.publish(
        DEEP_DIVE_TABLE,
        deep_dive.station_months(_read_staged_by_station(warehouse), canton),
    )


def build_region_summary(
    warehouse: Warehouse, *, with_classes: bool = False
) -> DataFrame:
    """Rebuild the region summary table."""
    classes = current_bulletin(warehouse, "classes") if with_classes else None
    return warehouse.publish(
        REGION_SUMMARY_TABLE,
        region.summary_of_bulletin(_read_staged_by_station(warehouse), classes),
    )


def build_station_health(warehouse: Warehouse) -> DataFrame:
    """Rebuild the station health table."""
    readings = staging.station_readings(staged_bulletin(warehouse))
    return warehouse.publish(
        STATION_HEALTH_TABLE,
        health.station_health(readings, warehouse.read(NOTES_TABLE)),
    )


def open_prepared_warehouse(
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    *builders: Callable[[Warehouse], object]
) -> Warehouse:
    """Open the warehouse for a job that depends on upstream stages.

    An explicit destination is used as is, so the job fails with a clear error if a stage was never run. Otherwise the
    job runs standalone: the ``builders`` populate a scratch warehouse concurrently and must not depend on each other.
    """
    warehouse = Warehouse.open(spark, destination, data_dir)
    if destination is None:
        map_concurrently(spark, lambda build: build(warehouse), builders)
    return warehouse


def read_stored_readings(warehouse: Warehouse) -> DataFrame:
    """Read the ``ADT`` rows of the monthly fact table."""
    return warehouse.read(MONTHLY_TABLE).filter("metric_type = 'ADT'")
