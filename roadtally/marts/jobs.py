"""Jobs that each build one staging or mart table and return the stored result.

Staging jobs read the raw tables. Mart jobs read the destination's fact table, falling back to the raw tables if it
does not exist yet.
"""

from pyspark.sql import DataFrame, SparkSession

from roadtally.marts import tables
from roadtally.settings import DEFAULTS
from roadtally.sources.warehouse import Warehouse


def stage_stations(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    as_view: bool = False
) -> DataFrame:
    """Replace ``staging.stg_stations``: clean names, road class, region, completeness and flags from the notes."""
    return tables.build_stations(
        Warehouse.open(spark, destination, data_dir), as_view=as_view
    )


def stage_monthly_traffic(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite ``staging.stg_monthly_traffic`` with one row per station, metric and month, including null readings."""
    return tables.build_monthly(Warehouse.open(spark, destination, data_dir))


def traffic_features(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    with_classes: bool = False
) -> DataFrame:
    """Overwrite ``mart.traffic_features`` with January to September as features and October to December as targets."""
    return tables.build_features(
        Warehouse.open(spark, destination, data_dir), with_classes=with_classes
    )


def canton_deep_dive(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    *,
    canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Overwrite ``mart.canton_deep_dive`` with deviation, rank, moving average, peaks and route type by month."""
    return tables.build_deep_dive(Warehouse.open(spark, destination, data_dir), canton)


def region_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite ``mart.region_summary`` with each canton's inventory, traffic, seasonality, freight share and rank."""
    return tables.build_region_summary(Warehouse.open(spark, destination, data_dir))


def station_health_mart(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite ``mart.station_health`` with a score and maintenance action based on gaps, outages and estimates."""
    return tables.build_station_health(Warehouse.open(spark, destination, data_dir))
