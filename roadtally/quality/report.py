"""Run the nine data quality checks on a warehouse's staging tables and write the results."""

from pyspark.sql import DataFrame

from roadtally.concurrency import map_concurrently
from roadtally.marts import tables
from roadtally.quality import checks
from roadtally.settings import DEFAULTS
from roadtally.sources.warehouse import Warehouse

VERDICT_TABLE = "quality.verdict"


def write_quality_report(
    warehouse: Warehouse, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Overwrite the nine check tables in the ``quality`` schema and return the verdict. Staging tables are only read."""
    warehouse.require(tables.STATIONS_TABLE, tables.MONTHLY_TABLE)
    stations = warehouse.read(tables.STATIONS_TABLE)
    results = {
        "quality.overall_completeness": checks.overall_completeness(stations),
        "quality.missing_by_canton": checks.missing_by_canton(stations),
        "quality.missing_by_month": checks.missing_by_month(
            tables.read_stored_readings(warehouse)
        ),
        "quality.incomplete_stations": checks.incomplete_stations(stations),
        "quality.flagged_stations": checks.flagged_stations(stations),
        "quality.region_inventory": checks.region_inventory(stations),
        "quality.top_canton_stations": checks.top_canton_stations(stations, canton),
        "quality.training_sufficiency": checks.training_sufficiency(stations),
        VERDICT_TABLE: checks.verdict(stations, canton),
    }
    return map_concurrently(
        warehouse.spark, lambda name: warehouse.publish(name, results[name]), results
    )[VERDICT_TABLE]
