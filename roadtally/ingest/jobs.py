"""Ingestion jobs. Each takes an input directory of deliveries; jobs that write also take a destination."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.ingest import audit, editions, loading, parsing
from roadtally.sources.deliveries import Deliveries
from roadtally.sources.schemas import BULLETIN_SCHEMA
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse


def ingest_bulletins(
    spark: SparkSession, input_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse all editions of the main and vehicle-class bulletins and overwrite their two raw tables."""
    loaded = loading.load_bulletins(
        Deliveries(spark, input_dir), Warehouse.open(spark, destination)
    )
    return loaded.select("file_id", "kind", *BULLETIN_SCHEMA)


def ingest_station_notes(
    spark: SparkSession, input_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse the notes on outages, closures and estimates and replace ``raw.station_notes``."""
    return loading.load_notes(
        Deliveries(spark, input_dir), Warehouse.open(spark, destination)
    )


def load_raw_layer(
    spark: SparkSession, input_dir: str, destination: str | None = None
) -> DataFrame:
    """Check that every file kind is present, overwrite the three raw tables and return a summary of them."""
    warehouse = Warehouse.open(spark, destination)
    loading.load_all(Deliveries(spark, input_dir), warehouse)
    return loading.summarize_raw_tables(warehouse)


def bulletin_header_check(
    spark: SparkSession, input_dir: str, *, with_names: bool = False
) -> DataFrame:
    """Check before loading whether each bulletin is non-empty and has a header with all value columns.

    ``with_names`` adds ``file_name``, so that file ids can be looked up when there is no file register.
    """
    deliveries = Deliveries(spark, input_dir)
    files = deliveries.of_kind(*loading.BULLETIN_TABLES)
    report = audit.audit_headers(files, deliveries.lines(files))
    return report if with_names else report.drop("file_name")


def bulletin_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bulletin's header cells alongside its first data line, for debugging parsing problems."""
    deliveries = Deliveries(spark, input_dir)
    return audit.preview_files(
        deliveries.lines(deliveries.of_kind(*loading.BULLETIN_TABLES))
    )


def bulletin_quarantine(
    spark: SparkSession, input_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the lines and values that loading drops or nulls, and the reason."""
    deliveries = Deliveries(spark, input_dir)
    rejected = audit.find_rejected_cells(
        deliveries.lines(deliveries.of_kind(*loading.BULLETIN_TABLES))
    )
    return Warehouse.open(spark, destination).publish(
        "quality.bulletin_quarantine", rejected
    )


def merge_bulletin_deliveries(
    spark: SparkSession, input_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert delivered main bulletins into ``raw.annual_results``, the newest edition winning.

    A destination without that table starts from the input folder's ``annual_results``, which is left unchanged.
    """
    deliveries = Deliveries(spark, input_dir)
    warehouse = Warehouse.open(spark, destination)
    table = loading.ANNUAL_TABLE
    existing = (
        warehouse.read(table)
        if warehouse.exists(table)
        else read_table(spark, input_dir, "annual_results")
    )
    incoming = parsing.parse_bulletin_rows(
        deliveries.lines(deliveries.of_kind("annual"))
    )
    merged = warehouse.publish(table, editions.upsert_rows(existing, incoming))
    return merged.selectExpr(
        *BULLETIN_SCHEMA,
        "merge_action",
        "if(merge_action = 'kept', NULL, file_id) AS source_file_id"
    )


def bulletin_edition_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the monthly values that changed between successive editions of each office's main bulletin."""
    deliveries = Deliveries(spark, input_dir)
    files = deliveries.of_kind("annual")
    return editions.diff_editions(
        files, parsing.parse_bulletin_rows(deliveries.lines(files))
    )
