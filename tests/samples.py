"""Factories for test input rows. All names and values in the tests are synthetic."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadtally.domain import MONTH_COLUMNS
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.schemas import INPUT_TABLES, to_ddl

YEAR_START = datetime(2026, 1, 1, tzinfo=UTC)
INCREASING_READINGS = [100.0 * month for month in range(1, 13)]

TITLE_LINES = [
    '"Counting office, made up"',
    "All motor traffic",
    "",
    "Year: 2025",
    "Vehicles per day",
]
HEADER = "Nr.,Measuring station,,Ct,Road,,01,02,03,04,05,06,07,08,09,10,11,12,2025"
NOTES_HEADER_LINES = [*TITLE_LINES[:4], "Nr.,Measuring station,,from,until,Notes"]


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return create_small_dataframe(spark, rows, to_ddl(INPUT_TABLES[name]))


def make_monthly_readings(
    base: Sequence[float | None] = INCREASING_READINGS, **overrides: float | None
) -> list[float | None]:
    """Return twelve monthly readings with optional overrides, e.g. ``make_monthly_readings(m7=None)``."""
    return [
        overrides.get(f"m{month}", value) for month, value in enumerate(base, start=1)
    ]


def station(
    station_id: int,
    months: Sequence[float | None] = INCREASING_READINGS,
    metric: str = "ADT",
    **columns,
) -> dict:
    """Build a bulletin row for one station and metric."""
    row = {
        "station_id": station_id,
        "station_name": f"STATION {station_id}",
        "canton": "VD",
        "road": "A 1",
    }
    return row | {"metric_type": metric} | dict(zip(MONTH_COLUMNS, months)) | columns


def note(
    station_id: int | None,
    gap_from: str | None,
    gap_until: str | None,
    text: str = "No data",
) -> dict:
    """Build a station note row."""
    return {
        "station_id": station_id,
        "gap_from": gap_from,
        "gap_until": gap_until,
        "notes": text,
    }


def make_message(
    reading_id: int,
    station_id: int,
    value: float | None,
    day: float,
    delay: float = 0,
    **columns,
) -> dict:
    """Build a feed message for January's ADT, issued ``day`` days into the year and received ``delay`` days later."""
    issued_at = YEAR_START + timedelta(days=day)
    row = {
        "reading_id": reading_id,
        "station_id": station_id,
        "adt_value": value,
        "issued_at": issued_at,
    }
    defaults = {"metric_type": "ADT", "traffic_year": 2026, "month_num": 1}
    return row | defaults | {"received_at": issued_at + timedelta(days=delay)} | columns


def make_forecast(
    station_id: int,
    actual: float | None,
    predicted: float | None,
    version: str = "t",
    **columns,
) -> dict:
    """Build a forecast row with actual and predicted values."""
    row = {
        "station_id": station_id,
        "station_name": f"STATION {station_id}",
        "canton": "VD",
        "target": "adt_oct",
    }
    return (
        row
        | {"model_version": version, "actual": actual, "predicted": predicted}
        | columns
    )


def make_file_entry(
    file_id: int, kind: str, day: int = 0, office: str = "made-up"
) -> dict:
    """Build a file manifest entry."""
    row = {
        "file_id": file_id,
        "file_name": f"{office}/{kind}_{file_id}.csv",
        "kind": kind,
        "office": office,
    }
    return row | {"delivered_at": YEAR_START + timedelta(days=day)}


def lines(file_id: int, texts: Sequence[str]) -> list[dict]:
    """Build the archive rows for a file, one per line, numbered from 1 and encoded as Latin-1."""
    numbered_lines = enumerate(texts, start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_bytes": text.encode("latin-1")}
        for line_no, text in numbered_lines
    ]
