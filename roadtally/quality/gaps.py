"""Detect, classify and interpolate gaps in the readings using the station notes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.domain import BULLETIN_YEAR, MONTH_COLUMNS, MONTHS
from roadtally.functions.months import month_values
from roadtally.functions.numbers import count_non_null
from roadtally.functions.stations import ESTIMATE_NOTE_SQL, WINTER_NOTE_SQL
from roadtally.functions.times import parse_date
from roadtally.marts.staging import aggregate_note_flags, get_station_adt_rows
from roadtally.operators.reshape import explode_months
from roadtally.sources.schemas import NOTES_SCHEMA

# Winter months in order across the year boundary, and the minimum consecutive gap that suggests a closure.
WINTER_MONTHS = (11, 12, 1, 2, 3)
MIN_CLOSURE_MONTHS = 3


def parse_note_periods(notes: DataFrame) -> DataFrame:
    """Parse notes into inclusive ``first_day`` to ``last_day`` ranges, dropping any without a station or valid range."""
    return notes.select(
        "station_id",
        parse_date("gap_from").alias("first_day"),
        parse_date("gap_until").alias("last_day"),
        F.expr(WINTER_NOTE_SQL).alias("is_winter_closing"),
        F.expr(ESTIMATE_NOTE_SQL).alias("is_estimate"),
    ).filter("station_id IS NOT NULL AND first_day <= last_day")


def outage_periods(notes: DataFrame) -> DataFrame:
    """Merge each station's overlapping or adjacent note intervals into outage periods (gaps and islands).

    Notes are first aggregated to one row per start date, so a station's window partition is bounded by the number of
    calendar days however many notes it has.
    """
    intervals = (
        parse_note_periods(notes.select(*NOTES_SCHEMA).distinct())
        .groupBy("station_id", "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            F.count("*").alias("n_notes"),
            F.bool_or("is_winter_closing").alias("is_winter_closing"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "follows_a_break", F.datediff("first_day", previous_max_end) > 1
        )
        .withColumn("period", F.count_if("follows_a_break").over(station_window))
        .groupBy("station_id", "period")
        .agg(
            F.min("first_day").alias("period_start"),
            F.max("last_day").alias("period_end"),
            F.expr("datediff(max(last_day), min(first_day)) + 1 AS n_days"),
            F.sum("n_notes").alias("n_notes"),
            F.bool_or("is_winter_closing").alias("has_winter_closing"),
        )
        .drop("period")
    )


def monthly_note_coverage(notes: DataFrame, year: int = BULLETIN_YEAR) -> DataFrame:
    """Return ``covered_days`` and note type flags for each station-month of ``year`` that overlaps a note.

    A note's days in a month are encoded as a bitmask. OR-ing the masks avoids double counting overlapping notes.
    """
    note_months = (
        parse_note_periods(notes)
        .withColumns(
            {
                "first_day": F.expr(f"greatest(first_day, DATE '{year}-01-01')"),
                "last_day": F.expr(f"least(last_day, DATE '{year}-12-31')"),
            }
        )
        .filter("first_day <= last_day")
        .selectExpr(
            "*", "explode(sequence(month(first_day), month(last_day))) AS month_num"
        )
    )
    month_start = f"make_date({year}, month_num, 1)"
    start_day = f"day(greatest(first_day, {month_start}))"
    end_day = f"day(least(last_day, last_day({month_start})))"
    return note_months.groupBy("station_id", "month_num").agg(
        F.expr(
            f"bit_count(bit_or(shiftleft(1L, {end_day}) - shiftleft(1L, {start_day} - 1))) AS covered_days"
        ),
        F.bool_or("is_winter_closing").alias("is_winter_closing"),
        F.bool_or("is_estimate").alias("is_estimate"),
    )


def classify_missing_months(readings: DataFrame, notes: DataFrame) -> DataFrame:
    """Why each missing month is missing: a winter closing, another noted outage, or no known reason."""
    cause_sql = """CASE
        WHEN is_winter_closing THEN 'winter closing'
        WHEN covered_days > 0 THEN 'noted outage'
        ELSE 'unexplained'
    END AS cause"""
    return (
        readings.filter("adt_value IS NULL")
        .join(monthly_note_coverage(notes), ["station_id", "month_num"], "left")
        .selectExpr(
            "station_id",
            "month_num",
            "canton",
            "coalesce(covered_days, 0) AS covered_days",
            cause_sql,
        )
    )


def find_winter_closure_runs(annual: DataFrame, notes: DataFrame) -> DataFrame:
    """Find stations missing three or more consecutive winter months, and flag whether a note confirms a closure.

    The winter months are encoded as a string with a dash for each missing month, such as ``x---x``, so that runs can
    be found by substring search.
    """
    month_markers_sql = ", ".join(
        f"if({MONTH_COLUMNS[month - 1]} IS NULL, '-', 'x')" for month in WINTER_MONTHS
    )
    closure_pattern = "-" * MIN_CLOSURE_MONTHS
    non_winter_columns = [
        MONTH_COLUMNS[month - 1] for month in MONTHS if month not in WINTER_MONTHS
    ]
    winter_patterns = annual.withColumn(
        "winter", F.expr(f"concat({month_markers_sql})")
    )
    winter_patterns = winter_patterns.withColumn(
        "open_season_months", count_non_null(non_winter_columns)
    )
    return (
        get_station_adt_rows(
            winter_patterns.filter(F.col("winter").contains(closure_pattern))
        )
        .join(aggregate_note_flags(notes), "station_id", "left")
        .selectExpr(
            "station_id",
            "canton",
            f"element_at(array{WINTER_MONTHS}, instr(winter, '{closure_pattern}')) AS first_month_num",
            f"length(regexp_substr(winter, '{closure_pattern}+')) AS run_months",
            "open_season_months",
            "coalesce(has_winter_closing, false) AS has_winter_closing",
        )
    )


def interpolate_missing_months(annual: DataFrame, notes: DataFrame) -> DataFrame:
    """Return every station-month, with interior gaps filled by linear interpolation.

    Stations with a winter closing are not interpolated, because a closed road has no traffic to impute.
    """
    stations = (
        get_station_adt_rows(annual)
        .join(aggregate_note_flags(notes), "station_id", "left")
        .withColumn("reading", month_values())
    )
    station_window = Window.partitionBy("station_id").orderBy("month_num")
    known_point = F.expr(
        "if(reading IS NOT NULL AND has_winter_closing IS NOT TRUE, struct(month_num, reading), NULL)"
    )
    interpolation_sql = "a.reading + (b.reading - a.reading) * (month_num - a.month_num) / (b.month_num - a.month_num)"
    value_source_sql = "CASE WHEN adt_value IS NULL THEN 'missing' WHEN reading IS NULL THEN 'interpolated' ELSE 'measured' END"
    return (
        explode_months(stations, ["station_id", "has_winter_closing"], ["reading"])
        .withColumns(
            {
                "a": F.last(known_point, ignorenulls=True).over(
                    station_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "b": F.first(known_point, ignorenulls=True).over(
                    station_window.rowsBetween(1, Window.unboundedFollowing)
                ),
            }
        )
        .withColumn("adt_value", F.expr(f"coalesce(reading, {interpolation_sql})"))
        .selectExpr(
            "station_id",
            "month_num",
            "adt_value",
            f"{value_source_sql} AS value_source",
        )
    )
