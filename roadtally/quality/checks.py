"""The nine data quality checks to run before training. Each takes the station dimension or the monthly readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.months import month_name
from roadtally.functions.numbers import bucketize, percent
from roadtally.functions.stations import traffic_rank_order, traffic_rank_key
from roadtally.settings import DEFAULTS

# A canton is flagged when its percentage of missing readings exceeds this threshold.
MAX_MISSING_PCT = 30
HIGH_MISSINGNESS_LABEL = "\N{WARNING SIGN}\N{VARIATION SELECTOR-16}  High missingness"
ACCEPTABLE_LABEL = "\N{WHITE HEAVY CHECK MARK}  Acceptable"

# Closure categories, keyed by exclusive upper bound on months with data. MINOR_GAP_LABEL is the default.
CLOSURE_LABELS = {
    7: "Major closure (≥6 months missing)",
    10: "Partial closure (3-5 months missing)",
}
MINOR_GAP_LABEL = "Minor gap (1-2 months missing)"

# An early estimate based on the full year; the feature matrix requires the same count within the first nine months.
IS_TRAINABLE_SQL = "months_with_data >= 7"

TOP_STATION_COUNT = 10


def overall_completeness(stations: DataFrame) -> DataFrame:
    """Return one row with the counts of stations, cantons and station-months with and without a reading."""
    canton_counts = stations.groupBy("canton").agg(
        F.count("*").alias("n"), F.sum("months_with_data").alias("present")
    )
    return canton_counts.selectExpr(
        "coalesce(sum(n), 0) AS total_stations",
        "count(canton) AS total_cantons",
        "coalesce(sum(12 * n), 0) AS total_rows_in_staging",
        "coalesce(sum(present), 0) AS rows_with_adt",
        "coalesce(sum(12 * n - present), 0) AS rows_without_adt",
    ).withColumn("pct_complete", percent("rows_with_adt", "total_rows_in_staging", 1))


def missing_by_canton(stations: DataFrame) -> DataFrame:
    """Count missing readings per canton and flag cantons above ``MAX_MISSING_PCT``."""
    quality_flag = F.when(
        F.col("pct_missing") > MAX_MISSING_PCT, HIGH_MISSINGNESS_LABEL
    ).otherwise(ACCEPTABLE_LABEL)
    return (
        stations.groupBy("canton")
        .agg(
            F.expr("count(*) AS n_stations"),
            F.expr("12 * count(*) AS n_month_records"),
            F.expr("sum(months_with_data) AS n_present"),
            F.expr("sum(12 - months_with_data) AS n_missing"),
        )
        .withColumn("pct_missing", percent("n_missing", "n_month_records", 1))
        .withColumn("data_quality_flag", quality_flag)
    )


def missing_by_month(readings: DataFrame) -> DataFrame:
    """Count missing readings per month to reveal network-wide gaps."""
    return (
        readings.groupBy("month_num")
        .agg(
            F.expr("count(*) AS n_stations_reporting"),
            F.expr("count(adt_value) AS n_present"),
            F.expr("count_if(adt_value IS NULL) AS n_missing"),
        )
        .select(month_name().alias("month_name"), "*")
        .withColumn("pct_missing", percent("n_missing", "n_stations_reporting", 1))
    )


def incomplete_stations(stations: DataFrame) -> DataFrame:
    """Return stations with missing months, categorized by the number missing."""
    return (
        stations.filter("months_with_data < 12")
        .select(
            "station_id",
            "station_name",
            "canton",
            "road",
            "has_winter_closing",
            "months_with_data",
        )
        .withColumns(
            {
                "months_missing": F.expr("12 - months_with_data"),
                "closure_category": bucketize(
                    "months_with_data", CLOSURE_LABELS, MINOR_GAP_LABEL
                ),
            }
        )
    )


def flagged_stations(stations: DataFrame) -> DataFrame:
    """Return stations flagged for estimated values or data gaps."""
    return stations.filter("has_estimated_months OR has_data_gaps").select(
        "station_id", "station_name", "canton", "has_estimated_months", "has_data_gaps"
    )


def region_inventory(stations: DataFrame) -> DataFrame:
    """Count Romandy stations per canton and road category, with their mean, maximum and minimum annual ADT."""
    return (
        stations.filter("is_romandy")
        .groupBy("canton")
        .agg(
            F.expr("count(*) AS n_stations"),
            F.expr("count_if(road_category = 'Motorway') AS motorway_stations"),
            F.expr(
                "count_if(road_category = 'National Road') AS national_road_stations"
            ),
            F.expr("round(avg(annual_adt)) AS avg_annual_adt"),
            F.expr("max(annual_adt) AS max_annual_adt"),
            F.expr("min(annual_adt) AS min_annual_adt"),
        )
    )


def top_canton_stations(
    stations: DataFrame, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Return completeness and quality flags for a canton's ten busiest stations."""
    station_columns = [
        "station_id",
        "station_name",
        "canton",
        "road",
        "road_category",
        "annual_adt",
        "months_with_data",
    ]
    return (
        stations.filter(F.col("canton") == canton)
        .select(
            *station_columns,
            "has_data_gaps",
            "has_winter_closing",
            "has_estimated_months",
        )
        .orderBy(*traffic_rank_order("annual_adt"))
        .limit(TOP_STATION_COUNT)
    )


def training_sufficiency(stations: DataFrame) -> DataFrame:
    """Count the stations per canton that have enough months of data for training."""
    return (
        stations.groupBy("canton")
        .agg(
            F.expr("count(*) AS total_stations"),
            F.expr(f"count_if({IS_TRAINABLE_SQL}) AS pass_threshold"),
            F.expr(f"count_if(NOT {IS_TRAINABLE_SQL}) AS fail_threshold"),
        )
        .withColumn("pct_usable", percent("pass_threshold", "total_stations", 1))
    )


def verdict(stations: DataFrame, canton: str = DEFAULTS.focus_canton) -> DataFrame:
    """Return a one-row summary of training readiness, computed in a single pass over the stations."""
    usable_count = F.expr(f"count_if({IS_TRAINABLE_SQL})")
    canton_rank_key = F.when(F.col("canton") == canton, traffic_rank_key("annual_adt"))
    return stations.agg(
        F.expr("count(*) AS total_stations"),
        F.expr("count_if(is_romandy) AS romandy_stations"),
        F.expr("count_if(months_with_data = 12) AS stations_complete_data"),
        usable_count.alias("stations_ml_usable"),
        percent(usable_count, F.count("*"), 1).alias("pct_ml_usable"),
        F.expr("round(avg(annual_adt) FILTER (WHERE is_romandy)) AS avg_romandy_adt"),
        F.max_by("station_name", canton_rank_key).alias("highest_traffic_station"),
    )
