"""Road usage patterns: commuter versus leisure traffic, and year-round versus seasonal traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.months import month_values, season
from roadtally.functions.numbers import bucketize, percent, safe_divide
from roadtally.functions.stations import traffic_rank_key, road_category
from roadtally.marts.deep_dive import (
    DAY_METRICS,
    MOST_SEASONAL_ROUTE_TYPE,
    ROUTE_TYPES,
    readings_by_day_type,
)
from roadtally.marts.staging import get_station_adt_rows
from roadtally.operators.reshape import explode_months

# A commuter month has over 30% more traffic midweek than on Sundays; integer multipliers keep the comparison exact.
_IS_COMMUTER_MONTH_SQL = "10 * adt_tue_thu > 13 * adt_sunday"


def compute_route_type_mix(annual_df: DataFrame) -> DataFrame:
    """Compute the distribution of each canton's stations by route type, with the busiest station of each type."""
    station_columns = ["station_id", "canton", "annual_avg"]
    station_cv_df = (
        explode_months(
            get_station_adt_rows(annual_df).withColumn("adt", month_values()),
            station_columns,
            ["adt"],
        )
        .groupBy(*station_columns)
        .agg(safe_divide(F.stddev_samp("adt"), F.avg("adt"), 3).alias("cv"))
    )
    canton_total = F.sum("n_stations").over(Window.partitionBy("canton"))
    return (
        station_cv_df.groupBy(
            "canton",
            bucketize("cv", ROUTE_TYPES, MOST_SEASONAL_ROUTE_TYPE).alias("route_type"),
        )
        .agg(
            F.expr("count(*) AS n_stations"),
            F.expr("count_if(cv IS NULL) AS n_without_cv"),
            F.max_by("station_id", traffic_rank_key("annual_avg")).alias(
                "busiest_station_id"
            ),
        )
        .withColumn("pct_of_canton", percent("n_stations", canton_total))
        .select(
            "canton",
            "route_type",
            "n_stations",
            "n_without_cv",
            "pct_of_canton",
            "busiest_station_id",
        )
    )


def compute_weekly_profile(annual_df: DataFrame) -> DataFrame:
    """Compare midweek and weekend traffic by canton, road class and season, using months with all three counts."""
    return (
        readings_by_day_type(annual_df)
        .dropna(subset=list(DAY_METRICS))
        .groupBy(
            "canton", road_category().alias("road_category"), season().alias("season")
        )
        .agg(
            F.expr("count(*) AS n_station_months"),
            F.expr("avg(adt_tue_thu) AS avg_tue_thu"),
            F.expr("avg(adt_saturday) AS avg_saturday"),
            F.expr("avg(adt_sunday) AS avg_sunday"),
            safe_divide(F.avg("adt_tue_thu"), F.avg("adt_sunday")).alias(
                "tue_thu_vs_sunday_ratio"
            ),
            F.expr(f"count_if({_IS_COMMUTER_MONTH_SQL}) AS n_commuter_months"),
        )
    )
