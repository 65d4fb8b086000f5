"""Datasets for the historical Romandy report, built from the station dimension or the monthly readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.domain import MONTHS
from roadtally.functions.months import month_name, season
from roadtally.functions.stations import traffic_rank_key
from roadtally.operators.quantiles import exact_quantiles
from roadtally.settings import DEFAULTS
from roadtally.sources.scratch import materialize

# The outlier fences (Tukey's fences) lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
DEFAULT_PEAK_MONTH = "July"


def _filter_regional_readings(readings: DataFrame) -> DataFrame:
    return readings.filter("is_romandy AND adt_value IS NOT NULL")


def headline_metrics(
    stations: DataFrame,
    readings: DataFrame,
    focus_station: int = DEFAULTS.focus_station,
) -> DataFrame:
    """Return one row with Romandy's station count, busiest station and month, and the focus station's annual ADT."""
    peak_month = (
        _filter_regional_readings(readings)
        .groupBy("month_num")
        .agg(F.avg("adt_value").alias("mean"))
        .orderBy(F.desc("mean"), "month_num")
        .select(month_name())
        .limit(1)
    )
    return stations.agg(
        F.expr("count_if(is_romandy) AS total_stations"),
        F.expr("max(annual_adt) FILTER (WHERE is_romandy) AS peak_adt"),
        F.max_by(
            "station_name", F.when(F.col("is_romandy"), traffic_rank_key("annual_adt"))
        ).alias("peak_station_name"),
        F.max(F.when(F.col("station_id") == focus_station, F.col("annual_adt"))).alias(
            "focus_station_adt"
        ),
    ).withColumn(
        "peak_month", F.coalesce(peak_month.scalar(), F.lit(DEFAULT_PEAK_MONTH))
    )


def station_monthly_values(readings: DataFrame) -> DataFrame:
    """Return each station's monthly ADT rounded to whole vehicles, from one canton's readings or deep-dive dataset."""
    dimension_columns = [
        "station_id",
        "station_name",
        "road",
        "month_num",
        "month_name",
    ]
    return readings.selectExpr(*dimension_columns, "round(adt_value) AS adt_value")


def seasonal_curves(readings: DataFrame) -> DataFrame:
    """Return the reporting station count and the mean, total, maximum and minimum ADT per Romandy canton and month."""
    return (
        _filter_regional_readings(readings)
        .groupBy(
            "canton",
            "month_num",
            month_name().alias("month_name"),
            season().alias("season"),
        )
        .agg(
            F.expr("count(*) AS station_count"),
            F.expr("round(avg(adt_value)) AS avg_adt"),
            F.expr("round(sum(adt_value)) AS total_adt"),
            F.expr("round(max(adt_value)) AS max_station_adt"),
            F.expr("round(min(adt_value)) AS min_station_adt"),
        )
    )


def heatmap_matrix(readings: DataFrame) -> DataFrame:
    """Pivot to one row per station name, min-max scaled to 0-100 so seasonal patterns compare across traffic volumes."""
    mean_columns = {month: f"mean_{month}" for month in MONTHS}
    return (
        _filter_regional_readings(readings)
        .filter("station_name IS NOT NULL")
        .groupBy("station_name")
        .agg(
            *(
                F.expr(
                    f"avg(round(adt_value)) FILTER (WHERE month_num = {m}) AS {column}"
                )
                for m, column in mean_columns.items()
            )
        )
        .withColumns(
            {
                "low": F.least(*mean_columns.values()),
                "high": F.greatest(*mean_columns.values()),
            }
        )
        .selectExpr(
            "station_name",
            *(
                f"({column} - low) / if(high = low, 1D, high - low) * 100 AS heat_{m:02d}"
                for m, column in mean_columns.items()
            ),
        )
    )


def canton_averages(readings: DataFrame) -> DataFrame:
    """Return the station count and mean ADT per Romandy canton, ranked by descending mean."""
    return (
        readings.filter("is_romandy")
        .groupBy("canton")
        .agg(
            F.expr("count_if(month_num = 1) AS station_count"),
            F.avg("adt_value").alias("mean"),
        )
        .withColumn(
            "list_position",
            F.row_number().over(Window.orderBy(F.desc_nulls_last("mean"), "canton")),
        )
        .selectExpr(
            "canton", "station_count", "round(mean) AS avg_annual_adt", "list_position"
        )
    )


def box_plot_summary(readings: DataFrame) -> DataFrame:
    """Compute exact box plot statistics per Romandy canton. Whiskers end at the furthest readings within the fences."""
    return (
        _with_fences(readings)
        .groupBy("canton", "n_values", "q1", "median", "q3")
        .agg(
            F.expr("min(adt_value) FILTER (WHERE adt_value >= low_fence) AS lowest"),
            F.expr("max(adt_value) FILTER (WHERE adt_value <= high_fence) AS highest"),
            F.expr(
                "count_if(adt_value NOT BETWEEN low_fence AND high_fence) AS n_outliers"
            ),
        )
        .selectExpr(
            "canton",
            "n_values",
            "least(lowest, q1) AS whisker_low",
            "q1",
            "median",
            "q3",
            "greatest(highest, q3) AS whisker_high",
            "n_outliers",
        )
    )


def box_plot_outliers(readings: DataFrame) -> DataFrame:
    """Return the station-months outside their canton's outlier fences, with the fence each one crossed."""
    return (
        _with_fences(readings)
        .filter("adt_value NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            "station_id",
            "month_num",
            "canton",
            "adt_value",
            "if(adt_value < low_fence, 'low', 'high') AS side",
            "if(adt_value < low_fence, low_fence, high_fence) AS fence",
        )
    )


def _with_fences(readings: DataFrame) -> DataFrame:
    """Join Romandy readings to their canton's quartiles and fences. The broadcast side has at most six rows."""
    regional_readings = materialize(
        _filter_regional_readings(readings).select(
            "station_id", "month_num", "canton", "adt_value"
        )
    )
    canton_stats = exact_quantiles(
        regional_readings,
        ["canton"],
        "adt_value",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
    ).selectExpr(
        "*",
        f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
        f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
    )
    return regional_readings.join(F.broadcast(canton_stats), "canton")
