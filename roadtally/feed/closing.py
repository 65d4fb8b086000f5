"""Year-end close: aggregate a year of the feed into that year's bulletin."""

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.domain import BULLETIN_YEAR, METRICS, MONTH_COLUMNS
from roadtally.feed.revisions import REAL_MONTH, current_value_sql
from roadtally.functions.numbers import percent
from roadtally.ingest.editions import ROW_KEY
from roadtally.ingest.loading import ANNUAL_TABLE, current_bulletin
from roadtally.marts.staging import get_station_adt_rows
from roadtally.sources.schemas import BULLETIN_SCHEMA, STATION
from roadtally.sources.warehouse import Warehouse


def get_year_table_name(year: int) -> str:
    """Return the name of a closed year's raw table.

    The table has the main bulletin's schema, so all staging functions accept it.
    """
    return f"{ANNUAL_TABLE}_{year}"


def close_year(
    warehouse: Warehouse, feed_df: DataFrame, year: int, growth_rate: float
) -> DataFrame:
    """Overwrite the year's raw table and growth report, and return the report. Other years are unaffected.

    The baseline is the previous year if it was also closed in this warehouse, and the main bulletin otherwise.
    """
    annual_df = current_bulletin(warehouse)
    is_previous_year_closed = year - 1 > BULLETIN_YEAR and warehouse.exists(
        get_year_table_name(year - 1)
    )
    previous_year_df = (
        warehouse.read(get_year_table_name(year - 1))
        if is_previous_year_closed
        else annual_df
    )
    closed_year_df = warehouse.publish(
        get_year_table_name(year), aggregate_feed_year(feed_df, annual_df, year)
    )
    return warehouse.publish(
        f"reports.growth_{year}",
        with_growth(closed_year_df, previous_year_df, growth_rate),
    )


def aggregate_feed_year(
    feed_df: DataFrame, annual_df: DataFrame, year: int
) -> DataFrame:
    """Build one bulletin row per station and metric in the year's feed, with a day-weighted annual average."""
    days_per_month = [calendar.monthrange(year, month)[1] for month in range(1, 13)]
    weighted_sum_sql = " + ".join(
        f"{num_days} * {column}"
        for num_days, column in zip(days_per_month, MONTH_COLUMNS)
    )
    month_exprs = (
        f"{current_value_sql(f'month_num = {month}')} AS {name}"
        for month, name in enumerate(MONTH_COLUMNS, 1)
    )
    return (
        feed_df.filter(
            (F.col("traffic_year") == year)
            & F.expr(REAL_MONTH)
            & F.col("metric_type").isin(*METRICS)
        )
        .groupBy(*ROW_KEY)
        .agg(*map(F.expr, month_exprs))
        .join(get_station_adt_rows(annual_df).select(*STATION), "station_id", "left")
        .withColumn(
            "annual_avg",
            F.expr(f"bround(({weighted_sum_sql}) / {sum(days_per_month)})"),
        )
        .select(*BULLETIN_SCHEMA)
    )


def with_growth(
    closed_year_df: DataFrame, previous_year_df: DataFrame, growth_rate: float
) -> DataFrame:
    """Add the previous year's annual average, the average projected from it and the actual growth in percent."""
    baseline_df = previous_year_df.groupBy(*ROW_KEY).agg(
        F.max("annual_avg").alias("previous_annual_avg")
    )
    return (
        closed_year_df.join(baseline_df, list(ROW_KEY), "left")
        .select(*BULLETIN_SCHEMA, "previous_annual_avg")
        .withColumn(
            "projected_avg", F.bround(F.col("previous_annual_avg") * (1 + growth_rate))
        )
        .withColumn(
            "growth_pct",
            percent(F.expr("annual_avg - previous_annual_avg"), "previous_annual_avg"),
        )
    )
