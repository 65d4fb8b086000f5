"""Approximate summaries from mergeable sketches, whose size does not depend on the number of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.domain import MONTH_COLUMNS
from roadtally.functions.months import month_values
from roadtally.functions.times import utc_date

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Bounds a quantile's rank error at 0.1% of the group size.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LG_REGISTERS = 14


def compute_traffic_quantiles(annual_df: DataFrame) -> DataFrame:
    """Compute five approximate quantiles of the monthly values for each canton and metric."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        annual_df.select("station_id", "metric_type", "canton", *MONTH_COLUMNS)
        .distinct()
        .select("canton", "metric_type", F.explode(month_values()).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("canton", "metric_type")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_reporting_stations(feed_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct stations reporting each metric per UTC day, per month and overall.

    The feed is scanned once to build daily HyperLogLog sketches, which are merged for the longer periods.
    """
    daily_sketches_df = (
        feed_df.filter("adt_value IS NOT NULL")
        .groupBy("metric_type", utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("station_id", SKETCH_LG_REGISTERS).alias("stations"),
        )
    )
    periods_sql = "stack(3, 'day', string(day), 'month', left(string(day), 7), 'all', 'all') AS (grain, period_label)"
    approx_station_count = F.hll_sketch_estimate(F.hll_union_agg("stations"))
    return (
        daily_sketches_df.selectExpr("*", periods_sql)
        .groupBy("metric_type", "grain", "period_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            approx_station_count.alias("approx_stations"),
        )
    )
