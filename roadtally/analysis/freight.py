"""Heavy-vehicle analyses based on the vehicle-class bulletin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.months import month_values
from roadtally.functions.numbers import percent
from roadtally.functions.stations import traffic_rank_key
from roadtally.operators.joins import join_lookup
from roadtally.operators.reshape import pivot_metrics, explode_months
from roadtally.operators.running import OrderedGroups, RunningAggregate
from roadtally.sources.scratch import materialize

HEAVY_METRICS = {"hv": "ADT HV", "hgv": "ADT HGV"}

# Thresholds on the July share of heavy goods vehicles, in percent. Roads between the two are classified as "Mixed".
FREIGHT_CORRIDOR_PCT = 15
COMMUTER_ROAD_PCT = 3


def compute_heavy_vehicle_shares(
    annual_df: DataFrame, vehicle_classes_df: DataFrame
) -> DataFrame:
    """Compute each station's January and July shares of heavy vehicles and heavy goods vehicles, and its freight class.

    If the main bulletin has a row for a metric, that entire row takes precedence, even where its values are null.
    """
    jan_jul_values = F.expr("struct(adt_01 AS jan, adt_07 AS jul)")
    annual_pivot_df = pivot_metrics(
        annual_df,
        own=("ADT", F.expr("struct(canton, adt_01 AS jan, adt_07 AS jul)")),
        **{name: (metric, jan_jul_values) for name, metric in HEAVY_METRICS.items()},
    )
    class_pivot_df = pivot_metrics(
        vehicle_classes_df,
        **{
            f"class_{name}": (metric, jan_jul_values)
            for name, metric in HEAVY_METRICS.items()
        },
    )
    share_columns = [
        percent(
            F.expr(f"coalesce({name}, class_{name}).{month}"), f"own.{month}", 2
        ).alias(f"{name}_pct_{month}")
        for name in HEAVY_METRICS
        for month in ("jan", "jul")
    ]
    freight_class_sql = f"""CASE
        WHEN hgv_pct_jul > {FREIGHT_CORRIDOR_PCT} THEN 'Freight corridor'
        WHEN hgv_pct_jul < {COMMUTER_ROAD_PCT} THEN 'Commuter road'
        WHEN hgv_pct_jul IS NOT NULL THEN 'Mixed'
    END AS freight_class"""
    return (
        annual_pivot_df.filter("own IS NOT NULL")
        .join(class_pivot_df, "station_id", "left")
        .select("station_id", "own.canton", *share_columns)
        .selectExpr("*", freight_class_sql)
    )


def rank_freight_corridors(vehicle_classes_df: DataFrame) -> DataFrame:
    """Rank roads by their share of heavy goods vehicles, using only months with both total and HGV counts."""
    pivoted_df = pivot_metrics(
        vehicle_classes_df,
        road=("ADT", F.col("road")),
        adt=("ADT", month_values()),
        hgv=("ADT HGV", month_values()),
    )
    station_totals_df = (
        explode_months(
            pivoted_df.filter("road IS NOT NULL"),
            ["station_id", "road"],
            ["adt", "hgv"],
        )
        .filter("adt > 0 AND hgv IS NOT NULL")
        .groupBy("station_id", "road")
        .agg(
            F.expr("count(*) AS months"),
            F.expr("sum(adt) AS adt"),
            F.expr("sum(hgv) AS hgv"),
        )
    )
    road_stats_df = materialize(
        station_totals_df.groupBy("road").agg(
            F.expr("count(*) AS n_stations"),
            F.expr("sum(months) AS n_station_months"),
            percent(F.sum("hgv"), F.sum("adt"), 2).alias("hgv_pct"),
            F.max_by("station_id", traffic_rank_key("hgv / months")).alias(
                "top_station_id"
            ),
        )
    )
    # Rank is 1 + the number of roads with a higher share, so only the distinct shares need sorting.
    share_counts_df = road_stats_df.groupBy("hgv_pct").count()
    ranks_df = (
        OrderedGroups.measure(share_counts_df, [], ["hgv_pct"], F.floor("hgv_pct"))
        .with_running(
            share_counts_df, higher=RunningAggregate("sum", F.col("count"), ahead=True)
        )
        .selectExpr("hgv_pct", "coalesce(higher, 0) + 1 AS freight_rank")
    )
    return join_lookup(
        road_stats_df, materialize(ranks_df), ["hgv_pct"], spread_by=["road"]
    ).select(
        "road",
        "n_stations",
        "n_station_months",
        "hgv_pct",
        "freight_rank",
        "top_station_id",
    )
