"""Network analysis jobs that read the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analysis import freight, seasonality, sketches, usage
from roadtally.marts.features import feature_matrix
from roadtally.operators.density import density_clusters
from roadtally.operators.neighbours import nearest_neighbours
from roadtally.sources.tables import read_table
from roadtally.sources.warehouse import Warehouse

CLUSTER_MEANS = "mart.shape_cluster_means"

# The feature ratios have three decimal places, so scaling by 1000 maps them onto an integer grid.
_GRID_SCALE = 1000


def _read_annual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annual_results")


def heavy_vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's heavy-vehicle shares and freight class, using the vehicle-class bulletin."""
    return freight.compute_heavy_vehicle_shares(
        _read_annual_results(spark, data_dir),
        read_table(spark, data_dir, "adtwithclasses"),
    )


def freight_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roads by their share of heavy goods vehicles and identify each road's top freight station."""
    return freight.rank_freight_corridors(read_table(spark, data_dir, "adtwithclasses"))


def route_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all stations by route type and return the distribution per canton."""
    return usage.compute_route_type_mix(_read_annual_results(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare commuter and leisure traffic by canton, road class and season."""
    return usage.compute_weekly_profile(_read_annual_results(spark, data_dir))


def seasonal_shape_clusters(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Group stations into four clusters by seasonal shape and publish the cluster centroids."""
    assignments_df, centroids_df = seasonality.cluster_shapes(
        seasonality.compute_seasonal_shapes(_read_annual_results(spark, data_dir))
    )
    Warehouse.open(spark, destination).publish(CLUSTER_MEANS, centroids_df)
    return assignments_df


def seasonal_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each canton's monthly factors, avoiding the bias that closed or faulty stations add to simple means."""
    return seasonality.fit_seasonal_factors(_read_annual_results(spark, data_dir))


def station_density_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = 0.0305,
    min_neighbours: int = 5,
) -> DataFrame:
    """Find density-based station clusters and outliers from the summer peak and weekday/weekend ratios."""
    points_df = feature_matrix(_read_annual_results(spark, data_dir)).selectExpr(
        "station_id AS id",
        f"bigint(rint(summer_peak_ratio * {_GRID_SCALE})) AS x",
        f"bigint(rint(weekday_weekend_ratio * {_GRID_SCALE})) AS y",
    )
    return density_clusters(
        points_df.dropna(), radius * _GRID_SCALE, min_neighbours
    ).withColumnRenamed("id", "station_id")


def approx_similar_stations(
    spark: SparkSession, data_dir: str, *, neighbours: int = 5
) -> DataFrame:
    """Find each station's approximate nearest neighbours by seasonal shape, as fallbacks when its counter fails."""
    points_df = seasonality.compute_seasonal_shapes(
        _read_annual_results(spark, data_dir)
    ).toDF("id", "vector")
    return nearest_neighbours(points_df, neighbours).withColumnRenamed(
        "id", "station_id"
    )


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distribution of monthly traffic for every canton and metric."""
    return sketches.compute_traffic_quantiles(_read_annual_results(spark, data_dir))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations reporting each metric per day, per month and overall."""
    return sketches.estimate_reporting_stations(
        read_table(spark, data_dir, "monthly_feed")
    )
