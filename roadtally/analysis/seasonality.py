"""Seasonal traffic patterns, normalised to be independent of traffic volume."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.concurrency import map_concurrently
from roadtally.domain import MONTH_COLUMNS, MONTHS
from roadtally.marts.staging import get_station_adt_rows
from roadtally.operators.joins import join_lookup
from roadtally.operators.layout import repartition_deterministically
from roadtally.settings import DEFAULTS
from roadtally.sources.scratch import materialize

NUM_SHAPE_CLUSTERS = 4
# k-means only finds a local optimum, so fit it with several seeds and keep the best model.
KMEANS_RESTARTS = 3
FACTOR_ITERATIONS = 20


def compute_seasonal_shapes(annual_df: DataFrame) -> DataFrame:
    """Compute ``shape``, the twelve monthly values divided by their mean, for stations with a full year of traffic."""
    complete_df = annual_df.withColumn(
        "mean", F.expr(f"({' + '.join(MONTH_COLUMNS)}) / 12")
    ).where("mean > 0")
    shape_sql = ", ".join(f"{column} / mean" for column in MONTH_COLUMNS)
    return get_station_adt_rows(complete_df).selectExpr(
        "station_id", f"array({shape_sql}) AS shape"
    )


def cluster_shapes(
    shapes_df: DataFrame,
    num_clusters: int = NUM_SHAPE_CLUSTERS,
    seed: int = DEFAULTS.seed,
) -> tuple[DataFrame, DataFrame]:
    """Cluster shapes with k-means. Return each station's cluster and distance to its centroid, and the centroids.

    The cluster id is the lowest station id in the cluster, so it does not depend on the labels k-means assigns.
    """
    points_df = repartition_deterministically(
        materialize(shapes_df), "station_id"
    ).withColumn("features", array_to_vector("shape"))
    if points_df.isEmpty():
        labelled_df = points_df.withColumn("label", F.lit(0))
    else:
        labelled_df = _fit_best_kmeans(points_df, num_clusters, seed).transform(
            points_df
        )

    month_indices = range(len(MONTHS))
    centroids_df = materialize(
        labelled_df.groupBy("label").agg(
            F.expr("min(station_id) AS cluster_id"),
            F.expr("count(*) AS cluster_size"),
            F.expr(
                f"array({', '.join(f'avg(shape[{i}])' for i in month_indices)}) AS mean_shape"
            ),
        )
    )
    squared_distance_sql = " + ".join(
        f"pow(shape[{i}] - mean_shape[{i}], 2)" for i in month_indices
    )
    assignments_df = join_lookup(
        labelled_df, centroids_df, ["label"], spread_by=["station_id"]
    ).selectExpr(
        "station_id",
        "cluster_id",
        "cluster_size",
        f"sqrt({squared_distance_sql}) AS distance",
    )
    return assignments_df, centroids_df.drop("label")


def _fit_best_kmeans(points_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    def fit_candidate(seed_offset: int) -> tuple[tuple[int, float], KMeansModel]:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            predictionCol="label", k=num_clusters, solver="row", seed=seed + seed_offset
        )
        model = kmeans.setInitSteps(num_clusters).setMaxIter(100).fit(points_df)
        num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (-num_nonempty_clusters, model.summary.trainingCost), model

    return min(
        map_concurrently(
            points_df.sparkSession, fit_candidate, range(KMEANS_RESTARTS)
        ).values(),
        key=lambda run: run[0],
    )[1]


def fit_seasonal_factors(
    annual_df: DataFrame, iterations: int = FACTOR_ITERATIONS
) -> DataFrame:
    """Fit ``reading = station level × month factor`` per canton and return the fitted and simple-mean factors.

    Simple monthly means are biased when large or small stations drop out for part of the year. The fit alternates
    between updating levels and factors. Stations with readings in the same months contribute to both steps only
    through their sums, so one aggregation reduces a canton to at most 4,096 rows and the iterations need no further
    pass over the data.
    """
    month_columns = list(MONTH_COLUMNS)

    def fit_canton(patterns_pdf: pd.DataFrame) -> pd.DataFrame:
        patterns_pdf = patterns_pdf.sort_values("pattern")
        sums = np.nan_to_num(patterns_pdf[month_columns].to_numpy(float))
        month_indices = np.flatnonzero(sums.any(axis=0))
        sums = sums[:, month_indices]
        observed_mask = (sums > 0).astype(int)
        factors = np.ones(len(month_indices))
        for _ in range(iterations):
            levels = sums.sum(axis=1) / (observed_mask @ factors)
            factors = sums.sum(axis=0) / (levels @ observed_mask)
        station_counts = patterns_pdf["stations"].to_numpy() @ observed_mask
        means = sums.sum(axis=0) / station_counts
        return pd.DataFrame(
            {
                "canton": patterns_pdf["canton"].iloc[0],
                "month_num": month_indices + 1,
                "n_stations": station_counts,
                "seasonal_factor": factors / factors.mean(),
                "plain_factor": means / means.mean(),
            }
        )

    month_bitmask_sql = " + ".join(
        f"if({column} > 0, {1 << bit}, 0)" for bit, column in enumerate(month_columns)
    )
    return (
        get_station_adt_rows(
            annual_df.withColumn("pattern", F.expr(month_bitmask_sql)).where(
                "canton IS NOT NULL AND pattern > 0"
            )
        )
        .groupBy("canton", "pattern")
        .agg(
            F.count("*").alias("stations"),
            *(
                F.expr(f"sum({column}) FILTER (WHERE {column} > 0) AS {column}")
                for column in month_columns
            ),
        )
        .groupBy("canton")
        .applyInPandas(
            fit_canton,
            "canton string, month_num int, n_stations bigint, seasonal_factor double, plain_factor double",
        )
    )
