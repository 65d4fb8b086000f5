"""Monitoring of last year's models against the live feed: feature drift and forecast backtesting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.domain import FEED_YEAR
from roadtally.evaluation.gates import verdicts
from roadtally.feed.revisions import current_value_sql, model_readings
from roadtally.functions.literals import map_lookup
from roadtally.functions.months import month_values
from roadtally.ingest.loading import current_bulletin
from roadtally.marts import tables
from roadtally.marts.features import (
    FEATURE_COLUMNS,
    MIN_KNOWN_MONTHS,
    MONTH_ADT_COLUMNS,
    TARGETS,
    with_engineered_features,
)
from roadtally.marts.staging import get_station_adt_rows
from roadtally.ml.bundle import PREDICTION_COLUMNS, Bundle
from roadtally.ml.preparation import unpivot_features
from roadtally.operators.running import OrderedGroups, RunningAggregate
from roadtally.settings import Thresholds
from roadtally.sources.frames import create_small_dataframe
from roadtally.sources.schemas import STATION
from roadtally.sources.scratch import materialize
from roadtally.sources.warehouse import Warehouse

BACKTEST_ROWS_TABLE = "ml.backtest_rows"
DRIFT_REPORT_TABLE = "reports.feature_drift"

_TARGET_MONTHS = {MONTH_ADT_COLUMNS.index(target) + 1: target for target in TARGETS}
_DRIFT_DATASETS = ("train", "live")


def build_live_features(feed: DataFrame, annual: DataFrame) -> DataFrame:
    """Build features from the feed for known stations with enough months, plus ``last_year``'s twelve monthly values."""
    known_stations = get_station_adt_rows(annual).select(
        *STATION, month_values().alias("last_year")
    )
    return with_engineered_features(
        known_stations.join(model_readings(feed), "station_id")
    ).filter(f"months_known >= {MIN_KNOWN_MONTHS}")


def run_backtest(
    warehouse: Warehouse, feed: DataFrame, growth_rate: float, thresholds: Thresholds
) -> DataFrame:
    """Write the saved models' and the fixed-growth forecasts; return their error metrics and gate results per target."""
    scored_df = backtest_rows(
        feed, current_bulletin(warehouse), Bundle.load(warehouse), growth_rate
    )
    gate_results = verdicts(
        warehouse.publish(BACKTEST_ROWS_TABLE, scored_df), thresholds
    ).withColumnRenamed("model_version", "method")
    best_method = F.min_by("method", F.struct("mae", F.col("method") != "growth")).over(
        Window.partitionBy("target")
    )
    metric_columns = [
        "n_stations",
        "mae",
        "rmse",
        "mean_residual",
        "r2",
        "mape",
        "worst_canton_mape",
        "worst_station_error",
    ]
    return gate_results.select(
        "target",
        "method",
        *metric_columns,
        "target_pass",
        (F.col("method") == best_method).alias("is_better"),
    )


def backtest_rows(
    feed: DataFrame, annual: DataFrame, bundle: Bundle, growth_rate: float
) -> DataFrame:
    """Return scored rows, with the method as ``model_version``, for station-months with an actual and both forecasts."""
    actuals = (
        feed.filter(f"metric_type = 'ADT' AND traffic_year = {FEED_YEAR}")
        .filter(F.col("month_num").isin(*_TARGET_MONTHS))
        .groupBy("station_id", "month_num")
        .agg(F.expr(current_value_sql()).alias("actual"))
    )
    model_forecasts = (
        F.when(F.col("month_num") == month, F.col(PREDICTION_COLUMNS[target]))
        for month, target in _TARGET_MONTHS.items()
    )
    growth_forecast = F.expr("element_at(last_year, month_num)") * (1 + growth_rate)
    forecasts_by_method = {
        "model": F.coalesce(*model_forecasts),
        "growth": growth_forecast,
    }
    return (
        bundle.score(build_live_features(feed, annual))
        .join(actuals, "station_id")
        .withColumns(
            forecasts_by_method | {"target": map_lookup("month_num", _TARGET_MONTHS)}
        )
        .dropna(subset=["actual", *forecasts_by_method])
        .unpivot(
            ["station_id", "station_name", "canton", "target", "actual"],
            [*forecasts_by_method],
            "model_version",
            "predicted",
        )
    )


def write_drift_report(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Overwrite the drift report, which compares the feature table with the live feed."""
    live_df = build_live_features(feed, current_bulletin(warehouse))
    return warehouse.publish(
        DRIFT_REPORT_TABLE,
        drift(tables.read_or_derive_table(warehouse, tables.FEATURES_TABLE), live_df),
    )


def drift(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute per feature the train and live counts and means, live out-of-range count and Kolmogorov-Smirnov distance.

    Each dataset is aggregated to counts per distinct value, whose running totals give the two empirical CDFs.
    """
    combined_df = train_df.selectExpr(*FEATURE_COLUMNS, "1 AS train").union(
        live_df.selectExpr(*FEATURE_COLUMNS, "0 AS train")
    )
    by_value = unpivot_features(combined_df, FEATURE_COLUMNS).groupBy(
        "feature", "value"
    )
    value_counts = materialize(
        by_value.agg(F.sum("train").alias("train"), F.expr("sum(1 - train) AS live"))
    )
    totals = materialize(_totals_by_feature(value_counts))

    non_null_counts = value_counts.filter("value IS NOT NULL")
    ordered_groups = OrderedGroups.measure(
        non_null_counts, ["feature"], ["value"], F.expr("floor(asinh(value) * 1000)")
    )
    cum_counts = ordered_groups.with_running(
        non_null_counts,
        **{
            f"{side}_below": RunningAggregate("sum", F.col(side))
            for side in _DRIFT_DATASETS
        },
    )
    train_cdf, live_cdf = (
        f"try_divide(coalesce({side}_below, 0) + {side}, n_{side})"
        for side in _DRIFT_DATASETS
    )
    # The totals are safe to broadcast: they have one row for each of the 17 features.
    distances = (
        cum_counts.join(
            F.broadcast(totals.filter("n_train > 0 AND n_live > 0")), "feature"
        )
        .groupBy("feature")
        .agg(
            F.expr(
                "sum(if(value BETWEEN lowest AND highest, 0, live)) AS n_out_of_range"
            ),
            F.expr(f"max(abs({train_cdf} - {live_cdf})) AS ks_distance"),
        )
    )
    return totals.drop("lowest", "highest").join(distances, "feature", "left")


def _totals_by_feature(value_counts: DataFrame) -> DataFrame:
    """Return one row of summary statistics per feature, including features without any data."""

    def build_side_exprs(template: str) -> list[Column]:
        return [F.expr(template.format(side=side)) for side in _DRIFT_DATASETS]

    all_features = create_small_dataframe(
        value_counts.sparkSession,
        ({"feature": name} for name in FEATURE_COLUMNS),
        "feature string",
    )
    by_feature = value_counts.unionByName(
        all_features, allowMissingColumns=True
    ).groupBy("feature")
    return by_feature.agg(
        *build_side_exprs(
            "coalesce(sum({side}) FILTER (WHERE value IS NOT NULL), 0) AS n_{side}"
        ),
        *build_side_exprs(
            "coalesce(sum({side}) FILTER (WHERE value IS NULL), 0) AS missing_{side}"
        ),
        *build_side_exprs(
            "try_divide(sum({side} * value), sum({side}) FILTER (WHERE value IS NOT NULL)) AS mean_{side}"
        ),
        F.expr("min(value) FILTER (WHERE train > 0) AS lowest"),
        F.expr("max(value) FILTER (WHERE train > 0) AS highest"),
    )
