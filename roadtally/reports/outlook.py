"""Forecast report datasets, derived from the predictions table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.stations import traffic_rank_order
from roadtally.marts.features import KNOWN_MONTHS, MONTH_ADT_COLUMNS
from roadtally.ml.bundle import PREDICTION_COLUMNS
from roadtally.operators.reshape import explode_months, union_all
from roadtally.settings import DEFAULTS

TOP_REGION_STATIONS = 20
TOP_CANTON_STATIONS = 5
TIMELINE_STATIONS = 4


def _rank_busiest_stations(predictions: DataFrame, top_n: int) -> DataFrame:
    sort_cols = traffic_rank_order("annual_adt_2025")
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        predictions.orderBy(*sort_cols)
        .limit(top_n)
        .withColumn("list_position", position)
    )


def top_stations(
    predictions: DataFrame, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Return forecasts and annual traffic for the busiest stations in the region and in one canton."""
    rankings = {
        "region": _rank_busiest_stations(
            predictions.filter("is_romandy"), TOP_REGION_STATIONS
        ),
        "spotlight": _rank_busiest_stations(
            predictions.filter(F.col("canton") == canton), TOP_CANTON_STATIONS
        ),
    }
    station_cols = [
        "list_position",
        "station_id",
        "station_name",
        "canton",
        "annual_adt_2025",
    ]
    return union_all(
        stations.select(
            F.lit(name).alias("list_name"),
            *station_cols,
            *PREDICTION_COLUMNS.values(),
            "pred_q4_avg",
        )
        for name, stations in rankings.items()
    )


def build_forecast_timeline(
    predictions: DataFrame, canton: str = DEFAULTS.focus_canton
) -> DataFrame:
    """Build a time series of nine actual and three forecast months for a canton's busiest stations."""
    forecast_exprs = [*["NULL"] * len(KNOWN_MONTHS), *PREDICTION_COLUMNS.values()]
    stations = _rank_busiest_stations(
        predictions.filter(F.col("canton") == canton), TIMELINE_STATIONS
    ).selectExpr(
        "station_id",
        "station_name",
        f"array({', '.join(MONTH_ADT_COLUMNS)}) AS actual_adt",
        f"array({', '.join(forecast_exprs)}) AS predicted_adt",
    )
    return explode_months(
        stations, ["station_id", "station_name"], ["actual_adt", "predicted_adt"]
    ).selectExpr(
        "station_id",
        "month_num",
        "station_name",
        f"if(month_num <= {len(KNOWN_MONTHS)}, 'actual', 'predicted') AS series",
        "actual_adt",
        "predicted_adt",
    )


def project_canton_growth(
    stations: DataFrame, growth_rate: float = DEFAULTS.growth_rate
) -> DataFrame:
    """Average the stations' ``annual_adt_2025`` for each canton in the region and project it one year ahead."""
    return (
        stations.filter("is_romandy")
        .groupBy("canton")
        .agg(F.avg("annual_adt_2025").alias("annual_adt_2025"))
        .withColumn("adt_2026_est", F.col("annual_adt_2025") * (1 + growth_rate))
        .withColumn("growth_abs", F.expr("adt_2026_est - annual_adt_2025"))
    )
