"""The prediction stage: forecast every usable station and project next year's traffic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.numbers import mean_non_null
from roadtally.marts import tables
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS
from roadtally.ml.bundle import PREDICTION_COLUMNS, Bundle
from roadtally.operators.layout import repartition_by_row_count
from roadtally.settings import DEFAULTS
from roadtally.sources.warehouse import Warehouse

REGION_PREDICTIONS_TABLE = "reports.region_predictions"

_STATION_COLUMNS = (
    "station_id",
    "station_name",
    "canton",
    "road",
    "road_category",
    "is_romandy",
)


def predictions(
    features: DataFrame,
    stations: DataFrame,
    bundle: Bundle,
    growth_rate: float = DEFAULTS.growth_rate,
    model_version: str = DEFAULTS.model_version,
    prediction_date: date | None = None,
) -> DataFrame:
    """Add the monthly forecasts, their mean and next year's projected annual ADT, rounded half-even to whole numbers."""
    prediction_columns = list(PREDICTION_COLUMNS.values())
    annual_adt_df = stations.selectExpr("station_id", "annual_adt AS annual_adt_2025")
    return (
        bundle.score(features.join(annual_adt_df, "station_id"))
        .selectExpr(
            *_STATION_COLUMNS,
            *FEATURE_COLUMNS,
            *TARGETS,
            "annual_adt_2025",
            *(f"bround({name}) AS {name}" for name in prediction_columns),
        )
        .withColumns(
            {
                "pred_q4_avg": F.bround(mean_non_null(prediction_columns)),
                "adt_2026_est": F.bround(F.col("annual_adt_2025") * (1 + growth_rate)),
                "prediction_date": F.lit((prediction_date or date.today()).isoformat()),
                "model_version": F.lit(model_version),
                "growth_rate_used": F.lit(float(growth_rate)),
            }
        )
    )


def write_predictions(
    warehouse: Warehouse,
    growth_rate: float = DEFAULTS.growth_rate,
    model_version: str = DEFAULTS.model_version,
) -> DataFrame:
    """Score with the saved bundle, overwrite the predictions table and export the Romandy rows as CSV."""
    bundle = Bundle.load(warehouse)
    row_count = warehouse.row_count(tables.FEATURES_TABLE)
    stations = repartition_by_row_count(
        tables.read_or_derive_table(warehouse, tables.STATIONS_TABLE),
        "station_id",
        row_count,
    )
    features = repartition_by_row_count(
        warehouse.read(tables.FEATURES_TABLE), "station_id", row_count
    )
    scored_df = predictions(features, stations, bundle, growth_rate, model_version)
    published_df = warehouse.publish(tables.PREDICTIONS_TABLE, scored_df)
    warehouse.publish(
        REGION_PREDICTIONS_TABLE, published_df.filter("is_romandy"), "csv"
    )
    return published_df
