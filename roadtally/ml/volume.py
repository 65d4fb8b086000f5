"""Classify fourth-quarter traffic volume as low, medium or high from the first nine months."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.literals import map_lookup
from roadtally.marts.features import TARGETS
from roadtally.ml.baselines import IS_HELD_OUT_SQL
from roadtally.ml.preparation import build_target_samples
from roadtally.ml.trees import FEATURE_VECTOR_COLUMN, assemble_features
from roadtally.operators.layout import repartition_deterministically
from roadtally.operators.quantiles import values_at_ranks
from roadtally.settings import DEFAULTS
from roadtally.sources.frames import create_small_dataframe

VOLUME_CLASSES = ("Low", "Medium", "High")
_TERTILE_RANKS = {"low": "(n_values + 2) div 3", "medium": "(2 * n_values + 2) div 3"}
_RESULT_SCHEMA = (
    "station_id bigint, is_test boolean, actual_class string, predicted_class string"
)


def predict_volume_classes(
    features_df: DataFrame, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Return each station's actual and predicted class, or an empty DataFrame if there are too few training rows.

    The classes are the tertiles of total fourth-quarter volume. Station rankings barely change within a
    year, so a single shallow decision tree is enough.
    """
    stations_df = features_df.selectExpr(
        "*", f"{' + '.join(TARGETS)} AS actual", f"{IS_HELD_OUT_SQL} AS is_test"
    )
    training_filter = "actual IS NOT NULL AND NOT is_test"
    sample = build_target_samples(stations_df.filter(training_filter), ["actual"]).get(
        "actual"
    )
    if sample is None:
        return create_small_dataframe(features_df.sparkSession, [], _RESULT_SCHEMA)

    tertiles = values_at_ranks(stations_df, [], "actual", _TERTILE_RANKS).first()
    label = (F.col("actual") > tertiles.low).cast("int") + (
        F.col("actual") > tertiles.medium
    ).cast("int")
    stations_df = assemble_features(
        stations_df.withColumn("label", label), sample.medians
    )
    training_df = repartition_deterministically(
        stations_df.filter(training_filter).select(
            "station_id", FEATURE_VECTOR_COLUMN, "label"
        ),
        "station_id",
    )
    model = DecisionTreeClassifier(
        featuresCol=FEATURE_VECTOR_COLUMN, maxDepth=5, maxBins=128, seed=seed
    ).fit(training_df)
    class_names = dict(enumerate(VOLUME_CLASSES))
    return model.transform(stations_df).select(
        "station_id",
        "is_test",
        map_lookup("label", class_names).alias("actual_class"),
        map_lookup("int(prediction)", class_names).alias("predicted_class"),
    )
