"""Random forest and gradient-boosted tree hyperparameters, and single-model Spark ML training on the full table."""

import math
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.domain import BOOSTING, FOREST
from roadtally.ml.preparation import Medians, TrainingSample, median_imputation_sql
from roadtally.operators.layout import repartition_deterministically

# The maximum depth Spark ML supports, used in place of unlimited depth.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a random forest, or of boosted trees if ``learning_rate`` is set. ``None`` depth is unlimited."""

    n_estimators: int
    max_depth: int | None
    min_samples_leaf: int = 1
    max_features: str | None = None
    learning_rate: float | None = None
    subsample: float | None = None

    @property
    def boosted(self) -> bool:
        """Whether the ensemble uses gradient boosting rather than bagging."""
        return self.learning_rate is not None

    @property
    def depth(self) -> int:
        """The effective maximum tree depth."""
        return self.max_depth or MAX_TREE_DEPTH

    def as_params(self) -> dict:
        """Return the hyperparameters that apply to this model type, for the run log."""
        return {
            name: value
            for name, value in asdict(self).items()
            if value is not None or name == "max_depth"
        }

    def inputs_per_split(self, num_features: int) -> int:
        """Return the number of features randomly sampled as candidates for each split."""
        if self.max_features is None:
            return num_features
        return math.ceil(
            math.sqrt(num_features)
            if self.max_features == "sqrt"
            else float(self.max_features) * num_features
        )


DEFAULT_TREE_SETTINGS = {
    FOREST: TreeSettings(n_estimators=200, max_depth=8, min_samples_leaf=3),
    BOOSTING: TreeSettings(
        n_estimators=150, max_depth=4, learning_rate=0.08, subsample=0.8
    ),
}

# Number of bins per feature. Boosted trees have few nodes, so they can afford more bins.
MAX_BINS = {FOREST: 32, BOOSTING: 128}
# Half of Spark's default, because the ensembles for all targets are fitted concurrently.
HISTOGRAM_MB_PER_TASK = 128

FEATURE_VECTOR_COLUMN = "_inputs"


def get_model_type(settings: TreeSettings) -> str:
    """Return the model type for the given settings."""
    return BOOSTING if settings.boosted else FOREST


@dataclass(frozen=True)
class TreeModel:
    """A fitted Spark ML ensemble and the medians used to impute its features."""

    model_type: str
    medians: Medians
    ensemble: RandomForestRegressionModel | GBTRegressionModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``."""
        scored_df = self.ensemble.transform(assemble_features(df, self.medians))
        return scored_df.select(*df.columns, F.col("prediction").alias(output_col))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the reduction in squared error."""
        return dict(
            zip(self.medians, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, path: str) -> dict[str, Any]:
        """Save the ensemble to ``path`` and return the metadata needed to load it."""
        self.ensemble.save(path)
        return {"model_type": self.model_type, "medians": self.medians}

    @classmethod
    def load(cls, spark: SparkSession, path: str, description: dict[str, Any]) -> Self:
        """Load a model written by :meth:`save`."""
        model_class = (
            GBTRegressionModel
            if description["model_type"] == BOOSTING
            else RandomForestRegressionModel
        )
        return cls(ensemble=model_class.read().session(spark).load(path), **description)


def fit_trees(
    features_df: DataFrame, sample: TrainingSample, settings: TreeSettings, seed: int
) -> TreeModel:
    """Fit one ensemble on a training sample. The result is deterministic for the same rows and seed."""
    return fit_trees_on_rows(
        materialize_training_rows(features_df, sample), sample, settings, seed
    )


def materialize_training_rows(
    features_df: DataFrame, sample: TrainingSample
) -> DataFrame:
    """Materialize a sample's imputed feature vectors and target for reuse across fits."""
    training_df = assemble_features(
        features_df.filter(sample.condition), sample.medians
    ).select("station_id", FEATURE_VECTOR_COLUMN, sample.target)
    return repartition_deterministically(training_df, "station_id")


def fit_trees_on_rows(
    training_df: DataFrame, sample: TrainingSample, settings: TreeSettings, seed: int
) -> TreeModel:
    """Fit one ensemble, like :func:`fit_trees`, on the output of :func:`materialize_training_rows`."""
    common_params = {
        "featuresCol": FEATURE_VECTOR_COLUMN,
        "labelCol": sample.target,
        "maxDepth": settings.depth,
        "minInstancesPerNode": settings.min_samples_leaf,
        "featureSubsetStrategy": settings.max_features or "all",
        "subsamplingRate": settings.subsample or 1.0,
        "maxBins": MAX_BINS[get_model_type(settings)],
        "maxMemoryInMB": HISTOGRAM_MB_PER_TASK,
        "seed": seed,
    }
    if settings.boosted:
        # Spark fits each tree to twice the residual, so halve the step size to add learning_rate * residual.
        estimator = GBTRegressor(
            maxIter=settings.n_estimators,
            stepSize=settings.learning_rate / 2,
            **common_params,
        )
    else:
        # Caching node IDs would persist and checkpoint one ID per row and tree on every pass.
        estimator = RandomForestRegressor(
            numTrees=settings.n_estimators, cacheNodeIds=False, **common_params
        )
    return TreeModel(
        get_model_type(settings), sample.medians, estimator.fit(training_df)
    )


def assemble_features(df: DataFrame, medians: Medians) -> DataFrame:
    """Impute nulls with the medians and assemble the features into a Spark ML vector column."""
    imputed_df = df.selectExpr(
        "*",
        *(
            f"{expr} AS _{name}"
            for name, expr in median_imputation_sql(medians).items()
        ),
    )
    return VectorAssembler(
        inputCols=[f"_{name}" for name in medians], outputCol=FEATURE_VECTOR_COLUMN
    ).transform(imputed_df)
