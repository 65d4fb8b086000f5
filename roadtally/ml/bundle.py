"""A bundle of one model per target month, saved and loaded as a unit."""

from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame

from roadtally.concurrency import map_concurrently
from roadtally.functions.literals import sql_list
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS
from roadtally.ml.binned import BinnedModel
from roadtally.ml.linear import LinearModel
from roadtally.ml.trees import TreeModel
from roadtally.sources.schemas import SchemaError
from roadtally.sources.warehouse import MissingTableError, Warehouse

type Model = LinearModel | TreeModel | BinnedModel

BEST_MODELS_TABLE = "ml.best_models"
PREDICTION_COLUMNS = {target: target.replace("adt_", "pred_") for target in TARGETS}

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (LinearModel, TreeModel, BinnedModel)
}


@dataclass(frozen=True)
class Bundle:
    """Models keyed by target, each with its own preprocessing, plus their expected features and training scores.

    A target with too few training rows has no model.
    """

    models: dict[str, Model]
    scores: dict[str, dict[str, Any]] = field(default_factory=dict)
    features: tuple[str, ...] = FEATURE_COLUMNS

    def score(self, stations: DataFrame) -> DataFrame:
        """Add unrounded ``pred_oct``, ``pred_nov`` and ``pred_dec`` columns, null for a target without a model."""
        missing_columns = [
            name for name in self.features if name not in stations.columns
        ]
        if missing_columns:
            raise SchemaError(
                f"the models were trained on inputs that these rows lack: {', '.join(missing_columns)}"
            )
        for target, column in PREDICTION_COLUMNS.items():
            if target in self.models:
                stations = self.models[target].score(stations, column)
            else:
                stations = stations.selectExpr("*", f"double(NULL) AS {column}")
        return stations

    def forecasts(self, features: DataFrame, *extra_columns: str) -> DataFrame:
        """Return predictions in long format, with one row per station and modelled target.

        The columns are ``station_id``, any ``extra_columns``, ``target``, ``actual`` and ``predicted``.
        """
        stack_args = ", ".join(
            f"'{target}', {target}, {column}"
            for target, column in PREDICTION_COLUMNS.items()
        )
        return (
            self.score(features)
            .selectExpr(
                "station_id",
                *extra_columns,
                f"stack({len(TARGETS)}, {stack_args}) AS (target, actual, predicted)",
            )
            .filter(f"target IN ({sql_list(self.models)})" if self.models else "false")
        )

    def save(self, warehouse: Warehouse, name: str = BEST_MODELS_TABLE) -> None:
        """Atomically replace the saved bundle, so readers never see a mix of old and new models."""
        folder = warehouse.folder(name)
        path = folder.next_path()

        def save_model(target: str) -> dict[str, Any]:
            model = self.models[target]
            return {
                "class": type(model).__name__,
                "description": model.save(f"{path}/{target}"),
            }

        model_metadata = map_concurrently(warehouse.spark, save_model, self.models)
        folder.commit(
            path,
            {
                "features": self.features,
                "scores": self.scores,
                "models": model_metadata,
            },
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str = BEST_MODELS_TABLE) -> Self:
        """Load the saved bundle, or raise :class:`MissingTableError` if no models have been trained yet."""
        version = warehouse.folder(name).latest()
        if version is None:
            raise MissingTableError(
                f"no model bundle {name} is saved in {warehouse.root}; train the models first"
            )
        model_metadata = version.details["models"]

        def load_model(target: str) -> Model:
            model_class = _MODEL_CLASSES[model_metadata[target]["class"]]
            return model_class.load(
                warehouse.spark,
                f"{version.path}/{target}",
                model_metadata[target]["description"],
            )

        models = map_concurrently(warehouse.spark, load_model, model_metadata)
        return cls(
            models, version.details["scores"], tuple(version.details["features"])
        )
