"""Pipeline settings that can be configured per run, and their defaults."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Thresholds:
    """Quality gate thresholds that a model must meet for every target month to be approved."""

    min_r2: float = 0.80
    max_mape_pct: float = 15.0
    max_canton_mape: float = 25.0
    max_station_err: float = 50.0


@dataclass(frozen=True)
class ExportTarget:
    """Output configuration for the dashboard tables.

    Attributes:
        format: ``parquet``, ``orc``, ``csv`` or ``json`` for warehouse tables, or the name of a Spark connector.
        dataset: The schema that contains the tables.
        options: Writer and reader options. For a connector, the ``{dataset}`` and ``{table}`` placeholders in the
            values are substituted for each table, as in ``{"dbtable": "{dataset}.{table}"}``.
    """

    format: str = "parquet"
    dataset: str = "exports"
    options: dict[str, str] = field(default_factory=dict, hash=False)


@dataclass(frozen=True)
class Settings:
    """Settings for a full build. Individual jobs take the ones they need as keyword arguments.

    Attributes:
        focus_canton: The canton used for the deep dive and the spotlight lists.
        focus_station: The station whose annual traffic is a headline metric in the historical report.
        growth_rate: Expected annual traffic growth, as a fraction.
        model_version: The version label added to published predictions.
        compare_families: Compare a random forest and gradient-boosted trees with default hyperparameters against
            the linear baseline.
        tune: Run a hyperparameter search for random forests and gradient-boosted trees alongside the linear
            baseline, and retrain once if the quality gates fail.
        draws: Number of hyperparameter combinations tried per tree model family and target month when tuning.
        seed: Random seed for the hyperparameter search, cross-validation folds and tree models.
        thresholds: The quality gate thresholds.
        outlet: Output format or connector for the dashboard tables.
        stations_as_view: Create the station dimension as a view instead of a table.
        with_classes: Fill in heavy goods traffic from the vehicle-class bulletin where the main bulletin has none.
    """

    focus_canton: str = "VD"
    focus_station: int = 64
    growth_rate: float = 0.008
    model_version: str = "v1.0"
    compare_families: bool = False
    tune: bool = False
    draws: int = 20
    seed: int = 42
    thresholds: Thresholds = Thresholds()
    outlet: ExportTarget = ExportTarget()
    stations_as_view: bool = False
    with_classes: bool = False


DEFAULTS = Settings()
