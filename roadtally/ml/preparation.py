"""Training sample selection and the statistics used to impute and standardise features."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.literals import sql_list, sql_literal
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS
from roadtally.operators.quantiles import exact_quantiles

MIN_TRAINING_ROWS = 10
NUM_FOLDS = 5
_MEDIAN_QUANTILE = {"median": 0.5}

type Medians = dict[str, float]


@dataclass(frozen=True)
class TrainingSample:
    """Row filter (``condition``) and statistics of one model's training set. ``medians`` omits all-null features."""

    target: str
    condition: str
    n_rows: int
    medians: Medians
    median_target: float


def build_target_samples(
    features_df: DataFrame, targets: Sequence[str] = TARGETS
) -> dict[str, TrainingSample]:
    """Build a sample per target from the stations where it is not null, skipping targets with too few rows."""
    return _compute_sample_statistics(
        features_df, {target: (target, "true") for target in targets}, MIN_TRAINING_ROWS
    )


def build_fold_samples(
    features_df: DataFrame, targets: Sequence[str], min_rows: int = MIN_TRAINING_ROWS
) -> dict[tuple[str, int], TrainingSample]:
    """Build a sample per target and fold from the labelled stations in the other folds, skipping those with too few rows."""
    sample_specs = {
        (target, fold): (target, f"fold != {fold}")
        for target in targets
        for fold in range(NUM_FOLDS)
    }
    return _compute_sample_statistics(features_df, sample_specs, min_rows)


def _compute_sample_statistics[Key](
    features_df: DataFrame, sample_specs: Mapping[Key, tuple[str, str]], min_rows: int
) -> dict[Key, TrainingSample]:
    """Compute row counts and exact medians for all samples at once, collecting only one row per sample and column."""
    conditions = [
        f"{target} IS NOT NULL AND {condition}"
        for target, condition in sample_specs.values()
    ]
    targets = sorted({target for target, _ in sample_specs.values()})
    unpivoted_df = unpivot_features(features_df, [*FEATURE_COLUMNS, *targets])
    stats_by_subset = defaultdict(dict)
    for row in exact_quantiles(
        unpivoted_df, ["feature"], "value", _MEDIAN_QUANTILE, conditions
    ).collect():
        stats_by_subset[row.subset][row.feature] = row

    samples = {}
    for subset, (key, (target, _)) in enumerate(sample_specs.items()):
        column_stats = stats_by_subset[subset]
        if column_stats and column_stats[target].n_values >= min_rows:
            medians = {
                name: column_stats[name].median
                for name in FEATURE_COLUMNS
                if name in column_stats
            }
            samples[key] = TrainingSample(
                target,
                conditions[subset],
                column_stats[target].n_values,
                medians,
                column_stats[target].median,
            )
    return samples


def median_imputation_sql(medians: Medians) -> dict[str, str]:
    """Return a SQL expression for each feature in ``medians`` that replaces nulls with the median."""
    return {
        name: f"coalesce(double({name}), {sql_literal(median)})"
        for name, median in medians.items()
    }


def input_statistics(features_df: DataFrame) -> DataFrame:
    """Compute the ``median`` and the post-imputation ``mean`` and population standard ``deviation`` per ``feature``.

    All-null features are omitted.
    """
    unpivoted_df = unpivot_features(features_df, FEATURE_COLUMNS)
    medians_df = exact_quantiles(
        unpivoted_df, ["feature"], "value", _MEDIAN_QUANTILE
    ).select("feature", "median")
    imputed_value = F.coalesce("value", "median")
    return (
        unpivoted_df.join(F.broadcast(medians_df), "feature")
        .groupBy("feature", "median")
        .agg(
            F.avg(imputed_value).alias("mean"),
            F.stddev_pop(imputed_value - F.col("median")).alias("deviation"),
        )
    )


def standardise_features(features_df: DataFrame, statistics_df: DataFrame) -> DataFrame:
    """Return one row per station and feature with its imputed and standardised value.

    ``statistics_df`` comes from :func:`input_statistics` and has at most 17 rows, so it is safe to broadcast.
    """
    return (
        unpivot_features(features_df, FEATURE_COLUMNS)
        .join(F.broadcast(statistics_df), "feature")
        .selectExpr(
            "station_id",
            "feature",
            "value IS NULL AS was_missing",
            "coalesce(value, median) AS filled_value",
            "coalesce(try_divide(coalesce(value, median) - mean, deviation), 0D) AS scaled_value",
        )
    )


def unpivot_features(features_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, keeping the original columns."""
    values_sql = ", ".join(f"double({name})" for name in columns)
    exploded_df = features_df.selectExpr(
        "*", f"posexplode(array({values_sql})) AS (position, value)"
    )
    return exploded_df.selectExpr(
        "*", f"array({sql_list(columns)})[position] AS feature"
    )
