"""The linear baseline: ordinary least squares with an intercept on imputed, standardised features.

Spark computes the Gram matrix for every target and fold in one pass, and the 17 x 17 normal equations are solved on
the driver. Spark ML's solver is not used because the features are collinear by construction (one of them is the mean
of the nine months). In that case it falls back to an iterative method and converges to an arbitrary one of the
equivalent solutions, whereas the pseudo-inverse always gives the minimum-norm solution.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.domain import LINEAR
from roadtally.functions.literals import sql_literal
from roadtally.marts.features import FEATURE_COLUMNS, TARGETS
from roadtally.ml.preparation import Medians, TrainingSample, median_imputation_sql

# Singular values of the correlation matrix below this fraction of the largest are treated as zero (collinear).
COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with its preprocessing statistics. Constant features have no coefficient."""

    medians: Medians
    means: dict[str, float]
    deviations: dict[str, float]
    coefficients: dict[str, float]
    intercept: float

    model_type: ClassVar[str] = LINEAR

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the prediction as column ``output``."""
        imputed_sql = median_imputation_sql(self.medians)
        terms = [
            f"{sql_literal(weight / self.deviations[name])} * ({imputed_sql[name]} - {sql_literal(self.means[name])})"
            for name, weight in self.coefficients.items()
        ]
        return rows.withColumn(
            output, F.expr(" + ".join([sql_literal(self.intercept), *terms]))
        )

    def save(self, path: str) -> dict[str, Any]:
        """Return the whole model as metadata. Nothing is written to ``path``."""
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str, description: dict[str, Any]) -> Self:
        """Restore a model from the metadata returned by :meth:`save`."""
        return cls(**description)


def fit_linear[Key](
    features: DataFrame, samples: Mapping[Key, TrainingSample]
) -> dict[Key, LinearModel]:
    """Fit one linear model per training sample."""
    gram_matrices = (
        _compute_gram_matrices(features, list(samples.values())) if samples else []
    )
    return {
        key: _solve_normal_equations(gram, sample)
        for gram, (key, sample) in zip(gram_matrices, samples.items())
    }


def _compute_gram_matrices(
    features: DataFrame, samples: Sequence[TrainingSample]
) -> np.ndarray:
    """Compute ``z.T @ z`` per sample, where ``z`` holds a column of ones and the median-centred features and target.

    Subtracting the median keeps the sums small enough to be mean-centred without losing precision, and makes imputed
    values exactly zero. Each task aggregates its own partition and emits one small matrix per sample.
    """
    sample_medians = [
        {name: sample.medians.get(name, 0.0) for name in FEATURE_COLUMNS}
        | {sample.target: sample.median_target}
        for sample in samples
    ]
    shape = (len(samples), len(FEATURE_COLUMNS) + 2, len(FEATURE_COLUMNS) + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices = np.zeros(shape)
        for batch in batches:
            for sample_idx, medians in enumerate(sample_medians):
                rows = (
                    batch.select(list(medians))
                    .filter(batch[f"in_{sample_idx}"])
                    .to_tensor(null_to_nan=True)
                    .to_numpy()
                )
                z = np.column_stack(
                    [np.ones(len(rows)), np.nan_to_num(rows - list(medians.values()))]
                )
                gram_matrices[sample_idx] += z.T @ z
        yield pa.record_batch(
            {"cell": np.arange(gram_matrices.size), "part": gram_matrices.ravel()}
        )

    sample_flags = (
        f"({sample.condition}) IS TRUE AS in_{sample_idx}"
        for sample_idx, sample in enumerate(samples)
    )
    partial_sums = features.selectExpr(
        *FEATURE_COLUMNS, *TARGETS, *sample_flags
    ).mapInArrow(aggregate_partition, "cell bigint, part double")
    return np.reshape(
        [
            total
            for _, total in sorted(partial_sums.groupBy("cell").sum("part").collect())
        ],
        shape,
    )


def _solve_normal_equations(gram: np.ndarray, sample: TrainingSample) -> LinearModel:
    mean_offsets = gram[0, 1:] / sample.n_rows
    covariance = gram[1:, 1:] / sample.n_rows - np.outer(mean_offsets, mean_offsets)
    non_constant = np.flatnonzero(covariance.diagonal()[:-1] > 0)
    std_devs = np.sqrt(covariance.diagonal()[non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        std_devs, std_devs
    )
    pseudo_inverse = np.linalg.pinv(
        correlation, rcond=COLLINEARITY_TOLERANCE, hermitian=True
    )
    coefficients = pseudo_inverse @ (covariance[non_constant, -1] / std_devs)
    feature_names = [FEATURE_COLUMNS[index] for index in non_constant]
    return LinearModel(
        medians=sample.medians,
        means={
            name: sample.medians[name] + offset
            for name, offset in zip(feature_names, mean_offsets[non_constant].tolist())
        },
        deviations=dict(zip(feature_names, std_devs.tolist())),
        coefficients=dict(zip(feature_names, coefficients.tolist())),
        intercept=sample.median_target + float(mean_offsets[-1]),
    )
