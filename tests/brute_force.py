"""NumPy reference implementations of monthly profiles, the linear baseline and error metrics."""

import numpy as np
import pandas as pd

from roadtally.domain import MONTH_COLUMNS
from roadtally.marts.features import FEATURE_COLUMNS
from tests.support import run_sql


def load_stations(data_dir: str) -> pd.DataFrame:
    """Load the distinct ADT rows, indexed by station ID."""
    query = "SELECT DISTINCT * FROM annual_results WHERE metric_type = 'ADT'"
    return run_sql(query, data_dir).to_pandas().set_index("station_id")


def load_normalized_profiles(data_dir: str) -> pd.DataFrame:
    """Load the monthly values of each station with no missing months, normalized by their mean."""
    months = load_stations(data_dir)[list(MONTH_COLUMNS)].dropna()
    return months.div(months.mean(axis=1), axis=0)[months.mean(axis=1) > 0]


def predict_least_squares(
    train_df: pd.DataFrame, target: str, test_df: pd.DataFrame
) -> np.ndarray:
    """Predict ``target`` for ``test_df`` using minimum-norm least squares on imputed, standardised features."""
    train_df = train_df.dropna(subset=target)
    medians = (
        train_df[list(FEATURE_COLUMNS)]
        .astype(float)
        .dropna(axis="columns", how="all")
        .median()
    )
    x_train, x_test = (
        df[medians.index].astype(float).fillna(medians).to_numpy()
        for df in (train_df, test_df)
    )
    mean = x_train.mean(axis=0)
    std = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
    weights = np.linalg.lstsq(
        (x_train - mean) / std, train_df[target] - train_df[target].mean(), rcond=1e-10
    )[0]
    return train_df[target].mean() + (x_test - mean) / std @ weights


def scores(
    actual: pd.Series, predicted: pd.Series | np.ndarray
) -> tuple[float, float, float]:
    """Return the mean absolute error, root mean squared error and R-squared."""
    residual = actual.to_numpy() - np.asarray(predicted)
    return (
        np.abs(residual).mean(),
        np.sqrt(np.mean(residual**2)),
        1 - np.mean(residual**2) / actual.var(ddof=0),
    )
