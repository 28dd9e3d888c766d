"""Piecewise-linear trend with additive yearly seasonality (after Taylor and Letham, 2018), using ridge regression."""

from collections.abc import Sequence

import numpy as np

MIN_MONTHS = 2
# Changepoints are evenly spaced over the first part of the history; the trend stays linear over the remainder.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PENALTY = 20.0
# Just enough regularization to separate twelve month effects from the intercept. More would flatten seasonal peaks.
SEASONALITY_PENALTY = 0.003


def forecast(
    months: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    forecast_months: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Fit each series and predict its forecast months. Values are indexed by calendar month, so gaps are allowed."""
    return [
        _forecast_series(*series) for series in zip(months, values, forecast_months)
    ]


def _forecast_series(
    months: np.ndarray, values: np.ndarray, forecast_months: np.ndarray
) -> np.ndarray:
    candidate_months = months[1 : int(CHANGEPOINT_RANGE * len(months))]
    changepoints = candidate_months[:: len(candidate_months) // MAX_CHANGEPOINTS + 1]

    def build_design_matrix(month_numbers: np.ndarray) -> np.ndarray:
        hinge_features = np.maximum(month_numbers[:, None] - changepoints, 0)
        return np.column_stack(
            [
                np.ones(len(month_numbers)),
                month_numbers - months[-1],
                hinge_features,
                month_numbers[:, None] % 12 == np.arange(12),
            ]
        )

    penalties = np.diag(
        [0, 0, *[CHANGEPOINT_PENALTY] * len(changepoints), *[SEASONALITY_PENALTY] * 12]
    )
    x_train = build_design_matrix(months)
    coefficients = np.linalg.solve(
        x_train.T @ x_train + penalties, x_train.T @ (values - values[-1])
    )
    return values[-1] + build_design_matrix(forecast_months) @ coefficients
