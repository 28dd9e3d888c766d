"""ARIMA(2,1,2) without a constant, fitted by conditional least squares (Box and Jenkins, 1970).

Fitting is vectorized over a batch, with one series per array column. Shorter series are left-padded with zeros, which
keep the recursion state at zero, so each fit is independent of the rest of the batch.
"""

from collections.abc import Sequence

import numpy as np

ITERATIONS = 25
# Parameters are partial autocorrelations. Values in (-1, 1) guarantee a stationary and invertible model.
MAX_CORRELATION = 0.98
FINITE_DIFFERENCE_STEP = 1e-6


def forecast(
    values: Sequence[np.ndarray], forecast_months: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Forecast each series one step per entry in its ``forecast_months``, treating values as consecutive months."""
    changes = np.zeros((max(3, *map(len, values)) - 1, len(values)))
    for column, series in enumerate(values):
        changes[len(changes) + 1 - len(series) :, column] = np.diff(series)
    scale = np.abs(changes).max(axis=0)
    scale[scale == 0] = 1
    changes /= scale

    parameters = _fit(changes)
    ar1, ar2, ma1, ma2 = _to_arma_coefficients(parameters)
    diffs = list(changes[-2:])
    residuals = list(_compute_residuals(changes, parameters)[-2:])
    for _ in range(max(map(len, forecast_months))):
        diffs.append(
            ar1 * diffs[-1]
            + ar2 * diffs[-2]
            + ma1 * residuals[-1]
            + ma2 * residuals[-2]
        )
        residuals.append(0.0)
    offsets = (np.cumsum(diffs[2:], axis=0) * scale).T
    return [
        series[-1] + offset[: len(months)]
        for series, offset, months in zip(values, offsets, forecast_months)
    ]


def _fit(changes: np.ndarray) -> np.ndarray:
    """Minimise each series' sum of squared residuals with Levenberg-Marquardt, starting from a white noise model."""
    parameters = np.zeros((4, changes.shape[1]))
    damping = np.ones(changes.shape[1])
    perturbations = np.hstack([np.zeros((4, 1)), FINITE_DIFFERENCE_STEP * np.eye(4)])[
        :, :, None
    ]
    for _ in range(ITERATIONS):
        perturbed = _compute_residuals(changes, parameters[:, None] + perturbations)
        residuals = perturbed[:, 0]
        jacobian = (perturbed[:, 1:] - perturbed[:, :1]) / FINITE_DIFFERENCE_STEP
        hessian = _sum_in_time_order(
            jacobian[:, :, None] * jacobian[:, None]
        ).T + damping[:, None, None] * np.eye(4)
        gradient = _sum_in_time_order(jacobian * residuals[:, None]).T
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0].T
        candidate = np.clip(parameters - step, -MAX_CORRELATION, MAX_CORRELATION)
        improved = _sum_in_time_order(
            _compute_residuals(changes, candidate) ** 2
        ) < _sum_in_time_order(residuals**2)
        parameters = np.where(improved, candidate, parameters)
        damping = np.where(improved, np.maximum(damping / 3, 1e-6), damping * 4)
    return parameters


def _to_arma_coefficients(parameters: np.ndarray) -> tuple[np.ndarray, ...]:
    ar_pacf1, ar_pacf2, ma_pacf1, ma_pacf2 = parameters
    return ar_pacf1 * (1 - ar_pacf2), ar_pacf2, ma_pacf1 * (1 + ma_pacf2), ma_pacf2


def _compute_residuals(changes: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead residuals, treating all pre-sample values as 0."""
    ar1, ar2, ma1, ma2 = _to_arma_coefficients(parameters)
    diffs, residuals = [0.0, 0.0], [0.0, 0.0]
    for change in changes:
        residuals.append(
            change
            - ar1 * diffs[-1]
            - ar2 * diffs[-2]
            - ma1 * residuals[-1]
            - ma2 * residuals[-2]
        )
        diffs.append(change)
    return np.array(residuals[2:])


def _sum_in_time_order(terms: np.ndarray) -> np.ndarray:
    """Sum sequentially in time order. ``np.sum`` uses pairwise summation, so padding would affect rounding."""
    return sum(terms)
