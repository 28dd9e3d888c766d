"""Tests that the three forecasting models recover known signals and fit each series in a batch independently."""

import numpy as np
import pytest

from ledgerloom.forecasting import arima, boosted, seasonal

SEASONAL_PATTERN = np.array([-30, -25, -10, 0, 5, 5, 0, -5, 5, 10, 20, 25.0])


def make_seasonal_trend(months: np.ndarray, slope: float = 3) -> np.ndarray:
    return 200 + slope * months + SEASONAL_PATTERN[months % 12]


def make_boosting_inputs(values: np.ndarray, horizon: int) -> tuple:
    months = np.arange(len(values))
    samples = [
        [values[m], *(values[m - lag] for lag in boosted.LAGS), m % 12 + 1, 1.0]
        for m in months[12:]
    ]
    return (
        np.ravel(samples),
        np.array([1.0]),
        months,
        values,
        np.arange(horizon) + len(values),
    )


def test_arima_recovers_optimal_predictor_for_known_process():
    shocks = np.random.default_rng(0).normal(size=3000)
    diffs = np.zeros(len(shocks))
    for t in range(2, len(shocks)):
        diffs[t] = (
            1.0 * diffs[t - 1]
            - 0.5 * diffs[t - 2]
            + shocks[t]
            + 0.4 * shocks[t - 1]
            + 0.3 * shocks[t - 2]
        )
    values = np.cumsum(diffs)
    cutoffs = range(2980, 3000)
    predicted = arima.forecast(
        [values[:cutoff] for cutoff in cutoffs], [np.arange(1)] * len(cutoffs)
    )
    assert np.ravel(predicted) == pytest.approx(values[2980:] - shocks[2980:], abs=0.25)


def test_seasonal_extrapolates_trend_and_seasonality_with_missing_months():
    months = np.delete(np.arange(36), [7, 20, 21])
    target_months = np.array([36, 37, 40, 47])
    (predicted,) = seasonal.forecast(
        [months], [make_seasonal_trend(months)], [target_months]
    )
    assert predicted == pytest.approx(make_seasonal_trend(target_months), rel=0.01)


def test_seasonal_extrapolates_extreme_seasonality():
    months = np.arange(42)
    for peak_month in range(12):
        values = 100.0 + months + 1000 * (months % 12 == peak_month)
        (predicted,) = seasonal.forecast([months[:36]], [values[:36]], [months[36:]])
        assert predicted == pytest.approx(values[36:], abs=0.05 * values[:36].mean())


def test_seasonal_adapts_to_trend_changepoint():
    months = np.arange(66)
    values = make_seasonal_trend(months) - 5 * np.maximum(months - 30, 0)
    (predicted,) = seasonal.forecast([months[:60]], [values[:60]], [months[60:]])
    assert predicted == pytest.approx(values[60:], rel=0.02)


def test_boosted_learns_yearly_seasonality_and_forecasts_recursively():
    values = make_seasonal_trend(np.arange(78), slope=0)
    (predicted,) = boosted.forecast(*zip(make_boosting_inputs(values[:60], 18)))
    assert predicted == pytest.approx(values[60:], rel=0.01)


def test_constant_series_produces_constant_forecast():
    values, months = np.full(40, 7.5), np.arange(40)
    assert arima.forecast([values], [months[:3]])[0].tolist() == [7.5] * 3
    assert (
        seasonal.forecast([months], [values], [months[:3] + 40])[0].tolist()
        == [7.5] * 3
    )
    assert (
        boosted.forecast(*zip(make_boosting_inputs(values, 3)))[0].tolist() == [7.5] * 3
    )


def test_batched_and_single_series_forecasts_are_identical():
    rng = np.random.default_rng(3)
    specs = [(31, 1e9, 6), (60, 1.0, 1), (45, 1e-3, 18), (130, 50.0, 6)]
    inputs = [
        make_boosting_inputs(scale * rng.normal(1, 1, length).cumsum(), horizon)
        for length, scale, horizon in specs
    ]
    for model, arg_slice in (
        (arima, slice(3, 5)),
        (seasonal, slice(2, 5)),
        (boosted, slice(0, 5)),
    ):
        batch_forecasts = model.forecast(
            *zip(*(series[arg_slice] for series in inputs))
        )
        for series, predicted in zip(inputs, batch_forecasts):
            assert (
                model.forecast(*zip(series[arg_slice]))[0].tolist()
                == predicted.tolist()
            )
