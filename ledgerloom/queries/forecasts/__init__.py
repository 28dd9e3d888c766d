"""Revenue forecasts, backtests and on-demand forecasts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.forecasting import (
    driver_based,
    ensemble,
    on_request,
    reforecast,
    series,
    walk_forward,
)
from ledgerloom.forecasting.members import MODELS, BASELINE_FORMULAS, predict
from ledgerloom.jobs.forecasts import refresh_forecasts, get_latest_store_version
from ledgerloom.operators.monthly import current_rows
from ledgerloom.queries.inputs import loaded_before, current_months, load_month_versions
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.vocabulary import ACTUAL, ENTITY_KEY, ENTITY_MONTH_KEY


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's revenue history into a training set and a final six-month holdout."""
    split = series.holdout_split(_load_revenue_history(spark, data_dir))
    return split.select(
        *ENTITY_MONTH_KEY, "revenue", "position", "history_months", "is_holdout"
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boosted model's training features: lagged revenue, month of year and three business drivers."""
    return series.lag_features(_load_revenue_history(spark, data_dir))


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the holdout and the next six months with a per-entity ARIMA(2,1,2) model."""
    return _run_single_model(spark, data_dir, "arima")


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the holdout and the next six months with per-entity trend and yearly seasonality."""
    return _run_single_model(spark, data_dir, "seasonal")


def forecast_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for the holdout and the next six months with per-entity boosted trees."""
    return _run_single_model(spark, data_dir, "boosted")


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three fitted models on each entity's holdout and compute their ensemble weights."""
    score_columns = (
        "training_months",
        "actuals",
        "predictions",
        "wape",
        "residual_sd",
        "weight",
        "is_best",
    )
    return _run_backtest(spark, data_dir, MODELS).select(
        *ENTITY_KEY, "member", *score_columns
    )


def baseline_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score three rule-based forecasts on each entity's holdout as a baseline for the fitted models."""
    scores = _run_backtest(spark, data_dir, BASELINE_FORMULAS).filter(
        "weight IS NOT NULL"
    )
    return scores.select(
        *ENTITY_KEY, "member", "wape", "weight", "residual_sd", "is_best"
    )


def baseline_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months with an ensemble of the rule-based baselines, including 80% and 95% prediction intervals."""
    forecasts = ensemble.ensemble_forecast(
        _load_revenue_history(spark, data_dir), tuple(BASELINE_FORMULAS)
    ).filter("status = 'ok'")
    return forecasts.select(
        *ENTITY_KEY,
        "step",
        "month_start",
        "members",
        "forecast",
        "spread",
        *ensemble.INTERVAL_COLUMNS,
    )


def ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str = "revenue",
    horizon: int = series.HORIZON,
    scenario: str = ACTUAL,
) -> DataFrame:
    """Forecast each entity with three models weighted by backtest error, including 80% and 95% prediction intervals."""
    history = series.get_target_history(
        current_months(spark, data_dir), target, scenario
    )
    model_columns = (
        f"{prefix}{model}" for prefix in ("", "weight_", "wape_") for model in MODELS
    )
    return ensemble.ensemble_forecast(history, target=target, horizon=horizon).select(
        *ENTITY_KEY,
        "step",
        "month_start",
        "status",
        "forecast",
        *ensemble.INTERVAL_COLUMNS,
        *model_columns,
        "residual_sd",
    )


def forecast_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str | None = "2026-02-01 00:00:00Z",
) -> DataFrame:
    """Incrementally refresh the stored revenue forecasts, refitting only entities whose history has changed.

    If no forecast store exists, it is first initialized with forecasts as of ``cutoff``, unless ``cutoff`` is None.
    """
    output = OutputFolder(spark, output_dir)
    if cutoff and not get_latest_store_version(output):
        initial_submissions = read_table(spark, data_dir, "monthly_financials").filter(
            loaded_before(cutoff)
        )
        refresh_forecasts(output, current_rows(initial_submissions))
    forecasts = refresh_forecasts(output, current_months(spark, data_dir))
    columns = (
        "outcome",
        "history_months",
        "status",
        "forecast",
        *ensemble.INTERVAL_COLUMNS,
        "previous_forecast",
    )
    return forecasts.select(*ENTITY_KEY, "step", "month_start", *columns)


def forecast_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ensemble forecast for each valid request and a rejection reason for each one that cannot be served."""
    requests = read_table(spark, data_dir, "forecast_requests")
    return on_request.forecast_on_request(
        requests, load_month_versions(spark, data_dir)
    )


def midyear_reforecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budget, mid-year forecast and actual revenue for each entity and budget year."""
    return reforecast.midyear_reforecast(current_months(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rule-based forecast error by horizon across all historical forecast origins."""
    return walk_forward.walk_forward_backtest(_load_revenue_history(spark, data_dir))


def driver_based_forecast(
    spark: SparkSession, data_dir: str, horizon: int = series.HORIZON
) -> DataFrame:
    """Project the three statements from forecast drivers and reconcile them with the direct revenue forecast."""
    monthly = current_months(spark, data_dir)
    assumptions = read_tables(
        spark, data_dir, "entity_assumptions", "geo_assumptions", "function_assumptions"
    )
    return driver_based.driver_based_forecast(
        monthly, driver_based.build_driver_assumptions(monthly, *assumptions), horizon
    )


def _load_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_target_history(current_months(spark, data_dir))


def _run_single_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    predictions = predict(_load_revenue_history(spark, data_dir), [model]).filter(
        "fitted_months IS NOT NULL"
    )
    return predictions.select(
        *ENTITY_KEY, "phase", "step", "month_start", "actual", "forecast"
    )


def _run_backtest(
    spark: SparkSession, data_dir: str, models: Iterable[str]
) -> DataFrame:
    predictions = predict(_load_revenue_history(spark, data_dir), tuple(models))
    return ensemble.backtest(
        predictions.filter("phase = 'holdout' AND fitted_months IS NOT NULL")
    )
