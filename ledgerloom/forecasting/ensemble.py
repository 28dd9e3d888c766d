"""Ensemble forecasting: holdout scoring, inverse-error weighting, blending and prediction intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.forecasting.members import MODELS, predict
from ledgerloom.forecasting.series import FEATURE_DRIVERS, HORIZON
from ledgerloom.functions.formulas import derive, summarize
from ledgerloom.functions.timeline import Timeline
from ledgerloom.session import repartition_evenly
from ledgerloom.vocabulary import ENTITY_KEY

# Z-score for each prediction interval, keyed by coverage in percent.
INTERVAL_Z_SCORES = {80: 1.28, 95: 1.96}
INTERVAL_COLUMNS = tuple(
    f"{side}_{coverage}"
    for coverage in INTERVAL_Z_SCORES
    for side in ("lower", "upper")
)


def wape(actual: str, predicted: str, over: str = "") -> str:
    """Return SQL for weighted absolute percentage error, optionally ``over`` a window; null if all actuals are 0."""
    return f"try_divide(sum(abs({actual} - {predicted})) {over}, sum(abs({actual})) {over})"


def inverse_error(error: str) -> str:
    """Return SQL for the unnormalized inverse-error weight. An epsilon keeps it finite when the error is zero."""
    return f"(1 / ({error} + 1e-6))"


def backtest(predictions: DataFrame, keys: Sequence[str] = ENTITY_KEY) -> DataFrame:
    """Return one row per series and member with holdout results, metrics, ``weight`` and forecasts (``outlook``)."""

    def collect_steps(phase: str, *fields: str) -> str:
        return f"sort_array(collect_list(struct(step, {', '.join(fields)})) FILTER (WHERE phase = '{phase}'))"

    holdout = collect_steps("holdout", "actual", "forecast")
    scored = summarize(
        repartition_evenly(predictions, keys),
        (*keys, "member", "member_order"),
        training_months="max(fitted_months) FILTER (WHERE phase = 'holdout')",
        actuals=f"{holdout}.actual",
        predictions=f"if(count(actual - forecast) > 0, {holdout}.forecast, NULL)",
        wape=wape("actual", "forecast"),
        residual_sd="if(sum(abs(actual)) > 0, stddev_pop(actual - forecast), NULL)",
        outlook=collect_steps("future", "month_start", "forecast"),
    )
    return with_ensemble_weights(scored, keys)


def with_ensemble_weights(
    scores: DataFrame, keys: Sequence[str] = ENTITY_KEY
) -> DataFrame:
    """Add ``weight``, which sums to 1 over a series' scored members, and ``is_best``; member order breaks ties."""
    ranking = Timeline(keys, "wape NULLS LAST, member_order")
    raw_weight = inverse_error("wape")
    return derive(
        scores,
        weight=f"{raw_weight} / {ranking.overall(f'sum({raw_weight})')}",
        is_best=f"wape IS NOT NULL AND {ranking.position()} = 1",
    )


def blend_forecasts(
    scored: DataFrame, members: Sequence[str], keys: Sequence[str] = ENTITY_KEY
) -> DataFrame:
    """Return the weighted mean and standard deviation (``spread``) of member forecasts per series and step.

    Only members whose holdout and full-history fits both succeeded contribute. Each member's forecast, weight and
    error are in ``<member>``, ``weight_<member>`` and ``wape_<member>``.
    """
    steps = derive(
        scored.selectExpr("*", "inline_outer(outlook)"),
        value="if(weight IS NULL, NULL, forecast)",
    )
    pivot_aggs = {
        f"{prefix}{member}": f"max({column}) FILTER (WHERE member = '{member}')"
        for prefix, column in (("", "value"), ("weight_", "weight"), ("wape_", "wape"))
        for member in members
    }
    return summarize(
        steps,
        (*keys, "step", "month_start"),
        status="if(count(value) > 0, 'ok', 'no_forecast')",
        members="int(count(value))",
        forecast="sum(weight * value) / sum(weight) FILTER (WHERE value IS NOT NULL)",
        spread="stddev_pop(value)",
        **pivot_aggs,
        residual_sd="max(residual_sd) FILTER (WHERE is_best)",
    )


def with_prediction_intervals(blended: DataFrame) -> DataFrame:
    """Add prediction intervals that widen with the best member's holdout error, the step and the ensemble spread."""
    uncertainty = "(residual_sd * sqrt(step) + spread)"
    bounds = {
        f"{side}_{coverage}": f"forecast {sign} {z_score} * {uncertainty}"
        for coverage, z_score in INTERVAL_Z_SCORES.items()
        for side, sign in (("lower", "-"), ("upper", "+"))
    }
    return derive(blended, **bounds)


def ensemble_forecast(
    history: DataFrame,
    members: Sequence[str] = tuple(MODELS),
    keys: Sequence[str] = ENTITY_KEY,
    target: str = "revenue",
    horizon: int | str = HORIZON,
    drivers: Sequence[str] = FEATURE_DRIVERS,
) -> DataFrame:
    """Backtest the members on each series, refit on the full history and blend forecasts for ``horizon`` months.

    Series that no member can forecast are still returned, with status ``no_forecast`` and null forecast values.
    """
    scored = backtest(predict(history, members, keys, target, horizon, drivers), keys)
    return with_prediction_intervals(blend_forecasts(scored, members, keys))
