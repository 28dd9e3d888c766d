"""Time-series preparation for forecasting: holdout splits, lag features and fit windows for ensemble members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.forecasting.boosted import LAGS
from ledgerloom.functions.formulas import array_expr, derive, record, summarize
from ledgerloom.functions.periods import month_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.monthly import track_slice
from ledgerloom.vocabulary import ACTUAL, ENTITY_KEY

HORIZON = 6
MIN_TRAINING_MONTHS = 2
FEATURE_DRIVERS = ("marketing_spend", "total_mau_m", "cloud_customers")


def get_target_history(
    monthly_df: DataFrame, target: str = "revenue", scenario: str = ACTUAL
) -> DataFrame:
    """Return the months of one scenario where ``target`` is not null. Gaps are not filled."""
    return track_slice(monthly_df, [scenario]).filter(f"{target} IS NOT NULL")


def holdout_split(
    history_df: DataFrame, keys: Sequence[str] = ENTITY_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Number each series' months and mark the last ``horizon`` of them as its holdout."""
    timeline = Timeline(keys)
    numbered_df = derive(
        history_df,
        position=timeline.position(),
        history_months=f"int({timeline.overall('count(*)')})",
    )
    return derive(numbered_df, is_holdout=f"position > history_months - {horizon:d}")


def feature_columns(target: str, drivers: Sequence[str] = FEATURE_DRIVERS) -> list[str]:
    """Return the columns of a training row: the target, its lags, the month of the year and the drivers."""
    return [target, *(f"{target}_lag{lag}" for lag in LAGS), "month", *drivers]


def with_lags(history_df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Add the ``month`` of the year and a lagged target column for each calendar-month offset in ``LAGS``."""
    timeline = Timeline(keys, "month_number")
    numbered_df = derive(
        history_df, month_number=month_number("month_start"), month="month(month_start)"
    )
    return derive(
        numbered_df,
        **{f"{target}_lag{lag}": timeline.prior(target, lag) for lag in LAGS},
    ).drop("month_number")


def lag_features(
    history_df: DataFrame,
    keys: Sequence[str] = ENTITY_KEY,
    target: str = "revenue",
    drivers: Sequence[str] = FEATURE_DRIVERS,
) -> DataFrame:
    """Return the months that have every lag and driver. Incomplete months are dropped but still supply lag values."""
    return (
        with_lags(history_df, keys, target)
        .select(*keys, "month_start", *feature_columns(target, drivers))
        .dropna()
    )


def build_fit_windows(
    history_df: DataFrame,
    keys: Sequence[str],
    target: str,
    horizon: int | str,
    /,
    **extra_fields: str,
) -> DataFrame:
    """Build one row per series and ``phase``, with training months in ``known`` and months to predict in ``wanted``.

    Phase ``holdout`` holds out the last ``horizon`` months; ``future`` trains on all months and predicts those that
    follow. ``known`` is null for a series too short to backtest. ``horizon`` is a number or one of the ``keys``, and
    ``extra_fields`` are SQL expressions stored with each training month. Row size grows only with the month count.
    """
    if isinstance(horizon, int) and horizon < 1:
        raise ValueError(f"The horizon must be at least one month, got {horizon}")
    month_struct = record(
        month=month_number("month_start"), value=f"double({target})", **extra_fields
    )
    series_df = summarize(
        history_df, keys, months=f"sort_array(collect_list({month_struct}))"
    )
    has_enough_history = f"size(months) >= {horizon} + {MIN_TRAINING_MONTHS}"
    holdout_struct = record(month="m.month", actual="m.value")
    future_struct = record(
        month="element_at(months, -1).month + step", actual="double(NULL)"
    )
    phases = [
        record(
            phase="'holdout'",
            known=f"if({has_enough_history}, slice(months, 1, size(months) - {horizon}), NULL)",
            wanted=f"transform(slice(months, -{horizon}, {horizon}), m -> {holdout_struct})",
        ),
        record(
            phase="'future'",
            known=f"if({has_enough_history}, months, NULL)",
            wanted=f"transform(sequence(1, {horizon}), step -> {future_struct})",
        ),
    ]
    return series_df.selectExpr(*keys, f"inline({array_expr(phases)})")
