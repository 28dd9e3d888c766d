"""Walk-forward (rolling-origin) backtests of the baseline forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.forecasting.ensemble import wape
from ledgerloom.forecasting.series import HORIZON
from ledgerloom.functions.formulas import array_expr, derive, quoted, record, summarize
from ledgerloom.functions.periods import month_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.vocabulary import ENTITY_KEY

# Baselines relative to the predicted month. With a horizon of at most a year, the previous occurrence of the same
# calendar month is never after the origin.
WALK_FORWARD_FORMULAS = {
    "last": "origin_value",
    "same_month": "namesake_value",
    "drift": "origin_value + (origin_value - first_value) / (month - step - first_month) * step",
}


def walk_forward_backtest(
    history_df: DataFrame,
    keys: Sequence[str] = ENTITY_KEY,
    target: str = "revenue",
    horizon: int = HORIZON,
    first_origin: int = 12,
) -> DataFrame:
    """Compute each baseline's WAPE per step ahead, over all origins from the series' ``first_origin``-th month on.

    Each month uses a window function to look up the origins that would have predicted it, so the cost is linear in
    the number of months and the history is not duplicated per origin.
    """
    if not 1 <= horizon <= 12 or first_origin < 2:
        raise ValueError(
            "The horizon must be 1 to 12 months, and the first origin at least the second month"
        )
    timeline = Timeline(keys, "month")
    months_df = history_df.selectExpr(
        *keys, f"{month_number('month_start')} AS month", f"{target} AS value"
    )
    candidates_df = derive(
        months_df,
        offered=f"if({timeline.position()} >= {first_origin:d}, value, NULL)",
        first_month=timeline.so_far("first(month)"),
        first_value=timeline.so_far("first(value)"),
    )
    origin_structs = (
        record(step=str(step), origin_value=timeline.prior("offered", step))
        for step in range(1, horizon + 1)
    )
    with_origins_df = derive(candidates_df, origins=array_expr(origin_structs))
    with_seasonal_lag_df = derive(
        with_origins_df,
        namesake_value=Timeline((*keys, "month % 12"), "month").previous("value"),
    )
    trials_df = with_seasonal_lag_df.selectExpr("*", "inline_outer(origins)").filter(
        "origin_value IS NOT NULL"
    )
    predictions_expr = array_expr(
        record(member=quoted(name), forecast=formula)
        for name, formula in WALK_FORWARD_FORMULAS.items()
    )
    predictions_df = trials_df.selectExpr(
        *keys, "step", "value", f"inline({predictions_expr})"
    ).filter("forecast IS NOT NULL")
    return summarize(
        predictions_df,
        (*keys, "member", "step"),
        trials="int(count(*))",
        wape=wape("value", "forecast"),
    )
