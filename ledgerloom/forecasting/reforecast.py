"""Mid-year (6+6) reforecast: six months of actuals plus six of forecast, compared with budget and full-year actuals."""

from pyspark.sql import DataFrame

from ledgerloom.forecasting.ensemble import ensemble_forecast
from ledgerloom.forecasting.series import get_target_history
from ledgerloom.functions.formulas import derive, quoted, summarize
from ledgerloom.operators.monthly import partition_and_sort_months, track_slice
from ledgerloom.vocabulary import ACTUAL, BASE_PLAN, ENTITY_KEY

BUDGET_YEAR_KEY = (*ENTITY_KEY, "year")
JUNE = 6


def midyear_reforecast(monthly_df: DataFrame) -> DataFrame:
    """Return one row per entity and year with planned revenue. A year without actual June revenue is ``not_closed``.

    Each closed year is a separate series truncated after June, so no later data leaks into backtesting, weighting
    or refitting its models.
    """
    years_df = _summarize_budget_years(monthly_df)
    closed_years_df = years_df.filter("closed").select(*BUDGET_YEAR_KEY)
    history_to_june_df = (
        get_target_history(monthly_df)
        .join(closed_years_df, list(ENTITY_KEY))
        .filter(f"month_start <= make_date(year, {JUNE}, 1)")
    )
    forecasts_df = ensemble_forecast(
        history_to_june_df, keys=BUDGET_YEAR_KEY, horizon=12 - JUNE
    )
    second_half_df = summarize(
        forecasts_df, BUDGET_YEAR_KEY, status="max(status)", second_half="sum(forecast)"
    )
    return years_df.join(second_half_df, list(BUDGET_YEAR_KEY), "left").selectExpr(
        *BUDGET_YEAR_KEY,
        "coalesce(status, 'not_closed') AS status",
        "budget",
        "first_half",
        "actual",
        "second_half",
        "first_half + second_half AS outlook",
        "outlook - budget AS gap_to_budget",
        "if(ended, outlook - actual, NULL) AS outlook_error",
    )


def _summarize_budget_years(monthly_df: DataFrame) -> DataFrame:
    revenue_df = partition_and_sort_months(
        track_slice(monthly_df, [ACTUAL, BASE_PLAN]).filter("revenue IS NOT NULL"),
        ENTITY_KEY,
    )
    is_actual = f"scenario = {quoted(ACTUAL)}"
    return summarize(
        derive(revenue_df, year="year(month_start)"),
        BUDGET_YEAR_KEY,
        budget=f"sum(revenue) FILTER (WHERE NOT {is_actual})",
        first_half=f"sum(revenue) FILTER (WHERE {is_actual} AND month(month_start) <= {JUNE})",
        actual=f"sum(revenue) FILTER (WHERE {is_actual})",
        closed=f"any({is_actual} AND month(month_start) = {JUNE})",
        ended=f"count_if({is_actual} AND month(month_start) > {JUNE}) = {12 - JUNE}",
    ).filter("budget IS NOT NULL")
