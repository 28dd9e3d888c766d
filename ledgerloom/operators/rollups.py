"""Quarterly and yearly rollups of monthly data. Flow measures are summed; stock measures use the period-end value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, period_end, summarize, total
from ledgerloom.operators.monthly import (
    partition_and_sort_months,
    unpivot_members,
    with_quarter,
)
from ledgerloom.vocabulary import (
    PL_MEASURES,
    REVENUE_MEASURES,
    ENTITY_SCENARIO_KEY,
    SCENARIO_QUARTER_KEY,
)

FLOWS = (
    *REVENUE_MEASURES,
    *(measure for measure in PL_MEASURES if measure not in ("interest_income", "tax")),
    "marketing_spend",
    "cfo",
    "cfi",
    "net_change_in_cash",
)
STOCKS = (
    "headcount_total",
    "cloud_customers",
    "cloud_arpu_annual",
    "total_mau_m",
    "cash",
    "total_assets",
    "total_equity",
    "deferred_revenue",
    "ppe_net",
)
ANNUAL_FLOWS = (
    "revenue",
    "operating_income",
    "net_income",
    "platform_operating_income",
    "frontier_operating_income",
)


def quarterly_rollup(
    monthly: DataFrame, flows: Sequence[str] = FLOWS, stocks: Sequence[str] = STOCKS
) -> DataFrame:
    """Aggregate by entity, scenario and quarter. Partial quarters are kept; missing quarters are not filled in."""
    return _roll_up(
        with_quarter(partition_and_sort_months(monthly, ENTITY_SCENARIO_KEY)),
        SCENARIO_QUARTER_KEY,
        flows,
        stocks,
    )


def yearly_rollup(
    monthly: DataFrame, flows: Sequence[str], stocks: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by entity, scenario and calendar year. Missing years are not filled in."""
    return _roll_up(
        derive(monthly, year="year(month_start)"),
        (*ENTITY_SCENARIO_KEY, "year"),
        flows,
        stocks,
    )


def annual_summary(monthly: DataFrame) -> DataFrame:
    """Return annual totals per entity and scenario, with operating margin and frontier loss over platform profit."""
    return derive(
        yearly_rollup(monthly, ANNUAL_FLOWS),
        operating_margin="try_divide(operating_income, revenue)",
        frontier_burn_share="try_divide(-frontier_operating_income, greatest(platform_operating_income, 0))",
    )


def department_headcount(monthly: DataFrame) -> DataFrame:
    """Return quarter-end headcount per function by unpivoting all ``hc_`` columns."""
    headcount_columns = [
        column for column in monthly.columns if column.startswith("hc_")
    ]
    function_codes = [column.removeprefix("hc_") for column in headcount_columns]
    quarterly = quarterly_rollup(monthly, flows=(), stocks=headcount_columns)
    return unpivot_members(
        quarterly,
        SCENARIO_QUARTER_KEY,
        "function_code",
        function_codes,
        headcount="hc_{}",
    )


def consolidate(quarterly: DataFrame) -> DataFrame:
    """Sum measures across entities by scenario and quarter, without intercompany eliminations."""
    sum_exprs = {measure: f"sum({measure})" for measure in (*FLOWS, *STOCKS)}
    return summarize(
        quarterly, ("scenario", "quarter"), entities="count(*)", **sum_exprs
    )


def _roll_up(
    monthly: DataFrame, keys: Sequence[str], flows: Sequence[str], stocks: Sequence[str]
) -> DataFrame:
    return summarize(
        monthly,
        keys,
        months="int(count(*))",
        **{flow: total(flow) for flow in flows},
        **{stock: period_end(stock) for stock in stocks},
    )
