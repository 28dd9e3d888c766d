"""Quarterly KPIs. A null operand, a missing prior quarter or a zero divisor yields null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive
from ledgerloom.functions.periods import quarter_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.rollups import quarterly_rollup
from ledgerloom.vocabulary import ENTITY_SCENARIO_KEY

# Lagged columns used by the KPI formulas: name -> (measure, lag in calendar quarters).
LOOKBACKS = {
    "revenue_last_year": ("revenue", 4),
    "revenue_last_quarter": ("revenue", 1),
    "cloud_arpu_last_year": ("cloud_arpu_annual", 4),
    "cloud_customers_last_quarter": ("cloud_customers", 1),
    "cloud_revenue_last_quarter": ("cloud_revenue", 1),
    "snm_expense_last_quarter": ("snm_expense", 1),
}

MARGINS = {
    "gross_margin": "try_divide(gross_profit, revenue)",
    "operating_margin": "try_divide(operating_income, revenue)",
    "net_margin": "try_divide(net_income, revenue)",
    "fcf": "cfo + cfi",
    "fcf_margin": "try_divide(fcf, revenue)",
}
GROWTH = {
    "revenue_yoy": "try_divide(revenue, revenue_last_year) - 1",
    "revenue_qoq": "try_divide(revenue, revenue_last_quarter) - 1",
    "rule_of_40": "100 * (revenue_yoy + fcf_margin)",
}
EFFICIENCY = {
    "sbc_pct_revenue": "try_divide(sbc, revenue)",
    "rnd_pct_revenue": "try_divide(rnd_expense, revenue)",
    "snm_pct_revenue": "try_divide(snm_expense, revenue)",
    "capex_pct_revenue": "try_divide(capex, revenue)",
    "revenue_per_head": "try_divide(4 * revenue, headcount_total)",
}
SUBSCRIPTION_KPIS = {
    "nrr": "try_divide(cloud_arpu_annual, cloud_arpu_last_year)",
    "new_cloud_customers": "cloud_customers - cloud_customers_last_quarter",
    # Avoid greatest(): it skips nulls and would return a spurious acquisition cost when the prior quarter is missing.
    "cac": "snm_expense / if(new_cloud_customers < 1, 1, new_cloud_customers)",
    "magic_number": "try_divide(4 * (cloud_revenue - cloud_revenue_last_quarter), snm_expense_last_quarter)",
}
SEGMENT_DRAG = {
    "frontier_drag_bps": "try_divide(-10000 * frontier_operating_income, revenue)"
}
KPIS = MARGINS | GROWTH | EFFICIENCY | SUBSCRIPTION_KPIS | SEGMENT_DRAG


def compute_kpis(
    quarterly: DataFrame,
    keys: Sequence[str] = ENTITY_SCENARIO_KEY,
    kpi_names: Sequence[str] = tuple(KPIS),
) -> DataFrame:
    """Add the named KPIs (default: all) to quarterly totals and balances with one row per ``keys`` and ``quarter``."""
    formulas = {kpi: formula for kpi, formula in KPIS.items() if kpi in kpi_names}
    lookbacks = {
        name: lookback
        for name, lookback in LOOKBACKS.items()
        if name in " ".join(formulas.values())
    }
    timeline = Timeline(keys, "quarter_number")
    numbered = derive(quarterly, quarter_number=quarter_number("quarter"))
    with_lags = derive(
        numbered,
        **{name: timeline.prior(*lookback) for name, lookback in lookbacks.items()}
    )
    return derive(with_lags, **formulas).drop("quarter_number", *lookbacks)


def quarterly_kpis(monthly: DataFrame) -> DataFrame:
    """Roll up a monthly table to quarterly totals, balances and KPIs for each entity and scenario."""
    return compute_kpis(quarterly_rollup(monthly))
