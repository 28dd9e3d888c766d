"""Sensitivity analysis across scenarios: yearly impact, cash runway, parameter sweeps and break-even demand."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, quoted, summarize
from ledgerloom.operators.rollups import yearly_rollup
from ledgerloom.plans.members import build_complete_plan
from ledgerloom.plans.projection import Assumptions
from ledgerloom.plans.scenarios import create_scenario_library
from ledgerloom.vocabulary import BASE_PLAN, ENTITY_KEY, ENTITY_SCENARIO_KEY

IMPACT_FLOWS = (
    "revenue",
    "cloud_revenue",
    "marketing_spend",
    "operating_income",
    "net_income",
    "fcf",
)
IMPACT_STOCKS = ("cloud_customers", "headcount_total", "cash")
MACRO_GRID = (80, 90, 100, 110, 120)
MARKETING_GRID = (50, 75, 100, 125, 150)


def compute_yearly_scenario_impact(
    plan: DataFrame, base_scenario: str = BASE_PLAN
) -> DataFrame:
    """Compute each scenario's deltas from the base scenario by year, to expose delayed effects.

    Base values come from a window function because a self-join would compute the projection twice.
    """
    yearly = yearly_rollup(derive(plan, fcf="cfo + cfi"), IMPACT_FLOWS, IMPACT_STOCKS)
    is_base = f"scenario = {quoted(base_scenario)}"
    delta_exprs = (
        f"{metric} - max(if({is_base}, {metric}, NULL)) OVER (PARTITION BY entity_id, year) AS {metric}_delta"
        for metric in (*IMPACT_FLOWS, *IMPACT_STOCKS)
    )
    return yearly.selectExpr(*ENTITY_SCENARIO_KEY, "year", *delta_exprs).filter(
        f"NOT {is_base}"
    )


def compute_cash_runway(plan: DataFrame) -> DataFrame:
    """Compute minimum cash, runway and the first unfunded month for each entity and scenario.

    A month is unfunded when platform operating income does not cover the frontier segment's loss.
    """
    cash_out_expr = "min(month_start) FILTER (WHERE cash < 0)"
    return summarize(
        plan,
        ENTITY_SCENARIO_KEY,
        lowest_cash="min(cash)",
        lowest_cash_month="min_by(month_start, struct(cash, month_start))",
        closing_cash="max_by(cash, month_start)",
        cash_out_month=cash_out_expr,
        runway_months=f"int(months_between({cash_out_expr}, min(month_start)))",
        first_unfunded_month="min(month_start) FILTER (WHERE frontier_operating_income < 0 AND operating_income < 0)",
    )


def scenario_sweep(
    assumptions: Assumptions,
    macro_pcts: Sequence[int] = MACRO_GRID,
    marketing_pcts: Sequence[int] = MARKETING_GRID,
) -> DataFrame:
    """Project each entity's final year over a grid of demand and marketing levels, given as percentages of plan."""
    if 100 not in macro_pcts or 100 not in marketing_pcts:
        raise ValueError(
            "Both axes of the grid must include 100, the level that the others are compared with"
        )
    grid = [
        {
            "scenario": f"{macro:d}/{marketing:d}",
            "macro_index": macro / 100,
            "marketing_spend_mult": marketing / 100,
        }
        for macro, marketing in sorted(set(product(macro_pcts, marketing_pcts)))
    ]
    base_income_expr = "max(if(scenario = '100/100', operating_income, NULL)) OVER (PARTITION BY entity_id)"
    return _project_final_year(assumptions, grid).selectExpr(
        *ENTITY_KEY,
        "int(split_part(scenario, '/', 1)) AS macro_pct",
        "int(split_part(scenario, '/', 2)) AS marketing_pct",
        "revenue",
        "operating_income",
        "net_income",
        "try_divide(operating_income, revenue) AS operating_margin",
        "cash AS closing_cash",
        f"operating_income - {base_income_expr} AS operating_income_delta",
    )


def solve_breakeven_demand(
    assumptions: Assumptions, low: float = 0.25, high: float = 2.0
) -> DataFrame:
    """Find the demand index between ``low`` and ``high`` at which each entity's final-year operating income is zero.

    Ads revenue is linear in demand, subscription revenue is quadratic, and all operating costs are linear in revenue.
    Operating income is therefore exactly quadratic in demand, so three projections determine it without iteration.
    """
    if not low < 1 < high:
        raise ValueError(
            "The demand range must have the plan's level, 1, strictly inside it"
        )
    levels = {"low": low, "base": 1.0, "high": high}
    final_year = _project_final_year(
        assumptions,
        [{"scenario": name, "macro_index": level} for name, level in levels.items()],
    )
    income_aggs = {
        f"income_{name}": f"max(operating_income) FILTER (WHERE scenario = '{name}')"
        for name in levels
    }
    # With x = demand - low, income = income_low + slope * x + curve * x^2. This root formula also handles curve = 0.
    root_expr = f"{low}D - try_divide(2 * income_low, slope + sqrt(slope * slope - 4 * curve * income_low))"
    return derive(
        summarize(final_year, ENTITY_KEY, **income_aggs),
        rise_below=f"(income_base - income_low) / {1 - low}D",
        rise_above=f"(income_high - income_base) / {high - 1}D",
        curve=f"(rise_above - rise_below) / {high - low}D",
        slope=f"rise_below - curve * {1 - low}D",
        status="if(income_low < 0 AND income_high > 0, 'found', 'out_of_range')",
        breakeven_macro=f"if(status = 'found', {root_expr}, NULL)",
    ).select(*ENTITY_KEY, "status", "breakeven_macro", *income_aggs)


def _project_final_year(
    assumptions: Assumptions, scenarios: Sequence[dict]
) -> DataFrame:
    flows = ("revenue", "operating_income", "net_income")
    library = create_scenario_library(
        assumptions.entity_assumptions.sparkSession, scenarios
    )
    plan = build_complete_plan(assumptions, library, measures=(*flows, "cash"))
    final_year_aggs = {metric: f"max_by({metric}, year)" for metric in (*flows, "cash")}
    return summarize(
        yearly_rollup(plan, flows, ["cash"]), ENTITY_SCENARIO_KEY, **final_year_aggs
    )
