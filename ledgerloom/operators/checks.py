"""Accounting checks that catch bad figures before they reach a report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    array_expr,
    array_sum,
    derive,
    quoted,
    record,
    summarize,
)
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.statements import BALANCE_CHECK
from ledgerloom.vocabulary import (
    ENTITY_KEY,
    ENTITY_QUARTER_KEY,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
    SCENARIO_QUARTER_KEY,
)

# Expected month-over-month change in each balance.
STATEMENT_LINKS = {
    "cash": "cfo + cfi + cff",
    "retained_earnings": "net_income",
    "ppe_net": "capex - depreciation",
}

# Economically plausible (min, max) range of each KPI; both bounds are inclusive.
KPI_VALID_RANGES = {
    "gross_margin": (0.4, 0.9),
    "operating_margin": (0.0, 0.6),
    "revenue_yoy": (-0.5, 1.0),
}

# Rule name -> (predicate selecting what-if scenarios, condition their deltas from the base plan must satisfy).
DIRECTION_RULES = {
    "freeze": (
        "headcount_freeze",
        "operating_income_delta > 0 AND headcount_total_delta < 0",
    ),
    "downturn": (
        "macro_index < 1",
        "operating_income_delta_pct < revenue_delta_pct AND revenue_delta_pct < 0",
    ),
}


def balance_tie_out(monthly: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Check that the balance sheet of each entity and scenario balances in every month.

    Months with null assets, liabilities or equity are not checked.
    """
    return summarize(
        derive(monthly, imbalance=f"abs({BALANCE_CHECK})"),
        ENTITY_SCENARIO_KEY,
        months="int(count(*))",
        months_checked="int(count(imbalance))",
        months_off=f"int(count_if(imbalance >= {tolerance}D))",
        worst_imbalance="max(imbalance)",
        worst_month="min_by(month_start, struct(-imbalance, month_start)) FILTER (WHERE imbalance IS NOT NULL)",
        passed=f"max(imbalance) < {tolerance}D",
    )


def bridge_tie_out(review: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Check that each entity's revenue and pay bridges reconcile to their total variance in every reviewed quarter."""
    residual_exprs = {
        "revenue": "ads_variance - (volume_effect + price_effect + fx_effect)",
        "pay": f"{array_sum('by_function.variance')} - comp_variance",
    }
    gaps = array_expr(
        record(bridge=quoted(bridge), gap=f"abs({expr})")
        for bridge, expr in residual_exprs.items()
    )
    return summarize(
        review.selectExpr(*ENTITY_QUARTER_KEY, f"inline({gaps})"),
        (*ENTITY_KEY, "bridge"),
        quarters="int(count(*))",
        quarters_off=f"int(count_if(gap >= {tolerance}D))",
        worst_gap="max(gap)",
        first_quarter_off=f"min(quarter) FILTER (WHERE gap >= {tolerance}D)",
        passed=f"max(gap) < {tolerance}D",
    )


def statement_articulation(monthly: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return the months where the change in cash, retained earnings or fixed assets does not reconcile to its flows."""
    timeline = Timeline(ENTITY_SCENARIO_KEY)
    with_changes = derive(
        monthly,
        previous_month=timeline.previous("month_start"),
        **{
            f"{balance}_change": f"{balance} - {timeline.previous(balance)}"
            for balance in STATEMENT_LINKS
        },
    )
    links = array_expr(
        record(
            link=quoted(balance),
            reported_change=f"{balance}_change",
            expected_change=flows,
        )
        for balance, flows in STATEMENT_LINKS.items()
    )
    checks = with_changes.filter(
        "previous_month = add_months(month_start, -1)"
    ).selectExpr(*SCENARIO_MONTH_KEY, f"inline({links})")
    return derive(checks, gap="reported_change - expected_change").filter(
        f"abs(gap) >= {tolerance}D"
    )


def kpi_range_checks(
    kpis: DataFrame, ranges: Mapping[str, tuple[float, float]] = KPI_VALID_RANGES
) -> DataFrame:
    """Return the out-of-range quarterly KPIs, with the violated ``bound`` and its ``side`` (low or high)."""
    kpi_structs = array_expr(
        record(kpi=quoted(kpi), value=kpi, low=f"{low}D", high=f"{high}D")
        for kpi, (low, high) in ranges.items()
    )
    out_of_range = kpis.selectExpr(
        *SCENARIO_QUARTER_KEY, f"inline({kpi_structs})"
    ).filter("value < low OR value > high")
    flagged = derive(
        out_of_range,
        side="if(value < low, 'low', 'high')",
        bound="if(value < low, low, high)",
    )
    return flagged.drop("low", "high")


def scenario_direction_checks(
    comparison: DataFrame, scenario_library: DataFrame
) -> DataFrame:
    """Check that each what-if scenario moves in the direction its parameters imply. A null metric fails its rule."""
    rules = array_expr(
        record(
            rule=quoted(rule), applies=applies, passed=f"coalesce({expected}, false)"
        )
        for rule, (applies, expected) in DIRECTION_RULES.items()
    )
    metrics = (
        "operating_income_delta",
        "headcount_total_delta",
        "operating_income_delta_pct",
        "revenue_delta_pct",
    )
    checks = comparison.join(scenario_library, "scenario").selectExpr(
        *ENTITY_SCENARIO_KEY, *metrics, f"inline({rules})"
    )
    return checks.filter("applies").select(
        *ENTITY_SCENARIO_KEY, "rule", *metrics, "passed"
    )
