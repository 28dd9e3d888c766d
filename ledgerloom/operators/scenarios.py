"""Scenario comparisons on monthly data: what-if scenarios against the base plan, and plans against actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    array_expr,
    derive,
    in_list_expr,
    quoted,
    record,
    summarize,
    total,
)
from ledgerloom.operators.monthly import track_slice
from ledgerloom.vocabulary import (
    ACTUAL,
    BASE_PLAN,
    ENTITY_MONTH_KEY,
    ENTITY_SCENARIO_KEY,
)

COMPARED_FLOWS = (
    "revenue",
    "operating_income",
    "net_income",
    "frontier_operating_income",
    "capex",
)
COMPARED_METRICS = (*COMPARED_FLOWS, "headcount_total")
SCORED_MEASURES = ("revenue", "opex", "operating_income")


def scenario_compare(monthly: DataFrame, base_scenario: str = BASE_PLAN) -> DataFrame:
    """Compare each what-if scenario's key metrics and operating margin to the base for the entity's latest year.

    Partial years are not annualized. Headcount comes from the scenario's last month, even if null. Base values are
    attached with a window over the entity's yearly rows, so the monthly table is scanned only once.
    """
    agg_exprs = {f"{flow}_scn": total(flow) for flow in COMPARED_FLOWS}
    agg_exprs["headcount_total_scn"] = "max_by(headcount_total, month_start)"
    yearly = summarize(
        derive(monthly, year="year(month_start)"),
        (*ENTITY_SCENARIO_KEY, "year"),
        **agg_exprs,
    )
    base_struct = record(
        year="year",
        **{f"{metric}_base": f"{metric}_scn" for metric in COMPARED_METRICS},
    )
    paired = (
        derive(
            yearly,
            latest_year="max(year) OVER (PARTITION BY entity_id)",
            base=f"max(if(scenario = {quoted(base_scenario)}, {base_struct}, NULL)) OVER (PARTITION BY entity_id)",
        )
        .filter(
            f"year = latest_year AND base.year = latest_year AND NOT {in_list_expr('scenario', [ACTUAL, base_scenario])}"
        )
        .select(
            *yearly.columns, *(f"base.{metric}_base" for metric in COMPARED_METRICS)
        )
    )

    select_exprs = []
    for metric in COMPARED_METRICS:
        delta = f"({metric}_scn - {metric}_base)"
        delta_pct = f"if({metric}_base = 0, 0D, try_divide({delta}, {metric}_base))"
        select_exprs += [
            f"{metric}_base",
            f"{metric}_scn",
            f"{delta} AS {metric}_delta",
            f"{delta_pct} AS {metric}_delta_pct",
        ]
    return paired.selectExpr(
        *ENTITY_SCENARIO_KEY,
        "year",
        *select_exprs,
        "try_divide(operating_income_base, revenue_base) AS op_margin_base",
        "try_divide(operating_income_scn, revenue_scn) AS op_margin_scn",
    )


def plan_wape(
    monthly: DataFrame, measures: Sequence[str] = SCORED_MEASURES
) -> DataFrame:
    """Compute each plan scenario's WAPE against actuals, over months where the measure is non-null in both."""
    actuals = track_slice(monthly, [ACTUAL]).selectExpr(
        *ENTITY_MONTH_KEY, f"struct({', '.join(measures)}) AS actual"
    )
    joined = monthly.filter(f"scenario != {quoted(ACTUAL)}").join(
        actuals, list(ENTITY_MONTH_KEY)
    )
    errors_expr = array_expr(
        record(
            measure_name=quoted(measure),
            error=f"abs(actual.{measure} - {measure})",
            size=f"abs(actual.{measure})",
        )
        for measure in measures
    )
    return summarize(
        joined.selectExpr(*ENTITY_SCENARIO_KEY, f"inline({errors_expr})").filter(
            "error IS NOT NULL"
        ),
        (*ENTITY_SCENARIO_KEY, "measure_name"),
        months="int(count(*))",
        absolute_error="sum(error)",
        absolute_actual="sum(size)",
        wape="try_divide(sum(error), sum(size))",
    )
