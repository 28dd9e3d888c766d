"""Queries for the driver-based plan: individual model stages, full projections and sensitivity analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.formulas import derive
from ledgerloom.functions.periods import with_period_columns
from ledgerloom.jobs.allocation import STATEMENT_MEASURES
from ledgerloom.operators.allocation import override_weights, policy_weights
from ledgerloom.operators.scenarios import scenario_compare
from ledgerloom.plans import (
    adjustments,
    allocated,
    calibration,
    drivers,
    members,
    phases,
    projection,
    scenarios,
    sensitivity,
)
from ledgerloom.queries.inputs import current_months, projected_months
from ledgerloom.sources.tables import create_literal_table, read_table, read_tables
from ledgerloom.vocabulary import (
    ENTITY_KEY,
    PLAN_MONTHS,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
)

SCENARIO_PLAN_MONTH_KEY = (*ENTITY_SCENARIO_KEY, "plan_month")
# First and last active month of a scenario when no phases are given: 12 months, starting 6 months into the plan.
DEFAULT_PHASE = (6, 17)


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join entities with the base plan and all scenarios, defaulting unset parameters to neutral values."""
    entities, library = read_tables(
        spark, data_dir, "entity_assumptions", "scenario_library"
    )
    return scenarios.expand_scenarios(
        entities.select(*ENTITY_KEY), scenarios.with_base_plan(library)
    )


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's planning months with period labels and seasonality factors."""
    months = with_period_columns(
        drivers.build_month_spine(read_table(spark, data_dir, "entity_assumptions"))
    )
    return months.select(
        *ENTITY_KEY, "plan_month", "month_start", "year", "month", "quarter", "season"
    )


def adjustment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly plan adjustment multiplier for each price, currency, headcount and subscription driver."""
    return adjustments.adjustment_factors(
        read_table(spark, data_dir, "plan_adjustments")
    )


def adjustment_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes explaining the plan adjustments for each entity and projected month."""
    return adjustments.adjustment_notes(
        *read_tables(spark, data_dir, "plan_adjustments", "entity_assumptions")
    )


def usage_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project users, price, currency and ads revenue by geo."""
    geo_plan = members.build_geo_plan(
        *_load_member_inputs(spark, data_dir, "geo_assumptions")
    )
    return geo_plan.select(*SCENARIO_PLAN_MONTH_KEY, "geo", *members.GEO_DRIVERS)


def marketing_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project marketing spend and the resulting customer acquisitions."""
    return _load_planning_months(spark, data_dir).select(
        *SCENARIO_PLAN_MONTH_KEY, *drivers.MARKETING_RESPONSE
    )


def customer_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll subscription customer counts forward using projected churn and acquisitions."""
    rollforward_cols = (
        "churn_rate",
        "opening_customers",
        "churned",
        "gross_logo_adds",
        "cloud_customers",
    )
    return _load_planning_months(spark, data_dir).select(
        *SCENARIO_PLAN_MONTH_KEY, *rollforward_cols
    )


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project subscription revenue from customers, per-customer growth, demand, a launch and plan adjustments."""
    months = derive(
        _load_planning_months(spark, data_dir, with_events=True),
        **drivers.SUBSCRIPTION_REVENUE,
    )
    return months.select(
        *SCENARIO_PLAN_MONTH_KEY, "cloud_customers", *drivers.SUBSCRIPTION_REVENUE
    )


def market_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project users and revenue from entering a new market."""
    months = derive(_load_planning_months(spark, data_dir), **drivers.MARKET_RAMP)
    return months.select(*SCENARIO_PLAN_MONTH_KEY, *drivers.MARKET_RAMP)


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project device units, revenue, cost and margin. These do not vary by scenario."""
    months = derive(
        drivers.build_month_spine(read_table(spark, data_dir, "entity_assumptions")),
        **drivers.UNIT_ECONOMICS,
    )
    return months.select(*ENTITY_KEY, "plan_month", *drivers.UNIT_ECONOMICS)


def headcount_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project headcount, cash compensation and stock compensation by function."""
    function_plan = members.build_function_plan(
        *_load_member_inputs(spark, data_dir, "function_assumptions")
    )
    return function_plan.select(
        *SCENARIO_PLAN_MONTH_KEY, "function_code", *members.FUNCTION_DRIVERS
    )


def variable_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project compute usage, infrastructure cost and content cost."""
    entities, geos, events, params = _load_member_inputs(
        spark, data_dir, "geo_assumptions"
    )
    totals = members.aggregate_monthly_totals(
        members.build_geo_plan(entities, geos, events, params), members.GEO_TOTALS
    )
    usage = members.build_entity_months(entities, events, params, geos=totals)
    months = derive(usage, **drivers.SUBSCRIPTION_REVENUE, **drivers.VARIABLE_COSTS)
    return months.select(
        *SCENARIO_PLAN_MONTH_KEY, "total_mau_m", "ads_revenue", *drivers.VARIABLE_COSTS
    )


def three_statement_plan(
    spark: SparkSession, data_dir: str, months: int = PLAN_MONTHS
) -> DataFrame:
    """Project the drivers and the three linked financial statements for every entity, scenario and month."""
    return projected_months(spark, data_dir, months)


def member_plan(
    spark: SparkSession, data_dir: str, months: int = PLAN_MONTHS
) -> DataFrame:
    """Project drivers and statements for any number of geos and functions, without per-member columns."""
    params = members.build_static_params(
        scenarios.with_base_plan(read_table(spark, data_dir, "scenario_library")),
        months,
    )
    return members.member_plan(
        projection.Assumptions.read(spark, data_dir), params
    ).drop("plan_month")


def allocated_plan(
    spark: SparkSession,
    data_dir: str,
    pools_path: str | None = None,
    weights_path: str | None = None,
    lines_path: str | None = None,
) -> DataFrame:
    """Project the three statements, allocating all costs with the same weight tables as the ledger.

    The optional paths point to Parquet tables of additional cost pools, overrides for the policy weights, and the
    mapping from each additional ``pl_line`` to its ``statement_line``.
    """
    months = allocated.allocated_plan(
        *_load_costing_inputs(spark, data_dir, pools_path, weights_path, lines_path)
    )
    return months.select(*SCENARIO_MONTH_KEY, *STATEMENT_MEASURES)


def plan_journal(
    spark: SparkSession,
    data_dir: str,
    pools_path: str | None = None,
    weights_path: str | None = None,
) -> DataFrame:
    """Return the budgeted allocations from cost pools to cost lines, by scenario and quarter."""
    return allocated.plan_journal(
        *_load_costing_inputs(spark, data_dir, pools_path, weights_path, None)
    )


def phased_scenario_plan(
    spark: SparkSession, data_dir: str, holds: Sequence[Mapping] | None = None
) -> DataFrame:
    """Project the three statements for time-bounded scenarios, with deltas against the base plan.

    ``holds`` lists phases as mappings with ``scenario``, ``first_month`` and ``last_month`` keys.
    """
    driver_cols = ("cloud_customers", "headcount_total", "marketing_spend")
    income_cols = (
        "ads_revenue",
        "cloud_revenue",
        "new_geo_revenue",
        "revenue",
        "operating_income",
        "net_income",
    )
    measures = (
        *driver_cols,
        *income_cols,
        "capex",
        "cfo",
        "cash",
        "total_assets",
        "total_liabilities",
        "total_equity",
    )
    assumptions = projection.Assumptions.read(spark, data_dir)
    plans = phases.build_phased_plan(
        assumptions,
        *_load_library_and_phases(spark, data_dir, holds),
        measures=measures,
    )
    delta_cols = (f"{measure}_delta" for measure in phases.DELTA_MEASURES)
    return plans.select(*SCENARIO_PLAN_MONTH_KEY, "month_start", *measures, *delta_cols)


def compound_growth(
    spark: SparkSession, data_dir: str, holds: Sequence[Mapping] | None = None
) -> DataFrame:
    """Return the effective growth rate and compounded value of each price and headcount across scenario phases."""
    param_changes = phases.build_param_changes(
        *_load_library_and_phases(spark, data_dir, holds)
    )
    return phases.project_scenario_drivers(
        projection.Assumptions.read(spark, data_dir), param_changes
    )


def standard_scenario_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the eight standard scenarios (recession, launch, etc.) with the base plan in the last projected year."""
    library = scenarios.with_base_plan(scenarios.create_standard_library(spark))
    return scenario_compare(
        members.build_complete_plan(
            projection.Assumptions.read(spark, data_dir), library
        )
    )


def scenario_impact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each projected scenario's yearly delta from the base plan."""
    return sensitivity.compute_yearly_scenario_impact(projected_months(spark, data_dir))


def cash_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when projected cash reaches its minimum or runs out, by entity and scenario."""
    return sensitivity.compute_cash_runway(projected_months(spark, data_dir))


def scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    macro_pcts: Sequence[int] = sensitivity.MACRO_GRID,
    marketing_pcts: Sequence[int] = sensitivity.MARKETING_GRID,
) -> DataFrame:
    """Stress test each entity's last projected year over a grid of demand and marketing levels."""
    return sensitivity.scenario_sweep(
        projection.Assumptions.read(spark, data_dir), macro_pcts, marketing_pcts
    )


def breakeven_demand(
    spark: SparkSession, data_dir: str, low: float = 0.25, high: float = 2.0
) -> DataFrame:
    """Solve for the demand level at which each entity breaks even in its last projected year."""
    return sensitivity.solve_breakeven_demand(
        projection.Assumptions.read(spark, data_dir), low, high
    )


def marketing_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each entity's marketing response curve to its reported spend and customer acquisitions."""
    entities = read_table(spark, data_dir, "entity_assumptions")
    return calibration.fit_marketing_response(current_months(spark, data_dir), entities)


def _load_planning_months(
    spark: SparkSession, data_dir: str, with_events: bool = False
) -> DataFrame:
    entities, library = read_tables(
        spark, data_dir, "entity_assumptions", "scenario_library"
    )
    if with_events:
        entities = adjustments.apply_adjustments(
            entities, read_table(spark, data_dir, "plan_adjustments")
        )
    return projection.build_planning_months(
        entities, scenarios.with_base_plan(library), **drivers.CUSTOMER_ROLLFORWARD
    )


def _load_member_inputs(spark: SparkSession, data_dir: str, member_table: str) -> tuple:
    table_names = (
        "entity_assumptions",
        member_table,
        "plan_adjustments",
        "scenario_library",
    )
    *tables, library = read_tables(spark, data_dir, *table_names)
    return *tables, members.build_static_params(scenarios.with_base_plan(library))


def _load_costing_inputs(
    spark: SparkSession, data_dir: str, *paths: str | None
) -> tuple[projection.Assumptions, members.ScenarioParams, allocated.AllocationConfig]:
    assumptions = projection.Assumptions.read(spark, data_dir)
    params = members.build_static_params(
        scenarios.with_base_plan(read_table(spark, data_dir, "scenario_library"))
    )
    pools, overrides, line_groups = (
        spark.read.parquet(path) if path else None for path in paths
    )
    weights = policy_weights(
        assumptions.entity_assumptions, assumptions.function_assumptions
    )
    if overrides is not None:
        weights = override_weights(weights, overrides)
    return assumptions, params, allocated.AllocationConfig(weights, pools, line_groups)


def _load_library_and_phases(
    spark: SparkSession, data_dir: str, holds: Sequence[Mapping] | None
) -> tuple[DataFrame, DataFrame]:
    library = read_table(spark, data_dir, "scenario_library")
    if holds is None:
        return library, library.selectExpr("scenario", *map(str, DEFAULT_PHASE)).toDF(
            *phases.PHASE_COLUMNS
        )
    return library, create_literal_table(spark, phases.PHASE_COLUMNS, holds)
