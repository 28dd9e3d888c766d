"""Scenarios with time-varying parameters, such as a temporary downturn or hiring freeze.

A *parameter changes* table has the scenario library's columns plus the ``plan_month`` in which each row takes effect.
A *phases* table is shorthand for one, listing the month ranges in which each library scenario is active.
When a parameter changes, drivers continue from their current levels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, quoted, summarize, with_defaults
from ledgerloom.functions.timeline import Timeline
from ledgerloom.plans import drivers
from ledgerloom.plans.growth import compound_growth, in_force
from ledgerloom.plans.members import (
    HEADCOUNT_MULTIPLIERS_COLUMN,
    ScheduledParams,
    find_undeclared_members,
    member_plan,
    hiring_multiplier_expr,
)
from ledgerloom.plans.projection import PLAN_MEASURES, Assumptions, project_statements
from ledgerloom.plans.scenarios import (
    NEUTRAL_PARAMS,
    cross_join_entities,
    resolve_params,
    with_base_plan,
)
from ledgerloom.session import repartition_evenly
from ledgerloom.vocabulary import (
    BASE_PLAN,
    ENTITY_KEY,
    PLAN_MONTHS,
    ENTITY_SCENARIO_KEY,
)

PHASE_COLUMNS = {"scenario": "string", "first_month": "int", "last_month": "int"}
# Product launches and new markets stay active after the phase that started them ends.
PERSISTENT_PARAMS = ("product_launch", "new_geo", "new_geo_ramp_months")
DELTA_MEASURES = ("revenue", "operating_income", "cash")
MEMBER_KEY = (*ENTITY_KEY, "driver", "member_code")
DRIVER_KEY = (*ENTITY_SCENARIO_KEY, "driver", "member_code")


def build_param_changes(library: DataFrame, phases: DataFrame) -> DataFrame:
    """Build changes that enable each scenario in a phase's ``first_month`` and disable it after its ``last_month``.

    A scenario may have any number of phases, which may overlap; with none, it is never active. A null bound leaves the
    phase unbounded on that side, and a phase that ends before it begins is ignored.
    """
    valid_phases = derive(phases, first_month="coalesce(first_month, 0)").filter(
        "coalesce(last_month >= first_month, true)"
    )
    boundaries = valid_phases.selectExpr(
        "scenario",
        "stack(2, first_month, 1, try_add(last_month, 1), -1) AS (plan_month, step)",
    )
    # Add a month 0 row for every scenario so it is projected even if it is never active.
    boundaries = boundaries.dropna().union(library.selectExpr("scenario", "0", "0"))
    timeline = Timeline(["scenario"], "plan_month")
    phase_states = derive(
        summarize(
            boundaries,
            ["scenario", "plan_month"],
            opened="sum(step)",
            begins="max(step) > 0",
        ),
        holds=f"{timeline.so_far('sum(opened)')} > 0",
        has_begun=timeline.so_far("any(begins)"),
    )
    param_names = (*NEUTRAL_PARAMS, "headcount_growth_mult")
    param_exprs = {
        param: f"if({'has_begun' if param in PERSISTENT_PARAMS else 'holds'}, {param}, NULL)"
        for param in param_names
    }
    return derive(library.join(phase_states, "scenario"), **param_exprs).select(
        *library.columns, "plan_month"
    )


def build_scheduled_plan(
    assumptions: Assumptions,
    changes: DataFrame,
    months: int = PLAN_MONTHS,
    measures: Sequence[str] = PLAN_MEASURES,
) -> DataFrame:
    """Project each scenario in a parameter changes table, like ``build_complete_plan`` but including ``plan_month``.

    A product launch or new market ramps up from the first month in which it is enabled.
    """
    if not find_undeclared_members(assumptions).isEmpty():
        return member_plan(
            assumptions,
            _build_scheduled_params(changes, months, HEADCOUNT_MULTIPLIERS_COLUMN),
            measures,
        )
    params = _build_scheduled_params(changes, months)
    entity_scenarios = with_defaults(
        params.tracks(assumptions.entities(months)), drivers.VENTURE_DEFAULTS
    )
    with_growth = params.grow(
        params.spine(entity_scenarios, **drivers.CUSTOMER_ROLLFORWARD),
        ENTITY_SCENARIO_KEY,
        **drivers.SCENARIO_GROWTH_RATES,
    )
    return project_statements(drivers.project_drivers(with_growth), measures)


def build_phased_plan(
    assumptions: Assumptions,
    library: DataFrame,
    phases: DataFrame,
    months: int = PLAN_MONTHS,
    measures: Sequence[str] = PLAN_MEASURES,
) -> DataFrame:
    """Project each scenario as active only during its ``phases``, with ``_delta`` columns against the base plan."""
    plans = build_scheduled_plan(
        assumptions,
        build_param_changes(with_base_plan(library), phases),
        months,
        measures,
    )
    is_base = f"scenario = {quoted(BASE_PLAN)}"
    base_value_template = (
        f"max(if({is_base}, {{}}, NULL)) OVER (PARTITION BY entity_id, plan_month)"
    )
    delta_exprs = {
        f"{name}_delta": f"{name} - {base_value_template.format(name)}"
        for name in DELTA_MEASURES
        if name in measures
    }
    return derive(plans, **delta_exprs).filter(f"NOT {is_base}")


def project_scenario_drivers(
    assumptions: Assumptions, changes: DataFrame, months: int = PLAN_MONTHS
) -> DataFrame:
    """Project each scenario-dependent driver's monthly rate and level, before seasonality, demand and adjustments.

    ``driver`` is "arpu", where ``member_code`` is a geo, or "headcount", where it is a function.
    """
    arpu_drivers = assumptions.geo_assumptions.selectExpr(
        *ENTITY_KEY, "'arpu'", "geo", "start_arpu", "arpu_growth"
    )
    headcount_drivers = assumptions.function_assumptions.selectExpr(
        *ENTITY_KEY,
        "'headcount'",
        "function_code",
        "start_headcount",
        "headcount_growth",
    )
    members = arpu_drivers.union(headcount_drivers).toDF(
        *ENTITY_KEY, "driver", "member_code", "opening", "own_rate"
    )
    members = repartition_evenly(
        members.join(assumptions.entity_assumptions, list(ENTITY_KEY), "left_semi"),
        MEMBER_KEY,
    )
    hiring_rate_expr = drivers.hiring_rate(
        "own_rate", hiring_multiplier_expr("member_code")
    )
    rates = derive(
        cross_join_entities(
            members, resolve_params(changes, "plan_month", HEADCOUNT_MULTIPLIERS_COLUMN)
        ),
        yearly_rate=f"if(driver = 'arpu', {drivers.price_rate('own_rate')}, {hiring_rate_expr})",
    )
    opening_levels = cross_join_entities(members, changes.select("scenario").distinct())
    base_rates = opening_levels.selectExpr(*DRIVER_KEY, "own_rate AS yearly_rate")
    return compound_growth(
        opening_levels,
        rates.unionByName(base_rates, allowMissingColumns=True),
        DRIVER_KEY,
        months,
    )


def _build_scheduled_params(
    changes: DataFrame, months: int, *passthrough_cols: str
) -> ScheduledParams:
    monthly_params = in_force(_with_launch_months(changes), ["scenario"], months)
    resolved_params = resolve_params(
        monthly_params, "plan_month", *drivers.VENTURE_START_COLUMNS, *passthrough_cols
    )
    schedule_expr = f"collect_list(struct({', '.join(resolved_params.columns[1:])}))"
    return ScheduledParams(
        summarize(resolved_params, ["scenario"], schedule=schedule_expr), months
    )


def _with_launch_months(changes: DataFrame) -> DataFrame:
    start_month_template = (
        "min(if({}, coalesce(plan_month, 0), NULL)) OVER (PARTITION BY scenario)"
    )
    return derive(
        changes,
        **{
            start_col: start_month_template.format(param)
            for start_col, param in drivers.VENTURE_START_COLUMNS.items()
        },
    )
