"""Projections that allocate costs using the same pool, weight and cost line tables as the books.

Sharing these tables keeps budgets comparable with actuals. See ``operators.allocation`` for pools and weights, and
``operators.allocated_books`` for line groups. An additional pool in a plan may specify a ``scenario``, for example for
a scenario-specific restructuring charge; otherwise it applies to every scenario.

The statements bypass the journal, which has about twenty rows per month. Weights are constant across months, so they
are pre-aggregated to *shares* per entity, pool and statement line before monthly rows are generated. This avoids
shuffling the monthly rows.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import array_expr, derive, quoted, record, summarize
from ledgerloom.functions.periods import month_number, quarter_label
from ledgerloom.functions.scan import scan
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators import allocated_books, statements
from ledgerloom.operators.allocation import ENTITY_POOL, PAY_POOL, UNALLOCATED, allocate
from ledgerloom.plans import members
from ledgerloom.plans.projection import Assumptions
from ledgerloom.vocabulary import (
    COST_LINES,
    ENTITY_KEY,
    REVENUE_STREAMS,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
    SCENARIO_QUARTER_KEY,
)

# Unallocated cost is reported separately but is also included in one of the four cost lines.
ALLOCATION_TARGETS = (*COST_LINES, UNALLOCATED)
ADDITIONAL_COSTS = (*ALLOCATION_TARGETS, "cash_costs", "sbc", "device_cost")
FUNCTION_SUMS = members.FUNCTION_TOTALS | {
    f"{UNALLOCATED}_pay": f"sum(cash_comp * shares.{UNALLOCATED})"
}
BALANCES = (
    statements.WORKING_CAPITAL
    | statements.FIXED_ASSETS
    | statements.CASH_FLOW
    | statements.EQUITY
)


@dataclass(frozen=True)
class AllocationConfig:
    """Allocation inputs: ``weights`` for all pools, plus optional non-driver ``further_pools`` and ``line_groups``."""

    weights: DataFrame
    further_pools: DataFrame | None = None
    line_groups: DataFrame | None = None


def pool_shares(assumptions: Assumptions, config: AllocationConfig) -> DataFrame:
    """Return a ``shares`` struct per entity and driver-based pool, with the fraction allocated to each line."""
    standard_pools_expr = (
        f"explode({array_expr(map(quoted, statements.POOL_SHARES))}) AS pool"
    )
    pay_pools = assumptions.function_assumptions.selectExpr(*ENTITY_KEY, PAY_POOL)
    unit_pools = derive(
        assumptions.entity_assumptions.selectExpr(
            *ENTITY_KEY, standard_pools_expr
        ).union(pay_pools),
        pool_amount="1D",
    )
    journal = allocated_books.with_statement_lines(
        allocate(unit_pools, config.weights, ENTITY_KEY), config.line_groups
    )
    line_predicates = {
        line: f"{'pl_line' if line == UNALLOCATED else 'statement_line'} = {quoted(line)}"
        for line in ALLOCATION_TARGETS
    }
    share_exprs = {
        line: f"sum(if({predicate}, weight, 0))"
        for line, predicate in line_predicates.items()
    }
    return summarize(journal, ENTITY_POOL, shares=record(**share_exprs))


def allocated_plan(
    assumptions: Assumptions, params: members.ScenarioParams, config: AllocationConfig
) -> DataFrame:
    """Project the three statements, segments and ``unallocated`` cost for each entity, scenario and month.

    Weights only move costs between lines and segments. Additional pools also reduce income, tax and cash, and increase
    payables. They are ignored if they fall outside the entity's planning horizon or match no projected entity and
    scenario.
    """
    additional_totals = (
        {}
        if config.further_pools is None
        else {"further": _allocate_additional_costs(assumptions, params, config)}
    )
    assumptions_with_shares = _with_shares(
        assumptions, pool_shares(assumptions, config)
    )
    months = members.build_operating_months(
        assumptions_with_shares,
        params,
        members.GEO_TOTALS,
        FUNCTION_SUMS,
        **additional_totals,
    )

    # Depreciation depends on the fixed asset roll-forward, so it is added to the cost lines last.
    non_depreciation_pools = [
        pool for pool in statements.POOL_SHARES if pool != "depreciation"
    ]
    cost_components = {
        line: [
            f"{line}_pay",
            *(f"{pool} * {pool}_shares.{line}" for pool in non_depreciation_pools),
        ]
        for line in ALLOCATION_TARGETS
    }
    cost_components |= {
        "cash_costs": statements.CASH_COSTS,
        "sbc": ["sbc"],
        "device_cost": ["device_cost"],
    }
    inputs = months.selectExpr(
        *SCENARIO_MONTH_KEY,
        *REVENUE_STREAMS,
        "capex",
        *(term for term in statements.STATEMENT_TERMS if term != "dep_cogs_share"),
        "depreciation_shares",
        "depreciation_shares.cogs AS dep_cogs_share",
        *(
            f"{' + '.join(components)} + {f'further_{name}' if additional_totals else 0} AS {name}"
            for name, components in cost_components.items()
        ),
    )
    with_balances = scan(
        derive(inputs, **allocated_books.TOTALS),
        Timeline(ENTITY_SCENARIO_KEY),
        **BALANCES,
    )
    with_depreciation = derive(
        with_balances,
        **{
            line: f"{line} + depreciation * depreciation_shares.{line}"
            for line in ALLOCATION_TARGETS
        },
    )
    return statements.segment_income(
        derive(with_depreciation, **allocated_books.PROFITS)
    )


def plan_journal(
    assumptions: Assumptions, params: members.ScenarioParams, config: AllocationConfig
) -> DataFrame:
    """Build the journal for ``allocated_plan``: each pool's cost line allocations by entity, scenario and quarter."""
    entities = assumptions.entity_assumptions
    quarter_expr = f"{quarter_label('month_start')} AS quarter"
    non_depreciation_pools = [
        pool for pool in statements.POOL_SHARES if pool != "depreciation"
    ]
    months = members.build_operating_months(assumptions, params).select(
        *SCENARIO_MONTH_KEY, *non_depreciation_pools, "capex", "useful_life_months"
    )
    with_depreciation = statements.depreciation_schedule(
        months, ENTITY_SCENARIO_KEY
    ).selectExpr(*ENTITY_SCENARIO_KEY, quarter_expr, *statements.POOL_SHARES)
    function_plan = members.build_function_plan(
        entities, assumptions.function_assumptions, assumptions.plan_adjustments, params
    )
    pools = with_depreciation.unpivot(
        list(SCENARIO_QUARTER_KEY), None, "pool", "pool_amount"
    )
    pools = pools.union(
        function_plan.selectExpr(
            *ENTITY_SCENARIO_KEY, quarter_expr, PAY_POOL, "cash_comp"
        )
    )
    if config.further_pools is not None:
        additional_pools = _expand_to_scenarios(
            _assign_plan_months(config.further_pools, entities, params), params
        )
        pools = pools.union(
            additional_pools.selectExpr(
                *ENTITY_SCENARIO_KEY, quarter_expr, "pool", "pool_amount"
            )
        )
    return allocate(pools, config.weights, SCENARIO_QUARTER_KEY)


def _with_shares(assumptions: Assumptions, shares: DataFrame) -> Assumptions:
    """Add a ``<pool>_shares`` struct per pool to each entity, and the payroll ``allocation`` to each function."""
    pivot_exprs = {
        f"{pool}_shares": f"first(shares) FILTER (WHERE pool = '{pool}')"
        for pool in statements.POOL_SHARES
    }
    entities = assumptions.entity_assumptions.join(
        summarize(shares, ENTITY_KEY, **pivot_exprs), list(ENTITY_KEY), "left"
    )
    functions = derive(assumptions.function_assumptions, pool=PAY_POOL).join(
        shares, list(ENTITY_POOL)
    )
    allocation_expr = array_expr(
        record(pl_line=quoted(line), fraction=f"shares.{line}") for line in COST_LINES
    )
    functions = derive(functions, allocation=allocation_expr)
    return replace(
        assumptions, entity_assumptions=entities, function_assumptions=functions
    )


def _assign_plan_months(
    pools: DataFrame, entities: DataFrame, params: members.ScenarioParams
) -> DataFrame:
    """Return the additional pools within the horizon, with ``plan_month`` and a nullable ``only_in`` scenario."""
    scoped_pools = derive(
        pools, only_in="scenario" if "scenario" in pools.columns else "string(NULL)"
    )
    monthly_pools = allocated_books.assign_pool_months(scoped_pools, "only_in")
    with_start_year = monthly_pools.join(
        entities.select(*ENTITY_KEY, "start_year"), list(ENTITY_KEY)
    )
    with_plan_month = derive(
        with_start_year, plan_month=f"{month_number('month_start')} - 12 * start_year"
    )
    return with_plan_month.filter(f"plan_month BETWEEN 0 AND {params.months - 1}")


def _expand_to_scenarios(df: DataFrame, params: members.ScenarioParams) -> DataFrame:
    return params.tracks(df).filter("only_in IS NULL OR only_in = scenario")


def _allocate_additional_costs(
    assumptions: Assumptions, params: members.ScenarioParams, config: AllocationConfig
) -> DataFrame:
    """Return ``aggregate_monthly_totals`` for the additional pools, allocated once before expanding to scenarios."""
    keys = (*ENTITY_KEY, "only_in", "plan_month")
    pools = _assign_plan_months(
        config.further_pools, assumptions.entity_assumptions, params
    )
    costs = allocated_books.monthly_costs(
        allocate(pools, config.weights, keys), config.line_groups, keys
    )
    sum_exprs = {f"further_{name}": f"sum({name})" for name in ADDITIONAL_COSTS}
    month_lookup_expr = "get(totals, int(array_position(totals.plan_month, place)) - 1)"
    dense_totals_expr = (
        f"transform(sequence(0, {params.months - 1}), place -> {month_lookup_expr})"
    )
    return derive(
        members.aggregate_monthly_totals(
            _expand_to_scenarios(costs, params), sum_exprs
        ),
        totals=dense_totals_expr,
    )
