"""Long-format projections with geos and functions as rows, supporting any member in an entity's assumptions.

``plans.projection`` has columns for declared members only. Here an undeclared member is just another assumptions row.
Adjustment events and hiring multipliers can reference it like any other, and the Spark query plan does not depend on
the number of members.

Members are joined to events and scenarios, then partitioned by entity and scenario, before monthly rows are generated.
Those rows are aggregated within their partitions, so they are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    derive,
    in_list_expr,
    quoted,
    summarize,
    with_defaults,
)
from ledgerloom.functions.scan import Balance, scan_packed
from ledgerloom.operators.statements import with_default_policies
from ledgerloom.plans import drivers
from ledgerloom.plans.adjustments import (
    OWN_MEMBER,
    apply_adjustments,
    apply_member_adjustments,
    adjustment_factor_expr,
)
from ledgerloom.plans.growth import with_cumulative_growth, constant_growth_expr
from ledgerloom.plans.projection import (
    PLAN_MEASURES,
    Assumptions,
    project_statements,
    three_statement_plan,
)
from ledgerloom.plans.scenarios import cross_join_entities, resolve_params
from ledgerloom.session import repartition_evenly
from ledgerloom.vocabulary import (
    COST_LINES,
    ENTITY_KEY,
    FUNCTIONS,
    GEO_PREFIXES,
    GEOS,
    MEMBER_COLUMN_PATTERN,
    PLAN_MONTHS,
    ENTITY_SCENARIO_KEY,
)

TOTAL_MEASURES = tuple(
    measure for measure in PLAN_MEASURES if not MEMBER_COLUMN_PATTERN.fullmatch(measure)
)
MAX_FURTHER_COLUMNS = 1000

GEO_DRIVERS = {
    "mau": constant_growth_expr("start_mau", "mau_growth", 12),
    "arpu": f"start_arpu * price_index * {adjustment_factor_expr('demand_miss', OWN_MEMBER)} * season * macro_index",
    "fx": f"fx_base * {adjustment_factor_expr('fx_shock', OWN_MEMBER)}",
    "adsrev": "mau * arpu * fx * (1e6 / 12)",
}
GEO_TOTALS = {"total_mau_m": "sum(mau)", "ads_revenue": "sum(adsrev)"}

HEADCOUNT_MULTIPLIERS_COLUMN = "headcount_growth_mult"
PAY_SHARES = {
    f"{line}_share": f"coalesce(map_from_entries(allocation)['{line}'], 0)"
    for line in COST_LINES
}
FUNCTION_DRIVERS = {
    "headcount": f"start_headcount * staff_index * {adjustment_factor_expr('hiring_overrun', OWN_MEMBER)}",
    "cash_comp": "headcount * (annual_pay / 12)",
    "sbc": "cash_comp * sbc_rate",
}
FUNCTION_TOTALS = {
    "headcount_total": "sum(headcount)",
    "sbc": "sum(sbc)",
    **{f"{line}_pay": f"sum(cash_comp * {line}_share)" for line in COST_LINES},
}

# Maps each member column prefix in the wide table to its driver.
GEO_COLUMNS = {prefix: prefix for prefix in GEO_PREFIXES}
FUNCTION_COLUMNS = {"hc": "headcount", "comp": "cash_comp"}

# Entity-level drivers, which build on the member totals.
ENTITY_DRIVERS = {
    **drivers.MARKET_RAMP,
    **drivers.UNIT_ECONOMICS,
    **drivers.SUBSCRIPTION_REVENUE,
    **drivers.VARIABLE_COSTS,
    **drivers.CAPITAL_SPENDING,
}


@dataclass(frozen=True)
class ScenarioParams:
    """Resolved scenario parameters that are constant across all ``months``. ``rows`` has one row per scenario.

    ``shocks`` maps any member or entity driver to a multiplier expression. ``tasks`` is the minimum number of
    partitions for the entity-scenario pairs.
    """

    rows: DataFrame
    months: int
    shocks: Mapping[str, str] = field(default_factory=dict)
    tasks: int = 1

    def tracks(self, df: DataFrame) -> DataFrame:
        """Cross join entity-keyed rows with the scenarios and repartition by entity and scenario."""
        return repartition_evenly(
            cross_join_entities(df, self.rows), ENTITY_SCENARIO_KEY, self.tasks
        )

    def spine(
        self, entity_scenarios: DataFrame, /, **figures: Balance | str
    ) -> DataFrame:
        """Expand ``entity_scenarios`` to monthly rows with the effective parameters and the scanned ``figures``."""
        return drivers.build_month_spine(entity_scenarios, self.months, **figures)

    def grow(
        self, months: DataFrame, keys: Sequence[str], /, **yearly_rates: str
    ) -> DataFrame:
        """Add a cumulative growth index (base 1) for each of ``yearly_rates``, per series identified by ``keys``."""
        return derive(
            months,
            **{
                name: constant_growth_expr("1", rate, 12)
                for name, rate in yearly_rates.items()
            },
        )

    def project(self, months: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
        """Add the driver columns defined by ``formulas``, with shocks applied."""
        return drivers.with_shocked_columns(months, formulas, self.shocks)


class ScheduledParams(ScenarioParams):
    """Time-varying scenario parameters, stored by month in each scenario row's ``schedule`` array."""

    def spine(
        self, entity_scenarios: DataFrame, /, **figures: Balance | str
    ) -> DataFrame:
        return drivers.with_calendar(
            scan_packed(entity_scenarios, "schedule", **figures)
        )

    def grow(
        self, months: DataFrame, keys: Sequence[str], /, **yearly_rates: str
    ) -> DataFrame:
        return with_cumulative_growth(months, keys, **yearly_rates)


def build_static_params(
    scenarios: DataFrame, months: int = PLAN_MONTHS
) -> ScenarioParams:
    """Build constant scenario parameters from a scenario library."""
    return ScenarioParams(
        resolve_params(scenarios, HEADCOUNT_MULTIPLIERS_COLUMN), months
    )


def hiring_multiplier_expr(function_code: str) -> str:
    """Return SQL for the scenario's headcount growth multiplier for the function in column ``function_code``."""
    index_expr = f"int(array_position({HEADCOUNT_MULTIPLIERS_COLUMN}.function_code, {function_code})) - 1"
    return f"coalesce(get({HEADCOUNT_MULTIPLIERS_COLUMN}, {index_expr}).factor, 1)"


def build_geo_plan(
    entities: DataFrame, geos: DataFrame, adjustments: DataFrame, params: ScenarioParams
) -> DataFrame:
    """Project ``GEO_DRIVERS`` for each entity, geo, scenario and planning month."""
    adjusted = apply_member_adjustments(
        geos, "geo", adjustments, ("demand_miss", "fx_shock"), params.months
    )
    months = _build_member_months(entities, adjusted, params)
    rate = drivers.price_rate("arpu_growth")
    return params.project(
        params.grow(months, (*ENTITY_SCENARIO_KEY, "geo"), price_index=rate),
        GEO_DRIVERS,
    )


def build_function_plan(
    entities: DataFrame,
    functions: DataFrame,
    adjustments: DataFrame,
    params: ScenarioParams,
) -> DataFrame:
    """Project ``FUNCTION_DRIVERS`` for each entity, function, scenario and planning month."""
    with_pay_shares = derive(functions, **PAY_SHARES)
    adjusted = apply_member_adjustments(
        with_pay_shares,
        "function_code",
        adjustments,
        ("hiring_overrun",),
        params.months,
    )
    months = _build_member_months(entities, adjusted, params)
    rate = drivers.hiring_rate(
        "headcount_growth", hiring_multiplier_expr("function_code")
    )
    return params.project(
        params.grow(months, (*ENTITY_SCENARIO_KEY, "function_code"), staff_index=rate),
        FUNCTION_DRIVERS,
    )


def aggregate_monthly_totals(
    member_months: DataFrame, sums: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``sums`` across members into one ``totals`` array per entity and scenario, indexed by planning month."""
    monthly = summarize(member_months, (*ENTITY_SCENARIO_KEY, "plan_month"), **sums)
    return summarize(
        monthly,
        ENTITY_SCENARIO_KEY,
        totals=f"sort_array(collect_list(struct(plan_month, {', '.join(sums)})))",
    )


def build_entity_months(
    entities: DataFrame,
    adjustments: DataFrame,
    params: ScenarioParams,
    /,
    **totals: DataFrame,
) -> DataFrame:
    """Build monthly rows per entity and scenario, with customer counts and a column for each aggregate in ``totals``.

    ``totals`` come from ``aggregate_monthly_totals``. With no matching members, totals are 0 and member columns null.
    """
    entity_scenarios = params.tracks(
        apply_adjustments(
            entities, adjustments.filter("kind = 'cloud_upside'"), params.months
        )
    )
    total_exprs = {}
    for array_col, totals_df in totals.items():
        entity_scenarios = entity_scenarios.join(
            totals_df.withColumnRenamed("totals", array_col),
            list(ENTITY_SCENARIO_KEY),
            "left",
        )
        for name in totals_df.schema["totals"].dataType.elementType.names[1:]:
            total_exprs[name] = (
                f"coalesce({array_col}[plan_month].{name}, {'NULL' if MEMBER_COLUMN_PATTERN.fullmatch(name) else 0})"
            )
    customer_formulas = drivers.apply_shock_factors(
        drivers.CUSTOMER_ROLLFORWARD, params.shocks
    )
    return derive(
        params.spine(
            with_defaults(entity_scenarios, drivers.VENTURE_DEFAULTS),
            **customer_formulas,
        ),
        **total_exprs,
    )


def build_operating_months(
    assumptions: Assumptions,
    params: ScenarioParams,
    geo_sums: Mapping[str, str] = GEO_TOTALS,
    function_sums: Mapping[str, str] = FUNCTION_TOTALS,
    /,
    **totals: DataFrame,
) -> DataFrame:
    """Return ``build_entity_months`` rows with the geo and function totals, any other ``totals``, and all drivers."""
    entities = assumptions.entity_assumptions
    adjustments = assumptions.plan_adjustments
    geo_totals = aggregate_monthly_totals(
        build_geo_plan(entities, assumptions.geo_assumptions, adjustments, params),
        geo_sums,
    )
    function_totals = aggregate_monthly_totals(
        build_function_plan(
            entities, assumptions.function_assumptions, adjustments, params
        ),
        function_sums,
    )
    months = build_entity_months(
        with_default_policies(entities),
        adjustments,
        params,
        geos=geo_totals,
        functions=function_totals,
        **totals,
    )
    return params.project(months, ENTITY_DRIVERS)


def member_plan(
    assumptions: Assumptions,
    params: ScenarioParams,
    measures: Sequence[str] = TOTAL_MEASURES,
) -> DataFrame:
    """Project ``measures`` per entity, scenario and ``plan_month`` from all geos and functions, declared or not.

    ``measures`` may include any member column of the wide table, such as ``adsrev_mena``.
    """
    geo_sums = GEO_TOTALS | _build_pivot_exprs(measures, "geo", GEO_COLUMNS)
    function_sums = FUNCTION_TOTALS | _build_pivot_exprs(
        measures, "function_code", FUNCTION_COLUMNS
    )
    return project_statements(
        build_operating_months(assumptions, params, geo_sums, function_sums), measures
    )


def find_undeclared_members(assumptions: Assumptions) -> DataFrame:
    """Return the member ``code`` and column ``prefixes`` for each assumptions row whose member is undeclared."""

    def select_undeclared(
        df: DataFrame,
        code: str,
        declared_codes: Sequence[str],
        columns: Mapping[str, str],
    ) -> DataFrame:
        prefixes_expr = f"array({', '.join(map(quoted, columns))}) AS prefixes"
        return df.filter(f"NOT {in_list_expr(code, declared_codes)}").selectExpr(
            f"{code} AS code", prefixes_expr
        )

    geos = select_undeclared(assumptions.geo_assumptions, "geo", GEOS, GEO_COLUMNS)
    return geos.union(
        select_undeclared(
            assumptions.function_assumptions,
            "function_code",
            FUNCTIONS,
            FUNCTION_COLUMNS,
        )
    )


def build_complete_plan(
    assumptions: Assumptions,
    scenarios: DataFrame,
    months: int = PLAN_MONTHS,
    measures: Sequence[str] | None = None,
    by_entity: bool = False,
) -> DataFrame:
    """Build a ``three_statement_plan`` covering every geo and function in the assumptions.

    Totals include all members. Unless ``measures`` is given, undeclared members also get wide-table columns if their
    codes contain only lowercase letters, digits and underscores. More than ``MAX_FURTHER_COLUMNS`` such columns raises
    ``ValueError``. If all members are declared, the plan is computed in wide format, which needs fewer joins and
    supports ``by_entity``.
    """
    undeclared_members = find_undeclared_members(assumptions)
    if undeclared_members.isEmpty():
        return three_statement_plan(
            assumptions, scenarios, months, None, measures or PLAN_MEASURES, by_entity
        )
    measures = measures or (*PLAN_MEASURES, *_get_member_columns(undeclared_members))
    params = replace(
        build_static_params(scenarios, months),
        tasks=assumptions.tasks(scenarios, months),
    )
    return member_plan(assumptions, params, measures).drop("plan_month")


def _get_member_columns(further: DataFrame) -> list[str]:
    valid_members = further.filter("code != '' AND code NOT RLIKE '[^a-z0-9_]'")
    columns = valid_members.selectExpr(
        "explode(transform(prefixes, prefix -> prefix || '_' || code))"
    ).distinct()
    names = sorted(name for (name,) in columns.take(MAX_FURTHER_COLUMNS + 1))
    if len(names) > MAX_FURTHER_COLUMNS:
        raise ValueError(
            "Too many geos and functions for a wide table; member_plan takes any number"
        )
    return names


def _build_member_months(
    entities: DataFrame, members: DataFrame, params: ScenarioParams
) -> DataFrame:
    """Expand each member to one row per scenario and planning month, using its entity's calendar."""
    return params.spine(
        params.tracks(
            members.join(
                entities.select(*ENTITY_KEY, "start_year", "seasonality"),
                list(ENTITY_KEY),
            )
        )
    )


def _build_pivot_exprs(
    measures: Sequence[str], code: str, columns: Mapping[str, str]
) -> dict[str, str]:
    """Build a pivot aggregate for each member column in ``measures`` whose prefix is in ``columns``."""
    return {
        match[
            0
        ]: f"max({columns[match['prefix']]}) FILTER (WHERE {code} = {quoted(match['member'])})"
        for match in map(MEMBER_COLUMN_PATTERN.fullmatch, measures)
        if match and match["prefix"] in columns
    }
