"""Actual vs. plan analysis: monthly alignment, variance bridges and P&L variances.

Bridges use long format, with one row per member, so the query plan is the same for any number of geos or functions.
Reviews use wide format, with one row per entity and quarter, and compute bridges, totals and line variances as column
expressions. Both need one scan, one shuffle and no join, and infer members from the monthly table's column names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    array_expr,
    array_sum,
    derive,
    quoted,
    record,
    summarize,
)
from ledgerloom.operators.monthly import (
    partition_and_sort_months,
    get_member_codes,
    track_slice,
    unpivot_members,
    add_missing_measures,
    with_quarter,
)
from ledgerloom.vocabulary import (
    ACTUAL,
    BASE_PLAN,
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
    ENTITY_QUARTER_KEY,
    GEO_PREFIXES,
    SCENARIO_MONTH_KEY,
    SCENARIO_QUARTER_KEY,
)

# Line items in the P&L comparison, in statement order.
PL_LINES = (
    "revenue",
    "cogs",
    "gross_profit",
    "rnd_expense",
    "snm_expense",
    "gna_expense",
    "operating_income",
    "net_income",
)
HEADLINE_LINES = ("revenue", "operating_income", "net_income")
HAS_BOTH_TRACKS = "actual IS NOT NULL AND plan IS NOT NULL"


@dataclass(frozen=True)
class Bridge:
    """A variance decomposition, per dimension member, of an amount that is the product of several factors.

    Effects are computed by sequential substitution: each factor is changed from plan to actual in order. Factors are
    quarterly averages, so the effects are then scaled to add up to the variance of the summed amount.

    ``amount`` and ``averaged`` are column names in long format and column prefixes in wide format. ``factors`` maps
    each effect name to its factor's SQL template, where ``{track}`` is ``actual`` or ``plan`` and ``{suffix}`` is the
    member suffix appended to every column.
    """

    name: str
    code_list: str
    member_column: str
    amount: str
    averaged: Sequence[str]
    factors: Mapping[str, str]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input column names: ``amount`` followed by ``averaged``."""
        return (self.amount, *self.averaged)

    def members(self, monthly: DataFrame) -> list[str]:
        """Return the member codes that have an amount column in the wide table, in column order."""
        return get_member_codes(monthly, [self.amount])

    def aggregates(self, suffix: str = "") -> dict[str, str]:
        """Build aggregate expressions that sum a member's amount and average its other inputs."""
        return {
            name + suffix: f"{'sum' if name == self.amount else 'avg'}({name}{suffix})"
            for name in self.inputs
        }

    def moves(self, suffix: str = "", **labels: str) -> str:
        """Build a struct of ``labels`` and a member's amounts and unscaled effects; null if both amounts are null."""
        actual_factors = [
            factor.format(track="actual", suffix=suffix)
            for factor in self.factors.values()
        ]
        plan_factors = [
            factor.format(track="plan", suffix=suffix)
            for factor in self.factors.values()
        ]
        amount_column = self.amount + suffix
        effects_struct = record(
            **labels,
            plan=f"coalesce(plan.{amount_column}, 0)",
            actual=f"coalesce(actual.{amount_column}, 0)",
            **{
                effect: " * ".join(
                    [
                        *actual_factors[:i],
                        f"({actual_factors[i]} - {plan_factors[i]})",
                        *plan_factors[i + 1 :],
                    ]
                )
                for i, effect in enumerate(self.factors)
            },
        )
        return f"if(coalesce(actual.{amount_column}, plan.{amount_column}) IS NULL, NULL, {effects_struct})"

    def explained(self, struct_name: str) -> dict[str, str]:
        """Build expressions for the amounts, variance, scaled effects and residual from a ``moves`` struct."""
        variance = f"({struct_name}.actual - {struct_name}.plan)"
        scale = f"try_divide({variance}, {' + '.join(f'{struct_name}.{effect}' for effect in self.factors)} + 1e-9)"
        effects = {
            effect: f"coalesce({struct_name}.{effect} * {scale}, nvl2({struct_name}, 0, NULL))"
            for effect in self.factors
        }
        residual = _round_half_even(
            f"{variance} - ({' + '.join(effects.values())})", places=0
        )
        amounts = {
            "plan": f"{struct_name}.plan",
            "actual": f"{struct_name}.actual",
            "variance": variance,
        }
        return {**amounts, **effects, "residual": residual}

    def rows(self, members: Sequence[str]) -> str:
        """Build an array of bridge structs from a wide quarterly row, one per member with an actual or plan amount."""
        effects_array = array_expr(
            self.moves(f"_{member}", member=quoted(member)) for member in members
        )
        row_struct = record(
            **{self.member_column: "item.member"}, **self.explained("item")
        )
        return f"transform(filter({effects_array}, item -> item IS NOT NULL), item -> {row_struct})"


REVENUE_BRIDGE = Bridge(
    name="revenue",
    code_list="geo",
    member_column="geo",
    amount="adsrev",
    averaged=("mau", "arpu", "fx"),
    factors={
        "volume_effect": "{track}.mau{suffix}",
        "price_effect": "{track}.arpu{suffix}",
        "fx_effect": "{track}.fx{suffix}",
    },
)
COMP_BRIDGE = Bridge(
    name="pay",
    code_list="function",
    member_column="function_code",
    amount="comp",
    averaged=("hc",),
    factors={
        "headcount_effect": "{track}.hc{suffix}",
        "rate_effect": "(coalesce({track}.comp{suffix}, 0) / greatest({track}.hc{suffix}, 1))",
    },
)
BRIDGES = (REVENUE_BRIDGE, COMP_BRIDGE)


def pair_scenarios(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], actual: str, plan: str
) -> DataFrame:
    """Pivot two scenarios into ``actual`` and ``plan`` structs, grouped by ``keys``. A missing side is null."""
    first_struct_expr = f"first(struct({', '.join(measures)}))"
    return summarize(
        track_slice(df, [actual, plan]),
        keys,
        actual=f"{first_struct_expr} FILTER (WHERE scenario = {quoted(actual)})",
        plan=f"{first_struct_expr} FILTER (WHERE scenario = {quoted(plan)})",
    )


def align_tracks(
    monthly: DataFrame, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Align actual and plan MAU, ARPU, FX rate and ads revenue for each month and geo present in either scenario."""
    column_templates = {
        f"{prefix}_{side}": f"{side}.{prefix}_{{}}"
        for prefix in GEO_PREFIXES
        for side in ("actual", "plan")
    }
    geos = get_member_codes(monthly, GEO_PREFIXES)
    measures = [f"{prefix}_{geo}" for geo in geos for prefix in GEO_PREFIXES]
    paired = pair_scenarios(
        add_missing_measures(monthly, measures),
        ENTITY_MONTH_KEY,
        measures,
        actual,
        plan,
    )
    aligned = derive(
        unpivot_members(paired, ENTITY_MONTH_KEY, "geo", geos, **column_templates),
        in_actual="coalesce(mau_actual, arpu_actual, fx_actual, adsrev_actual) IS NOT NULL",
        in_plan="coalesce(mau_plan, arpu_plan, fx_plan, adsrev_plan) IS NOT NULL",
        presence="CASE WHEN in_actual AND in_plan THEN 'both' WHEN in_actual THEN 'actual_only' ELSE 'plan_only' END",
    )
    return aligned.filter("in_actual OR in_plan").select(
        *ENTITY_MONTH_KEY, "geo", "presence", *column_templates
    )


def member_months(monthly: DataFrame, bridges: Sequence[Bridge]) -> DataFrame:
    """Unpivot the wide table to one row per month, ``bridge`` and ``member``, partitioned by entity and sorted."""
    input_columns = list(
        dict.fromkeys(name for bridge in bridges for name in bridge.inputs)
    )
    monthly = _add_missing_inputs(monthly, bridges)
    member_structs = (
        record(
            bridge=quoted(bridge.name),
            member=quoted(member),
            **{
                name: f"{name}_{member}" if name in bridge.inputs else "double(NULL)"
                for name in input_columns
            },
        )
        for bridge in bridges
        for member in bridge.members(monthly)
    )
    return partition_and_sort_months(monthly, ENTITY_KEY).selectExpr(
        *SCENARIO_MONTH_KEY, f"inline({array_expr(member_structs)})"
    )


def bridge_members(
    df: DataFrame,
    bridges: Sequence[Bridge],
    member_columns: Sequence[str],
    actual: str = ACTUAL,
    plan: str = BASE_PLAN,
) -> DataFrame:
    """Compute the bridge for each member with an actual or plan amount, in quarters where its entity has both.

    ``df`` has one row per scenario, month and combination of ``member_columns``. Each row holds the inputs of one of
    the ``bridges``; the effects of the other bridges are null for that member.
    """
    agg_exprs = {
        name: expr for bridge in bridges for name, expr in bridge.aggregates().items()
    }
    quarterly = summarize(
        with_quarter(track_slice(df, [actual, plan])),
        (*SCENARIO_QUARTER_KEY, *member_columns),
        **agg_exprs,
    )
    paired = pair_scenarios(
        quarterly, (*ENTITY_QUARTER_KEY, *member_columns), list(agg_exprs), actual, plan
    )
    quarter_window = f"OVER (PARTITION BY {', '.join(ENTITY_QUARTER_KEY)})"
    flagged = derive(
        paired,
        both_tracks=f"count(actual) {quarter_window} > 0 AND count(plan) {quarter_window} > 0",
    )
    effect_structs = {f"{bridge.name}_moves": bridge.moves() for bridge in bridges}
    unscaled_effects = derive(flagged.filter("both_tracks"), **effect_structs).dropna(
        "all", subset=list(effect_structs)
    )

    bridge_exprs = [
        bridge.explained(name) for bridge, name in zip(bridges, effect_structs)
    ]
    effect_names = dict.fromkeys(
        effect for bridge in bridges for effect in bridge.factors
    )
    select_exprs = (
        f"coalesce({', '.join(exprs[name] for exprs in bridge_exprs if name in exprs)}) AS {name}"
        for name in ("plan", "actual", "variance", *effect_names, "residual")
    )
    return unscaled_effects.selectExpr(
        *ENTITY_QUARTER_KEY, *member_columns, *select_exprs
    )


def revenue_bridge(
    monthly: DataFrame, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Decompose ads revenue variance by geo into volume, price and FX effects, for quarters in both scenarios."""
    return _bridge_rows(monthly, REVENUE_BRIDGE, actual, plan)


def comp_bridge(
    monthly: DataFrame, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Decompose cash compensation variance by function into headcount and rate, for quarters in both scenarios."""
    return _bridge_rows(monthly, COMP_BRIDGE, actual, plan)


def pl_variance(
    monthly: DataFrame,
    actual: str = ACTUAL,
    plan: str = BASE_PLAN,
    lines: Sequence[str] = PL_LINES,
) -> DataFrame:
    """Compute P&L line variances to two decimals for quarters in either scenario, treating a missing side as 0."""
    quarterly = _pair_quarters(monthly, _line_sums(lines), actual, plan)
    return quarterly.selectExpr(*ENTITY_QUARTER_KEY, f"inline({_line_rows(lines)})")


def variance_review(
    monthly: DataFrame, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Return the totals of both bridges and the headline variances, for quarters present in both scenarios.

    The ``by_geo``, ``by_function`` and ``by_line`` arrays contain the breakdowns. ``ads_foots`` and ``comp_foots``
    indicate whether the effects reconcile to the total variance within one dollar.
    """
    return _with_review_columns(
        _pair_quarters(monthly, _line_sums(PL_LINES), actual, plan, BRIDGES).filter(
            HAS_BOTH_TRACKS
        ),
        monthly,
    )


def aggregate_actuals_with_review(
    monthly: DataFrame, metric_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute ``metric_exprs`` and the variance review for every quarter of actuals in a single aggregation.

    The ``variance_review`` columns are only meaningful where ``has_plan`` is true.
    """
    agg_exprs = _line_sums(PL_LINES) | {
        f"figure_{name}": expr for name, expr in metric_exprs.items()
    }
    quarterly = _pair_quarters(monthly, agg_exprs, ACTUAL, BASE_PLAN, BRIDGES).filter(
        "actual IS NOT NULL"
    )
    actual_exprs = {name: f"actual.figure_{name}" for name in metric_exprs}
    return _with_review_columns(
        derive(quarterly, has_plan="plan IS NOT NULL", **actual_exprs), monthly
    )


def with_contributors(quarterly: DataFrame) -> DataFrame:
    """Add the geos with the highest and lowest variance in ``by_geo``. Ties go to the geo declared first."""
    return derive(
        quarterly,
        best_variance="array_max(by_geo.variance)",
        best_geo="get(by_geo.geo, int(array_position(by_geo.variance, best_variance)) - 1)",
        worst_variance="array_min(by_geo.variance)",
        worst_geo="get(by_geo.geo, int(array_position(by_geo.variance, worst_variance)) - 1)",
    )


def top_contributors(
    monthly: DataFrame, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Return the geos with the highest and lowest ads revenue variance to plan, for quarters with any ads revenue."""
    geos = REVENUE_BRIDGE.members(monthly)
    quarterly = _pair_quarters(monthly, {}, actual, plan, [REVENUE_BRIDGE])
    ads_columns_sql = ", ".join(
        f"{side}.adsrev_{geo}" for side in ("actual", "plan") for geo in geos
    )
    comparable = quarterly.filter(
        f"{HAS_BOTH_TRACKS} AND coalesce({ads_columns_sql}) IS NOT NULL"
    )
    contributors = with_contributors(
        derive(comparable, by_geo=REVENUE_BRIDGE.rows(geos))
    )
    return contributors.select(
        *ENTITY_QUARTER_KEY, "best_geo", "best_variance", "worst_geo", "worst_variance"
    )


def _with_review_columns(quarterly: DataFrame, monthly: DataFrame) -> DataFrame:
    by_geo, by_function = (bridge.rows(bridge.members(monthly)) for bridge in BRIDGES)
    breakdown_exprs = {
        "by_geo": by_geo,
        "by_function": by_function,
        "by_line": _line_rows(PL_LINES),
    }
    return derive(
        derive(quarterly, **breakdown_exprs).drop("actual", "plan"),
        ads_plan=array_sum("by_geo.plan"),
        ads_actual=array_sum("by_geo.actual"),
        ads_variance=array_sum("by_geo.variance"),
        **{effect: array_sum(f"by_geo.{effect}") for effect in REVENUE_BRIDGE.factors},
        ads_foots="abs(volume_effect + price_effect + fx_effect - ads_variance) < 1",
        **{
            effect: array_sum(f"by_function.{effect}") for effect in COMP_BRIDGE.factors
        },
        comp_variance="headcount_effect + rate_effect",
        comp_foots=f"abs(comp_variance - {array_sum('by_function.variance')}) < 1",
        **{
            f"{line}_variance": f"by_line[{PL_LINES.index(line)}].variance"
            for line in HEADLINE_LINES
        },
    )


def _pair_quarters(
    monthly: DataFrame,
    agg_exprs: Mapping[str, str],
    actual: str,
    plan: str,
    bridges: Sequence[Bridge] = (),
) -> DataFrame:
    """Compute ``agg_exprs`` and all members' bridge inputs by quarter, pivoted into ``actual`` and ``plan`` structs."""
    for bridge in bridges:
        for member in bridge.members(monthly):
            agg_exprs = {**agg_exprs, **bridge.aggregates(f"_{member}")}
    partitioned = with_quarter(
        partition_and_sort_months(
            track_slice(_add_missing_inputs(monthly, bridges), [actual, plan]),
            ENTITY_KEY,
        )
    )
    return pair_scenarios(
        summarize(partitioned, SCENARIO_QUARTER_KEY, **agg_exprs),
        ENTITY_QUARTER_KEY,
        list(agg_exprs),
        actual,
        plan,
    )


def _add_missing_inputs(monthly: DataFrame, bridges: Sequence[Bridge]) -> DataFrame:
    """Add missing bridge input columns as nulls. A member with a missing input has its variance left unexplained."""
    required_columns = (
        f"{name}_{member}"
        for bridge in bridges
        for member in bridge.members(monthly)
        for name in bridge.inputs
    )
    return add_missing_measures(monthly, required_columns)


def _bridge_rows(
    monthly: DataFrame, bridge: Bridge, actual: str, plan: str
) -> DataFrame:
    unpivoted = member_months(monthly, [bridge]).withColumnRenamed(
        "member", bridge.member_column
    )
    return bridge_members(unpivoted, [bridge], [bridge.member_column], actual, plan)


def _line_sums(lines: Sequence[str]) -> dict[str, str]:
    return {line: f"sum({line})" for line in lines}


def _line_rows(lines: Sequence[str]) -> str:
    totals_array = array_expr(
        record(
            line=quoted(line),
            plan=f"coalesce(plan.{line}, 0)",
            actual=f"coalesce(actual.{line}, 0)",
        )
        for line in lines
    )
    row_struct = record(
        line="item.line",
        line_order="place + 1",
        plan=_round_half_even("item.plan"),
        actual=_round_half_even("item.actual"),
        variance=_round_half_even("item.actual - item.plan"),
        variance_pct=_round_half_even("try_divide(item.actual - item.plan, item.plan)"),
    )
    return f"transform({totals_array}, (item, place) -> {row_struct})"


def _round_half_even(expr: str, places: int = 2) -> str:
    """Build a SQL expression that rounds the scaled double half to even. Adding 0 normalizes negative zero."""
    return f"(rint(({expr}) * {10**places}) / {10**places} + 0D)"
