"""Convert dated adjustment events into monthly multipliers for each entity's drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product

from ledgerloom.functions.formulas import derive, in_list_expr, record, summarize
from ledgerloom.vocabulary import ENTITY_KEY, FUNCTIONS, GEOS, PLAN_MONTHS

# Valid member codes for each event kind. Subscription events always apply to the whole entity.
KIND_MEMBERS = {
    "demand_miss": GEOS,
    "fx_shock": GEOS,
    "hiring_overrun": FUNCTIONS,
    "cloud_upside": ("all",),
}
PERSISTENT_KINDS = ("demand_miss", "hiring_overrun")
# Placeholder for the current row's member in long-format data (one row per member).
OWN_MEMBER = "own"
DRIVER_KEY = (*ENTITY_KEY, "kind", "member_code")
PLANNED_MONTH = "add_months(make_date(start_year, 1, 1), plan_month)"


def adjustment_factors(adjustments: DataFrame, months: int = PLAN_MONTHS) -> DataFrame:
    """Return the monthly ``factor`` and active event count (``in_force``) for each driver that has events.

    Price and headcount events stay active from their month onward; FX and subscription events last one month.
    """
    return _build_schedules(_filter_applicable(adjustments), months).selectExpr(
        *DRIVER_KEY, "inline_outer(schedule)"
    )


def adjustment_notes(
    adjustments: DataFrame, entities: DataFrame, months: int = PLAN_MONTHS
) -> DataFrame:
    """Concatenate the event notes for each entity and planning month, ordered by adjustment ID.

    Each event is reported only in its own month, even if it is not applicable; ``applied_count`` counts those that are.
    ``month_start`` is null for an entity without assumptions.
    """
    with_notes = adjustments.filter(
        f"plan_month BETWEEN 0 AND {months - 1} AND note != ''"
    )
    events = with_notes.selectExpr(
        "adjustment_id",
        *ENTITY_KEY,
        "plan_month",
        "note",
        f"{_is_applicable()} AS applied",
    ).distinct()
    monthly_notes = summarize(
        events,
        (*ENTITY_KEY, "plan_month"),
        event_notes="array_join(sort_array(collect_list(struct(adjustment_id, note))).note, '; ')",
        note_count="int(count(*))",
        applied_count="int(count_if(applied))",
    )
    return monthly_notes.join(
        entities.select(*ENTITY_KEY, "start_year"), list(ENTITY_KEY), "left"
    ).selectExpr(
        *ENTITY_KEY,
        "plan_month",
        f"{PLANNED_MONTH} AS month_start",
        "event_notes",
        "note_count",
        "applied_count",
    )


def apply_adjustments(
    entities: DataFrame, adjustments: DataFrame, months: int = PLAN_MONTHS
) -> DataFrame:
    """Add a monthly factor array per adjusted driver to each entity row, for use by ``adjustment_factor_expr``."""
    factor_exprs = {
        f"{kind}_{member}": f"first(schedule.factor) FILTER (WHERE kind = '{kind}' AND member_code = '{member}')"
        for kind, members in KIND_MEMBERS.items()
        for member in members
    }
    return entities.join(
        summarize(
            _build_schedules(_filter_applicable(adjustments), months),
            ENTITY_KEY,
            **factor_exprs,
        ),
        list(ENTITY_KEY),
        "left",
    )


def apply_member_adjustments(
    members: DataFrame,
    code_col: str,
    adjustments: DataFrame,
    kinds: Sequence[str],
    months: int = PLAN_MONTHS,
) -> DataFrame:
    """Add monthly factors for ``kinds`` to each member row, for use by ``adjustment_factor_expr(kind, OWN_MEMBER)``.

    An event applies if its member code matches ``code_col``, whether or not that member is declared.
    """
    events = adjustments.filter(
        f"magnitude IS NOT NULL AND {in_list_expr('kind', kinds)}"
    )
    factor_exprs = {
        f"{kind}_{OWN_MEMBER}": f"first(schedule.factor) FILTER (WHERE kind = '{kind}')"
        for kind in kinds
    }
    member_factors = summarize(
        _build_schedules(events, months), (*ENTITY_KEY, "member_code"), **factor_exprs
    )
    return members.join(
        member_factors.withColumnRenamed("member_code", code_col),
        [*ENTITY_KEY, code_col],
        "left",
    )


def adjustment_factor_expr(kind: str, member: str = "all") -> str:
    """Return SQL for a driver's multiplier in the row's ``plan_month``, on the output of ``apply_adjustments``."""
    return f"coalesce({kind}_{member}[plan_month], 1)"


def _is_applicable() -> str:
    """Return a SQL predicate matching events that have a magnitude and reference a known driver."""
    is_known_driver = " OR ".join(
        f"kind = '{kind}' AND {in_list_expr('member_code', codes)}"
        for kind, codes in KIND_MEMBERS.items()
    )
    return f"(magnitude IS NOT NULL AND (kind = 'cloud_upside' OR {is_known_driver}))"


def _filter_applicable(adjustments: DataFrame) -> DataFrame:
    return derive(
        adjustments.filter(_is_applicable()),
        member_code="if(kind = 'cloud_upside', 'all', member_code)",
    )


def _build_schedules(adjustments: DataFrame, months: int) -> DataFrame:
    """Build one schedule row per adjusted driver. Pre-aggregating by month caps each array at ``months`` elements."""
    in_horizon = adjustments.filter(f"plan_month BETWEEN 0 AND {months - 1}")
    events = in_horizon.select("adjustment_id", *DRIVER_KEY, "plan_month", "magnitude")
    monthly_factors = (
        events.distinct()
        .groupBy(*DRIVER_KEY, "plan_month")
        .agg(
            product(expr("1 + magnitude")).alias("factor"),
            expr("int(count(*)) AS events"),
        )
    )
    driver_events = summarize(
        monthly_factors.repartition(*ENTITY_KEY),
        DRIVER_KEY,
        dated="sort_array(collect_list(struct(plan_month, factor, events)))",
    )
    active_events_expr = f"filter(dated, e -> e.plan_month = t OR e.plan_month < t AND {in_list_expr('kind', PERSISTENT_KINDS)})"
    initial_expr = record(plan_month="t", factor="1D", in_force="0")
    merge_expr = record(
        plan_month="t",
        factor="so_far.factor * e.factor",
        in_force="so_far.in_force + e.events",
    )
    month_expr = (
        f"aggregate({active_events_expr}, {initial_expr}, (so_far, e) -> {merge_expr})"
    )
    return derive(
        driver_events,
        schedule=f"transform(sequence(0, {months - 1}), t -> {month_expr})",
    )
