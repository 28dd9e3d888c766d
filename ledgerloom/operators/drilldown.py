"""Drill-down of the consolidated variance against plan at total, group and member level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ledgerloom.functions.formulas import derive, quoted
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.variance import BRIDGES, Bridge, bridge_members, member_months
from ledgerloom.vocabulary import ACTUAL, BASE_PLAN, ENTITY_QUARTER_KEY

# Grouping ID of (bridge, quarter, group_name, member) -> (level name, node expression).
ROLLUP_LEVELS = {
    0b00: ("member", "member"),
    0b01: ("group", "group_name"),
    0b11: ("total", "'all'"),
}


def group_variance_drilldown(
    monthly: DataFrame,
    code_lists: DataFrame,
    bridges: Sequence[Bridge] = BRIDGES,
    actual: str = ACTUAL,
    plan: str = BASE_PLAN,
) -> DataFrame:
    """Apply ``roll_up_bridges`` to the members and groups defined in ``code_lists``, scanning ``monthly`` once."""
    when_clauses = " ".join(
        f"WHEN {quoted(bridge.code_list)} THEN {quoted(bridge.name)}"
        for bridge in bridges
    )
    hierarchy = code_lists.selectExpr(
        f"CASE list_name {when_clauses} END AS bridge", "code AS member", "group_name"
    )
    # Only members with columns can have rows, so the table's schema bounds the broadcast size.
    lookup = hierarchy.filter(
        col("member").isin(
            [member for bridge in bridges for member in bridge.members(monthly)]
        )
    )
    variances = bridge_members(
        member_months(monthly, bridges), bridges, ("bridge", "member"), actual, plan
    )
    return roll_up_bridges(variances.join(broadcast(lookup), ["bridge", "member"]))


def roll_up_bridges(df: DataFrame) -> DataFrame:
    """Sum bridge rows over all entities per ``bridge`` and quarter, for each ``member``, ``group_name`` and in total.

    Totals are sums of member-level effects, never recomputed from aggregated inputs. ``level`` comes from the grouping
    ID, so a null member is not mistaken for a total; members without a group fall under "". ``entities`` counts the
    contributing entities. Only each entity's first row in a node is counted, which makes the count additive and
    avoids a distinct count at every level.
    """
    group_keys = ("bridge", "quarter", "group_name", "member")
    amount_columns = [
        name for name in df.columns if name not in (*ENTITY_QUARTER_KEY, *group_keys)
    ]
    window = Timeline((*ENTITY_QUARTER_KEY, "bridge"), "group_name, member")
    flagged = derive(
        df.fillna({"group_name": ""}),
        first_in_member="true",
        first_in_group=f"NOT group_name <=> {window.previous('group_name')}",
        first_in_total=f"{window.position()} = 1",
    )

    def build_level_case(exprs: Sequence[str]) -> str:
        return f"CASE grouping_id() {' '.join(f'WHEN {id_} THEN {expr}' for id_, expr in zip(ROLLUP_LEVELS, exprs))} END"

    levels, node_exprs = zip(*ROLLUP_LEVELS.values())
    agg_exprs = {
        "level": build_level_case([quoted(level) for level in levels]),
        "node": build_level_case(node_exprs),
        "entities": build_level_case(
            [f"count_if(first_in_{level})" for level in levels]
        ),
        **{column: f"sum({column})" for column in amount_columns},
    }
    grouped = flagged.groupingSets(
        [group_keys, group_keys[:3], group_keys[:2]], *group_keys
    )
    return grouped.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    ).drop(*group_keys[2:])
