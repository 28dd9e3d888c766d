"""Allocate cost pools to cost lines using a weights table. Adding a pool or line requires no code changes.

*Pools* have a ``pool_amount`` per entity, month and ``pool``. *Weights* have a ``weight`` per ``pool`` and ``pl_line``.
They are either entity-specific or, with a null ``entity_id``, the default for entities with no weights for that pool.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    array_expr,
    array_sum,
    derive,
    identifier,
    in_list_expr,
    quoted,
    record,
    summarize,
)
from ledgerloom.operators.ledger import monthly_ledger_with_terms
from ledgerloom.operators.statements import (
    POOL_SHARES,
    depreciation_schedule,
    with_default_policies,
)
from ledgerloom.vocabulary import ENTITY_KEY, ENTITY_MONTH_KEY

POOL_COLUMNS = (*ENTITY_MONTH_KEY, "pool", "pool_amount")
WEIGHT_COLUMNS = (*ENTITY_KEY, "pool", "pl_line", "weight")
ENTITY_POOL = (*ENTITY_KEY, "pool")
PAY_POOL = "'pay:' || function_code"
UNALLOCATED = "unallocated"
WEIGHT_TOLERANCE = 1e-9


def allocate(
    pools: DataFrame, weights: DataFrame, keys: Sequence[str] = ENTITY_MONTH_KEY
) -> DataFrame:
    """Build the allocation journal: one ``amount`` per entity, month, pool and line with a non-zero weight.

    Weights are never rescaled. Any difference between a pool's ``weight_total`` and 1 goes to the "unallocated" line,
    so allocations always sum to the pool amount. Duplicate pools and duplicate weights are summed. Pools with a null
    amount and weights with a null weight or line are ignored. Pass ``keys``, which must include the entity, to change
    the journal's grain.
    """
    amounts = summarize(
        pools.filter("pool_amount IS NOT NULL"),
        (*keys, "pool"),
        pool_amount="sum(pool_amount)",
    )
    valid_weights = weights.filter(
        f"weight IS NOT NULL AND pl_line != {quoted(UNALLOCATED)}"
    )
    line_weights = summarize(
        valid_weights, (*ENTITY_POOL, "pl_line"), weight="double(sum(weight))"
    )
    # Collect each pool's weights into a small array, so the join has no fan-out and lines explode after the last shuffle.
    splits = summarize(
        line_weights,
        ENTITY_POOL,
        split="sort_array(collect_list(struct(pl_line, weight)))",
    )
    default_splits = splits.filter("entity_id IS NULL").selectExpr(
        "pool", "split AS common_split"
    )
    weighted = derive(
        amounts.join(default_splits, "pool", "left").join(
            splits, list(ENTITY_POOL), "left"
        ),
        shares="coalesce(split, common_split, array())",
        weight_total=array_sum("shares.weight"),
        rest=f"if(abs(1 - weight_total) > {WEIGHT_TOLERANCE}, 1 - weight_total, 0)",
    )
    shares = (
        f"array_append(shares, {record(pl_line=quoted(UNALLOCATED), weight='rest')})"
    )
    journal = weighted.selectExpr(
        *keys, "pool", "pool_amount", "weight_total", f"inline({shares})"
    )
    return journal.filter("weight != 0").selectExpr(
        *keys,
        "pool",
        "pl_line",
        "double(pool_amount) AS pool_amount",
        "weight",
        "weight_total",
        "pool_amount * weight + 0D AS amount",
    )


def unbalanced_pools(journal: DataFrame) -> DataFrame:
    """Return each entity's pools whose weights do not sum to 1, with their month range and ``unallocated`` amount."""
    return summarize(
        journal.filter(f"pl_line = {quoted(UNALLOCATED)}"),
        (*ENTITY_POOL, "weight_total"),
        first_month="min(month_start)",
        last_month="max(month_start)",
        pool_amount="sum(pool_amount)",
        unallocated="sum(amount)",
    )


def line_totals(journal: DataFrame, lines: Sequence[str] | None = None) -> DataFrame:
    """Pivot the journal to one row per entity and month, with a column per cost line.

    Without ``lines``, Spark infers the pivot values and fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    totals = (
        journal.groupBy(*ENTITY_MONTH_KEY)
        .pivot("pl_line", lines and list(lines))
        .sum("amount")
    )
    line_columns = map(identifier, totals.columns[len(ENTITY_MONTH_KEY) :])
    return totals.selectExpr(
        *ENTITY_MONTH_KEY, *(f"coalesce({name}, 0) AS {name}" for name in line_columns)
    )


def ledger_pools(totals: DataFrame, entity_assumptions: DataFrame) -> DataFrame:
    """Build cost pools from the ledger's ``function_totals`` for entities that have assumptions.

    There is one pool per cost account, one for depreciation and one for each function's pay, e.g. "pay:research".
    """
    monthly = monthly_ledger_with_terms(
        totals, with_default_policies(entity_assumptions)
    )
    schedule = depreciation_schedule(
        monthly.select(*ENTITY_MONTH_KEY, "capex", "useful_life_months"), ENTITY_KEY
    )
    costs = totals.filter(in_list_expr("account", (*POOL_SHARES, "cash_comp"))).join(
        entity_assumptions, list(ENTITY_KEY), "semi"
    )
    pools = costs.selectExpr(
        *ENTITY_MONTH_KEY,
        "coalesce('pay:' || paid_function, account)",
        "double(amount)",
    )
    return pools.union(
        schedule.selectExpr(*ENTITY_MONTH_KEY, "'depreciation'", "depreciation")
    ).toDF(*POOL_COLUMNS)


def policy_weights(
    entity_assumptions: DataFrame, function_assumptions: DataFrame
) -> DataFrame:
    """Return the weights used by the income statement: each entity's ``POOL_SHARES`` and per-function allocations."""
    shares = array_expr(
        record(pool=quoted(pool), pl_line=quoted(line), weight=f"double({share})")
        for pool, by_line in POOL_SHARES.items()
        for line, share in by_line.items()
    )
    pay_weights = function_assumptions.selectExpr(
        *ENTITY_KEY, PAY_POOL, "inline(allocation)"
    )
    return (
        with_default_policies(entity_assumptions)
        .selectExpr(*ENTITY_KEY, f"inline({shares})")
        .union(pay_weights)
    )


def override_weights(weights: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace all weights for each entity and pool in ``overrides``. A null ``entity_id`` applies to every entity."""
    global_pools = overrides.filter("entity_id IS NULL").select("pool")
    unchanged = weights.join(global_pools, "pool", "left_anti").join(
        overrides, list(ENTITY_POOL), "left_anti"
    )
    return unchanged.unionByName(overrides.select(*WEIGHT_COLUMNS))
