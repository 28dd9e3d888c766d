"""Build the three linked financial statements with all costs sourced from an allocation journal.

Pools, weights and cost lines are data-driven. An additional pool lowers income, tax and cash and raises payables, and
changing weights moves costs between income statement lines. The balance sheet balances in both cases.

The journal may contain custom cost lines, such as "facilities". A *line groups* table maps each custom ``pl_line`` to
the ``statement_line`` it is reported under.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, in_list_expr, quoted, summarize
from ledgerloom.functions.scan import scan
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators import statements
from ledgerloom.operators.allocation import POOL_COLUMNS, UNALLOCATED
from ledgerloom.operators.ledger import monthly_ledger_with_terms
from ledgerloom.vocabulary import (
    COST_LINES,
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
    REVENUE_STREAMS,
)

OVERHEAD = "gna_expense"
# Every other pool is paid in cash, on the entity's payment terms.
NON_CASH_POOLS = ("depreciation", "sbc")

TOTALS = {
    "revenue": statements.MONTHLY_TOTALS["revenue"],
    "monthly_interest": statements.MONTHLY_TOTALS["monthly_interest"],
    "income_before_depreciation": "revenue - (cash_costs + sbc)",
}
PROFITS = {
    "gross_profit": "revenue - cogs",
    "opex": "rnd_expense + snm_expense + gna_expense",
    "operating_income": "gross_profit - opex",
}
# The journal already includes depreciation, so fixed assets need no separate schedule.
BALANCES = {
    **statements.WORKING_CAPITAL,
    "ppe_net": statements.FIXED_ASSETS["ppe_net"],
    **statements.CASH_FLOW,
    **statements.EQUITY,
}


def assign_pool_months(pools: DataFrame, *extra_cols: str) -> DataFrame:
    """Truncate the dates of additional pools to the month, dropping null amounts and retaining ``extra_cols``.

    An amount with a null entity or date raises an error. So does additional depreciation, which would be counted twice.
    """
    month_expr = """CASE
        WHEN entity_id IS NULL OR month_start IS NULL
            THEN raise_error('A cost of pool ' || coalesce(pool, 'null') || ' has no entity or no month')
        WHEN pool = 'depreciation' THEN raise_error('Depreciation follows from capital spending, and cannot be added')
        ELSE trunc(month_start, 'month')
    END"""
    return derive(
        pools.select(*POOL_COLUMNS, *extra_cols).filter("pool_amount IS NOT NULL"),
        month_start=month_expr,
    )


def pad_pool_months(totals: DataFrame, pools: DataFrame) -> DataFrame:
    """Append an empty row to ``totals`` for each entity and month in ``pools``, so the statements cover them all."""
    padding = pools.selectExpr(
        *ENTITY_MONTH_KEY, "'capex' AS account", "0L AS entries"
    ).distinct()
    return totals.unionByName(padding, allowMissingColumns=True)


def with_statement_lines(
    journal: DataFrame, line_groups: DataFrame | None = None
) -> DataFrame:
    """Add ``statement_line`` from ``line_groups``, defaulting to ``pl_line`` for standard lines and overhead otherwise.

    Duplicate mappings and those containing nulls are ignored. An error is raised if a line maps to multiple groups or
    to a group that is not an income statement cost line.
    """
    default_line = (
        f"if({in_list_expr('pl_line', COST_LINES)}, pl_line, {quoted(OVERHEAD)})"
    )
    if line_groups is None:
        return derive(journal, statement_line=default_line)
    is_valid = f"min(statement_line) = max(statement_line) AND {in_list_expr('min(statement_line)', COST_LINES)}"
    error_expr = f"raise_error('Cost line ' || pl_line || ' must belong to exactly one of {', '.join(COST_LINES)}')"
    mappings = line_groups.select("pl_line", "statement_line").dropna()
    groups = summarize(
        mappings,
        ["pl_line"],
        statement_line=f"if({is_valid}, min(statement_line), {error_expr})",
    )
    return derive(
        journal.join(groups, "pl_line", "left"),
        statement_line=f"coalesce(statement_line, {default_line})",
    )


def monthly_costs(
    journal: DataFrame,
    line_groups: DataFrame | None = None,
    keys: Sequence[str] = ENTITY_MONTH_KEY,
) -> DataFrame:
    """Aggregate each entity's monthly costs by statement line and payment type. Null means no matching costs."""
    cost_filters = {
        **{line: f"statement_line = {quoted(line)}" for line in COST_LINES},
        **{pool: f"pool = {quoted(pool)}" for pool in (*NON_CASH_POOLS, "device_cost")},
        "cash_costs": f"({in_list_expr('pool', NON_CASH_POOLS)}) IS NOT TRUE",
        "unallocated": f"pl_line = {quoted(UNALLOCATED)}",
    }
    return summarize(
        with_statement_lines(journal, line_groups),
        keys,
        **{
            name: f"sum(amount) FILTER (WHERE {condition})"
            for name, condition in cost_filters.items()
        },
        dep_cogs_share="sum(weight) FILTER (WHERE pool = 'depreciation' AND statement_line = 'cogs')",
    )


def allocated_statements(
    totals: DataFrame,
    entity_assumptions: DataFrame,
    journal: DataFrame,
    line_groups: DataFrame | None = None,
) -> DataFrame:
    """Build monthly statements and segment results for entities that have assumptions.

    Ledger ``totals`` supply revenue and capex, and must cover the journal's months (see ``pad_pool_months``). Any
    ``unallocated`` amount is reported and still expensed: as overhead, unless ``line_groups`` maps it elsewhere.
    """
    terms = statements.with_default_policies(entity_assumptions).select(
        *ENTITY_KEY, *statements.STATEMENT_TERMS
    )
    terms = terms.drop("dep_cogs_share", "useful_life_months")
    ledger = monthly_ledger_with_terms(totals, terms).select(
        *terms.columns, "month_start", *REVENUE_STREAMS, "capex"
    )
    costs = monthly_costs(journal, line_groups)
    monthly = ledger.join(costs, list(ENTITY_MONTH_KEY), "left").fillna(
        0, costs.columns[len(ENTITY_MONTH_KEY) :]
    )
    return statements.segment_income(
        scan(derive(monthly, **TOTALS, **PROFITS), Timeline(ENTITY_KEY), **BALANCES)
    )
