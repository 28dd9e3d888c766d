"""The three-statement model: linked income statement, cash flow statement and balance sheet.

The same logic applies to actuals (one series per entity) and projections (one per entity and scenario), so operators
that span months take the ``keys`` that identify a series. Input rows must be consecutive months with the
``STATEMENT_INPUTS`` columns.

Working capital, fixed assets, cash and equity each start from the prior month's closing balance. They are defined as
formulas for ``scan``, which rolls them forward in one pass, whether a series has 36 months or, due to a mistyped year,
90,000.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    null_safe_sum,
    array_expr,
    derive,
    quoted,
    record,
    summarize,
    with_defaults,
)
from ledgerloom.functions.scan import Balance, earlier, scan
from ledgerloom.functions.timeline import Timeline
from ledgerloom.vocabulary import COST_LINES, ENTITY_KEY, FUNCTIONS, REVENUE_STREAMS

# Default accounting policies, used where an entity does not specify its own.
POLICY_DEFAULTS = {
    "useful_life_months": 48,
    "dep_cogs_share": 0.70,
    "dso_days": 38.0,
    "dpo_days": 52.0,
    "deferred_pct": 0.55,
    "tax_rate": 0.16,
    "interest_rate": 0.035,
}

# Default shares for allocating stock-based compensation (SBC) to cost lines and shared costs to the frontier segment.
# A column of the same name in the entity assumptions overrides the default.
SHARE_DEFAULTS = {
    "sbc_rnd_share": 0.45,
    "sbc_snm_share": 0.25,
    "frontier_depreciation_share": 0.15,
    "frontier_rnd_share": 0.45,
    "frontier_snm_share": 0.10,
    "frontier_gna_share": 0.12,
}


def allocated_pay_exprs(function_codes: Sequence[str]) -> dict[str, str]:
    """Build SQL expressions allocating ``comp_<function>`` and ``comp_unassigned`` to cost lines, defaulting to G&A."""
    gna_exprs = {
        code: f"comp_{code} * coalesce(function_{code}.gna_expense, 1)"
        for code in function_codes
    }
    return {
        **{
            f"{line}_pay": null_safe_sum(
                f"comp_{code} * function_{code}.{line}" for code in function_codes
            )
            for line in ("cogs", "rnd_expense", "snm_expense")
        },
        "gna_expense_pay": null_safe_sum(
            {"unassigned": "comp_unassigned", **gna_exprs}.values()
        ),
    }


ALLOCATED_PAY = allocated_pay_exprs(FUNCTIONS)

# All costs except depreciation and SBC.
CASH_COSTS = (
    "infra_cost",
    "content_cost",
    "device_cost",
    *ALLOCATED_PAY,
    "marketing_spend",
)
STATEMENT_TERMS = ("opening_cash", "other_assets", *POLICY_DEFAULTS, *SHARE_DEFAULTS)
STATEMENT_INPUTS = (*REVENUE_STREAMS, *CASH_COSTS, "sbc", "capex", *STATEMENT_TERMS)

# Share of each cost pool allocated to each cost line. Cash compensation uses per-function allocations instead.
POOL_SHARES = {
    "infra_cost": {"cogs": "1"},
    "content_cost": {"cogs": "1"},
    "device_cost": {"cogs": "1"},
    "depreciation": {
        "cogs": "dep_cogs_share",
        "rnd_expense": "(1 - dep_cogs_share) / 2",
        "gna_expense": "(1 - dep_cogs_share) / 2",
    },
    "sbc": {
        "rnd_expense": "sbc_rnd_share",
        "snm_expense": "sbc_snm_share",
        "gna_expense": "(1 - sbc_snm_share - sbc_rnd_share)",
    },
    "marketing_spend": {"snm_expense": "1"},
}

# The frontier segment's allocation of the costs it shares with the platform segment.
FRONTIER_SHARED_COST = """frontier_depreciation_share * depreciation * dep_cogs_share + frontier_rnd_share * rnd_expense
    + frontier_snm_share * snm_expense + frontier_gna_share * gna_expense"""

DAYS_PER_MONTH = 30.4
OPENING_PAID_IN_SHARE = 0.6
BALANCE_TOTALS = {
    "total_assets": "cash + accounts_receivable + ppe_net + other_assets",
    "total_liabilities": "accounts_payable + deferred_revenue",
}
BALANCE_CHECK = "total_assets - (total_liabilities + total_equity)"

# Monthly inputs to the ``scan`` formulas below. These use codegen, whereas ``scan`` formulas are interpreted.
MONTHLY_TOTALS = {
    "revenue": " + ".join(REVENUE_STREAMS),
    "cash_costs": " + ".join(CASH_COSTS),
    "income_before_depreciation": f"{' + '.join(REVENUE_STREAMS)} - ({' + '.join(CASH_COSTS)} + sbc)",
    "monthly_interest": "interest_rate / 12",
}

# Working capital balances derived from payment terms, and their monthly changes.
WORKING_CAPITAL = {
    "accounts_receivable": Balance("0", f"revenue * dso_days / {DAYS_PER_MONTH}"),
    "accounts_payable": Balance("0", f"cash_costs * dpo_days / {DAYS_PER_MONTH}"),
    "deferred_revenue": Balance("0", "cloud_revenue * deferred_pct * 3"),
    "receivable_change": "accounts_receivable - prior_accounts_receivable",
    "payable_change": "accounts_payable - prior_accounts_payable",
    "deferred_change": "deferred_revenue - prior_deferred_revenue",
}

# Capex is depreciated straight-line from the month of purchase and retired at the end of its useful life.
FIXED_ASSETS = {
    "capex_so_far": Balance("0", "prior_capex_so_far + capex"),
    "capex_retired": Balance(
        "0",
        f"prior_capex_retired + coalesce({earlier('capex', 'useful_life_months')}, 0)",
    ),
    "depreciation": "(capex_so_far - capex_retired) / useful_life_months",
    "ppe_net": Balance("0", "prior_ppe_net + capex - depreciation"),
}

# Interest accrues on the prior month's cash and feeds back into cash. Tax applies only in profitable months.
CASH_FLOW = {
    "interest_income": "prior_cash * monthly_interest",
    "pretax_income": "income_before_depreciation - depreciation + interest_income",
    "tax": "tax_rate * greatest(pretax_income, 0)",
    "net_income": "pretax_income - tax",
    "cfo": "net_income + (depreciation + sbc - receivable_change + payable_change + deferred_change)",
    "cfi": "0 - capex",
    "cff": "0D",
    "net_change_in_cash": "cfo + cfi + cff",
    "cash": Balance("opening_cash", "prior_cash + net_change_in_cash"),
}

# Equity has no opening balance, so it starts at the first month's net assets. Only SBC and net income change it later.
EQUITY = {
    **BALANCE_TOTALS,
    "net_assets": "total_assets - total_liabilities",
    "paid_in_capital": Balance(
        "NULL",
        f"coalesce(prior_paid_in_capital + sbc, {OPENING_PAID_IN_SHARE} * net_assets)",
    ),
    "retained_earnings": Balance(
        "NULL",
        f"coalesce(prior_retained_earnings + net_income, (1 - {OPENING_PAID_IN_SHARE}) * net_assets)",
    ),
    "total_equity": "paid_in_capital + retained_earnings",
    "balance_check": BALANCE_CHECK,
}


def with_functions(
    entities: DataFrame,
    function_assumptions: DataFrame,
    function_codes: Sequence[str] = FUNCTIONS,
) -> DataFrame:
    """Add a ``function_<code>`` struct per function with its staffing assumptions and cost line allocation shares."""
    assumptions_struct = record(
        **{
            column: column
            for column in ("start_headcount", "headcount_growth", "sbc_rate")
        },
        monthly_pay="annual_pay / 12",
        **{
            line: f"coalesce(map_from_entries(allocation)['{line}'], 0)"
            for line in COST_LINES
        },
    )
    pivot_exprs = {
        f"function_{code}": f"first({assumptions_struct}) FILTER (WHERE function_code = '{code}')"
        for code in function_codes
    }
    return entities.join(
        summarize(function_assumptions, ENTITY_KEY, **pivot_exprs),
        list(ENTITY_KEY),
        "left",
    )


def with_default_policies(entity_assumptions: DataFrame) -> DataFrame:
    """Fill missing accounting policies and allocation shares with their defaults."""
    return with_defaults(entity_assumptions, POLICY_DEFAULTS | SHARE_DEFAULTS)


def entity_terms(
    entity_assumptions: DataFrame, function_assumptions: DataFrame
) -> DataFrame:
    """Combine entity and function assumptions into one row per entity, filling missing policies with defaults."""
    return with_functions(
        with_default_policies(entity_assumptions), function_assumptions
    )


def depreciation_schedule(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``depreciation`` and ``ppe_net``."""
    return scan(months, Timeline(keys), **FIXED_ASSETS)


def allocate_costs(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate cash compensation, depreciation, SBC and marketing, returning one row per month and cost line."""
    cost_pools = {
        "depreciation": "depreciation",
        "sbc": "sbc",
        "marketing": "marketing_spend",
    }
    lines_expr = array_expr(
        record(
            pl_line=quoted(line),
            pay=f"{line}_pay",
            **{
                name: _allocated_cost_expr(line, [pool])
                for name, pool in cost_pools.items()
            },
        )
        for line in COST_LINES
    )
    allocated = months.selectExpr(*keys, "month_start", f"inline({lines_expr})")
    return derive(allocated, total="pay + depreciation + sbc + marketing")


def income_statement(months: DataFrame) -> DataFrame:
    """Add the line items from ``revenue`` through ``operating_income``. Requires a ``depreciation`` column."""
    cost_exprs = {
        line: f"{line}_pay + {_allocated_cost_expr(line, POOL_SHARES)}"
        for line in COST_LINES
    }
    return derive(
        months,
        revenue=" + ".join(REVENUE_STREAMS),
        cogs=cost_exprs["cogs"],
        gross_profit="revenue - cogs",
        rnd_expense=cost_exprs["rnd_expense"],
        snm_expense=cost_exprs["snm_expense"],
        gna_expense=cost_exprs["gna_expense"],
        opex="rnd_expense + snm_expense + gna_expense",
        operating_income="gross_profit - opex",
    )


def segment_income(months: DataFrame) -> DataFrame:
    """Split revenue and operating income between devices (the frontier segment) and the rest (the platform)."""
    return derive(
        months,
        frontier_revenue="device_revenue",
        platform_revenue="revenue - device_revenue",
        frontier_operating_income=f"device_revenue - device_cost - ({FRONTIER_SHARED_COST})",
        platform_operating_income="operating_income - frontier_operating_income",
    )


def working_capital(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add receivables, payables and deferred revenue from the payment terms, and their monthly changes."""
    return scan(derive(months, **MONTHLY_TOTALS), Timeline(keys), **WORKING_CAPITAL)


def cash_rollforward(
    months: DataFrame, keys: Sequence[str], /, **figures: Balance | str
) -> DataFrame:
    """Add working capital, fixed assets, interest, tax, net income, the cash flow statement and closing ``cash``.

    Additional ``figures`` are rolled forward in the same pass and override default formulas of the same name.
    """
    default_formulas = WORKING_CAPITAL | FIXED_ASSETS | CASH_FLOW
    return scan(
        derive(months, **MONTHLY_TOTALS), Timeline(keys), **default_formulas | figures
    )


def balance_sheet(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``cash_rollforward`` columns, balance sheet totals and ``balance_check`` (net assets minus equity).

    Equity is rolled forward independently of assets, so a ``balance_check`` near 0 shows that the statements reconcile.
    """
    return cash_rollforward(months, keys, **EQUITY)


def three_statements(
    months: DataFrame, keys: Sequence[str], with_equity: bool = True
) -> DataFrame:
    """Add all three statements and the segment split. Omit the ``EQUITY`` columns if ``with_equity`` is false."""
    balances = (
        balance_sheet(months, keys) if with_equity else cash_rollforward(months, keys)
    )
    return segment_income(income_statement(balances))


def _allocated_cost_expr(line: str, cost_pools: Iterable[str]) -> str:
    """Build a SQL expression for the total allocated to a cost line from the given cost pools."""
    return (
        " + ".join(
            f"{pool} * {POOL_SHARES[pool][line]}"
            for pool in cost_pools
            if line in POOL_SHARES[pool]
        )
        or "0D"
    )
