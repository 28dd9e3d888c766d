"""Financial close job: builds and writes reconciled monthly statements from raw ledger entries."""

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import summarize
from ledgerloom.operators import ledger
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.vocabulary import (
    BALANCE_MEASURES,
    CASH_FLOW_MEASURES,
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
    PL_MEASURES,
    REVENUE_MEASURES,
)

ACCOUNT_TOTALS = "account_totals"
REJECTED_ENTRIES = "quarantine/entries"
NON_CASH_ITEMS = (
    "depreciation",
    "sbc",
    "receivable_change",
    "payable_change",
    "deferred_change",
)
STATEMENT_COLUMNS = {
    "income_statement": (
        *REVENUE_MEASURES,
        *(measure for measure in PL_MEASURES if measure != "capex"),
    ),
    "balance_sheet": (*BALANCE_MEASURES, "balance_check"),
    "cash_flow": ("net_income", *NON_CASH_ITEMS, "capex", *CASH_FLOW_MEASURES),
}


def load_ledger(output: OutputFolder, entries: DataFrame) -> DataFrame:
    """Quarantine invalid entries, write the account totals and read the totals back.

    Downstream steps use the stored totals, so no later step or retry rescans the raw entries.
    """
    tables = {
        ACCOUNT_TOTALS: ledger.account_totals(entries),
        REJECTED_ENTRIES: ledger.rejected_entries(entries),
    }
    return output.write_all(tables)[ACCOUNT_TOTALS]


def close_books(
    output: OutputFolder, entries: DataFrame, assumptions_df: DataFrame
) -> DataFrame:
    """Write the three statements for entities with valid entries and assumptions, and return each entity's status."""
    with output.step("close"):
        totals_df = load_ledger(output, entries)
        statements_df = ledger.build_ledger_statements(totals_df, assumptions_df)
        stored_tables = output.write_all(
            {
                name: statements_df.selectExpr(*ENTITY_MONTH_KEY, *columns)
                for name, columns in STATEMENT_COLUMNS.items()
            }
        )
    return _build_close_status(
        totals_df, stored_tables["income_statement"], stored_tables["balance_sheet"]
    )


def _build_close_status(
    totals_df: DataFrame, income_df: DataFrame, balance_sheet_df: DataFrame
) -> DataFrame:
    entry_counts_df = summarize(
        totals_df,
        ENTITY_KEY,
        accepted="sum(if(account IS NULL, 0, entries))",
        rejected="sum(if(account IS NULL, entries, 0))",
        repeated="sum(repeats)",
    )
    sum_exprs = {
        measure: f"sum({measure})"
        for measure in ("revenue", "operating_income", "net_income")
    }
    income_totals_df = summarize(
        income_df, ENTITY_KEY, months="int(count(*))", **sum_exprs
    )
    closing_balances_df = summarize(
        balance_sheet_df,
        ENTITY_KEY,
        closing_cash="max_by(cash, month_start)",
        closing_assets="max_by(total_assets, month_start)",
        closing_equity="max_by(total_equity, month_start)",
        ties="max(abs(balance_check)) < 1",
    )
    summary_df = entry_counts_df.join(income_totals_df, list(ENTITY_KEY), "left").join(
        closing_balances_df, list(ENTITY_KEY), "left"
    )
    status_expr = "CASE WHEN accepted = 0 THEN 'no_entries' WHEN months IS NULL THEN 'no_assumptions' ELSE 'closed' END"
    return summary_df.selectExpr(
        *ENTITY_KEY, f"{status_expr} AS status", "* EXCEPT (entity_id)"
    )
