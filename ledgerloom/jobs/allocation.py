"""Monthly cost allocation job: writes the pool-to-cost-line journal, totals per line and unallocated amounts."""

from pyspark.sql import DataFrame

from ledgerloom.operators import allocated_books, allocation, ledger
from ledgerloom.sources.outputs import WRITING, OutputFolder
from ledgerloom.vocabulary import BALANCE_MEASURES, CASH_FLOW_MEASURES, ENTITY_MONTH_KEY

FUNCTION_TOTALS = "function_totals"
JOURNAL = "allocation_journal"
LINE_TOTALS = "cost_line_totals"
UNBALANCED_POOLS = "unbalanced_pools"
STATEMENTS = "allocated_statements"
STATEMENT_MEASURES = (
    *(
        "revenue",
        "cogs",
        "gross_profit",
        "rnd_expense",
        "snm_expense",
        "gna_expense",
        "opex",
        "operating_income",
    ),
    *(
        "platform_revenue",
        "frontier_revenue",
        "platform_operating_income",
        "frontier_operating_income",
    ),
    *("interest_income", "tax", "net_income", *CASH_FLOW_MEASURES),
    *(*BALANCE_MEASURES, "balance_check", "unallocated"),
)


def load_ledger_cost_pools(
    output: OutputFolder, entries: DataFrame, assumptions_df: DataFrame
) -> DataFrame:
    """Return the ledger's cost pools. Function totals are written first, so the raw entries are scanned only once."""
    return allocation.ledger_pools(
        output.write(FUNCTION_TOTALS, ledger.function_totals(entries)), assumptions_df
    )


def write_allocation(
    output: OutputFolder, pools_df: DataFrame, weights_df: DataFrame
) -> dict[str, DataFrame]:
    """Write the journal, then the line totals and unbalanced pools derived from it, and read all three back.

    Statements built from an earlier journal are invalidated and cannot be read until they are rebuilt.
    """
    if output.was_started(STATEMENTS):
        output.record(STATEMENTS, WRITING)
    with output.step("allocation"):
        journal_df = output.write(JOURNAL, allocation.allocate(pools_df, weights_df))
        reports = {
            LINE_TOTALS: allocation.line_totals(journal_df),
            UNBALANCED_POOLS: allocation.unbalanced_pools(journal_df),
        }
        return {JOURNAL: journal_df, **output.write_all(reports)}


def close_by_allocation(
    output: OutputFolder,
    entries: DataFrame,
    assumptions_df: DataFrame,
    weights_df: DataFrame,
    extra_pools_df: DataFrame | None = None,
    line_groups_df: DataFrame | None = None,
) -> DataFrame:
    """Write the allocation and the statements derived from its journal, and read the statements back.

    An entity's statements span its first to last month with an entry or extra pool. Raw entries are scanned once.
    """
    totals_df = output.write(FUNCTION_TOTALS, ledger.function_totals(entries))
    if extra_pools_df is None:
        pools_df = allocation.ledger_pools(totals_df, assumptions_df)
    else:
        extra_pools_df = allocated_books.assign_pool_months(extra_pools_df)
        totals_df = allocated_books.pad_pool_months(totals_df, extra_pools_df)
        pools_df = allocation.ledger_pools(totals_df, assumptions_df).union(
            extra_pools_df
        )
    journal_df = write_allocation(output, pools_df, weights_df)[JOURNAL]
    statements_df = allocated_books.allocated_statements(
        totals_df, assumptions_df, journal_df, line_groups_df
    )
    return output.write(
        STATEMENTS, statements_df.select(*ENTITY_MONTH_KEY, *STATEMENT_MEASURES)
    )
