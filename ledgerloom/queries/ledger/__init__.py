"""Monthly financial statements built from booked ledger entries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import close
from ledgerloom.jobs.allocation import (
    JOURNAL,
    load_ledger_cost_pools,
    close_by_allocation,
    write_allocation,
)
from ledgerloom.operators import allocation, ledger, retention, statements
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.vocabulary import (
    BALANCE_MEASURES,
    CASH_FLOW_MEASURES,
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
)


def ledger_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact, gap-filled monthly account totals per entity. Invalid entries are quarantined."""
    totals = close.load_ledger(
        OutputFolder(spark, output_dir), read_table(spark, data_dir, "ledger_entries")
    )
    return ledger.ledger_monthly(totals).select(
        *ENTITY_MONTH_KEY, "entries", *ledger.LEDGER_ACCOUNTS
    )


def depreciation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked capex, its straight-line depreciation and net fixed assets by month."""
    entries, entities = read_tables(
        spark, data_dir, "ledger_entries", "entity_assumptions"
    )
    monthly = ledger.monthly_ledger_with_terms(
        ledger.account_totals(entries), entities.fillna(statements.POLICY_DEFAULTS)
    )
    schedule = statements.depreciation_schedule(
        monthly.select(*ENTITY_MONTH_KEY, "capex", "useful_life_months"), ENTITY_KEY
    )
    return schedule.select(*ENTITY_MONTH_KEY, "capex", "depreciation", "ppe_net")


def allocate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate booked payroll, depreciation, stock-based compensation and marketing to the four cost lines."""
    return statements.allocate_costs(
        _build_operating_statements(spark, data_dir), ENTITY_KEY
    )


def allocation_journal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pools_path: str | None = None,
    weights_path: str | None = None,
) -> DataFrame:
    """Allocate each cost pool to its cost lines and write the journal, line totals and unbalanced pools.

    Optional Parquet inputs: ``pools_path`` adds cost pools and ``weights_path`` overrides the policy weights.
    """
    entries, entities, weights = _load_allocation_inputs(spark, data_dir, weights_path)
    output = OutputFolder(spark, output_dir)
    pools = load_ledger_cost_pools(output, entries, entities)
    if pools_path:
        pools = pools.union(
            spark.read.parquet(pools_path).select(*allocation.POOL_COLUMNS)
        )
    return write_allocation(output, pools, weights)[JOURNAL]


def allocated_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pools_path: str | None = None,
    weights_path: str | None = None,
    lines_path: str | None = None,
) -> DataFrame:
    """Build the three monthly statements with all costs from the allocation journal, which is written alongside them.

    Optional Parquet inputs: ``pools_path`` adds cost pools, ``weights_path`` overrides the policy weights, and
    ``lines_path`` maps each additional ``pl_line`` to the ``statement_line`` it is reported under.
    """
    inputs = _load_allocation_inputs(spark, data_dir, weights_path)
    pools, line_groups = (
        spark.read.parquet(path) if path else None for path in (pools_path, lines_path)
    )
    return close_by_allocation(
        OutputFolder(spark, output_dir), *inputs, pools, line_groups
    )


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's monthly income statement, down to operating income."""
    line_items = (
        "revenue",
        "cogs",
        "gross_profit",
        "rnd_expense",
        "snm_expense",
        "gna_expense",
        "opex",
        "operating_income",
    )
    return _build_operating_statements(spark, data_dir).select(
        *ENTITY_MONTH_KEY, *line_items
    )


def segment_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and operating income for the platform and frontier segments."""
    line_items = (
        "platform_revenue",
        "frontier_revenue",
        "platform_operating_income",
        "frontier_operating_income",
    )
    return statements.segment_income(
        _build_operating_statements(spark, data_dir)
    ).select(*ENTITY_MONTH_KEY, *line_items)


def working_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive receivables, payables, deferred revenue and their monthly changes from payment terms."""
    monthly = statements.working_capital(
        _load_statement_inputs(spark, data_dir), ENTITY_KEY
    )
    return monthly.select(*ENTITY_MONTH_KEY, *statements.WORKING_CAPITAL)


def cash_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly interest, tax, net income, the cash flow statement and closing cash."""
    line_items = ("interest_income", "tax", "net_income", *CASH_FLOW_MEASURES, "cash")
    return _build_statements(spark, data_dir).select(*ENTITY_MONTH_KEY, *line_items)


def balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly balance sheets with a balance check, rolling equity forward from income and stock compensation."""
    return _build_statements(spark, data_dir).select(
        *ENTITY_MONTH_KEY, *BALANCE_MEASURES, "balance_check"
    )


def ledger_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close the books: validate the ledger, write the three statements, and report the outcome for each entity."""
    return close.close_books(
        OutputFolder(spark, output_dir), *_load_entries_and_terms(spark, data_dir)
    )


def billed_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of subscription customers per year, by entity and for the whole group."""
    return ledger.billed_customers(read_table(spark, data_dir, "ledger_entries"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge quarterly subscription billings year over year by new customers, expansion, contraction and churn."""
    return retention.customer_retention(read_table(spark, data_dir, "ledger_entries"))


def _load_allocation_inputs(
    spark: SparkSession, data_dir: str, weights_path: str | None
) -> tuple[DataFrame, ...]:
    tables = ("ledger_entries", "entity_assumptions", "function_assumptions")
    entries, entities, functions = read_tables(spark, data_dir, *tables)
    weights = allocation.policy_weights(entities, functions)
    if weights_path:
        weights = allocation.override_weights(weights, spark.read.parquet(weights_path))
    return entries, entities, weights


def _load_entries_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries, *assumptions = read_tables(
        spark, data_dir, "ledger_entries", "entity_assumptions", "function_assumptions"
    )
    return entries, statements.entity_terms(*assumptions)


def _load_statement_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    entries, terms = _load_entries_and_terms(spark, data_dir)
    return ledger.statement_inputs(ledger.account_totals(entries), terms)


def _build_operating_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.income_statement(
        statements.depreciation_schedule(
            _load_statement_inputs(spark, data_dir), ENTITY_KEY
        )
    )


def _build_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    entries, terms = _load_entries_and_terms(spark, data_dir)
    return ledger.build_ledger_statements(ledger.account_totals(entries), terms)
