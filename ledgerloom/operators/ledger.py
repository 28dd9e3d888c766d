"""Aggregate raw ledger entries into monthly account totals.

The ledger is by far the largest table, and may be heavily skewed toward one entity or one duplicated entry. Rows are
therefore only shuffled by aggregations, which combine them map-side first: once by entry to deduplicate, once by
account. Nothing is partitioned by entity until it has been reduced to a few rows per month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.formulas import (
    array_expr,
    derive,
    in_list_expr,
    quoted,
    summarize,
)
from ledgerloom.functions.periods import month_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.statements import (
    ALLOCATED_PAY,
    STATEMENT_INPUTS,
    three_statements,
)
from ledgerloom.vocabulary import (
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
    FUNCTIONS,
    REVENUE_STREAMS,
)

LEDGER_ACCOUNTS = (
    *REVENUE_STREAMS,
    "infra_cost",
    "content_cost",
    "device_cost",
    "cash_comp",
    "sbc",
    "marketing_spend",
    "capex",
)
MONEY_TYPE = "decimal(28,2)"

# Monthly ledger column -> predicate selecting the account totals summed into it.
MONTHLY_AMOUNTS = {
    **{account: f"account = '{account}'" for account in LEDGER_ACCOUNTS},
    **{f"comp_{function}": f"paid_function = '{function}'" for function in FUNCTIONS},
    "comp_unassigned": "account = 'cash_comp' AND paid_function IS NULL",
}

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def classify_entries(entries: DataFrame) -> DataFrame:
    """Add each entry's normalized ``account``, ``month_start`` and rejection ``reason`` (null if it is valid)."""
    return derive(
        entries,
        account="lower(trim(account_code))",
        month_start="trunc(posting_date, 'month')",
        reason=f"""CASE
            WHEN posting_date IS NULL THEN 'null_date'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN account_code IS NULL THEN 'null_account'
            WHEN NOT {in_list_expr("account", LEDGER_ACCOUNTS)} THEN 'unknown_account'
        END""",
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return deduplicated invalid entries with their rejection ``reason``. The large ``memo`` column is not read."""
    df = entries.drop("memo")
    return (
        classify_entries(df)
        .filter("reason IS NOT NULL")
        .select(*df.columns, "reason")
        .distinct()
    )


def account_totals(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and compute exact totals per entity, month, account and paid function.

    The ``entries`` column counts distinct entries and ``repeats`` counts their duplicates. An entity's invalid entries
    are counted in one row with a null month, account and amount, so the counts reconcile to the ledger's row count.
    """
    accounts = array_expr(map(quoted, LEDGER_ACCOUNTS))
    functions = array_expr(map(quoted, FUNCTIONS))
    # Encode codes as array positions to keep rows small and fixed-width through the two large shuffles.
    column_exprs = {
        "month_start": "month_start",
        "amount": "amount",
        "account_place": f"array_position({accounts}, account)",
        "function_place": f"if(account = 'cash_comp', array_position({functions}, coalesce(function_code, '')), 0)",
    }
    encoded = classify_entries(entries).selectExpr(
        "entry_id",
        *ENTITY_KEY,
        *(
            f"if(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )
    totals = summarize(
        summarize(encoded, encoded.columns, copies="count(*)"),
        (*ENTITY_MONTH_KEY, "account_place", "function_place"),
        amount="sum(amount)",
        entries="count(*)",
        repeats="sum(copies - 1)",
    )
    return totals.selectExpr(
        *ENTITY_MONTH_KEY,
        f"get({accounts}, int(account_place) - 1) AS account",
        f"get({functions}, int(function_place) - 1) AS paid_function",
        "amount",
        "entries",
        "repeats",
    )


def function_totals(entries: DataFrame) -> DataFrame:
    """Aggregate like ``account_totals``, but over valid entries only.

    Cash compensation is grouped by its raw function code, even an unknown one, or under "" if the code is null.
    """
    paid_function = (
        "if(account = 'cash_comp', coalesce(function_code, ''), NULL) AS paid_function"
    )
    valid_entries = classify_entries(entries).filter("reason IS NULL")
    deduplicated = valid_entries.selectExpr(
        "entry_id", *ENTITY_MONTH_KEY, "account", paid_function, "amount"
    ).distinct()
    return summarize(
        deduplicated,
        (*ENTITY_MONTH_KEY, "account", "paid_function"),
        amount="sum(amount)",
        entries="count(*)",
    )


def ledger_monthly(totals: DataFrame) -> DataFrame:
    """Pivot account totals to one row per entity and month, zero-filling gaps between its first and last month."""
    valid_totals = totals.filter("account IS NOT NULL").repartition(*ENTITY_KEY)
    sum_exprs = {
        column: f"sum(amount) FILTER (WHERE {predicate})"
        for column, predicate in MONTHLY_AMOUNTS.items()
    }
    pivoted = summarize(
        valid_totals, ENTITY_MONTH_KEY, entries="sum(entries)", **sum_exprs
    )

    month_index = month_number("month_start")
    gap_months = f"coalesce(lead({month_index}) {Timeline(ENTITY_KEY).over()} - {month_index} - 1, 0)"
    gap_filled = derive(
        derive(pivoted, empty_months=gap_months),
        later="explode(sequence(0, empty_months))",
    )
    return gap_filled.selectExpr(
        *ENTITY_KEY,
        "add_months(month_start, later) AS month_start",
        "if(later = 0, entries, 0) AS entries",
        *(
            f"cast(if(later = 0, coalesce({column}, 0), 0) AS {MONEY_TYPE}) AS {column}"
            for column in MONTHLY_AMOUNTS
        ),
    )


def monthly_ledger_with_terms(totals: DataFrame, terms: DataFrame) -> DataFrame:
    """Cast monthly ledger amounts to double and join each entity's ``terms``. Entities without terms are dropped."""
    cast_exprs = (f"double({column}) AS {column}" for column in MONTHLY_AMOUNTS)
    return (
        ledger_monthly(totals)
        .selectExpr(*ENTITY_MONTH_KEY, *cast_exprs)
        .join(terms, list(ENTITY_KEY))
    )


def statement_inputs(totals: DataFrame, terms: DataFrame) -> DataFrame:
    """Derive the monthly financial statement inputs from account totals and ``entity_terms``."""
    return derive(monthly_ledger_with_terms(totals, terms), **ALLOCATED_PAY).selectExpr(
        *ENTITY_MONTH_KEY, *STATEMENT_INPUTS
    )


def build_ledger_statements(totals: DataFrame, terms: DataFrame) -> DataFrame:
    """Build the three monthly financial statements from account totals and ``entity_terms``."""
    return three_statements(statement_inputs(totals, terms), ENTITY_KEY)


def subscription_billings(entries: DataFrame) -> DataFrame:
    """Return deduplicated subscription revenue entries with a non-null date, amount and customer."""
    return (
        classify_entries(entries)
        .filter("account = 'cloud_revenue'")
        .select("entry_id", *ENTITY_KEY, "posting_date", "customer_id", "amount")
        .dropna()
        .distinct()
    )


def billed_customers(entries: DataFrame) -> DataFrame:
    """Compute subscription billings and approximate distinct customers per entity and year, plus a group-wide count.

    The group-wide count uses a separate sketch, since one customer may be billed by several entities.
    """
    billings = derive(subscription_billings(entries), year="year(posting_date)")
    customer_count = (
        f"hll_sketch_estimate(hll_sketch_agg(customer_id, {SKETCH_PRECISION}))"
    )
    yearly = summarize(
        billings,
        (*ENTITY_KEY, "year"),
        entries="count(*)",
        billed="sum(amount)",
        customers=customer_count,
    )
    # The group-wide aggregate has one row per calendar year, so it is safe to broadcast.
    with_group = yearly.join(
        broadcast(summarize(billings, ["year"], group_customers=customer_count)), "year"
    )
    return with_group.selectExpr(
        *yearly.columns,
        "group_customers",
        "double(billed) / customers AS revenue_per_customer",
    )
