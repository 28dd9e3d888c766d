"""Count violations of the warehouse's uniqueness, not-null and foreign-key constraints, which Parquet cannot enforce.

Each table is scanned once. Violation counts are computed while the rows are aggregated by entity, and only the
aggregated rows are joined to the reference tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, summarize
from ledgerloom.operators.star import ACCOUNTS
from ledgerloom.vocabulary import (
    ACTUAL,
    BASE_PLAN,
    ENTITY_KEY,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
)

LEDGER_NOT_NULL_RULES = {
    "null_date": "posting_date",
    "null_account": "account_code",
    "null_amount": "amount",
}


def audit_submissions(
    submissions: DataFrame, entity_assumptions: DataFrame, scenario_library: DataFrame
) -> DataFrame:
    """Count violations in the monthly submissions. Except for duplicate checks, only the latest versions count."""
    null_count_expr = " + ".join(f"int({account} IS NULL)" for account in ACCOUNTS)
    df = submissions.selectExpr(
        "submission_id", *SCENARIO_MONTH_KEY, f"{null_count_expr} AS null_cells"
    )
    monthly_counts = summarize(
        summarize(df, df.columns, copies="count(*)"),
        SCENARIO_MONTH_KEY,
        repeats="sum(copies - 1)",
        restatements="count(*) - 1",
        null_cells="max_by(null_cells, submission_id)",
    )
    sum_exprs = {
        column: f"sum({column})" for column in ("repeats", "restatements", "null_cells")
    }
    counts = summarize(
        monthly_counts, ENTITY_SCENARIO_KEY, row_count="count(*)", **sum_exprs
    )
    counts = _mark_known(
        _mark_known(counts, entity_assumptions, "entity_id"),
        scenario_library,
        "scenario",
    )
    unknown_scenario = (
        f"known_scenario IS NULL AND scenario NOT IN ('{ACTUAL}', '{BASE_PLAN}')"
    )
    rules = {
        "repeated_row": "repeats",
        "repeated_key": "restatements",
        "unknown_scenario": f"if({unknown_scenario}, row_count, 0)",
        "unknown_entity": "if(known_entity_id IS NULL, row_count, 0)",
        "null_amount": "null_cells",
    }
    return _count_violations(counts, "monthly_financials", rules)


def audit_ledger(
    entries: DataFrame, entity_assumptions: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Count violations in the ledger. Except for the duplicate check, each entry counts once."""
    group_keys = (*ENTITY_KEY, "geo", "function_code")
    null_flags = (
        f"{column} IS NULL AS {rule}" for rule, column in LEDGER_NOT_NULL_RULES.items()
    )
    df = entries.selectExpr("entry_id", *group_keys, *null_flags)
    counts = summarize(
        summarize(df, df.columns, copies="count(*)"),
        group_keys,
        row_count="count(*)",
        repeats="sum(copies - 1)",
        **{rule: f"count_if({rule})" for rule in LEDGER_NOT_NULL_RULES},
    )
    counts = _mark_known(counts, entity_assumptions, "entity_id")
    for list_name, column in (("geo", "geo"), ("function", "function_code")):
        codes = code_lists.filter(f"list_name = '{list_name}'").withColumnRenamed(
            "code", column
        )
        counts = _mark_known(counts, codes, column)
    rules = {
        "repeated_row": "repeats",
        "unknown_entity": "if(known_entity_id IS NULL, row_count, 0)",
        **{rule: rule for rule in LEDGER_NOT_NULL_RULES},
        "unknown_geo": "if(geo IS NOT NULL AND known_geo IS NULL, row_count, 0)",
        "unknown_function": "if(function_code IS NOT NULL AND known_function_code IS NULL, row_count, 0)",
    }
    return _count_violations(counts, "ledger_entries", rules)


def _mark_known(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    return df.join(
        derive(reference_df.select(column), **{f"known_{column}": "true"}),
        column,
        "left",
    )


def _count_violations(
    df: DataFrame, table_name: str, rules: Mapping[str, str]
) -> DataFrame:
    counts = summarize(
        df,
        (),
        **{
            rule: f"coalesce(sum({count_expr}), 0)"
            for rule, count_expr in rules.items()
        },
    )
    return derive(counts, table_name=f"'{table_name}'").unpivot(
        "table_name", list(rules), "rule", "violations"
    )
