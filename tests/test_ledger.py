"""Tests for building financial statements from ledger entries."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.jobs import close
from ledgerloom.operators import ledger
from ledgerloom.operators.statements import entity_terms
from ledgerloom.queries import ledger as queries
from ledgerloom.sources.outputs import OutputFolder
from tests.compare import column, index_by_key, records
from tests.rows import create_data_dir, entity, entry, create_df, function


def terms(spark, *functions, **overrides):
    entities_df = create_df(spark, "entity_assumptions", [entity(**overrides)])
    return entity_terms(
        entities_df, create_df(spark, "function_assumptions", list(functions))
    )


def totals(spark, *entries):
    return ledger.account_totals(create_df(spark, "ledger_entries", list(entries)))


def test_totals_are_exact_and_missing_months_are_zero_filled(spark):
    large_entry = entry(0, " Capex ", "9999999999999999.99")
    monthly_df = ledger.ledger_monthly(
        totals(
            spark,
            large_entry,
            large_entry,
            entry(0, "CAPEX", "0.02"),
            entry(3, "capex", 0),
        )
    )
    assert column(monthly_df, "capex") == [Decimal("10000000000000000.01"), 0, 0, 0]
    assert column(monthly_df, "entries") == [2, 0, 0, 1]


def test_depreciation_runs_from_purchase_month_to_end_of_useful_life(spark):
    totals_df = totals(
        spark, entry(0, "capex", 30), entry(1, "capex", 60), entry(4, "sbc", 0)
    )
    statements_df = ledger.build_ledger_statements(
        totals_df, terms(spark, useful_life_months=3)
    )
    assert column(statements_df, "depreciation") == [10, 30, 30, 20, 0]
    assert column(statements_df, "ppe_net") == [20, 50, 20, 0, 0]


def test_interest_accrues_on_prior_month_cash_and_losses_are_not_taxed(spark):
    totals_df = totals(
        spark,
        entry(0, "ads_revenue", 88),
        entry(1, "infra_cost", 200),
        entry(2, "sbc", 0),
    )
    terms_df = terms(
        spark,
        opening_cash=1200,
        interest_rate=0.12,
        tax_rate=0.25,
        dso_days=0,
        dpo_days=0,
    )
    months = records(ledger.build_ledger_statements(totals_df, terms_df), "month_start")
    assert [month["interest_income"] for month in months] == pytest.approx(
        [12, 12.75, 10.8775]
    )
    assert [month["tax"] for month in months[:2]] == pytest.approx([25, 0])
    assert [month["cash"] for month in months[:2]] == pytest.approx([1275, 1087.75])
    assert [month["retained_earnings"] for month in months[:2]] == pytest.approx(
        [510, 322.75]
    )
    assert all(abs(month["balance_check"]) < 1e-9 for month in months)


def test_compensation_for_unmatched_function_is_allocated_to_gna(spark):
    compensation = {"research": 100, "Research": 1, "operations": 2, None: 4}
    totals_df = totals(
        spark,
        *(
            entry(0, "cash_comp", amount, function_code=code)
            for code, amount in compensation.items()
        ),
    )
    row = ledger.build_ledger_statements(
        totals_df, terms(spark, function("research", rnd_expense=0.75, cogs=0.25))
    ).first()
    assert (row.cogs, row.rnd_expense, row.snm_expense, row.gna_expense) == (
        25,
        75,
        0,
        7,
    )


def test_close_quarantines_invalid_entries_with_reasons_and_overwrites_on_rerun(
    spark, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    close.close_books(
        output,
        create_df(spark, "ledger_entries", [entry(9, "sbc", 1), entry(9, "old", 1)]),
        terms(spark),
    )

    unmapped = entry(0, "suspense", 1, entity_id=2)
    invalid = [
        entry(0, "sbc", 1, posting_date=None),
        entry(0, "sbc", None),
        entry(0, None, 1),
        unmapped,
        unmapped,
    ]
    entries_df = create_df(
        spark,
        "ledger_entries",
        [entry(0, "ads_revenue", 50), entry(0, "sbc", 1, entity_id=3), *invalid],
    )
    outcomes = index_by_key(
        close.close_books(output, entries_df, terms(spark)), "entity_id"
    )
    assert {key: tuple(row.values())[1:7] for key, row in outcomes.items()} == {
        1: ("closed", 1, 3, 0, 1, 50),
        2: ("no_entries", 0, 1, 1, None, None),
        3: ("no_assumptions", 1, 0, 0, None, None),
    }
    reason_counts = Counter(
        row["reason"] for row in records(output.read(close.REJECTED_ENTRIES))
    )
    assert reason_counts == {
        "null_date": 1,
        "null_amount": 1,
        "null_account": 1,
        "unknown_account": 1,
    }
    assert [
        output.read(statement).count() for statement in close.STATEMENT_COLUMNS
    ] == [1, 1, 1]


def test_approx_customer_counts_are_within_tolerance_and_deduplicated_across_entities(
    spark,
):
    billings_df = spark.range(300_000).selectExpr(
        "id AS entry_id",
        "id % 3 AS entity_id",
        "DATE '2025-03-04' AS posting_date",
        "' Cloud_Revenue' AS account_code",
        "(id div 3) % element_at(array(7, 5000, 80000), int(id % 3) + 1) AS customer_id",
        "CAST(1.01 AS decimal(18,2)) AS amount",
    )
    annual_totals = index_by_key(
        ledger.billed_customers(billings_df.union(billings_df.limit(1000))), "entity_id"
    )
    for entity_id, expected_customers in enumerate([7, 5000, 80_000]):
        assert (
            annual_totals[entity_id]["entries"],
            annual_totals[entity_id]["billed"],
        ) == (100_000, 101_000)
        assert annual_totals[entity_id]["customers"] == pytest.approx(
            expected_customers, rel=0.03
        )
        assert annual_totals[entity_id]["group_customers"] == pytest.approx(
            80_000, rel=0.03
        )
        assert (
            annual_totals[entity_id]["revenue_per_customer"]
            == 101_000 / annual_totals[entity_id]["customers"]
        )


def test_billings_include_only_complete_subscription_entries(spark):
    included = [
        entry(0, "cloud_revenue", 10, customer_id=1),
        entry(1, "cloud_revenue", -4, customer_id=1),
    ]
    excluded = [
        entry(0, "cloud_revenue", 1),
        entry(0, "cloud_revenue", None, customer_id=2),
        entry(0, "cloud_revenue", 1, customer_id=3, posting_date=None),
        entry(0, "ads_revenue", 1, customer_id=4),
    ]
    annual_df = ledger.billed_customers(
        create_df(spark, "ledger_entries", included + excluded)
    )
    assert annual_df.collect() == [(1, 2024, 2, 6, 1, 1, 6)]


def test_entry_dated_9999_fills_all_intervening_months(spark, tmp_path):
    misdated_entry = entry(0, "ads_revenue", 7, posting_date=date(9999, 12, 31))
    entries = [entry(0, "ads_revenue", 100), entry(1, "capex", 48), misdated_entry]
    entities = [entity(interest_rate=0, tax_rate=0, dso_days=0)]
    data_dir = create_data_dir(
        tmp_path / "in", ledger_entries=entries, entity_assumptions=entities
    )
    month_count = (9999 - 2023) * 12

    balance_sheets = (
        queries.balance_sheet(spark, data_dir).toArrow().sort_by("month_start")
    )
    assert balance_sheets["cash"].to_pylist() == [100, *[52] * (month_count - 2), 59]
    assert balance_sheets["ppe_net"].to_pylist() == [
        0,
        *range(47, 0, -1),
        *[0] * (month_count - 48),
    ]
    (summary,) = records(queries.ledger_close(spark, data_dir, tmp_path / "out"))
    assert (summary["months"], summary["closing_cash"], summary["ties"]) == (
        month_count,
        59,
        True,
    )
