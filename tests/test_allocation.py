"""Tests for allocating cost pools using weight tables."""

from collections import Counter

import pytest

from ledgerloom.jobs.allocation import LINE_TOTALS, UNBALANCED_POOLS
from ledgerloom.operators.allocation import allocate
from ledgerloom.queries import ledger
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.vocabulary import COST_LINES
from tests import rows
from tests.compare import index_by_key, records
from tests.results import run_queries

POOLS_SCHEMA = "entity_id bigint, month_start date, pool string, pool_amount double"
WEIGHTS_SCHEMA = "entity_id bigint, pool string, pl_line string, weight double"


def test_weights_are_not_normalised_and_remainder_is_unallocated(spark):
    amounts = [
        (1, "rent", 60.0),
        (1, "rent", 40.0),
        (2, "rent", -8.0),
        (1, "fees", 10.0),
        (1, "stray", 0.0),
    ]
    pools = [
        (entity_id, rows.month(0), pool, amount)
        for entity_id, pool, amount in [*amounts, (1, "void", None)]
    ]
    weights = [
        (None, "rent", "offices", 1.0),
        (1, "rent", "labs", 0.25),
        (1, "rent", "labs", 0.25),
    ]
    weights += [
        (1, "rent", "idle", 0.0),
        (1, "rent", None, 0.5),
        (1, "fees", "labs", 1.5),
        (1, "stray", "labs", None),
    ]
    journal_df = allocate(
        spark.createDataFrame(pools, POOLS_SCHEMA),
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
    )
    assert sorted(journal_df.drop("month_start").collect()) == [
        (1, "fees", "labs", 10, 1.5, 1.5, 15),
        (1, "fees", "unallocated", 10, -0.5, 1.5, -5),
        (1, "rent", "labs", 100, 0.5, 0.5, 50),
        (1, "rent", "unallocated", 100, 0.5, 0.5, 50),
        (1, "stray", "unallocated", 0, 1, 0, 0),
        (2, "rent", "offices", -8, 1, 1, -8),
    ]


def test_new_pool_and_line_require_no_code_changes(spark, tmp_path):
    pay_by_function = {"research": 100, "Research": 2, None: 3, "": 4}
    entries = [
        rows.entry(0, "cash_comp", amount, function_code=code)
        for code, amount in pay_by_function.items()
    ]
    entries += [
        rows.entry(0, "sbc", 20),
        rows.entry(0, "capex", 20),
        rows.entry(1, "ads_revenue", 1),
    ]
    data_dir = rows.create_data_dir(
        tmp_path / "in",
        ledger_entries=entries,
        entity_assumptions=[rows.entity(useful_life_months=2, dep_cogs_share=1)],
        function_assumptions=[rows.function("research", rnd_expense=0.75, cogs=0.25)],
    )
    paths = {
        "pools_path": str(tmp_path / "pools"),
        "weights_path": str(tmp_path / "weights"),
    }
    spark.createDataFrame(
        [(1, rows.month(1), "rent", 50.0)], POOLS_SCHEMA
    ).write.parquet(paths["pools_path"])
    weights = [(1, "rent", "bldg. costs", 0.5), (None, "sbc", "gna_expense", 1.0)]
    spark.createDataFrame(weights, WEIGHTS_SCHEMA).write.parquet(paths["weights_path"])
    ledger.allocation_journal(spark, data_dir, tmp_path / "out", **paths)

    output = OutputFolder(spark, tmp_path / "out")
    totals = (
        output.read(LINE_TOTALS)
        .toArrow()
        .sort_by("month_start")
        .drop_columns(["entity_id", "month_start"])
    )
    assert totals.to_pydict() == {
        "bldg. costs": [0, 25],
        "cogs": [35, 10],
        "gna_expense": [20, 0],
        "rnd_expense": [75, 0],
        "unallocated": [9, 25],
    }
    unbalanced_pools = (
        output.read(UNBALANCED_POOLS)
        .select("pool", "weight_total", "unallocated")
        .collect()
    )
    assert sorted(unbalanced_pools) == [
        ("pay:", 0, 7),
        ("pay:Research", 0, 2),
        ("rent", 0.5, 25),
    ]


def test_journal_reconciles_with_pool_amounts_and_income_statement(spark, awkward_dir):
    results = run_queries(spark, awkward_dir, "allocation_journal", "income_statement")
    pool_totals, line_totals = Counter(), Counter()
    for row in records(results["allocation_journal"]):
        key = row["entity_id"], row["month_start"]
        pool_totals[key, row["pool"], row["pool_amount"]] += row["amount"]
        line_totals[key, row["pl_line"].replace("unallocated", "gna_expense")] += row[
            "amount"
        ]
    assert all(
        total == pytest.approx(amount, abs=0.01)
        for (_, _, amount), total in pool_totals.items()
    )
    for key, statement in index_by_key(
        results["income_statement"], "entity_id", "month_start"
    ).items():
        assert [line_totals[key, line] for line in COST_LINES] == pytest.approx(
            [statement[line] for line in COST_LINES]
        )
