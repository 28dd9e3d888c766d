"""Tests for financial statements built from an allocation journal, using hand-calculated expected values."""

import pytest

from ledgerloom.jobs.allocation import STATEMENTS, write_allocation
from ledgerloom.operators.allocated_books import (
    assign_pool_months,
    with_statement_lines,
)
from ledgerloom.queries import ledger
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from tests import rows
from tests.compare import column
from tests.test_allocation import POOLS_SCHEMA, WEIGHTS_SCHEMA

LINE_GROUPS_SCHEMA = "pl_line string, statement_line string"


def test_custom_pools_weights_and_lines_propagate_to_all_statements(spark, tmp_path):
    entries = [
        rows.entry(0, "ads_revenue", 1000),
        rows.entry(0, "capex", 300),
        rows.entry(0, "sbc", 20),
    ]
    entries.append(rows.entry(0, "cash_comp", 100, function_code="legal"))
    policies = {
        "useful_life_months": 3,
        "dso_days": 0,
        "dpo_days": 30.4,
        "tax_rate": 0.5,
        "interest_rate": 0,
    }
    data_dir = rows.create_data_dir(
        tmp_path / "in",
        ledger_entries=entries,
        entity_assumptions=[rows.entity(opening_cash=500, **policies)],
        function_assumptions=[rows.function("legal", snm_expense=1)],
    )
    # Rent is dated two months after the last ledger entry, so depreciation continues through that month.
    pools = [
        (1, rows.month(2).replace(day=9), "rent", 80.0),
        (1, rows.month(0), "sbc", 10.0),
    ]
    weights = [
        (1, "rent", "facilities", 0.75),
        (None, "sbc", "rnd_expense", 1.0),
        (1, "depreciation", "cogs", 1.0),
    ]
    tables = {
        "pools_path": spark.createDataFrame(pools, POOLS_SCHEMA),
        "weights_path": spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        "lines_path": spark.createDataFrame(
            [("facilities", "cogs")] * 2 + [("facilities", None)], LINE_GROUPS_SCHEMA
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    paths = {name: str(tmp_path / name) for name in tables}
    statements = ledger.allocated_statements(
        spark, data_dir, tmp_path / "out", **paths
    ).toArrow()

    expected = {
        "cogs": [100, 100, 160],
        "rnd_expense": [30, 0, 0],
        "snm_expense": [100, 0, 0],
        "gna_expense": [0, 0, 20],
        "unallocated": [0, 0, 20],
        "frontier_operating_income": [-38.5, -15, -17.4],
        "net_income": [385, -100, -180],
        "accounts_payable": [100, 0, 80],
        "ppe_net": [200, 100, 0],
        "cash": [815, 715, 715],
        "balance_check": [0, 0, 0],
    }
    for name, values in expected.items():
        assert column(statements, name) == pytest.approx(values, abs=1e-9), name

    output = OutputFolder(spark, tmp_path / "out")
    write_allocation(output, tables["pools_path"], tables["weights_path"])
    with pytest.raises(IncompleteOutputError):
        output.read(STATEMENTS)


@pytest.mark.parametrize("groups", [["cogs", "gna_expense"], ["revenue"]])
def test_pl_line_must_map_to_exactly_one_statement_cost_line(spark, groups):
    line_groups_df = spark.createDataFrame(
        [("facilities", group) for group in groups], LINE_GROUPS_SCHEMA
    )
    with pytest.raises(Exception, match="facilities must belong to exactly one"):
        with_statement_lines(
            spark.sql("SELECT 'facilities' AS pl_line"), line_groups_df
        ).collect()


@pytest.mark.parametrize(
    ("keys", "reason"),
    [
        ((None, rows.month(0), "rent"), "rent has no entity or no month"),
        ((1, None, "rent"), "rent has no entity or no month"),
        ((1, rows.month(0), "depreciation"), "cannot be added"),
    ],
)
def test_assign_pool_months_rejects_null_keys_and_depreciation(spark, keys, reason):
    with pytest.raises(Exception, match=reason):
        assign_pool_months(
            spark.createDataFrame([(*keys, 1.0)], POOLS_SCHEMA)
        ).collect()
