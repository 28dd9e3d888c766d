"""Tests for projections with table-driven cost allocation, checked against hand calculations and the journal."""

from collections import Counter

import pytest
from pytest import approx

from ledgerloom.queries import planning
from ledgerloom.session import run_concurrently
from ledgerloom.vocabulary import COST_LINES, SCENARIO_MONTH_KEY
from tests import rows
from tests.compare import index_by_key, records
from tests.test_allocated_books import LINE_GROUPS_SCHEMA
from tests.test_allocation import POOLS_SCHEMA, WEIGHTS_SCHEMA


@pytest.fixture(scope="module")
def planned(spark, tmp_path_factory) -> list:
    """Return the plan and journal for an active entity (monthly ads 1,000, pay 100, depreciation 100) and an inactive one."""
    base_dir = tmp_path_factory.mktemp("allocated")
    policies = {
        "useful_life_months": 1,
        "dso_days": 0,
        "dpo_days": 30.4,
        "tax_rate": 0.5,
        "interest_rate": 0,
    }
    data_dir = rows.create_data_dir(
        base_dir / "in",
        entity_assumptions=[
            rows.entity(opening_cash=500, capex_pct=0.1, **policies),
            rows.entity(2),
        ],
        geo_assumptions=[rows.geo("na", 0.001, 12)],
        function_assumptions=[rows.function("legal", 1, pay=1200, snm_expense=1)],
        scenario_library=[rows.scenario_row("restructure")],
    )
    pools = [
        (1, rows.month(1, 2026).replace(day=9), "rent", 80.0, None),
        (1, rows.month(1, 2026), "severance", 200.0, "restructure"),
        (1, rows.month(2, 2026), "sbc", 40.0, None),
        (2, rows.month(35, 2026), None, 7.0, None),
        # Out-of-scope rows: before the plan horizon, after it, unknown scenario and unknown entity.
        (1, rows.month(-1, 2026), "rent", 1e6, None),
        (1, rows.month(36, 2026), "rent", 1e6, None),
        (1, rows.month(0, 2026), "rent", 1e6, "unknown"),
        (3, rows.month(0, 2026), "rent", 1e6, None),
    ]
    weights = [
        (1, "rent", "facilities", 0.75),
        (1, "depreciation", "facilities", 1.0),
        (1, "pay:legal", "rnd_expense", 0.6),
        (None, "sbc", "snm_expense", 1.0),
        (None, "severance", "one-offs", 1.0),
    ]
    tables = {
        "pools_path": spark.createDataFrame(pools, f"{POOLS_SCHEMA}, scenario string"),
        "weights_path": spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        "lines_path": spark.createDataFrame(
            [("facilities", "cogs")], LINE_GROUPS_SCHEMA
        ),
    }
    paths = {name: str(base_dir / name) for name in tables}
    for name, df in tables.items():
        df.coalesce(1).write.parquet(paths[name])
    return run_concurrently(
        spark,
        lambda: index_by_key(
            planning.allocated_plan(spark, data_dir, **paths), *SCENARIO_MONTH_KEY
        ),
        lambda: records(
            planning.plan_journal(
                spark, data_dir, paths["pools_path"], paths["weights_path"]
            )
        ),
    )


def get_first_month_values(plan: dict, scenario: str, column_name: str) -> list[float]:
    return [
        plan[1, scenario, rows.month(offset, 2026)][column_name] for offset in range(3)
    ]


def test_pools_weights_and_lines_propagate_to_all_projected_statements(planned):
    expected = {
        "cogs": [100, 160, 100],
        "rnd_expense": [60, 60, 60],
        "snm_expense": [0, 0, 40],
        "gna_expense": [40, 60, 40],
        "unallocated": [40, 60, 40],
        "frontier_operating_income": [-46.8, -49.2, -50.8],
        "net_income": [400, 360, 380],
        "accounts_payable": [100, 180, 100],
        "cash": [1000, 1440, 1780],
    }
    plan, _ = planned
    for name, values in expected.items():
        assert get_first_month_values(plan, "base_plan", name) == approx(
            values, abs=1e-6
        ), name
    assert (
        len(plan) == 2 * 2 * 36
        and max(abs(statement["balance_check"]) for statement in plan.values()) < 1e-6
    )


def test_scenario_specific_pool_is_added_to_shared_pools(planned):
    plan, _ = planned
    assert get_first_month_values(plan, "restructure", "gna_expense") == approx(
        [40, 260, 40]
    )
    assert get_first_month_values(plan, "restructure", "unallocated") == approx(
        [40, 60, 40]
    )
    assert get_first_month_values(plan, "restructure", "cash") == approx(
        [1000, 1540, 1680]
    )


def test_journal_reconciles_with_statement_lines(planned):
    plan, journal = planned
    plan_totals, journal_totals = Counter(), Counter()
    for (entity_id, scenario, start), statement in plan.items():
        for line in (*COST_LINES, "unallocated"):
            plan_totals[
                entity_id, scenario, f"{start.year}-Q{(start.month + 2) // 3}", line
            ] += statement[line]
    line_groups = {
        "facilities": ["cogs"],
        "one-offs": ["gna_expense"],
        "unallocated": ["gna_expense", "unallocated"],
    }
    for row in journal:
        for line in line_groups.get(row["pl_line"], [row["pl_line"]]):
            journal_totals[
                row["entity_id"], row["scenario"], row["quarter"], line
            ] += row["amount"]
    assert journal_totals.keys() <= plan_totals.keys()
    assert {key: journal_totals[key] for key in plan_totals} == approx(
        dict(plan_totals), abs=1e-6
    )
    assert plan_totals[2, "restructure", "2028-Q4", "unallocated"] == 7
