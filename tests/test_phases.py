"""Tests for compound growth with effective-dated rates and for time-bounded scenario phases."""

import pytest

from ledgerloom.plans.growth import compound_growth
from ledgerloom.plans.phases import (
    PHASE_COLUMNS,
    build_scheduled_plan,
    build_param_changes,
)
from ledgerloom.plans.projection import Assumptions
from ledgerloom.plans.scenarios import with_base_plan
from ledgerloom.queries import planning
from ledgerloom.sources.schemas import INPUT_SCHEMAS
from ledgerloom.sources.tables import create_literal_table, read_table
from tests import rows
from tests.compare import assert_same_rows, column, index_by_key, records
from tests.results import run_queries


def test_compound_growth_uses_effective_dated_rates(spark):
    doubling_rate = 2.0**12 - 1
    rates = [
        ("steady", 0, 0.21),
        ("steady", 0, 0.21),
        ("old", -9, 5.0),
        ("old", -1, doubling_rate),
        ("old", 99, 0.0),
    ]
    rates += [
        ("bent", 1, doubling_rate),
        ("bent", 3, 0.0),
        ("bent", 4, -1.0),
        ("bent", 5, doubling_rate),
        ("unopened", 0, 1.0),
    ]
    opening_df = spark.createDataFrame(
        [(key, 100.0) for key in ("steady", "old", "bent", "idle")], ["key", "opening"]
    )
    rates = spark.createDataFrame(
        rates, "key string, plan_month int, yearly_rate double"
    )
    levels = {}
    for row in records(
        compound_growth(opening_df, rates, ["key"], months=6), "plan_month"
    ):
        levels.setdefault(row["key"], []).append(row["level"])
    assert levels == {
        "steady": pytest.approx(
            [100 * 1.21 ** ((month + 1) / 12) for month in range(6)], rel=1e-14
        ),
        "old": pytest.approx([200, 400, 800, 1600, 3200, 6400]),
        "bent": [100, *map(pytest.approx, (200, 400, 400)), 0, 0],
        "idle": [100] * 6,
    }


def test_param_changes_handle_overlapping_open_ended_and_empty_phases(spark):
    phases = [
        ("a", 2, 5),
        ("a", 4, 7),
        ("a", 8, 8),
        ("a", 20, None),
        ("b", None, 0),
        ("c", 9, 3),
        ("unknown", 0, 9),
    ]
    library_df = rows.create_df(
        spark,
        "scenario_library",
        [rows.scenario_row(code, capex_mult=2, new_geo=True) for code in "abc"],
    )
    changes_df = build_param_changes(
        library_df,
        create_literal_table(
            spark, PHASE_COLUMNS, [dict(zip(PHASE_COLUMNS, p)) for p in phases]
        ),
    )
    assert sorted(
        changes_df.select("scenario", "plan_month", "capex_mult", "new_geo").collect()
    ) == [
        ("a", 0, None, None),
        *(("a", month, 2, True) for month in (2, 4, 6, 8)),
        ("a", 9, None, True),
        ("a", 20, 2, True),
        ("b", 0, 2, True),
        ("b", 1, None, True),
        ("c", 0, None, None),
    ]


def test_levels_carry_forward_after_phase_ends(spark, tmp_path):
    library = [
        rows.scenario_row("freeze", headcount_freeze=True),
        rows.scenario_row("slump", macro_index=0.5, churn_add=0.5),
        rows.scenario_row(
            "venture", product_launch=True, new_geo=True, new_geo_ramp_months=20
        ),
    ]
    data_dir = rows.create_data_dir(
        tmp_path,
        entity_assumptions=[rows.entity(start_customers=4096, start_cloud_arpu=12)],
        function_assumptions=[
            rows.function("research", heads=100, growth=0.21, rnd_expense=1)
        ],
        scenario_library=library,
    )
    plan = index_by_key(
        planning.phased_scenario_plan(spark, data_dir), "scenario", "plan_month"
    )

    def get_approx_values(scenario: str, measure: str, *months: int):
        return pytest.approx([plan[scenario, month][measure] for month in months])

    assert len(plan) == 3 * 36
    assert get_approx_values("freeze", "headcount_total", 5, 6, 17, 23) == [
        110,
        110,
        110,
        121,
    ]
    assert get_approx_values("slump", "cloud_customers", 5, 6, 17, 35) == [
        4096,
        2048,
        1,
        1,
    ]
    assert get_approx_values("slump", "revenue_delta", 5, 6, 17, 18) == [
        0,
        1024 - 4096,
        0.5 - 4096,
        1 - 4096,
    ]
    assert get_approx_values("venture", "cloud_revenue", 5, 6, 12, 18, 35) == [
        4096 * f for f in (1, 1, 1.09, 1.18, 1.18)
    ]
    assert get_approx_values("venture", "new_geo_revenue", 5, 6, 16, 26, 35) == [
        0,
        0,
        9.5e6,
        19e6,
        19e6,
    ]


def test_explicit_phases_override_default_phase(spark, tmp_path):
    data_dir = rows.create_data_dir(
        tmp_path,
        entity_assumptions=[rows.entity()],
        function_assumptions=[rows.function("research", heads=100, growth=0.21)],
        scenario_library=[
            rows.scenario_row(code, headcount_freeze=True)
            for code in ("early", "never")
        ],
    )
    growth_df = planning.compound_growth(
        spark, data_dir, holds=[{"scenario": "early", "last_month": 29}]
    )
    levels = dict(
        growth_df.filter("plan_month = 35").select("scenario", "level").collect()
    )
    assert levels == pytest.approx({"early": 110, "never": 100 * 1.21**3})


def test_scenario_param_can_change_in_any_month(spark, tmp_path):
    data_dir = rows.create_data_dir(
        tmp_path,
        entity_assumptions=[rows.entity()],
        geo_assumptions=[rows.geo("eu", 1, 1)],
    )
    factors = {1: 2, 2: 3, 3: 0.5}
    shocks = [
        {"scenario": "s", "plan_month": month, "arpu_shock": factor**12 - 1}
        for month, factor in factors.items()
    ]
    changes_df = create_literal_table(
        spark, {**INPUT_SCHEMAS["scenario_library"], "plan_month": "int"}, shocks
    )
    plan = build_scheduled_plan(
        Assumptions.read(spark, data_dir), changes_df, months=5
    ).toArrow()
    assert column(plan, "arpu_eu") == pytest.approx([1, 2, 6, 3, 1.5])
    assert column(plan, "balance_check") == pytest.approx([0] * 5, abs=1e-6)


def test_full_horizon_phase_matches_unphased_plan(spark, awkward_dir):
    library_df = with_base_plan(read_table(spark, awkward_dir, "scenario_library"))
    changes_df = build_param_changes(
        library_df,
        library_df.selectExpr("scenario", "0 AS first_month", "35 AS last_month"),
    )
    plan_df = build_scheduled_plan(
        Assumptions.read(spark, awkward_dir), changes_df
    ).drop("plan_month")
    assert_same_rows(
        plan_df,
        run_queries(spark, awkward_dir, "three_statement_plan")["three_statement_plan"],
    )
