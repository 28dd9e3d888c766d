"""Tests for the financial projection and its downstream analyses."""

from dataclasses import replace
from itertools import product

import pytest

from ledgerloom.operators.checks import kpi_range_checks
from ledgerloom.operators.kpis import quarterly_kpis
from ledgerloom.plans import scenarios, sensitivity
from ledgerloom.plans.adjustments import adjustment_factors
from ledgerloom.plans.projection import Assumptions, three_statement_plan
from ledgerloom.queries import checks, kpis, planning
from ledgerloom.queries.catalog import load_reference_sql
from ledgerloom.sources.tables import read_tables
from tests import awkward, rows, styles
from tests.compare import assert_same_rows, column, index_by_key, records, run_sql


@pytest.fixture(scope="module")
def company_dir(tmp_path_factory) -> str:
    """Write input tables for a synthetic two-segment company with known 2025-Q3 plan values."""
    company = rows.entity(
        start_year=2023,
        seasonality=[
            0.94,
            0.93,
            0.96,
            0.99,
            1.00,
            1.01,
            1.00,
            0.99,
            1.02,
            1.06,
            1.14,
            1.20,
        ],
        start_customers=8200,
        start_cloud_arpu=47_000,
        base_adds=520,
        base_churn=0.011,
        net_expansion=0.014,
        start_marketing=8.2e6,
        marketing_growth=0.04,
        response_alpha=0.45,
        reference_spend=9e6,
        start_units=240_000,
        unit_growth=0.05,
        unit_price=430,
        start_unit_cost=510,
        unit_cost_decline=0.004,
        start_infra_cost=0.085,
        infra_cost_decline=0.003,
        compute_per_user=0.65,
        compute_per_dollar=4.2e-6,
        content_pct=0.07,
        capex_pct=0.28,
        opening_cash=3e10,
        other_assets=1.2e10,
    )
    geos = [
        rows.geo("na", 410, 18.5, 0.02, 0.08, 1.00),
        rows.geo("eu", 520, 12.2, 0.03, 0.07, 1.05),
        rows.geo("apac", 1180, 4.6, 0.07, 0.11, 0.93),
        rows.geo("latam", 360, 3.1, 0.10, 0.14, 0.88),
        rows.geo("row", 740, 1.9, 0.12, 0.16, 0.85),
    ]
    functions = [
        rows.function(
            "engineering", 21_000, 0.10, 232_000, 0.42, rnd_expense=0.85, cogs=0.15
        ),
        rows.function("research", 4200, 0.14, 268_000, 0.55, rnd_expense=1),
        rows.function("sales_marketing", 9800, 0.06, 178_000, 0.30, snm_expense=1),
        rows.function("g_and_a", 6100, 0.04, 154_000, 0.22, gna_expense=1),
        rows.function(
            "operations", 7400, 0.05, 121_000, 0.15, cogs=0.60, gna_expense=0.40
        ),
    ]
    folder = tmp_path_factory.mktemp("company")
    return rows.create_data_dir(
        folder,
        entity_assumptions=[company],
        geo_assumptions=geos,
        function_assumptions=functions,
    )


def reference_final_years(folder, library: list[dict]) -> dict:
    """Return final-year results by entity and scenario, running the reference SQL on the edge-case dataset."""
    data_dir = rows.create_data_dir(
        folder, **{**awkward.tables(), "scenario_library": library}
    )
    sql = f"""
        SELECT entity_id, scenario, sum(revenue) AS revenue, sum(operating_income) AS operating_income,
               sum(net_income) AS net_income, arg_max(cash, month_start) AS closing_cash
        FROM (FROM ({load_reference_sql()["three_statement_plan"]})
              QUALIFY year(month_start) = max(year(month_start)) OVER (PARTITION BY entity_id))
        GROUP BY ALL"""
    return index_by_key(run_sql(data_dir, sql), "entity_id", "scenario")


def test_plan_matches_known_quarterly_values(spark, company_dir):
    quarter = (
        quarterly_kpis(planning.three_statement_plan(spark, company_dir))
        .filter("quarter = '2025-Q3'")
        .first()
    )
    expected = {
        "revenue": "$9.64B",
        "cogs": "$3.49B",
        "gross_profit": "$6.15B",
        "rnd_expense": "$2.45B",
        "snm_expense": "$874M",
        "gna_expense": "$913M",
        "operating_income": "$1.91B",
        "net_income": "$1.92B",
        "ads_revenue": "$7.69B",
    }
    assert {
        line_item: styles.money(quarter[line_item]) for line_item in expected
    } == expected
    assert (
        styles.percent(quarter.capex_pct_revenue),
        styles.percent(quarter.nrr, ".0f"),
    ) == ("28.0%", "118%")


def test_projected_kpis_pass_range_checks(spark, company_dir):
    projected = kpis.projected_kpis(spark, company_dir).toArrow()
    assert (projected.num_rows, projected["revenue_yoy"].null_count) == (12, 4)
    assert kpi_range_checks(spark.createDataFrame(projected)).isEmpty()


def test_standard_scenario_deltas_have_expected_signs(spark, company_dir):
    comparison = index_by_key(
        planning.standard_scenario_compare(spark, company_dir), "scenario"
    )
    assert comparison.keys() == scenarios.STANDARD_SCENARIOS.keys()
    assert {row["year"] for row in comparison.values()} == {2025}
    freeze = comparison["hiring_freeze"]
    recession = comparison["recession"]
    marketing_cut = comparison["marketing_cut"]
    assert freeze["operating_income_delta"] > 0 > freeze["headcount_total_delta"]
    assert freeze["revenue_delta"] == 0
    assert recession["operating_income_delta_pct"] < recession["revenue_delta_pct"] < 0
    assert marketing_cut["operating_income_delta"] > 0 > marketing_cut["revenue_delta"]
    assert comparison["eng_surge"]["headcount_total_delta"] > 0


def test_all_projected_balance_sheets_reconcile(spark, awkward_dir):
    results = records(checks.plan_tie_out(spark, awkward_dir))
    assert len(results) == 4 * 6
    assert all(
        row["months_checked"] == 36 and row["worst_imbalance"] < 1e-4 for row in results
    )


def test_extending_horizon_preserves_earlier_months(spark, company_dir):
    extended_plan = (
        planning.three_statement_plan(spark, company_dir, months=60)
        .toArrow()
        .sort_by("month_start")
    )
    assert extended_plan.num_rows == 60
    assert_same_rows(
        extended_plan.slice(0, 36),
        run_sql(company_dir, load_reference_sql()["three_statement_plan"]),
    )


@pytest.mark.parametrize(
    ("kind", "factors"), [("demand_miss", [1, 0.9, 0.9]), ("fx_shock", [1, 0.9, 1])]
)
def test_adjustment_duration_depends_on_kind(spark, kind, factors):
    adjustment = rows.adjustment(1, kind, "eu", -0.1)
    factors_df = adjustment_factors(
        rows.create_df(spark, "plan_adjustments", [adjustment, adjustment]), months=3
    )
    assert column(factors_df, "factor", "plan_month") == factors


def test_customers_do_not_churn_in_acquisition_month(spark, tmp_path):
    entity = rows.entity(start_customers=100, base_churn=0.1, base_adds=20)
    rollforward_df = planning.customer_rollforward(
        spark, rows.create_data_dir(tmp_path, entity_assumptions=[entity])
    )
    assert column(rollforward_df, "cloud_customers", "plan_month")[:2] == pytest.approx(
        [110, 119]
    )


def test_expand_scenarios_cross_joins_without_triggering_a_job(spark, awkward_dir):
    entities_df, library_df = read_tables(
        spark, awkward_dir, "entity_assumptions", "scenario_library"
    )
    scenarios.expand_scenarios(
        entities_df, library_df.filter("raise_error('made-up failure') IS NULL")
    )
    assert (
        scenarios.expand_scenarios(entities_df, library_df).count()
        == entities_df.count() * library_df.count()
    )


def test_entity_can_override_new_market_size_and_frontier_shares(spark, tmp_path):
    assumptions = Assumptions.read(
        spark,
        rows.create_data_dir(
            tmp_path, entity_assumptions=[rows.entity(start_marketing=10)]
        ),
    )
    entities_df = assumptions.entity_assumptions.selectExpr(
        "*", "6D AS new_geo_full_mau", "0.5D AS frontier_snm_share"
    )
    library_df = scenarios.create_scenario_library(
        spark, [{"scenario": "abroad", "new_geo": True}]
    )
    last_month = records(
        three_statement_plan(
            replace(assumptions, entity_assumptions=entities_df), library_df
        ),
        "month_start",
    )[-1]
    assert (
        last_month["new_geo_revenue"],
        last_month["frontier_operating_income"],
    ) == pytest.approx((1.2e6, -5))


def test_unknown_scenario_param_raises(spark):
    with pytest.raises(ValueError, match="macro_indx"):
        scenarios.create_scenario_library(
            spark, [{"scenario": "typo", "macro_indx": 0.9}]
        )


def test_sweep_matches_projecting_each_grid_point_as_a_scenario(
    spark, awkward_dir, tmp_path
):
    library = [
        rows.scenario_row(
            f"{macro} {marketing}",
            macro_index=macro / 100,
            marketing_spend_mult=marketing / 100,
        )
        for macro, marketing in product(
            sensitivity.MACRO_GRID, sensitivity.MARKETING_GRID
        )
    ]
    expected = reference_final_years(tmp_path, library)
    grid_points = index_by_key(
        planning.scenario_sweep(spark, awkward_dir),
        "entity_id",
        "macro_pct",
        "marketing_pct",
    )
    assert len(grid_points) == 4 * 25
    for (entity_id, macro, marketing), point in grid_points.items():
        final_year = expected[entity_id, f"{macro} {marketing}"]
        baseline = expected[entity_id, "base_plan"]
        for measure in ("revenue", "operating_income", "net_income", "closing_cash"):
            assert point[measure] == pytest.approx(final_year[measure], rel=1e-9)
        delta = final_year["operating_income"] - baseline["operating_income"]
        assert point["operating_income_delta"] == pytest.approx(delta, abs=1e-3)
        assert (point["operating_margin"] is None) == (final_year["revenue"] == 0)


def test_breakeven_demand_yields_zero_operating_income(spark, awkward_dir, tmp_path):
    results = records(planning.breakeven_demand(spark, awkward_dir))
    solved = [row for row in results if row["status"] == "found"]
    assert 0 < len(solved) < len(results)
    levels = {"low": 0.25, "base": 1.0, "high": 2.0}
    levels |= {f"root {row['entity_id']}": row["breakeven_macro"] for row in solved}
    final_years = reference_final_years(
        tmp_path,
        [rows.scenario_row(name, macro_index=level) for name, level in levels.items()],
    )
    for row in results:
        low, base, high = (
            final_years[row["entity_id"], name]["operating_income"]
            for name in ("low", "base", "high")
        )
        assert (
            row["income_low"],
            row["income_base"],
            row["income_high"],
        ) == pytest.approx((low, base, high), rel=1e-9)
        assert (
            (row in solved) == (low < 0 < high) == (row["breakeven_macro"] is not None)
        )
    for row in solved:
        assert final_years[row["entity_id"], f"root {row['entity_id']}"][
            "operating_income"
        ] == pytest.approx(0, abs=1e-3)
