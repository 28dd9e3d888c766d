"""Hand-calculated test cases for queries that are otherwise checked only against their reference SQL."""

from math import log1p

import pytest
from pytest import approx

from ledgerloom.queries import (
    checks,
    forecasts,
    kpis,
    ledger,
    planning,
    variance,
    warehouse,
)
from tests import rows
from tests.compare import column, index_by_key, records
from tests.rows import month, submission


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query against the given submissions and other input tables."""

    def run_query(query, months=(), **tables):
        return query(
            spark,
            rows.create_data_dir(tmp_path, monthly_financials=list(months), **tables),
        ).toArrow()

    return run_query


def select_tuples(table, *columns: str) -> set[tuple]:
    return {tuple(row[name] for name in columns) for row in records(table)}


def test_stack_tracks_labels_scenarios_and_keeps_overlapping_submitted_and_projected_months(
    run,
):
    months = [
        submission(0, code, revenue=1)
        for code in ("actual", "base_plan", "bull", "Bull ")
    ]
    scenarios = [rows.scenario_row("bull")]
    entities = [rows.entity(start_year=2024)]
    tracks = run(
        warehouse.stack_tracks,
        months,
        scenario_library=scenarios,
        entity_assumptions=entities,
    )
    assert tracks.num_rows == 4 + 2 * 36
    assert select_tuples(tracks, "origin", "track_label", "revenue") == {
        *(
            ("submitted", label, 1)
            for label in ("Reported actuals", "Base Plan", "What if bull", "Bull ")
        ),
        *(("projected", label, 0) for label in ("Base Plan", "What if bull")),
    }


def test_gold_catalog_counts_distinct_codes_and_months(run):
    months = [submission(0), submission(0), submission(1), submission(9, "Zed")]
    (catalog,) = records(run(warehouse.gold_catalog, months))
    assert list(catalog.values()) == [
        1,
        2,
        3,
        ["Zed", "actual"],
        ["2024-Q1", "2024-Q4"],
    ]


def test_constraint_audit_counts_violations_per_rule(run):
    restated = submission(0, revenue=1)
    duplicate = rows.entry(0, "sbc", 1, geo="moon")
    months = [
        submission(0),
        restated,
        restated,
        restated,
        submission(0, "draft", entity_id=2, revenue=1, tax=1),
    ]
    months[0]["submission_id"] = 0
    entries = [
        duplicate,
        duplicate,
        rows.entry(0, None, None, entity_id=2),
        rows.entry(0, "sbc", None, posting_date=None),
    ]
    entries.append(rows.entry(0, "cash_comp", 1, function_code="Research"))
    audit = run(
        warehouse.constraint_audit,
        months,
        ledger_entries=entries,
        entity_assumptions=[rows.entity()],
    )
    expected_monthly = {
        "repeated_row": 2,
        "repeated_key": 1,
        "unknown_scenario": 1,
        "unknown_entity": 1,
        "null_amount": 31,
    }
    expected_ledger = dict.fromkeys(
        ("repeated_row", "unknown_entity", "null_date", "null_account"), 1
    )
    expected_ledger |= {"null_amount": 2, "unknown_geo": 1, "unknown_function": 1}
    assert select_tuples(audit, "table_name", "rule", "violations") == {
        *(
            ("monthly_financials", *rule_count)
            for rule_count in expected_monthly.items()
        ),
        *(("ledger_entries", *rule_count) for rule_count in expected_ledger.items()),
    }


def test_code_dimensions_assign_surrogate_keys_by_sort_order_then_code(run):
    scenarios = [
        rows.scenario_row("b", 1),
        rows.scenario_row("c", 0),
        rows.scenario_row("a", 1),
    ]
    members = records(
        run(warehouse.code_dimensions, scenario_library=scenarios), "member_key"
    )
    codes = {
        name: [row["code"] for row in members if row["dimension"] == name]
        for name in ("scenario", "geo")
    }
    assert codes == {
        "scenario": ["base_plan", "actual", "c", "a", "b"],
        "geo": ["eu", "na", "apac", "latam", "row"],
    }


def test_fact_headcount_computes_sbc_only_when_rate_is_set(run):
    months = [submission(1, hc_research=2, comp_research=100, comp_operations=50)]
    rates = [rows.function("research", sbc_rate=0.25, cogs=1)]
    facts = run(warehouse.fact_headcount, months, function_assumptions=rates)
    assert {tuple(row.values()) for row in records(facts)} == {
        (1, 20240201, 2, 2, 2, 100, 25),
        (1, 20240201, 2, 5, None, 50, None),
    }


def test_fact_statements_keep_all_null_months_and_report_imbalance(run):
    months = [
        submission(0, total_assets=10, total_liabilities=3, total_equity=4, cfo=5),
        submission(0, "base_plan"),
    ]
    facts = run(warehouse.fact_statements, [*months, submission(0, "draft")])
    assert select_tuples(facts, "scenario_key", "balance_check", "cfo") == {
        (2, 3, 5),
        (1, None, None),
    }


def test_star_pl_slices_roll_up_months_to_quarters_and_years(run):
    months = [
        submission(0, revenue=1),
        submission(1, revenue=2),
        submission(3, entity_id=2, revenue=4),
    ]
    assert select_tuples(
        run(warehouse.star_pl_slices, months), "period", "amount", "entities"
    ) == {
        *{("2024-01", 1, 1), ("2024-02", 2, 1), ("2024-04", 4, 1)},
        *{("2024-Q1", 3, 1), ("2024-Q2", 4, 1), ("2024", 7, 2)},
    }


def test_annual_summary_computes_burn_share_only_when_platform_is_profitable(run):
    segments = {"platform_operating_income": 40, "frontier_operating_income": -10}
    months = [
        submission(offset, revenue=100, operating_income=30, **segments)
        for offset in (0, 11)
    ]
    months.append(
        submission(12, platform_operating_income=-1, frontier_operating_income=-1)
    )
    summary = select_tuples(
        run(kpis.annual_summary, months),
        "year",
        "revenue",
        "operating_margin",
        "frontier_burn_share",
    )
    assert summary == {(2024, 200, 0.3, 0.25), (2025, 0, None, None)}


def test_latest_snapshot_computes_yoy_growth_without_forward_filling_nulls(run):
    months = [
        submission(0, revenue=100, cash=7),
        submission(12, revenue=150),
        submission(3, "base_plan", cash=1),
    ]
    latest = select_tuples(
        run(kpis.latest_snapshot, months), "scenario", "quarter", "revenue_yoy", "cash"
    )
    assert latest == {
        ("actual", "2025-Q1", 0.5, None),
        ("base_plan", "2024-Q2", None, 1),
    }


def test_trailing_periods_skip_missing_quarters_and_use_all_history(run):
    months = [
        submission(3 * quarter, revenue=2**quarter)
        for quarter in range(13)
        if quarter != 10
    ]
    periods = records(run(kpis.trailing_periods, months), "recency")
    assert [row["revenue"] for row in periods] == [
        2**quarter for quarter in (12, 11, 9, 8, 7, 6, 5, 4)
    ]
    assert [row["in_capital_view"] for row in periods] == [True] * 6 + [False] * 2
    assert periods[-1]["rule_of_40"] == 1500


def test_department_headcount_is_not_forward_filled_across_quarters(run):
    months = [
        submission(0, hc_research=3),
        submission(1, hc_research=4.5),
        submission(2),
        submission(3),
    ]
    headcounts = index_by_key(
        run(kpis.department_headcount, months), "quarter", "function_code"
    )
    assert len(headcounts) == 10
    assert [
        headcounts[quarter, "research"]["headcount"]
        for quarter in ("2024-Q1", "2024-Q2")
    ] == [4.5, None]


def test_consolidated_kpis_are_ratios_of_sums(run):
    months = [
        submission(0, revenue=100, operating_income=50, headcount_total=1),
        submission(2, entity_id=2, revenue=300, operating_income=30, headcount_total=3),
    ]
    group_kpis = select_tuples(
        run(kpis.consolidated_kpis, months),
        "entities",
        "operating_margin",
        "revenue_per_head",
        "cash",
    )
    assert group_kpis == {(2, 0.2, 400, None)}


def test_align_tracks_reports_track_presence_per_geo(run):
    months = [
        submission(0, mau_na=1, fx_eu=2),
        submission(0, "base_plan", mau_na=3, adsrev_row=4),
    ]
    assert select_tuples(
        run(variance.align_tracks, months), "geo", "presence", "mau_actual", "mau_plan"
    ) == {
        ("na", "both", 1, 3),
        ("eu", "actual_only", None, None),
        ("row", "plan_only", None, None),
    }


def test_plan_wape_sums_absolute_errors(run):
    actual = [
        submission(offset, operating_income=value)
        for offset, value in enumerate([-100, 300, 999])
    ]
    plan = [
        submission(offset, "base_plan", operating_income=value)
        for offset, value in enumerate([-80, 280, None])
    ]
    (score,) = records(run(variance.plan_wape, actual + plan))
    assert list(score.values())[2:] == ["operating_income", 2, 40, 400, 0.1]


def test_balance_tie_out_fails_on_imbalance_of_at_least_one_dollar(run):
    asset_totals = [(0, 10.5), (1, 9), (2, 11), (3, None)]
    months = [
        submission(offset, total_assets=assets, total_liabilities=4, total_equity=6)
        for offset, assets in asset_totals
    ]
    (result,) = records(run(checks.balance_tie_out, months))
    assert list(result.values())[2:] == [4, 3, 2, 1, month(1), False]


def test_bridge_tie_out_fails_on_unexplained_variance(run):
    drivers = {"arpu_na": 1, "fx_na": 1}
    months = [
        submission(0, "base_plan", entity_id, mau_na=1, adsrev_na=100, **drivers)
        for entity_id in (1, 2)
    ]
    months += [
        submission(0, entity_id=mau, mau_na=mau, adsrev_na=200, **drivers)
        for mau in (1, 2)
    ]
    failures = [
        row for row in records(run(checks.bridge_tie_out, months)) if not row["passed"]
    ]
    assert [
        (row["entity_id"], row["bridge"], row["worst_gap"]) for row in failures
    ] == [(1, "revenue", 100)]


def test_statement_articulation_reports_rollforward_mismatch_and_skips_month_gaps(run):
    flows = {
        "cfo": 5,
        "cfi": -2,
        "cff": 0,
        "net_income": 4,
        "capex": 2,
        "depreciation": 1,
    }
    months = [
        submission(0, cash=10, retained_earnings=0, ppe_net=0),
        submission(1, cash=13, retained_earnings=6, ppe_net=1.5, **flows),
        submission(3, cash=0, **flows),
    ]
    (mismatch,) = records(run(checks.statement_articulation, months))
    assert list(mismatch.values())[2:] == [month(1), "retained_earnings", 6, 4, 2]


def test_kpi_range_checks_flag_only_out_of_range_values(run):
    months = [
        submission(0, revenue=100, gross_profit=90, operating_income=0),
        submission(12, revenue=400, gross_profit=100, operating_income=300),
    ]
    assert select_tuples(
        run(checks.kpi_range_checks, months), "quarter", "kpi", "value", "side", "bound"
    ) == {
        ("2025-Q1", "gross_margin", 0.25, "low", 0.4),
        ("2025-Q1", "operating_margin", 0.75, "high", 0.6),
        ("2025-Q1", "revenue_yoy", 3, "high", 1),
    }


def test_scenario_direction_checks_pass_and_fail(run):
    tracks = {
        "base_plan": (100, 20, 10),
        "freeze": (100, 25, 9),
        "thaw": (100, 25, None),
        "slump": (90, 10, 10),
    }
    tracks["soft"] = (80, 19, 10)
    measures = ("revenue", "operating_income", "headcount_total")
    months = [
        submission(0, code, **dict(zip(measures, values)))
        for code, values in tracks.items()
    ]
    scenarios = [
        rows.scenario_row(code, headcount_freeze=True) for code in ("freeze", "thaw")
    ]
    scenarios += [
        rows.scenario_row(code, macro_index=0.9) for code in ("slump", "soft")
    ]
    results = select_tuples(
        run(checks.scenario_direction_checks, months, scenario_library=scenarios),
        "scenario",
        "passed",
    )
    assert results == {
        ("freeze", True),
        ("thaw", False),
        ("slump", True),
        ("soft", False),
    }


def test_market_ramp_reaches_full_run_rate_and_applies_seasonality(run):
    scenarios = [rows.scenario_row("abroad", new_geo=True, new_geo_ramp_months=2)]
    entities = [rows.entity(seasonality=[1.0] * 3 + [2.0] * 9)]
    months = run(
        planning.market_ramp, scenario_library=scenarios, entity_assumptions=entities
    )
    ramp = index_by_key(months, "scenario", "plan_month")
    assert [ramp["abroad", t]["new_geo_revenue"] for t in range(4)] == approx(
        [0, 9.5e6, 19e6, 38e6]
    )
    assert ramp["base_plan", 35]["new_geo_revenue"] == 0


def test_scenario_impact_by_year_with_halved_marketing_spend(run):
    entities = [rows.entity(start_marketing=100, interest_rate=0)]
    scenarios = [rows.scenario_row("cut", marketing_spend_mult=0.5)]
    impact = run(
        planning.scenario_impact_by_year,
        scenario_library=scenarios,
        entity_assumptions=entities,
    )
    assert column(impact, "operating_income_delta", "year") == [600] * 3
    ap_reduction = 50 * 52 / 30.4
    assert column(impact, "cash_delta", "year") == approx(
        [600 - ap_reduction, 1200 - ap_reduction, 1800 - ap_reduction]
    )


def test_cash_runway_counts_months_until_cash_is_negative(run):
    entities = [
        rows.entity(start_marketing=100, opening_cash=300, interest_rate=0, dpo_days=0)
    ]
    (runway,) = records(run(planning.cash_runway, entity_assumptions=entities))
    assert list(runway.values())[2:] == [
        -3300,
        month(35, 2026),
        -3300,
        month(3, 2026),
        3,
        month(0, 2026),
    ]


def test_marketing_response_fit_recovers_known_curve_parameters(run):
    months = [
        submission(
            offset,
            "actual",
            entity_id,
            marketing_spend=offset,
            gross_logo_adds=40 + 10 * log1p(offset / 5),
        )
        for entity_id, num_months in ((1, 12), (2, 11))
        for offset in range(num_months)
    ]
    entities = [rows.entity(entity_id, reference_spend=5) for entity_id in (1, 2)]
    fitted_row, no_fit_row = records(
        run(planning.marketing_response_fit, months, entity_assumptions=entities),
        "entity_id",
    )
    assert list(fitted_row.values())[2:] == ["ok", approx(40), approx(0.25), approx(1)]
    assert list(no_fit_row.values())[1:] == [11, "no_fit", None, None, None]


def test_segment_income_allocates_shared_costs_to_frontier_segment(run):
    amounts = {
        "ads_revenue": 5000,
        "device_revenue": 1000,
        "device_cost": 400,
        "capex": 200,
        "marketing_spend": 100,
    }
    entries = [rows.entry(0, account, amount) for account, amount in amounts.items()]
    entities = [rows.entity(useful_life_months=1, dep_cogs_share=0.5)]
    (segments,) = records(
        run(ledger.segment_income, ledger_entries=entries, entity_assumptions=entities)
    )
    frontier_income = 1000 - 400 - 15 - 22.5 - 10 - 6
    assert list(segments.values())[2:] == approx(
        [5000, 1000, 5300 - frontier_income, frontier_income]
    )


def test_baseline_forecast_bands_with_two_ensemble_members(run):
    # Total absolute holdout error is 1,800 for naive (constant 200) and 300 for drift (+100 a month, always off by 50).
    history = rows.revenue_series([100, 200, 250, 350, 450, 550, 650, 750])
    first_step = records(run(forecasts.baseline_forecast_bands, history), "step")[0]
    drift = 650 / 7
    assert (first_step["members"], first_step["spread"]) == (2, approx(drift / 2))
    assert first_step["forecast"] == approx(750 + drift * 6 / 7, abs=0.001)
    assert first_step["upper_80"] - first_step["forecast"] == approx(1.28 * drift / 2)
    assert first_step["forecast"] - first_step["lower_95"] == approx(1.96 * drift / 2)


def test_walk_forward_backtest_scores_every_origin_from_month_twelve(run):
    scores = index_by_key(
        run(forecasts.walk_forward_backtest, rows.revenue_series(range(1, 15))),
        "member",
        "step",
    )
    assert {key: (row["trials"], row["wape"]) for key, row in scores.items()} == {
        ("last", 1): (2, approx(2 / 27)),
        ("last", 2): (1, approx(2 / 14)),
        ("same_month", 1): (2, approx(24 / 27)),
        ("same_month", 2): (1, approx(12 / 14)),
        ("drift", 1): (2, 0),
        ("drift", 2): (1, 0),
    }


def test_adjustment_notes_are_concatenated_in_id_order_including_unapplied(run):
    first = rows.adjustment(1, "fx_shock", "eu", 0.1, " euro; up")
    second = rows.adjustment(1, "strike", None, 1, "b")
    others = [
        rows.adjustment(1, "cloud_upside", None, 1, ""),
        rows.adjustment(36, "cloud_upside", None, 1, "late"),
    ]
    unknown_entity_row = rows.adjustment(0, "cloud_upside", None, 1, "who", entity_id=2)
    adjustments = [second, first, first, unknown_entity_row, *others]
    notes = run(
        planning.adjustment_notes,
        plan_adjustments=adjustments,
        entity_assumptions=[rows.entity()],
    )
    assert {tuple(row.values()) for row in records(notes)} == {
        (1, 1, month(1, 2026), " euro; up; b", 2, 1),
        (2, 0, None, "who", 1, 1),
    }


def test_customer_retention_computes_yoy_bridge_and_fills_missing_quarters(run):
    billings = {
        "grown": (100, 130),
        "shrunk": (50, 40),
        "lost": (20, None),
        "refunded": (30, -5),
        "won": (None, 7),
    }
    entries = [
        rows.entry(offset, " Cloud_Revenue", amount, customer_id=customer_id)
        for customer_id, amounts in enumerate(billings.values())
        for offset, amount in zip((0, 12), amounts)
    ]
    quarters = records(
        run(ledger.customer_retention, ledger_entries=entries + entries[:1]), "quarter"
    )
    assert [row["closing"] for row in quarters] == [200, 0, 0, 0, 177]
    assert list(quarters[0].values())[-2:] == [None, None]
    assert list(quarters[-1].values())[1:] == [
        "2025-Q1",
        200,
        7,
        30,
        10,
        50,
        177,
        4,
        1,
        2,
        3,
        0.85,
        0.5,
    ]
