"""Tests that the driver-based forecast rolls forward reported drivers and balances."""

import math
from statistics import median

import pytest
from pytest import approx

from ledgerloom.forecasting.driver_based import (
    forecast_driver_statements,
    build_driver_assumptions,
)
from ledgerloom.queries import forecasts
from ledgerloom.vocabulary import REVENUE_STREAMS
from tests import rows
from tests.compare import column, index_by_key, records
from tests.results import run_queries

CASES = (
    "steady",
    "silent_driver",
    "closed_geo",
    "gap",
    "null_revenue",
    "late_capex",
    "unplanned_pay",
    "books",
)
IDS = {
    case: entity_id
    for entity_id, case in enumerate((*CASES, "young", "unknown"), start=1)
}


def make_constant_months(case: str, months: int = 30, **columns) -> list[dict]:
    """Build monthly rows with a constant $1M of revenue and 1M users in North America."""
    return rows.revenue_series(
        [1e6] * months, IDS[case], mau_na=1, arpu_na=12, marketing_spend=0.0, **columns
    )


def override_months(months: list[dict], indices, **columns) -> list[dict]:
    return [
        {**month, **columns} if index in indices else month
        for index, month in enumerate(months)
    ]


@pytest.fixture(scope="module")
def forecast(spark, tmp_path_factory):
    """Return a lookup of six-month forecasts by test case and column, assuming a four-month asset life and no tax."""
    financials = {
        "cash": 5e6,
        "ppe_net": 9e6,
        "other_assets": 1e6,
        "total_equity": 14e6,
        "capex": 400,
    }
    months = [
        *override_months(
            make_constant_months("steady", hc_research=10, capex=1200, cash=5e6),
            (0, 1),
            mau_eu=50,
            arpu_eu=50,
        ),
        *override_months(
            make_constant_months("silent_driver"), range(16, 30), mau_na=None
        ),
        *override_months(
            make_constant_months("closed_geo", adsrev_eu=0),
            range(28),
            mau_eu=1,
            arpu_eu=6,
            adsrev_eu=5e5,
        ),
        *override_months(make_constant_months("gap", 20), [19], capex=4e6),
        make_constant_months("gap")[-1],
        *override_months(
            make_constant_months("null_revenue"),
            [28],
            revenue=None,
            capex=4e6,
            cash=2e6,
        ),
        *override_months(
            make_constant_months("late_capex"), [29], revenue=None, capex=4e6
        ),
        *make_constant_months("unplanned_pay", hc_operations=90, comp_operations=9e5),
        *make_constant_months("books", **financials),
        *make_constant_months("young", 7),
        *make_constant_months("unknown"),
    ]
    assumptions = {
        "useful_life_months": 4,
        "tax_rate": 0,
        "interest_rate": 0,
        "dso_days": 0,
    }
    data_dir = rows.create_data_dir(
        tmp_path_factory.mktemp("drivers"),
        monthly_financials=months,
        entity_assumptions=[
            rows.entity(IDS[case], **assumptions) for case in (*CASES, "young")
        ],
        geo_assumptions=[rows.geo("na", 0, 0, fx=1.1)],
        function_assumptions=[rows.function("research", pay=120_000, rnd_expense=1)],
    )
    forecast_rows = index_by_key(
        forecasts.driver_based_forecast(spark, data_dir), "entity_id", "step"
    )
    assert len(forecast_rows) == 6 * len(IDS)
    return lambda case, name: [
        forecast_rows[IDS[case], step][name] for step in range(1, 7)
    ]


def test_constant_drivers_roll_actuals_forward(forecast):
    assert forecast("steady", "driver_revenue") == approx([1.1e6] * 6)
    assert forecast("steady", "operating_income") == approx(
        [1e6 - cost for cost in (900, 600, 300, 0, 0, 0)], abs=1e-6
    )
    assert forecast("steady", "cash") == approx([6e6, 7e6, 8e6, 9e6, 10e6, 11e6])


def test_revenue_stream_ends_on_zero_revenue_but_not_on_null_driver(forecast):
    assert forecast("silent_driver", "driver_revenue") == approx([1e6] * 6)
    assert forecast("closed_geo", "driver_revenue") == approx([1e6] * 6)


def test_assets_keep_depreciating_across_reporting_gaps(forecast):
    assert forecast("gap", "operating_income") == approx([1e6] * 6)


def test_includes_capex_and_balances_from_null_revenue_months(forecast):
    assert forecast("null_revenue", "operating_income") == approx(
        [0, 0, 1e6, 1e6, 1e6, 1e6], abs=1e-6
    )
    assert forecast("null_revenue", "ppe_net") == approx([1e6, 0, 0, 0, 0, 0])
    assert forecast("null_revenue", "cash")[0] == approx(3e6)
    assert forecast("late_capex", "operating_income") == approx(
        [0, 0, 0, 0, 1e6, 1e6], abs=1e-6
    )


def test_function_without_assumptions_uses_reported_compensation(forecast):
    assert forecast("unplanned_pay", "operating_income") == approx([1e5] * 6)


def test_opening_ppe_and_equity_use_reported_values_even_if_unbalanced(forecast):
    cumulative_depreciation = [300, 500, 600, 600, 600, 600]
    assert forecast("books", "ppe_net") == [
        9e6 - amount for amount in cumulative_depreciation
    ]
    cumulative_earnings = [
        step * 1e6 - amount
        for step, amount in enumerate(cumulative_depreciation, start=1)
    ]
    assert forecast("books", "total_equity") == approx(
        [14e6 + amount for amount in cumulative_earnings], abs=1e-6
    )
    assert forecast("books", "opening_imbalance") == [1e6] * 6
    assert forecast("books", "balance_check") == approx([1e6] * 6)


def test_every_entity_with_history_has_rows_and_a_status(forecast):
    assert {case: forecast(case, "status")[0] for case in IDS} == {
        **dict.fromkeys(CASES, "ok"),
        "young": "short_history",
        "unknown": "no_assumptions",
    }
    assert forecast("young", "reconciled_revenue") == [None] * 6
    assert forecast("unknown", "reconciled_revenue") == approx([1e6] * 6)


def test_additional_geos_and_functions_are_forecast_from_available_columns(spark):
    # One geo gains a million users a month, another reports only its revenue, and one function has no assumptions.
    monthly_df = rows.create_df(
        spark, "monthly_financials", make_constant_months("steady")
    ).selectExpr(
        "*",
        "months_between(month_start, DATE '2023-12-01') AS mau_mena",
        "6D AS arpu_mena",
        "7e4 AS adsrev_nordics",
        "10D AS hc_legal",
        "3e3 AS comp_unassigned",
    )
    assumptions = build_driver_assumptions(
        monthly_df,
        rows.create_df(spark, "entity_assumptions", [rows.entity()]),
        rows.create_df(spark, "geo_assumptions", [rows.geo("mena", 0, 0, fx=0.5)]),
        rows.create_df(
            spark,
            "function_assumptions",
            [rows.function("legal", pay=24_000, sbc_rate=0.1, cogs=1)],
        ),
    )
    expected = {
        "revenue": [1e6 + 7e4 + 250_000 * users for users in range(31, 37)],
        "cogs": [20_000] * 6,
        "gna_expense": [3000 + 0.3 * 2000] * 6,
        "balance_check": [0] * 6,
    }
    result = (
        forecast_driver_statements(monthly_df, assumptions)
        .select("month_start", *expected)
        .toArrow()
    )
    for name, values in expected.items():
        assert column(result, name) == approx(values, rel=1e-3, abs=1e-3), name


def test_forecast_is_accurate_internally_consistent_and_reconciled(spark, sample_dir):
    result, baselines = run_queries(
        spark, sample_dir, "driver_based_forecast", "baseline_weights"
    ).values()
    ok_rows = {
        key: row
        for key, row in index_by_key(result, "entity_id", "step").items()
        if row["status"] == "ok"
    }
    naive_wapes = [row["wape"] for row in records(baselines) if row["member"] == "last"]
    assert median(
        row["driver_wape"] for row in ok_rows.values() if row["driver_wape"] is not None
    ) < 0.5 * median(naive_wapes)
    assert (
        median(
            abs(row["gap"] / row["direct_revenue"])
            for row in ok_rows.values()
            if row["direct_revenue"]
        )
        < 0.05
    )
    for (entity_id, step), row in ok_rows.items():
        assert row["driver_revenue"] == approx(
            sum(row[stream] for stream in REVENUE_STREAMS)
        )
        assert row["balance_check"] == approx(row["opening_imbalance"], abs=0.01)
        if step > 1:
            assert row["cash"] == approx(
                ok_rows[entity_id, step - 1]["cash"] + row["fcf"]
            )
        low, high = sorted(
            [row["driver_revenue"], row["direct_revenue"] or row["driver_revenue"]]
        )
        assert low - 0.01 <= row["reconciled_revenue"] <= high + 0.01


def test_forecast_is_complete_and_finite_on_edge_case_data(spark, awkward_dir):
    ok_rows = records(
        forecasts.driver_based_forecast(spark, awkward_dir).filter("status = 'ok'")
    )
    assert len(ok_rows) == 3 * 6
    assert all(
        math.isfinite(row[name])
        for row in ok_rows
        for name in ("net_income", "cash", "reconciled_revenue")
    )
