"""Tests for projecting extra dimension members: geos and functions outside the declared set."""

import re

import pyarrow as pa
import pytest

from ledgerloom.jobs.warehouse import build_warehouse
from ledgerloom.plans import members
from ledgerloom.queries import planning
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.vocabulary import SCENARIO_MONTH_KEY
from tests import rows
from tests.compare import assert_same_rows, index_by_key
from tests.results import run_queries


def create_business_data(
    folder, geo_code: str, function_code: str, shops: int = 0
) -> str:
    """Write input tables for two entities and return the data directory.

    Entity 1 has the given geo and function alongside declared ones. Entity 2 has no functions and
    ``shops`` generated geos (none by default).
    """
    return rows.create_data_dir(
        folder,
        entity_assumptions=[
            rows.entity(opening_cash=1e6, content_pct=0.1, capex_pct=0.2),
            rows.entity(2),
        ],
        geo_assumptions=[
            rows.geo("na", 1, 12),
            rows.geo(geo_code, 2, 6, mau_growth=1.0, fx=0.5),
            rows.geo(geo_code, 9, 9, entity_id=3),
            *(rows.geo(f"shop {i}", 0.001, 12, entity_id=2) for i in range(shops)),
        ],
        function_assumptions=[
            rows.function("engineering", 5, pay=2400, rnd_expense=1),
            rows.function(
                function_code,
                10,
                growth=0.5,
                pay=1200,
                sbc_rate=0.1,
                cogs=0.25,
                gna_expense=0.75,
            ),
        ],
        plan_adjustments=[
            rows.adjustment(3, "demand_miss", geo_code, -0.5),
            rows.adjustment(11, "fx_shock", geo_code, 0.2),
            rows.adjustment(2, "hiring_overrun", function_code, 0.1),
            rows.adjustment(2, "hiring_overrun", geo_code, 9.0),
            rows.adjustment(2, "demand_miss", geo_code.upper(), 9.0),
        ],
        scenario_library=[
            rows.scenario_row(
                "push",
                headcount_growth_mult=[{"function_code": function_code, "factor": 2.0}],
            )
        ],
        code_lists=[
            *rows.code_lists(),
            {"code": "mena", "list_name": "geo", "sort_order": 9},
            {"code": "legal", "list_name": "function", "sort_order": 9},
        ],
    )


@pytest.fixture(scope="module")
def further(spark, tmp_path_factory) -> dict:
    data_dir = create_business_data(
        tmp_path_factory.mktemp("further"), "middle east", "legal & `tax`", shops=500
    )
    return run_queries(
        spark, data_dir, "member_plan", "usage_revenue", "headcount_plan"
    )


def test_adjustments_and_scenario_params_apply_to_extra_members(further):
    geo_row = index_by_key(
        further["usage_revenue"], *planning.SCENARIO_PLAN_MONTH_KEY, "geo"
    )[1, "push", 11, "middle east"]
    assert [geo_row[name] for name in ("mau", "arpu", "fx", "adsrev")] == pytest.approx(
        [4, 3, 0.6, 600_000]
    )
    headcount_plan = index_by_key(
        further["headcount_plan"], *planning.SCENARIO_PLAN_MONTH_KEY, "function_code"
    )
    headcounts = [
        headcount_plan[1, scenario, 11, "legal & `tax`"]["headcount"]
        for scenario in ("base_plan", "push")
    ]
    assert headcounts == pytest.approx([16.5, 22])


def test_statements_balance_and_include_all_members(further):
    months = index_by_key(further["member_plan"], *SCENARIO_MONTH_KEY)
    push_row = months[1, "push", rows.month(11, 2026)]
    shops_row = months[2, "base_plan", rows.month(0, 2026)]
    assert [
        push_row[name] for name in ("revenue", "headcount_total", "sbc")
    ] == pytest.approx([1_600_000, 27, 220])
    assert [
        shops_row[name] for name in ("revenue", "total_mau_m", "headcount_total")
    ] == pytest.approx([500_000, 0.5, 0])
    assert len(months) == 2 * 2 * 36
    assert max(abs(month["balance_check"]) for month in months.values()) < 1e-3


def test_extra_member_projection_matches_declared_member(spark, tmp_path):
    query_names = (
        "three_statement_plan",
        "phased_scenario_plan",
        "variable_costs",
        "scenario_sweep",
        "compound_growth",
    )
    declared = run_queries(
        spark,
        create_business_data(tmp_path / "declared", "eu", "operations"),
        *query_names,
    )
    extra = run_queries(
        spark, create_business_data(tmp_path / "further", "mena", "legal"), *query_names
    )
    for name in ("phased_scenario_plan", "variable_costs", "scenario_sweep"):
        assert_same_rows(extra[name], declared[name])

    growth_pdf = (
        extra["compound_growth"]
        .to_pandas()
        .replace({"member_code": {"mena": "eu", "legal": "operations"}})
    )
    assert_same_rows(pa.table(growth_pdf), declared["compound_growth"])
    wide_plan = extra["three_statement_plan"]
    columns = declared["three_statement_plan"].column_names
    renamed_columns = [
        re.sub("_eu$", "_mena", name).replace("_operations", "_legal")
        for name in columns
    ]
    assert_same_rows(
        wide_plan.select(renamed_columns).rename_columns(columns),
        declared["three_statement_plan"],
    )
    assert wide_plan["adsrev_eu"].null_count == wide_plan.num_rows


def test_star_schema_includes_plan_only_members_and_reconciles_with_gold(
    spark, tmp_path
):
    tables = build_warehouse(
        OutputFolder(spark, tmp_path / "out"),
        create_business_data(tmp_path / "in", "mena", "legal"),
    )
    for fact, measure in (("fact_revenue", "ads_revenue"), ("fact_headcount", "sbc")):
        fact_total, gold_total = (
            tables[name].groupBy().sum(measure).first()[0]
            for name in (fact, "gold_monthly")
        )
        assert fact_total == pytest.approx(gold_total) and gold_total > 0
    geo_counts_df = (
        tables["fact_revenue"]
        .join(tables["dim_geo"], "geo_key")
        .groupBy("geo_code")
        .count()
    )
    assert sorted(geo_counts_df.collect()) == [("mena", 72), ("na", 72)]


def test_exceeding_member_column_limit_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(members, "MAX_FURTHER_COLUMNS", 5)
    with pytest.raises(ValueError, match="member_plan takes any number"):
        planning.three_statement_plan(
            spark, create_business_data(tmp_path, "mena", "legal")
        )


def test_exploded_monthly_rows_are_not_shuffled(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    planning.member_plan(session, sample_dir).explain()
    exchange_depth, shuffled = None, []
    for indent, operator in re.findall(
        r"^([ :+-]*)(.+)", capsys.readouterr().out, re.MULTILINE
    ):
        if exchange_depth is None or len(indent) <= exchange_depth:
            exchange_depth = len(indent) if operator.startswith("Exchange") else None
        if operator.startswith("Generate inline(arrays_zip(_periods"):
            shuffled.append(exchange_depth is not None)
    assert shuffled == [False] * 4
