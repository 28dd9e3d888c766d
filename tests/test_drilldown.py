"""Tests for variance bridges with data-driven dimension members, and their rollups across entities."""

import re
from collections import Counter

import pytest

from ledgerloom.operators.drilldown import roll_up_bridges
from ledgerloom.operators.variance import REVENUE_BRIDGE, bridge_members
from ledgerloom.queries import variance
from tests import rows
from tests.compare import index_by_key, records
from tests.results import run_queries

EFFECTS = (
    "volume_effect",
    "price_effect",
    "fx_effect",
    "headcount_effect",
    "rate_effect",
)


def test_new_geo_requires_only_columns_and_code_list_entry(spark, tmp_path):
    drivers = {"base_plan": (100, 2, 1), "actual": (110, 2.5, 0.9)}
    submissions = [
        rows.submission(
            0,
            scenario,
            entity_id,
            mau_eu=mau,
            arpu_eu=arpu,
            fx_eu=fx,
            adsrev_eu=mau * arpu * fx,
        )
        for scenario, (mau, arpu, fx) in drivers.items()
        for entity_id in (1, 2)
    ]
    mena_exprs = [
        f"if(entity_id = 1, {prefix}_eu, NULL) AS {prefix}_mena"
        for prefix in REVENUE_BRIDGE.inputs
    ]
    wide_df = rows.create_df(spark, "monthly_financials", submissions).selectExpr(
        "*", *mena_exprs, "mau_eu AS adsrev_unlisted"
    )
    wide_df.write.parquet(str(tmp_path / "monthly_financials.parquet"))
    codes = [
        {"code": code, "list_name": "geo", "sort_order": 1, "group_name": "emea"}
        for code in ("eu", "mena")
    ]
    data_dir = rows.add_files(tmp_path, code_lists=codes)

    bridge = index_by_key(variance.revenue_bridge(spark, data_dir), "entity_id", "geo")
    assert bridge.keys() == {
        (1, "eu"),
        (1, "mena"),
        (1, "unlisted"),
        (2, "eu"),
        (2, "unlisted"),
    }
    assert list(bridge[1, "mena"].values())[3:] == pytest.approx(
        [200, 247.5, 47.5, 20, 55, -27.5, 0]
    )
    assert list(bridge[1, "unlisted"].values())[3:] == [100, 110, 10, 0, 0, 0, 10]
    assert index_by_key(variance.variance_review(spark, data_dir), "entity_id")[1][
        "price_effect"
    ] == pytest.approx(110)

    nodes = index_by_key(
        variance.group_variance_drilldown(spark, data_dir), "level", "node"
    )
    assert {
        node: (row["entities"], round(row["price_effect"], 6))
        for node, row in nodes.items()
    } == {
        ("member", "eu"): (2, 110),
        ("member", "mena"): (1, 55),
        ("group", "emea"): (2, 165),
        ("total", "all"): (2, 165),
    }


def test_physical_plan_is_independent_of_member_count(spark, capsys):
    plans = []
    for member_count in (2, 3000):
        measure_exprs = (
            "double(1 + id % 2) AS mau",
            "3D AS arpu",
            "1D AS fx",
            "mau * arpu AS adsrev",
        )
        key_exprs = (
            "1L AS entity_id",
            "if(id % 2 = 1, 'actual', 'base_plan') AS scenario",
            "DATE '2024' AS month_start",
        )
        stores_df = spark.range(2 * member_count).selectExpr(
            *key_exprs, "id div 2 AS store", *measure_exprs
        )
        bridge_df = bridge_members(stores_df, [REVENUE_BRIDGE], ["store"])
        bridge_df.explain()
        plans.append(re.sub(r"\d+", "", capsys.readouterr().out))
    assert plans[0] == plans[1]
    assert [round(row.volume_effect, 6) for row in bridge_df.collect()] == [3] * 3000


def test_rollup_distinguishes_null_member_from_total(spark):
    members = [
        (1, None, None, 1.0),
        (1, "all", None, 2.0),
        (2, "all", None, 4.0),
        (2, "x", "all", 8.0),
    ]
    bridge_df = spark.createDataFrame(
        members, "entity_id int, member string, group_name string, variance double"
    )
    rollup_df = roll_up_bridges(
        bridge_df.selectExpr("*", "'pay' AS bridge", "'2024-Q1' AS quarter")
    )
    assert {row[2:4]: row[4:] for row in rollup_df.collect()} == {
        ("member", None): (1, 1),
        ("member", "all"): (2, 6),
        ("member", "x"): (1, 8),
        ("group", ""): (2, 7),
        ("group", "all"): (1, 8),
        ("total", "all"): (2, 15),
    }


def test_totals_match_variance_review_summed_across_entities(spark, awkward_dir):
    results = run_queries(
        spark, awkward_dir, "group_variance_drilldown", "variance_review"
    )
    expected = Counter()
    for review in records(results["variance_review"]):
        expected.update(
            {(review["quarter"], effect): review[effect] for effect in EFFECTS}
        )
    totals = [
        row
        for row in records(results["group_variance_drilldown"])
        if row["level"] == "total"
    ]
    actual = {
        (row["quarter"], effect): row[effect]
        for row in totals
        for effect in EFFECTS
        if row[effect] is not None
    }
    assert len(actual) > 10 and actual == pytest.approx(
        {key: expected[key] for key in actual}
    )
