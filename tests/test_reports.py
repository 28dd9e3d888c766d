"""Tests that reports match the reference SQL exactly and round-trip through storage unchanged."""

import re
from datetime import datetime, timezone

import pytest

from ledgerloom.forecasting.members import MODELS
from ledgerloom.jobs.publishing import find_report
from ledgerloom.queries import commentary
from ledgerloom.queries.catalog import load_reference_sql
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from tests import rows
from tests.compare import index_by_key, records, run_sql
from tests.faults import Stopped, fail_during_swap
from tests.results import run_queries
from tests.styles import billions, contains_in_order, money, percent, whole


def index_by_quarter(table) -> dict:
    return index_by_key(table, "entity_id", "quarter")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def kpis(data_dir) -> dict:
    sql = load_reference_sql()
    query = f"""
        SELECT quarters.*, coalesce(entity_name, entity_id::VARCHAR) AS name
        FROM (FROM ({sql["quarterly_rollup"]}) JOIN ({sql["kpi_suite"]}) USING (entity_id, scenario, quarter)) quarters
        LEFT JOIN entity_assumptions USING (entity_id)
        WHERE scenario = 'actual'"""
    return index_by_quarter(run_sql(data_dir, query))


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    query_names = (
        "ensemble_forecast",
        "business_review",
        "board_report",
        "earnings_summary",
    )
    return run_queries(spark, data_dir, *query_names)


@pytest.fixture(scope="module")
def reports(results) -> dict[str, dict]:
    return {
        "qbr": index_by_quarter(results["business_review"]),
        "board": index_by_quarter(results["board_report"]),
        "earnings": index_by_quarter(results["earnings_summary"]),
    }


def test_report_titles_include_entity_and_quarter(reports, kpis):
    for reports_by_key in reports.values():
        for key, report in reports_by_key.items():
            assert contains_in_order(
                report["markdown"].splitlines()[0],
                ["# ", kpis[key]["name"], report["quarter"]],
            )


def test_business_review(data_dir, reports, kpis):
    variances = index_by_quarter(
        run_sql(data_dir, load_reference_sql()["variance_review"])
    )
    pl_lines = index_by_key(
        run_sql(data_dir, load_reference_sql()["pl_variance"]),
        "entity_id",
        "quarter",
        "line_order",
    )
    assert reports["qbr"].keys() == variances.keys()
    for key, review in reports["qbr"].items():
        kpi = kpis[key]
        headline = [
            money(kpi["revenue"]),
            *(
                percent(kpi[name])
                for name in ("revenue_yoy", "operating_margin", "fcf_margin")
            ),
            whole(kpi["rule_of_40"]),
            money(kpi["frontier_operating_income"]),
            whole(kpi["frontier_drag_bps"]),
        ]
        bridge_columns = (
            "ads_actual",
            "ads_plan",
            "ads_variance",
            "volume_effect",
            "price_effect",
            "fx_effect",
        )
        bridge = [money(variances[key][name]) for name in bridge_columns]
        table = "\n".join(
            f"| {line['line']} | {money(line['plan'])} | {money(line['actual'])} | {money(line['variance'])} | "
            f"{percent(line['variance_pct'], '+.1f')} |"
            for line in (pl_lines[(*key, order)] for order in range(1, 9))
        )
        efficiency = [
            *(
                percent(kpi[f"{cost}_pct_revenue"])
                for cost in ("rnd", "snm", "capex", "sbc")
            ),
            money(kpi["revenue_per_head"]),
            percent(kpi["nrr"], ".0f"),
        ]
        verdict = (
            None
            if kpi["rule_of_40"] is None
            else "above" if kpi["rule_of_40"] >= 40 else "below"
        )
        expected = (
            " | ".join(headline),
            verdict,
            " | ".join(bridge),
            table,
            " | ".join(efficiency),
        )
        assert tuple(review.values())[2:7] == expected
        assert contains_in_order(
            review["markdown"],
            ["## ", *headline, "## ", *bridge, "## ", table, "## ", *efficiency],
        )
        assert re.findall("above|below", review["markdown"]) == [verdict] * bool(
            verdict
        )


def test_board_report(results, reports):
    forecasts = [
        month
        for month in records(results["ensemble_forecast"], "step")
        if month["status"] == "ok"
    ]
    assert reports["board"].keys() == reports["qbr"].keys()
    for key, report in reports["board"].items():
        review, outlook = reports["qbr"][key], [
            month for month in forecasts if month["entity_id"] == key[0]
        ]
        assert (report["headline"], report["verdict"]) == (
            review["headline"],
            review["verdict"],
        )
        _, outlook_section = report["markdown"].split(review["markdown"])
        month_labels = [f"{month['month_start']:%Y-%m}" for month in outlook] or [None]
        assert (report["outlook_start"], report["outlook_end"]) == (
            month_labels[0],
            month_labels[-1],
        )
        assert ("No forecast" in outlook_section) == (not outlook)
        expected = [
            f"{label}: {billions(month['forecast'])}"
            for label, month in zip(month_labels, outlook)
        ]
        weights = {model: outlook[0][f"weight_{model}"] for model in MODELS if outlook}
        expected += [
            f"{model} {percent(weight, '.0f')}"
            for model, weight in weights.items()
            if weight
        ]
        assert contains_in_order(outlook_section, expected)


def test_earnings_summary(reports, kpis):
    assert reports["earnings"].keys() == kpis.keys()
    for key, summary in reports["earnings"].items():
        kpi = kpis[key]
        growth = kpi["revenue_yoy"]
        frontier_income = kpi["frontier_operating_income"]
        expected = {
            "revenue_text": money(kpi["revenue"]),
            "growth_text": percent(growth, ".0f"),
            "operating_margin_text": percent(kpi["operating_margin"], ".0f"),
            "fcf_margin_text": percent(kpi["fcf_margin"], ".0f"),
            "frontier_text": money(frontier_income),
            "capex_text": percent(kpi["capex_pct_revenue"], ".0f"),
        }
        direction = (
            None
            if growth is None
            else "up" if growth > 0 else "down" if growth < 0 else "flat"
        )
        assert summary.items() >= {**expected, "direction": direction}.items()
        _, paragraph = summary["markdown"].split("\n\n")
        assert contains_in_order(paragraph, list(expected.values()))
        assert re.findall(r"\d+", paragraph) == re.findall(
            r"\d+", " ".join(expected.values())
        )
        assert re.findall(r"\b(?:up|down|flat)\b", paragraph) == [direction] * bool(
            direction
        )
        assert ("profit" in paragraph, "loss" in paragraph) == (
            frontier_income > 0,
            frontier_income < 0,
        )


def test_report_pack_stores_each_report_once_and_unchanged(
    spark, data_dir, reports, tmp_path
):
    stored = index_by_key(
        commentary.report_pack(spark, data_dir, tmp_path),
        "entity_id",
        "quarter",
        "kind",
    )
    rendered = {
        (*key, kind): row["markdown"]
        for kind, reports_by_key in reports.items()
        for key, row in reports_by_key.items()
    }
    assert {key: row["markdown"] for key, row in stored.items()} == rendered
    assert stored[1, "2025-Q3", "qbr"]["report_name"] == "QBR_2025Q3"

    output = OutputFolder(spark, tmp_path)
    assert find_report(output, "board", "2025-Q3", 1) == rendered[1, "2025-Q3", "board"]
    assert commentary.report_pack(
        spark, data_dir, tmp_path, ["earnings"]
    ).count() == len(reports["earnings"])
    with pytest.raises(LookupError):
        find_report(output, "board", "2025-Q3", 1)


def test_unknown_report_kind_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="memo"):
        commentary.report_pack(spark, awkward_dir, tmp_path, ["qbr", "memo"])


def test_refresh_overwrites_only_target_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    late_load_time = datetime(2025, 10, 1, tzinfo=timezone.utc)
    submissions = [
        rows.submission(offset, revenue=revenue)
        for offset, revenue in ((6, 100), (15, 1), (18, 110))
    ]
    late_arrivals = ((6, 50), (19, 15), (21, 9))
    submissions += [
        rows.submission(offset, revenue=revenue, loaded_at=late_load_time)
        for offset, revenue in late_arrivals
    ]
    submissions.append(
        rows.submission(20, entity_id=2, revenue=0.1, loaded_at=late_load_time)
    )
    entities = [rows.entity(entity_name="A\f&#12; Zoë")]
    data_dir = rows.create_data_dir(
        tmp_path / "in", monthly_financials=submissions, entity_assumptions=entities
    )
    output_dir = tmp_path / "out"

    unchanged = records(
        commentary.quarter_report_refresh(
            spark, data_dir, output_dir, quarters=["2030-Q1"]
        )
    )
    assert [report["outcome"] for report in unchanged] == ["kept"] * 3
    original_files = sorted(output_dir.glob("reports/*/quarter=2024-Q3/*"))
    with fail_during_swap("reports"), pytest.raises(Stopped):
        commentary.quarter_report_refresh(spark, data_dir, output_dir)
    with pytest.raises(IncompleteOutputError):
        commentary.quarter_report_refresh(
            spark, data_dir, output_dir, quarters=["2025-Q2"]
        )

    refreshed = index_by_key(
        commentary.quarter_report_refresh(spark, data_dir, output_dir),
        "entity_id",
        "quarter",
    )
    assert {
        key: (row["outcome"], row["revenue"], row["revenue_yoy"])
        for key, row in refreshed.items()
    } == {
        (1, "2024-Q3"): ("kept", 100, None),
        (1, "2025-Q2"): ("kept", 1, None),
        (1, "2025-Q3"): ("replaced", 125, 1.5),
        (2, "2025-Q3"): ("added", 0.1, None),
    }
    assert sorted(output_dir.glob("reports/*/quarter=2024-Q3/*")) == original_files
    pack = index_by_key(commentary.report_pack(spark, data_dir), "entity_id", "quarter")
    assert refreshed[1, "2025-Q3"]["markdown"] == pack[1, "2025-Q3"]["markdown"]
    assert pack[1, "2025-Q3"]["markdown"].startswith("# A\f&#12; Zoë: earnings")
