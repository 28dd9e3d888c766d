"""Tests for submission deduplication, rollups, KPIs and dashboard views, using hand-calculated cases."""

import json
import math

import pyarrow as pa
import pytest

from ledgerloom.jobs.publishing import write_audience_extracts
from ledgerloom.operators import dashboards
from ledgerloom.operators.kpis import quarterly_kpis
from ledgerloom.operators.monthly import current_rows, track_slice
from ledgerloom.queries import kpis as queries
from ledgerloom.queries.catalog import load_reference_sql
from ledgerloom.sources.outputs import OutputFolder
from tests.compare import assert_same_rows, column, index_by_key, records, run_sql
from tests.rows import create_data_dir, create_df, submission


def make_monthly_df(spark, *submissions):
    return current_rows(create_df(spark, "monthly_financials", list(submissions)))


def test_latest_submission_replaces_entire_row(spark):
    old = submission(0, revenue=1, cash=5)
    new = submission(0, revenue=2)
    assert make_monthly_df(spark, new, new, old).select(
        "revenue", "cash"
    ).collect() == [(2, None)]


def test_rollup_sums_flows_and_takes_last_non_null_balance(spark):
    submissions = [
        submission(n, revenue=10 * (n + 1), headcount_total=count)
        for n, count in enumerate([5, 6, None])
    ]
    row = quarterly_kpis(make_monthly_df(spark, *reversed(submissions))).first()
    assert (row.months, row.revenue, row.headcount_total, row.capex, row.cash) == (
        3,
        60,
        6,
        0,
        None,
    )
    assert row.revenue_per_head == 40


def test_cac_requires_prior_quarter_and_clamps_denominator(spark):
    submissions = [
        submission(3 * n, cloud_customers=count, snm_expense=50)
        for n, count in enumerate([100, 110, 105])
    ]
    assert column(
        quarterly_kpis(make_monthly_df(spark, *submissions)), "cac", "quarter"
    ) == [None, 5, 50]


def test_growth_uses_calendar_offsets_not_row_offsets(spark):
    monthly_df = make_monthly_df(
        spark,
        submission(0, revenue=100),
        submission(6, revenue=0),
        submission(12, revenue=150),
    )
    kpis_df = quarterly_kpis(monthly_df)
    assert column(kpis_df, "revenue_yoy", "quarter") == [None, None, 0.5]
    assert column(kpis_df, "revenue_qoq", "quarter") == [None, None, None]
    assert column(kpis_df, "gross_margin", "quarter") == [0, None, 0]


def test_track_slice_filters_by_scenario_and_optional_quarter(spark):
    monthly_df = make_monthly_df(
        spark,
        *(
            submission(n, scenario)
            for n in (8, 9, 11, 12)
            for scenario in ("it's", "It's")
        ),
    )
    assert track_slice(monthly_df, ["it's"]).count() == 4
    assert track_slice(monthly_df, ["it's"], "2024-Q4").count() == 2


def test_audience_names_are_case_insensitive_and_validated(spark):
    kpis_df = quarterly_kpis(make_monthly_df(spark, submission(0)))
    counts_df = (
        dashboards.audience_kpis(kpis_df, ["cfo", "BOARD", "Cfo"])
        .groupBy("audience")
        .count()
    )
    assert dict(counts_df.collect()) == {"CFO": 8, "Board": 8}
    with pytest.raises(ValueError, match="auditor"):
        dashboards.audience_kpis(kpis_df, ["auditor"])


def test_json_records_serialize_nan_and_infinity_as_null(spark):
    df = spark.createDataFrame(
        pa.table({"x": [1.5, None, math.nan, math.inf, -math.inf]})
    )
    assert [row.record for row in dashboards.to_json_records(df).collect()] == [
        '{"x":1.5}',
        *['{"x":null}'] * 4,
    ]


def test_kpi_feed_contains_all_metrics_and_is_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    stale_dir = create_data_dir(tmp_path / "old", monthly_financials=[submission(99)])
    queries.kpi_json_records(spark, stale_dir, tmp_path / "out")
    feed = records(queries.kpi_json_records(spark, awkward_dir, tmp_path / "out"))
    parsed = [json.loads(row["record"]) for row in feed]
    for row, record in zip(feed, parsed):
        assert len(record) == 54
        assert row["null_fields"] == list(record.values()).count(None)
        assert all(
            row[key] == record[key]
            for key in ("entity_id", "scenario", "quarter", "revenue", "rule_of_40")
        )

    sql = load_reference_sql()
    join_sql = f"({sql['quarterly_rollup']}) JOIN ({sql['kpi_suite']}) USING (entity_id, scenario, quarter)"
    assert_same_rows(
        pa.Table.from_pylist(parsed),
        run_sql(awkward_dir, f"SELECT * EXCLUDE (months) FROM {join_sql}"),
    )


def test_peer_percentiles_are_within_rank_error_tolerance(spark):
    kpis_df = spark.range(100_001).selectExpr(
        "'2025-Q1' AS quarter", "double(id) AS ranked", "double(NULL) AS unknown"
    )
    (row,) = records(
        dashboards.compute_peer_percentiles(kpis_df, ["ranked", "unknown"])
    )
    assert (row["entities"], row["lowest"], row["highest"]) == (100_001, 0, 100_000)
    for percentile in dashboards.PEER_PERCENTILES:
        assert row[f"p{percentile}"] == pytest.approx(1000 * percentile, abs=100)


def test_peer_percentiles_are_exact_for_small_groups(spark, sample_dir):
    kpis = [
        row
        for row in run_sql(sample_dir, load_reference_sql()["kpi_suite"]).to_pylist()
        if row["scenario"] == "actual"
    ]
    distributions = index_by_key(
        queries.peer_kpi_percentiles(spark, sample_dir), "quarter", "kpi"
    )
    assert len(distributions) == len({row["quarter"] for row in kpis}) * len(
        dashboards.PEER_KPIS
    )
    for (quarter, kpi), distribution in distributions.items():
        values = sorted(
            row[kpi]
            for row in kpis
            if row["quarter"] == quarter and row[kpi] is not None
        )
        assert distribution["entities"] == len(values)
        assert distribution["p50"] == pytest.approx(
            values[math.ceil(len(values) / 2) - 1]
        )


def test_audience_views_skip_missing_kpi_columns(spark, tmp_path):
    partial_df = spark.sql("""
        SELECT id AS entity_id, 'actual' AS scenario, '2024-Q1' AS quarter, double(NULL) AS nrr, id - 1.5D AS fcf
        FROM range(3)""")
    audience_df = dashboards.audience_kpis(
        partial_df.limit(1), ["cfo", "ceo", "department"]
    )
    assert audience_df.select("audience", "kpi", "position").collect() == [
        ("CFO", "fcf", 3),
        ("CEO", "nrr", 6),
    ]
    assert dashboards.audience_kpis(partial_df, ["department"]).count() == 0

    output = OutputFolder(spark, tmp_path)
    assert {
        row["row_count"]
        for row in records(write_audience_extracts(output, partial_df.limit(0)))
    } == {0}
    extracts = index_by_key(write_audience_extracts(output, partial_df), "audience")
    summaries = {
        name: (row["kpis"], row["values_filled"], row["control_total"])
        for name, row in extracts.items()
    }
    assert summaries == {
        **dict.fromkeys(("CFO", "Board"), (["fcf"], 3, 2.5)),
        **dict.fromkeys(("CEO", "Investor"), (["nrr"], 0, 0)),
        "Department": ([], 0, 0),
    }
    assert extracts["Department"]["skipped"] == list(dashboards.AUDIENCES["Department"])
    assert output.read("audiences/CFO").columns == [
        "entity_id",
        "scenario",
        "quarter",
        "fcf",
    ]
