"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators.joins import salted_left_join
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.vocabulary import MEASURES
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that lists a query's physical plan operators, root first, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(name: str) -> list[str]:
        discover_queries()[name](session, sample_dir).explain()
        return [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]

    return explain


def find_operator_indices(plan: list[str], pattern: str) -> list[int]:
    return [index for index, operator in enumerate(plan) if re.match(pattern, operator)]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("kpi_suite", 1, 2),
        ("revenue_bridge", 1, 2),
        ("bridge_tie_out", 1, 2),
        ("group_variance_drilldown", 2, 3),
        ("baseline_forecast_bands", 1, 2),
        ("ensemble_forecast", 1, 3),
        ("walk_forward_backtest", 1, 2),
        ("income_statement", 3, 5),
        ("balance_sheet", 3, 5),
        ("scenario_compare", 1, 3),
        ("standard_scenario_compare", 4, 8),
        ("customer_retention", 1, 5),
        ("scenario_sweep", 4, 8),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (
        len(find_operator_indices(plan, "FileScan")),
        len(find_operator_indices(plan, "Exchange")),
    ) == (scans, shuffles)


@pytest.mark.parametrize(
    "name",
    [
        "consolidated_kpis",
        "answer_questions",
        "forecast_on_request",
        "star_pl_slices",
        "midyear_reforecast",
    ],
)
def test_plan_has_no_cross_join_single_partition_exchange_or_row_udf(plan_of, name):
    assert not find_operator_indices(
        plan_of(name),
        "CartesianProduct|BroadcastNestedLoop|Exchange SinglePartition|BatchEvalPython",
    )


@pytest.mark.parametrize(
    "name",
    ["three_statement_plan", "standard_scenario_compare", "phased_scenario_plan"],
)
def test_projection_cross_joins_entities_and_scenarios_once_and_runs_in_jvm(
    plan_of, name
):
    plan = plan_of(name)
    assert len(find_operator_indices(plan, "CartesianProduct|BroadcastNestedLoop")) == 1
    assert not find_operator_indices(plan, "Exchange SinglePartition|.*(Python|Arrow)")


@pytest.mark.parametrize(
    "name", ["balance_sheet", "cash_rollforward", "three_statement_plan"]
)
def test_balance_rollforward_runs_in_jvm_without_windowed_collect_list(plan_of, name):
    assert not find_operator_indices(
        plan_of(name), r"Window .*collect_list|\w*(Python|Arrow|Pandas)"
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [("business_review", 1), ("board_report", 2), ("answer_questions", 2)],
)
def test_commentary_scans_monthly_financials_once_or_twice_with_forecast(
    plan_of, name, scans
):
    assert (
        len(find_operator_indices(plan_of(name), "FileScan.*monthly_financials"))
        == scans
    )


def test_requested_measures_are_selected_before_shuffle(plan_of):
    plan = plan_of("forecast_on_request")
    (scan,) = find_operator_indices(plan, "FileScan.*monthly_financials")
    first_shuffle = find_operator_indices(plan[:scan], "Exchange")[-1]
    assert find_operator_indices(
        plan[first_shuffle:scan], r"Project \[.*element_at\(array\(.* AS value"
    )
    assert not all(f"{measure}:double" in plan[scan] for measure in MEASURES)


def test_fact_statements_deduplicates_submissions_once(
    spark, awkward_dir, monkeypatch, capsys
):
    write = OutputFolder.write
    monkeypatch.setattr(
        OutputFolder,
        "write",
        lambda self, name, df: df.explain() or write(self, name, df),
    )
    discover_queries()["fact_statements"](spark, awkward_dir)
    assert (
        len(
            re.findall(
                "WindowGroupLimit.*submission_id.*Final", capsys.readouterr().out
            )
        )
        == 1
    )


def test_track_slice_pushes_down_filters_prunes_columns_and_deduplicates_before_shuffle(
    plan_of,
):
    plan = plan_of("track_slice")
    (scan,), (shuffle,) = find_operator_indices(
        plan, "FileScan"
    ), find_operator_indices(plan, "Exchange")
    assert re.match("WindowGroupLimit.*Partial", plan[shuffle + 1])
    pushed_filters = plan[scan].partition("PushedFilters")[2]
    assert all(
        condition in pushed_filters
        for condition in ("In(scenario", "GreaterThanOrEqual(month_start")
    )
    assert "mau_na" not in plan[scan]


def test_income_statement_partially_aggregates_before_shuffles_and_prunes_memo(plan_of):
    plan = plan_of("income_statement")
    (scan,) = find_operator_indices(plan, "FileScan.*ledger_entries")
    account_shuffle, entry_shuffle = [
        index for index in find_operator_indices(plan, "Exchange") if index < scan
    ][-2:]
    assert plan[account_shuffle + 1].startswith("HashAggregate") and plan[
        entry_shuffle + 1
    ].startswith("HashAggregate")
    assert "memo" not in plan[scan]


def test_projected_months_are_aggregated_once_without_shuffle(plan_of):
    plan = plan_of("three_statement_plan")
    explode_index = find_operator_indices(plan, r"Generate inline\(arrays_zip")[-1]
    assert not find_operator_indices(plan[:explode_index], "Exchange|Sort |Window")
    assert (
        len(
            find_operator_indices(
                plan[:explode_index], "ObjectHashAggregate.*partial_collect_list"
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["ensemble_forecast", "board_report", "evidence_pack", "forecast_on_request"],
)
def test_models_are_fitted_in_a_single_pass(plan_of, name):
    assert len(find_operator_indices(plan_of(name), "ArrowEvalPython")) == 1


def test_salted_join_matches_left_join_and_distributes_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 9 THEN id % 700 END AS key", "id"
    )
    lookup_df = session.range(1000).selectExpr("id % 500 AS key", "id AS found")

    joined_df = salted_left_join(skewed_df, lookup_df, ["key"], "id", rows_per_task=100)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    hot_key_df = joined_df.select("key", spark_partition_id().alias("task")).where(
        "key = 0"
    )
    assert (
        max(row["count"] for row in hot_key_df.groupBy("task").count().collect())
        < 6000 / 3
    )
