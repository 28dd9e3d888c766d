"""Tests for the warehouse jobs: referential integrity, quarantine, reruns, restarts and merges."""

from collections import Counter
from pathlib import Path

import pytest

from ledgerloom.jobs import gold, warehouse
from ledgerloom.jobs.publishing import REPORTS
from ledgerloom.jobs.refresh import full_refresh
from ledgerloom.operators import star
from ledgerloom.operators.monthly import current_rows
from ledgerloom.queries import warehouse as queries
from ledgerloom.queries.catalog import load_reference_sql
from ledgerloom.queries.inputs import WAREHOUSE_SETTING
from ledgerloom.queries.kpis import quarterly_rollup
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from tests import rows
from tests.compare import assert_same_rows, column, index_by_key, records, run_sql
from tests.faults import Stopped, fail_during_swap


def make_submissions_df(spark, *submissions):
    return rows.create_df(spark, "monthly_financials", list(submissions))


def test_interrupted_refresh_skips_reports_and_completes_on_restart(
    spark, awkward_dir, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    with fail_during_swap("fact_revenue"), pytest.raises(Stopped):
        full_refresh(output, awkward_dir)
    assert not output.was_started(REPORTS)
    with pytest.raises(IncompleteOutputError):
        warehouse.register_views(output)

    assert_same_rows(
        full_refresh(output, awkward_dir),
        run_sql(awkward_dir, load_reference_sql()["full_refresh"]),
    )
    assert {
        row.violations
        for row in queries.warehouse_audit(spark, "unused", tmp_path).collect()
    } == {0}
    warehouse.register_views(output)
    for fact_name, expected_schema in star.FACT_SCHEMAS.items():
        assert dict(spark.table(fact_name).dtypes) == expected_schema
        fact_table = spark.table(fact_name).toArrow()
        for key in (name for name in expected_schema if name.endswith("_key")):
            dim_table = spark.table(f"dim_{key.removesuffix('_key')}").toArrow()
            assert set(fact_table[key].drop_null().to_pylist()) <= set(
                dim_table[key].to_pylist()
            )


def test_refresh_with_empty_inputs_lists_all_outputs(spark, tmp_path):
    outputs = index_by_key(
        queries.full_refresh(
            spark, rows.create_data_dir(tmp_path / "in"), tmp_path / "out"
        ),
        "output_name",
    )
    assert len(outputs) == 17
    assert (
        outputs["dim_scenario"]["row_count"],
        outputs["dim_scenario"]["entities"],
    ) == (2, None)
    assert all(
        (outputs[name]["row_count"], outputs[name]["entities"]) == (0, 0)
        for name in ("fact_pl", "board")
    )


def test_amounts_are_either_loaded_or_quarantined_with_a_reason(spark, tmp_path):
    months = [
        rows.submission(0, revenue=5, tax=0),
        rows.submission(0, "Actual", revenue=5),
    ]
    loaded_df = queries.fact_pl(
        spark,
        rows.create_data_dir(tmp_path / "in", monthly_financials=months),
        tmp_path / "out",
    )
    rejected_rows = records(
        OutputFolder(spark, tmp_path / "out").read(warehouse.REJECTED_AMOUNTS)
    )
    assert loaded_df.count() == 2
    assert Counter(row["reason"] for row in rejected_rows) == {
        "null_amount": 15,
        "unknown_scenario": 17,
    }


def test_unknown_scenario_quarantines_entire_row(spark, tmp_path):
    months = [rows.submission(0, mau_eu=1), rows.submission(0, "draft", mau_eu=2)]
    loaded_df = queries.fact_revenue(
        spark,
        rows.create_data_dir(tmp_path / "in", monthly_financials=months),
        tmp_path / "out",
    )
    rejected_df = OutputFolder(spark, tmp_path / "out").read(warehouse.REJECTED_MONTHS)
    assert column(loaded_df, "mau_millions", "date_key") == [1]
    assert rejected_df.select("scenario", "mau_eu", "reason").collect() == [
        ("draft", 2, "unknown_scenario")
    ]


def test_load_fails_when_dimension_member_is_missing_from_code_list(spark, tmp_path):
    codes = [code for code in rows.code_lists() if code["code"] != "eu"]
    data_dir = rows.create_data_dir(
        tmp_path / "in",
        monthly_financials=[rows.submission(0, mau_eu=1)],
        code_lists=codes,
    )
    with pytest.raises(Exception, match="The geo code list lacks eu"):
        queries.fact_revenue(spark, data_dir, tmp_path / "out")


def test_queries_read_gold_table_from_configured_warehouse(spark, tmp_path):
    gold.write_gold(
        OutputFolder(spark, tmp_path),
        make_submissions_df(spark, *rows.revenue_series([1, 2, 3, 4])),
    )
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    assert column(quarterly_rollup(session, "unused"), "revenue", "quarter") == [6, 4]
    assert column(
        queries.track_slice(session, "unused", quarter="2024-Q2"), "revenue"
    ) == [4]


def test_merge_upserts_only_newer_rows_and_is_idempotent(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    stale_submission = rows.submission(0, revenue=-1)
    projected = rows.submission(7, revenue=4, submission_id=None)
    existing = [
        rows.submission(0, revenue=1),
        rows.submission(3, revenue=2),
        rows.submission(4, revenue=3),
        projected,
    ]
    gold.write_gold(output, make_submissions_df(spark, *existing))
    restated = rows.submission(3)
    first_submissions = [rows.submission(7, revenue=40), rows.submission(9, revenue=5)]
    batch_df = make_submissions_df(
        spark, stale_submission, restated, restated, *first_submissions
    )

    gold.merge_submissions(output, batch_df)
    assert column(gold.read_gold(output), "revenue") == [1, None, 3, 40, 5]
    files_before = sorted(Path(output.path(gold.GOLD)).rglob("*"))
    gold.merge_submissions(output, batch_df)
    assert sorted(Path(output.path(gold.GOLD)).rglob("*")) == files_before
    assert len(list(tmp_path.glob(f"changes-*/{gold.GOLD}/batch_id=*"))) == 1
    assert column(gold.read_gold(output), "revenue") == [1, None, 3, 40, 5]


def test_interrupted_merge_can_be_retried(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    gold.write_gold(
        output,
        current_rows(make_submissions_df(spark, *rows.revenue_series([1, 2, 3, 4]))),
    )
    batch_df = make_submissions_df(spark, rows.submission(1, revenue=20))
    with fail_during_swap(gold.GOLD), pytest.raises(Stopped):
        gold.merge_submissions(output, batch_df)
    gold.merge_submissions(output, batch_df)
    assert column(gold.read_gold(output), "revenue") == [1, 20, 3, 4]


def test_merge_rejects_gold_table_after_interrupted_rebuild(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with fail_during_swap(gold.GOLD), pytest.raises(Stopped):
        gold.write_gold(
            output, make_submissions_df(spark, *rows.revenue_series([1, 2, 3, 4]))
        )
    with pytest.raises(IncompleteOutputError):
        gold.merge_submissions(
            output, make_submissions_df(spark, rows.submission(1, revenue=20))
        )


def test_interrupted_initial_merge_can_be_retried(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    batch_df = make_submissions_df(spark, *rows.revenue_series([1, 2, 3, 4]))
    with fail_during_swap(gold.GOLD), pytest.raises(Stopped):
        gold.merge_submissions(output, batch_df)
    gold.merge_submissions(output, batch_df)
    assert column(gold.read_gold(output), "revenue") == [1, 2, 3, 4]
