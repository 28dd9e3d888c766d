"""Tests for refreshing the forecast store and serving forecasts from it."""

import math

import pytest

from ledgerloom.forecasting.ensemble import ensemble_forecast
from ledgerloom.forecasting.series import get_target_history
from ledgerloom.forecasting.store import detect_history_changes, refit_changed_forecasts
from ledgerloom.jobs.forecasts import (
    get_current_forecasts,
    read_forecasts,
    refresh_forecasts,
    get_latest_store_version,
)
from ledgerloom.queries import commentary, forecasts
from ledgerloom.queries.inputs import FORECASTS_SETTING, submitted_months
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from tests import rows, styles
from tests.compare import assert_same_rows, index_by_key
from tests.faults import Stopped, fail_during_swap

CUTOFF = "2025-07-01 00:00:00Z"
LOADED_AFTER_CUTOFF = {"loaded_at": rows.DEFAULT_LOADED_AT.replace(month=8)}
REVENUE = [2e9 * (1 + month / 50 + math.sin(month) / 20) for month in range(18)]
EXPECTED_OUTCOMES = {
    1: "kept",
    2: "kept",
    3: "refitted",
    4: "refitted",
    5: "refitted",
    7: "added",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    months = [
        month
        for entity_id in (1, 2, 3, 4, 5)
        for month in rows.revenue_series(REVENUE, entity_id)
    ]
    months += [rows.submission(0, "base_plan"), *rows.revenue_series([1.0], 6)]
    # Entity 1 submits another scenario, 2 unchanged revenue, 3 a restatement, 4 a new month and 5 a null driver value.
    months += [
        rows.submission(1, "base_plan", revenue=5, **LOADED_AFTER_CUTOFF),
        *rows.revenue_series(REVENUE, 2, cash=1, **LOADED_AFTER_CUTOFF),
    ]
    months += [
        *rows.revenue_series([1e9], 3, **LOADED_AFTER_CUTOFF),
        rows.submission(18, entity_id=4, revenue=3e9, **LOADED_AFTER_CUTOFF),
    ]
    months += rows.revenue_series(
        REVENUE[:1], 5, marketing_spend=None, **LOADED_AFTER_CUTOFF
    )
    # Entity 6 restates its only revenue value to null, and 7 is new.
    months += [
        *rows.revenue_series([None], 6, **LOADED_AFTER_CUTOFF),
        *rows.revenue_series([1.0], 7, **LOADED_AFTER_CUTOFF),
    ]
    tables = {
        "monthly_financials": months + months[:9],
        "finance_questions": [rows.question("forecast?")],
    }
    return rows.create_data_dir(tmp_path_factory.mktemp("histories"), **tables)


@pytest.fixture(scope="module")
def output(spark, data_dir, tmp_path_factory) -> OutputFolder:
    folder = OutputFolder(spark, tmp_path_factory.mktemp("store"))
    refreshed = index_by_key(
        forecasts.forecast_store_refresh(spark, data_dir, folder.root, CUTOFF),
        "entity_id",
        "step",
    )
    assert len(refreshed) == 6 * len(EXPECTED_OUTCOMES)
    return folder


def test_incremental_refresh_matches_full_refit(spark, data_dir, output):
    stored = output.read("forecast_store/2/forecasts").toArrow()
    expected_df = ensemble_forecast(
        get_target_history(submitted_months(spark, data_dir))
    )
    assert_same_rows(stored.select(expected_df.columns), expected_df)

    steps = index_by_key(stored, "entity_id", "step")
    previous_df = output.read("forecast_store/1/forecasts")
    assert {
        entity_id: row["outcome"] for (entity_id, _), row in steps.items()
    } == EXPECTED_OUTCOMES
    assert [
        steps[entity_id, 1]["history_months"] for entity_id in EXPECTED_OUTCOMES
    ] == [18, 18, 18, 19, 18, 1]
    previous_forecasts = {
        key: row["forecast"]
        for key, row in index_by_key(previous_df, "entity_id", "month_start").items()
    }
    assert all(
        row["previous_forecast"] == previous_forecasts.get((key[0], row["month_start"]))
        for key, row in steps.items()
    )
    assert (
        steps[3, 1]["forecast"] != steps[3, 1]["previous_forecast"]
        and steps[4, 6]["previous_forecast"] is None
    )


def test_refits_only_changed_entities(spark, data_dir, output):
    history_df = get_target_history(submitted_months(spark, data_dir))
    tagged_df = output.read("forecast_store/1/forecasts").replace(
        "ok", "from the store", "status"
    )
    updated_df = refit_changed_forecasts(
        history_df, tagged_df, detect_history_changes(history_df, tagged_df)
    ).select("entity_id", "status")
    assert {
        entity_id
        for entity_id, status in updated_df.collect()
        if status == "from the store"
    } == {1, 2}


def test_interrupted_refresh_leaves_store_readable_and_rerun_refits_nothing(
    spark, data_dir, output
):
    monthly_df = submitted_months(spark, data_dir)
    before = read_forecasts(output).toArrow()
    with fail_during_swap("forecasts"), pytest.raises(Stopped):
        refresh_forecasts(output, monthly_df)
    assert_same_rows(read_forecasts(output), before)
    after = refresh_forecasts(output, monthly_df.repartition(5)).toArrow()
    assert (get_latest_store_version(output), set(after["outcome"].to_pylist())) == (
        3,
        {"kept"},
    )
    assert_same_rows(
        *(
            table.drop_columns(["outcome", "previous_forecast"])
            for table in (after, before)
        )
    )


def test_answers_and_board_reports_use_stored_forecasts_without_refitting(
    spark, data_dir, output, capsys
):
    session = spark.newSession()
    session.conf.set(FORECASTS_SETTING, output.root)
    expected_amount = styles.billions(
        read_forecasts(output).filter("entity_id = 1 AND step = 1").first().forecast
    )
    for query, text_column in (
        (commentary.answer_questions, "answer"),
        (commentary.board_report, "markdown"),
    ):
        result_df = query(session, data_dir)
        result_df.explain()
        assert "Python" not in capsys.readouterr().out
        (row,) = result_df.collect()
        assert f"2025-07: {expected_amount}" in row[text_column]


def test_missing_store_raises_incomplete_output_error(spark, data_dir, tmp_path):
    with pytest.raises(IncompleteOutputError):
        get_current_forecasts(
            OutputFolder(spark, tmp_path), submitted_months(spark, data_dir)
        )
