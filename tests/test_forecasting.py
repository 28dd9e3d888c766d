"""Tests for forecast jobs: holdout accuracy, ensemble calculations, and series that cannot be forecast."""

import math
from collections import defaultdict
from statistics import median, pstdev

import numpy as np
import pytest

from ledgerloom.forecasting import seasonal
from ledgerloom.forecasting.ensemble import (
    blend_forecasts,
    ensemble_forecast,
    with_prediction_intervals,
)
from ledgerloom.forecasting.members import MODELS, predict
from ledgerloom.queries import forecasts
from ledgerloom.queries.catalog import load_reference_sql
from ledgerloom.vocabulary import MEASURES
from tests import awkward, rows
from tests.compare import index_by_key, records, run_sql
from tests.results import run_queries


def histories(data_dir: str) -> dict[int, list[dict]]:
    by_entity = defaultdict(list)
    for row in records(
        run_sql(data_dir, load_reference_sql()["holdout_split"]), "month_start"
    ):
        by_entity[row["entity_id"]].append(row)
    return by_entity


def months_after(start_date, months: int):
    return rows.month(start_date.month - 1 + months, start_date.year)


def wape(actuals, predictions) -> float:
    return sum(abs(a - p) for a, p in zip(actuals, predictions)) / sum(
        map(abs, actuals)
    )


def make_noisy_trend(length: int) -> list[float]:
    return [100 + 2 * month + 10 * math.sin(month * month) for month in range(length)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    names = (
        "ensemble_forecast",
        "model_backtest",
        "forecast_arima",
        "forecast_seasonal",
        "forecast_boosted",
    )
    return run_queries(spark, data_dir, *names)


@pytest.fixture(scope="module")
def single_models(results) -> dict[str, dict]:
    return {
        model: index_by_key(results[f"forecast_{model}"], "entity_id", "phase", "step")
        for model in MODELS
    }


@pytest.fixture(scope="module")
def backtests(results) -> dict:
    return index_by_key(results["model_backtest"], "entity_id", "member")


def test_each_model_covers_the_holdout_and_the_next_six_months(data_dir, single_models):
    expected = {}
    for entity_id, history in histories(data_dir).items():
        for step in range(1, 7) if len(history) >= 8 else ():
            expected[entity_id, "holdout", step] = (
                history[step - 7]["month_start"],
                history[step - 7]["revenue"],
            )
            expected[entity_id, "future", step] = (
                months_after(history[-1]["month_start"], step),
                None,
            )
    for predictions in single_models.values():
        assert {
            key: (row["month_start"], row["actual"]) for key, row in predictions.items()
        } == expected
    assert all(
        math.isfinite(row["forecast"]) for row in single_models["seasonal"].values()
    )


def test_boosted_model_requires_eighteen_training_rows(data_dir, single_models):
    samples = run_sql(data_dir, load_reference_sql()["lag_features"]).to_pylist()
    predictions = single_models["boosted"]
    for (entity_id, phase, _), row in predictions.items():
        start = predictions[entity_id, phase, 1]["month_start"]
        training_count = sum(
            sample["entity_id"] == entity_id and sample["month_start"] < start
            for sample in samples
        )
        assert (row["forecast"] is not None) == (training_count >= 18)


def test_backtests_score_and_weight_the_holdout_predictions(single_models, backtests):
    assert len(backtests) == 3 * len(single_models["seasonal"]) / 12
    for (entity_id, member), row in backtests.items():
        steps = [
            single_models[member][entity_id, "holdout", step] for step in range(1, 7)
        ]
        actuals, predictions = [step["actual"] for step in steps], [
            step["forecast"] for step in steps
        ]
        assert (row["actuals"], row["predictions"] or [None] * 6) == (
            actuals,
            predictions,
        )
        if row["predictions"] is None or not any(actuals):
            assert (row["wape"], row["residual_sd"], row["weight"], row["is_best"]) == (
                None,
                None,
                None,
                False,
            )
            continue
        scores = {
            model: score
            for model in MODELS
            if (score := backtests[entity_id, model]["wape"]) is not None
        }
        assert row["wape"] == pytest.approx(wape(actuals, predictions))
        assert row["residual_sd"] == pytest.approx(
            pstdev(a - p for a, p in zip(actuals, predictions))
        )
        assert row["weight"] == pytest.approx(
            1 / (row["wape"] + 1e-6) / sum(1 / (s + 1e-6) for s in scores.values())
        )
        assert row["is_best"] == (member == min(scores, key=scores.get))


def test_ensemble_blends_models_by_backtest_weight(
    data_dir, results, single_models, backtests
):
    history = histories(data_dir)
    blended = index_by_key(results["ensemble_forecast"], "entity_id", "step")
    assert len(blended) == 6 * len(history)
    for (entity_id, step), row in blended.items():
        months = history[entity_id]
        assert row["month_start"] == months_after(months[-1]["month_start"], step)
        if len(months) < 8 or not any(month["revenue"] for month in months[-6:]):
            assert list(row.values())[3:] == ["no_forecast", *[None] * 15]
            continue
        scores = {model: backtests[entity_id, model] for model in MODELS}
        predictions = {
            m: single_models[m][entity_id, "future", step]["forecast"]
            for m in MODELS
            if scores[m]["weight"]
        }
        for model, score in scores.items():
            assert row[model] == predictions.get(model)
            assert (row[f"weight_{model}"], row[f"wape_{model}"]) == (
                score["weight"],
                score["wape"],
            )
        assert [row["residual_sd"]] == [
            score["residual_sd"] for score in scores.values() if score["is_best"]
        ]
        mean = sum(
            scores[model]["weight"] * value for model, value in predictions.items()
        )
        std_error = row["residual_sd"] * math.sqrt(step) + pstdev(predictions.values())
        quantiles = [
            row[name]
            for name in ("lower_95", "lower_80", "forecast", "upper_80", "upper_95")
        ]
        assert quantiles == pytest.approx(
            [mean + z * std_error for z in (-1.96, -1.28, 0, 1.28, 1.96)]
        )


def test_holdout_accuracy_against_naive_baseline(spark, sample_dir):
    long_history_ids = {
        entity_id
        for entity_id, history in histories(sample_dir).items()
        if len(history) >= 36
    }
    errors = defaultdict(list)
    for scores in run_queries(
        spark, sample_dir, "model_backtest", "baseline_weights"
    ).values():
        for row in records(scores):
            if row["entity_id"] in long_history_ids and row["wape"] is not None:
                errors[row["member"]].append(row["wape"])
    for model, max_ratio in {"arima": 1.5, "seasonal": 0.5, "boosted": 1.0}.items():
        assert len(errors[model]) >= 10
        assert median(errors[model]) <= max_ratio * median(errors["last"])


def test_holdout_data_does_not_leak_into_holdout_forecasts(spark):
    changed = rows.revenue_series(make_noisy_trend(44), entity_id=2)
    changed[-6:] = [
        {**month, "revenue": 1e6, "marketing_spend": 99.0} for month in changed[-6:]
    ]
    history_df = rows.create_df(
        spark, "monthly_financials", rows.revenue_series(make_noisy_trend(44)) + changed
    )
    predictions = index_by_key(
        predict(history_df, tuple(MODELS)), "entity_id", "member", "phase", "step"
    )
    for (_, member, phase, step), row in predictions.items():
        original = predictions[1, member, phase, step]["forecast"]
        assert original is not None
        assert (row["forecast"] == original) == (
            phase == "holdout" or row["entity_id"] == 1
        )


def test_unforecastable_series_still_produce_rows(spark):
    series = {
        1: make_noisy_trend(1),
        2: make_noisy_trend(7),
        3: make_noisy_trend(8),
        4: make_noisy_trend(30) + [0] * 6,
        5: [1e308, -1e308] * 20,
    }
    months = [
        month
        for entity_id, values in series.items()
        for month in rows.revenue_series(values, entity_id)
    ]
    blended = index_by_key(
        ensemble_forecast(rows.create_df(spark, "monthly_financials", months)),
        "entity_id",
        "step",
    )
    assert len(blended) == 30
    assert [
        entity_id for entity_id in series if blended[entity_id, 6]["status"] == "ok"
    ] == [3]
    assert (blended[3, 1]["members"], blended[3, 1]["weight_boosted"]) == (2, None)
    assert blended[3, 1]["weight_arima"] + blended[3, 1][
        "weight_seasonal"
    ] == pytest.approx(1)


@pytest.mark.parametrize("months", [8, 10])
def test_arima_fits_series_long_enough_to_backtest(spark, months):
    predictions_df = predict(
        rows.create_df(
            spark, "monthly_financials", rows.revenue_series(make_noisy_trend(months))
        ),
        ["arima"],
    )
    assert [math.isfinite(row.forecast) for row in predictions_df.collect()] == [
        True
    ] * 12


def test_prediction_intervals_match_worked_example(spark):
    scores_df = spark.sql(
        """
        SELECT 1 AS entity_id, member, weight, 0.1 AS wape, 10D AS residual_sd, weight > 0.5 AS is_best,
               array((1 AS step, DATE '2026-01-01' AS month_start, prediction AS forecast)) AS outlook
        FROM VALUES ('last', 0.75D, 300D), ('drift', 0.25D, 340D) AS t(member, weight, prediction)"""
    )
    (row,) = records(
        with_prediction_intervals(blend_forecasts(scores_df, ["last", "drift"]))
    )
    values = [row[name] for name in ("forecast", "lower_80", "upper_95")]
    assert values == pytest.approx([310, 310 - 38.4, 310 + 58.8])


def test_fit_failure_is_isolated_to_its_series(spark, monkeypatch):
    def fail_on_negative_series(months, values, forecast_months):
        if any(series[0] < 0 for series in values):
            raise IndexError("made-up failure")
        return [np.ones(len(periods)) for periods in forecast_months]

    monkeypatch.setattr(seasonal, "forecast", fail_on_negative_series)
    months = [
        month
        for entity_id in range(-1, 40)
        for month in rows.revenue_series([entity_id] * 8, entity_id)
    ]
    failed_df = predict(
        rows.create_df(spark, "monthly_financials", months), ["seasonal"]
    ).filter("forecast IS NULL")
    assert [row.entity_id for row in failed_df.collect()] == [-1] * 12


def test_requests_are_validated_and_served(spark, awkward_dir):
    gold_rows = records(
        run_sql(awkward_dir, load_reference_sql()["gold_publish"]), "month_start"
    )
    responses = defaultdict(list)
    for row in records(forecasts.forecast_on_request(spark, awkward_dir), "step"):
        responses[row["request_id"]].append(row)
    requests = awkward.tables()["forecast_requests"]
    assert len(responses) == len({request["request_id"] for request in requests})
    assert {steps[0]["status"] for steps in responses.values()} == {
        "ok",
        "no_forecast",
        "bad_measure",
        "bad_horizon",
    }

    for request in run_sql(awkward_dir, "FROM forecast_requests").to_pylist():
        steps = responses[request["request_id"]]
        scenario, measure = (
            request["scenario"] or "actual",
            request["measure_name"] or "revenue",
        )
        horizon = 6 if request["horizon"] is None else request["horizon"]
        series_rows = (
            row
            for row in gold_rows
            if (row["entity_id"], row["scenario"]) == (request["entity_id"], scenario)
        )
        history = [row for row in series_rows if row.get(measure) is not None]
        error_conditions = {
            "bad_horizon": not 1 <= horizon <= 18,
            "bad_measure": measure not in MEASURES,
            "no_forecast": len(history) < horizon + 2
            or not any(row[measure] for row in history[-horizon:]),
        }
        status = next(
            (error for error, applies in error_conditions.items() if applies), "ok"
        )
        assert {tuple(step.values())[3:7] for step in steps} == {
            (scenario, measure, horizon, status)
        }
        if status != "ok":
            assert [
                (step["step"], step["month_start"], step["forecast"]) for step in steps
            ] == [(0, None, None)]
            continue
        expected_months = [
            months_after(history[-1]["month_start"], step)
            for step in range(1, horizon + 1)
        ]
        assert [step["month_start"] for step in steps] == expected_months
        assert all(
            s["lower_95"]
            <= s["lower_80"]
            <= s["forecast"]
            <= s["upper_80"]
            <= s["upper_95"]
            for s in steps
        )


def test_requested_forecast_matches_ensemble_forecast(spark, tmp_path):
    months = [
        {**month, "opex": month["revenue"] ** 2}
        for month in rows.revenue_series(make_noisy_trend(40), scenario="base_plan")
    ]
    requests = [
        rows.request("base_plan", "opex", 3),
        rows.request("base_plan", "opex", 3),
    ]
    data_dir = rows.create_data_dir(
        tmp_path, monthly_financials=months, forecast_requests=requests
    )
    ensemble_rows = records(
        forecasts.ensemble_forecast(spark, data_dir, "opex", 3, "base_plan"), "step"
    )
    response_rows = records(
        forecasts.forecast_on_request(spark, data_dir), "request_id", "step"
    )
    for name in ("forecast", "upper_95"):
        assert [row[name] for row in response_rows] == [
            row[name] for row in ensemble_rows
        ] * 2


def test_request_history_excludes_month_restated_to_null(spark, tmp_path):
    months = [*rows.revenue_series(make_noisy_trend(10)), rows.submission(9)]
    data_dir = rows.create_data_dir(
        tmp_path, monthly_financials=months, forecast_requests=[rows.request(horizon=1)]
    )
    (response,) = records(forecasts.forecast_on_request(spark, data_dir))
    assert (response["status"], response["month_start"]) == ("ok", rows.month(9))


def test_midyear_reforecast_matches_ensemble_trained_through_june(spark, tmp_path):
    budgets = [
        rows.submission(offset, "base_plan", revenue=1000)
        for offset in (0, 12, 13, 24, 36)
    ]
    revenue = make_noisy_trend(33)
    data_dir = rows.create_data_dir(
        tmp_path, monthly_financials=budgets + rows.revenue_series(revenue)
    )
    first_year, full_year, partial_year, open_year = records(
        forecasts.midyear_reforecast(spark, data_dir), "year"
    )
    assert [
        year["status"] for year in (first_year, full_year, partial_year, open_year)
    ] == ["no_forecast", "ok", "ok", "not_closed"]
    assert (
        first_year["outlook"],
        partial_year["outlook_error"],
        open_year["actual"],
    ) == (None, None, None)

    june_forecast_df = ensemble_forecast(
        rows.create_df(spark, "monthly_financials", rows.revenue_series(revenue[:18]))
    )
    first_half = sum(revenue[12:18])
    actual = sum(revenue[12:24])
    second_half = sum(month["forecast"] for month in records(june_forecast_df))
    outlook = first_half + second_half
    expected = [
        2000,
        first_half,
        actual,
        second_half,
        outlook,
        outlook - 2000,
        outlook - actual,
    ]
    assert list(full_year.values())[3:] == pytest.approx(expected)


def test_midyear_reforecast_outperforms_naive_baseline(spark, sample_dir):
    months = (month for history in histories(sample_dir).values() for month in history)
    revenue = {
        (month["entity_id"], month["month_start"]): month["revenue"] for month in months
    }
    (years,) = run_queries(spark, sample_dir, "midyear_reforecast").values()
    scored = [
        year
        for year in records(years)
        if year["outlook_error"] is not None and year["actual"]
    ]
    naive = [
        year["first_half"] + 6 * revenue[year["entity_id"], rows.month(5, year["year"])]
        for year in scored
    ]
    assert len(scored) >= 10
    assert median(
        abs(year["outlook_error"] / year["actual"]) for year in scored
    ) < median(
        abs(outlook / year["actual"] - 1) for outlook, year in zip(naive, scored)
    )
