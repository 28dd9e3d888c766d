"""Tests that the figures in evidence packs and answers match the reference SQL."""

import json
import re

import pytest

from ledgerloom.forecasting.members import MODELS
from ledgerloom.narration import narrator
from ledgerloom.narration.evidence import SECTION_FIGURES
from ledgerloom.narration.intents import classify_intent
from ledgerloom.queries import commentary
from ledgerloom.queries.catalog import load_reference_sql
from tests import rows, styles
from tests.compare import column, index_by_key, records, run_sql, values_match
from tests.results import run_queries

SECTIONS = {
    "revenue_change": {"revenue", "lines"},
    "variance_explanation": {"revenue", "pay", "lines"},
    "budget_performance": {"pay", "lines"},
    "cost_optimization": {"pay", "lines", "efficiency"},
    "forecast_change": {"forecast"},
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict:
    names = (
        "ensemble_forecast",
        "evidence_pack",
        "answer_questions",
        "llm_narrated_answers",
    )
    return run_queries(spark, data_dir, *names)


@pytest.fixture(scope="module")
def expected(data_dir, results) -> dict[int, dict]:
    """Return the expected quarter, intent, sections and reference figures, keyed by question ID."""
    sql = load_reference_sql()
    sql["kpi_suite"] = f"FROM ({sql['kpi_suite']}) WHERE scenario = 'actual'"
    names = ("variance_review", "top_contributors", "event_notes", "kpi_suite")
    tables = [
        index_by_key(run_sql(data_dir, sql[name]), "entity_id", "quarter")
        for name in names
    ]
    intents = index_by_key(run_sql(data_dir, sql["classify_intent"]), "question_id")
    forecasts = [
        row
        for row in records(results["ensemble_forecast"], "step")
        if row["status"] == "ok"
    ]
    references = {}
    for question in run_sql(data_dir, "FROM finance_questions").to_pylist():
        entity_id, quarter = question["entity_id"], question["fiscal_quarter"]
        key = (entity_id, "2025-Q3" if quarter is None else quarter)
        intent = intents[question["question_id"]]["intent"]
        outlook = [row for row in forecasts if row["entity_id"] == entity_id]
        has_data = outlook if intent == "forecast_change" else key in tables[0]
        references[question["question_id"]] = {
            **{
                name: value
                for table in tables
                for name, value in table.get(key, {}).items()
            },
            **{
                "quarter": key[1],
                "intent": intent,
                "status": "ok" if has_data else "no_data",
                "outlook": outlook,
            },
            "sections": SECTIONS[intent] if has_data else set(),
        }
    return references


def quoted_figures(reference: dict) -> list[str]:
    figures = []
    if "revenue" in reference["sections"]:
        names = (
            "ads_actual",
            "ads_plan",
            "ads_variance",
            "volume_effect",
            "price_effect",
            "fx_effect",
        )
        figures += [styles.money(reference[name]) for name in names]
        for prefix in ("best", "worst") if "best_geo" in reference else ():
            figures += [
                reference[f"{prefix}_geo"],
                styles.money(reference[f"{prefix}_variance"]),
            ]
    if "pay" in reference["sections"]:
        figures += [
            styles.money(reference[name])
            for name in ("comp_variance", "headcount_effect", "rate_effect")
        ]
    if "efficiency" in reference["sections"]:
        names = (
            "operating_margin",
            "rnd_pct_revenue",
            "snm_pct_revenue",
            "capex_pct_revenue",
        )
        figures += [
            *(styles.percent(reference[name]) for name in names),
            styles.money(reference["revenue_per_head"]),
        ]
    return figures


def test_classify_intent_uses_first_matching_rule(spark):
    # Synthetic questions mapped to their expected intents.
    intents = {
        "COST OUTLOOK": "forecast_change",
        "executive summary": "cost_optimization",
        "why is revenue below budget": "revenue_change",
        "revenue vs plan": "budget_performance",
        "next  quarter": "variance_explanation",
        None: "variance_explanation",
        "größer " * 10_000 + "PROJECTION": "forecast_change",
    }
    classified_df = classify_intent(
        rows.create_df(
            spark, "finance_questions", [rows.question(text) for text in intents]
        )
    )
    assert column(classified_df, "intent", "question_id") == list(intents.values())


def test_evidence_pack_contains_sections_required_by_intent(results, expected):
    packs = index_by_key(results["evidence_pack"], "question_id")
    assert packs.keys() == expected.keys()
    for question_id, reference in expected.items():
        pack, sections = packs[question_id], reference["sections"]
        assert all(
            pack[name] == reference[name] for name in ("quarter", "intent", "status")
        )
        for section, figures in SECTION_FIGURES.items():
            assert all(
                values_match(
                    name, pack[name], reference[name] if section in sections else None
                )
                for name in figures
            )
        assert pack["outlook_start"] == (
            reference["outlook"][0]["month_start"] if "forecast" in sections else None
        )

        detail = json.loads(pack["detail"])
        assert detail.keys() == sections
        if "revenue" in sections:
            assert detail["revenue"]["event_notes"] == reference["notes"]
            assert sum(
                geo["variance"] for geo in detail["revenue"]["by_geo"]
            ) == pytest.approx(reference["ads_variance"])
        if "lines" in sections:
            assert len(detail["lines"]["by_line"]) == 8
        if "forecast" in sections:
            assert [m["forecast"] for m in detail["forecast"]["months"]] == [
                m["forecast"] for m in reference["outlook"]
            ]


def test_answers_quote_only_expected_figures_in_order(results, expected):
    answers = index_by_key(results["answer_questions"], "question_id")
    assert answers.keys() == expected.keys()
    for question_id, reference in expected.items():
        row = answers[question_id]
        figures = quoted_figures(reference)
        heading = f"**{reference['quarter']} — {' '.join(map(str.capitalize, reference['intent'].split('_')))}**"
        assert (row["status"], row["heading"], row["figures"]) == (
            reference["status"],
            heading,
            " | ".join(figures),
        )
        assert row["answer"].startswith(f"{heading}\n\n")
        assert ("no data" in row["answer"]) == (reference["status"] == "no_data")

        body = row["answer"].removeprefix(heading)
        if "revenue" in reference["sections"]:
            assert "; ".join(reference["notes"]) in body
            body = body.replace("; ".join(reference["notes"]), "")
        if "forecast" in reference["sections"]:
            figures += [
                f"{m['month_start']:%Y-%m}: {styles.billions(m['forecast'])}"
                for m in reference["outlook"]
            ]
            weights = {
                model: reference["outlook"][0][f"weight_{model}"] for model in MODELS
            }
            figures += [
                f"{model} {styles.percent(weight, '.0f')}"
                for model, weight in weights.items()
                if weight
            ]
        assert styles.contains_in_order(body, figures)
        assert re.findall(r"\d+", body) == re.findall(r"\d+", " ".join(figures))


# Stub replies and expected fallback reasons, keyed by pay overrun. No model is called.
REPLIES = {
    "$1M": ("In {period}, {pay_variance}. In detail: {rate_effect}.", None),
    "$2M": (
        "Pay was nine billion dollars under plan, and revenue fell by $2M.",
        "unsupported_figure",
    ),
    "$3M": ("{pay_variance}, which is Three Millions.", "unsupported_claim"),
    "$4M": ("Revenue differed from plan by $4M.", "unsupported_figure"),
    "$5M": ("Revenue: {pay_variance}.", "unsupported_claim"),
    "$6M": ("Pay was under plan, as {pay_variance}.", "unsupported_claim"),
    "$7M": ("{ads_revenue}.", "unsupported_figure"),
    "$8M": ("All is well.", "unsupported_claim"),
    "$9M": ("{pay_variance}. " * 26, "too_long"),
    "$10M": (None, "narrator_failed"),
    "$11M": ("It is not true that {pay_variance}.", "unsupported_claim"),
    "$12M": (
        "{pay_variance}. Turnover collapsed and the company is insolvent.",
        "unsupported_claim",
    ),
}


def test_narration_is_used_only_if_grounded_and_within_length_limit(
    spark, tmp_path, monkeypatch
):
    call_log_path = tmp_path / "calls.txt"
    replies = REPLIES

    def stub_narrator(prompt: str) -> str:
        overrun = re.search(r"cash pay differed from plan by (\S+)", prompt)[1]
        with call_log_path.open("a") as log:
            log.write(f"{overrun}\n")
        return replies[overrun][0]

    # Entity N exceeds its planned pay by $N million and submits the same question twice.
    entity_ids = range(1, len(REPLIES) + 1)
    submissions = [
        rows.submission(0, scenario, entity_id, hc_research=1, comp_research=pay)
        for entity_id in entity_ids
        for scenario, pay in (("base_plan", 1e6), ("actual", 1e6 + entity_id * 1e6))
    ]
    questions = [
        rows.question("budget?", entity_id=entity_id)
        for entity_id in (*entity_ids, *entity_ids, 99)
    ]
    data_dir = rows.create_data_dir(
        tmp_path, monthly_financials=submissions, finance_questions=questions
    )
    monkeypatch.setattr(rows, "scripted", stub_narrator, raising=False)
    session = spark.newSession()
    session.conf.set(narrator.NARRATOR_SETTING, "tests.rows:scripted")

    answers = records(commentary.llm_narrated_answers(session, data_dir))
    assert len(answers) == len(questions)
    expected_reasons = {
        **dict(zip(entity_ids, (reason for _, reason in REPLIES.values()))),
        99: "no_data",
    }
    assert {(row["entity_id"], row["fallback_reason"]) for row in answers} == set(
        expected_reasons.items()
    )
    expected_narration = (
        "In the quarter 2024-Q1, cash pay differed from plan by $1M. "
        "In detail: pay per head moved cash pay by $1M."
    )
    for row in answers:
        assert row["backend"] == ("model" if row["entity_id"] == 1 else "template")
        assert row["answer"].startswith(
            expected_narration
            if row["entity_id"] == 1
            else "**2024-Q1 — Budget Performance**"
        )
    assert sorted(call_log_path.read_text().split()) == sorted(REPLIES)


def test_answers_fall_back_to_template_without_narrator(results):
    answers = records(results["llm_narrated_answers"], "question_id")
    assert {row["fallback_reason"] for row in answers} == {"no_narrator", "no_data"}
    assert [row["answer"] for row in answers] == column(
        results["answer_questions"], "answer", "question_id"
    )


def test_narrator_is_loaded_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(narrator.NARRATOR_SETTING, "json:dumps")
    assert narrator.load_narrator(session) is json.dumps
