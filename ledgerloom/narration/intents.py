"""Classify the intent of finance questions using keyword rules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, quoted

FORECAST = "forecast_change"
COST = "cost_optimization"
REVENUE = "revenue_change"
BUDGET = "budget_performance"
VARIANCE = "variance_explanation"

# Intents in order of precedence. A question must contain a keyword (substring match) from each of the intent's groups.
INTENT_KEYWORDS = {
    FORECAST: [("forecast", "outlook", "next quarter", "next two", "projection")],
    COST: [("cost", "optimi", "efficien", "save", "cut")],
    REVENUE: [("revenue",), ("why", "change", "move", "driver", "down", "up")],
    BUDGET: [("budget", "against plan", "vs plan", "versus plan")],
}
DEFAULT_QUARTER = "2025-Q3"


def classify_intent(
    questions: DataFrame, default_quarter: str = DEFAULT_QUARTER
) -> DataFrame:
    """Return each question's ``question_id``, entity, ``quarter`` and ``intent``. Supports streaming DataFrames.

    The question text is dropped here so that downstream deduplication shuffles only these four columns.
    """
    when_clauses = " ".join(
        f"WHEN {' AND '.join(map(_mentions_any, groups))} THEN '{intent}'"
        for intent, groups in INTENT_KEYWORDS.items()
    )
    # In a Turkish locale, lower() alone would turn a capital I into a dotless one.
    return derive(questions, words="lower(replace(question, 'I', 'i'))").selectExpr(
        "question_id",
        "entity_id",
        f"coalesce(fiscal_quarter, {quoted(default_quarter)}) AS quarter",
        f"CASE {when_clauses} ELSE '{VARIANCE}' END AS intent",
    )


def _mentions_any(keywords: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains(words, {quoted(keyword)})" for keyword in keywords)
        + ")"
    )
