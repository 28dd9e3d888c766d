"""Compute the figures that support an answer.

Evidence depends only on a question's *topic*: its entity, quarter and intent. It is computed once per distinct topic
and joined back to the questions as the last step.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import (
    derive,
    in_list_expr,
    period_end,
    record,
    total,
)
from ledgerloom.narration.intents import BUDGET, COST, FORECAST, REVENUE, VARIANCE
from ledgerloom.narration.outlook import revenue_outlook
from ledgerloom.operators.joins import salted_left_join
from ledgerloom.operators.kpis import KPIS
from ledgerloom.operators.monthly import DISTINCT_NOTES
from ledgerloom.operators.variance import (
    COMP_BRIDGE,
    HEADLINE_LINES,
    REVENUE_BRIDGE,
    aggregate_actuals_with_review,
    with_contributors,
)
from ledgerloom.vocabulary import ENTITY_KEY, ENTITY_QUARTER_KEY

TOPIC_KEY = (*ENTITY_QUARTER_KEY, "intent")

# The intents that require each evidence section.
SECTION_INTENTS = {
    "revenue": (REVENUE, VARIANCE),
    "pay": (VARIANCE, BUDGET, COST),
    "lines": (REVENUE, VARIANCE, BUDGET, COST),
    "efficiency": (COST,),
    "forecast": (FORECAST,),
}
# Headline figures and detail columns for each quarterly section.
SECTION_FIGURES = {
    "revenue": ("ads_plan", "ads_actual", "ads_variance", *REVENUE_BRIDGE.factors),
    "pay": ("comp_variance", *COMP_BRIDGE.factors),
    "lines": tuple(f"{line}_variance" for line in HEADLINE_LINES),
    "efficiency": (
        "rnd_pct_revenue",
        "snm_pct_revenue",
        "capex_pct_revenue",
        "sbc_pct_revenue",
        "revenue_per_head",
        "operating_margin",
    ),
}
SECTION_DETAIL = {
    "revenue": (
        "by_geo",
        "best_geo",
        "best_variance",
        "worst_geo",
        "worst_variance",
        "event_notes",
    ),
    "lines": ("by_line",),
}


def gather_evidence(
    topics: DataFrame, monthly: DataFrame, forecasts: DataFrame | None = None
) -> DataFrame:
    """Add ``status`` and one struct per section, null where the topic's intent does not need it or there is no data.

    Models are fitted only for entities with a forecast question. Passing precomputed ``forecasts`` skips fitting.
    """
    quarters = with_contributors(_build_quarterly_reviews(monthly))
    forecast_input = monthly.join(
        topics.filter(f"intent = '{FORECAST}'"), list(ENTITY_KEY), "left_semi"
    )
    outlooks = revenue_outlook(forecast_input, forecasts)
    joined = topics.join(quarters, list(ENTITY_QUARTER_KEY), "left").join(
        outlooks, list(ENTITY_KEY), "left"
    )

    struct_exprs = {
        section: f"struct({', '.join(figures + SECTION_DETAIL.get(section, ()))})"
        for section, figures in SECTION_FIGURES.items()
    }
    sections = {
        section: f"if(status = 'ok' AND {in_list_expr('intent', SECTION_INTENTS[section])}, {struct_expr}, NULL)"
        for section, struct_expr in {**struct_exprs, "forecast": "outlook"}.items()
    }
    status = f"if(if(intent = '{FORECAST}', outlook IS NULL, ads_plan IS NULL), 'no_data', 'ok')"
    return derive(joined, status=status, **sections).select(
        *TOPIC_KEY, "status", *sections
    )


def evidence_json() -> str:
    """Return a SQL expression that serialises a topic's non-null sections as one JSON object."""
    return f"to_json({record(**{section: section for section in SECTION_INTENTS})}, map('ignoreNullFields', 'true'))"


def join_topic_evidence(
    questions: DataFrame,
    monthly: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the per-topic evidence and join the resulting columns to each question.

    ``questions`` has one row per classified question. It is scanned several times, so materialise it if it is large.
    """
    evidence = transform(
        gather_evidence(questions.select(*TOPIC_KEY).distinct(), monthly, forecasts)
    )
    value_cols = [column for column in evidence.columns if column not in TOPIC_KEY]
    return salted_left_join(questions, evidence, TOPIC_KEY, "question_id").select(
        "question_id", *TOPIC_KEY, *value_cols
    )


def evidence_pack(
    questions: DataFrame, monthly: DataFrame, forecasts: DataFrame | None = None
) -> DataFrame:
    """Return one row per classified question with its intent's headline figures and the full detail as JSON."""

    def flatten(evidence: DataFrame) -> DataFrame:
        figures = (
            f"{section}.{figure}"
            for section, figures in SECTION_FIGURES.items()
            for figure in figures
        )
        return evidence.selectExpr(
            *TOPIC_KEY,
            "status",
            *figures,
            "forecast.start AS outlook_start",
            f"{evidence_json()} AS detail",
        )

    return join_topic_evidence(questions, monthly, flatten, forecasts)


def _build_quarterly_reviews(monthly: DataFrame) -> DataFrame:
    """Build the review for each quarter with actuals and a plan, adding actual efficiency ratios and event notes."""
    flow_columns = (
        "revenue",
        "operating_income",
        "rnd_expense",
        "snm_expense",
        "capex",
        "sbc",
    )
    flows = {flow: total(flow) for flow in flow_columns}
    aggregations = {
        **flows,
        "headcount_total": period_end("headcount_total"),
        "event_notes": DISTINCT_NOTES,
    }
    quarters = aggregate_actuals_with_review(monthly, aggregations).filter("has_plan")
    return derive(
        quarters, **{kpi: KPIS[kpi] for kpi in SECTION_FIGURES["efficiency"]}
    ).drop(*flows)
