"""Render answers to finance questions using one template per evidence section."""

from pyspark.sql import DataFrame

from ledgerloom.functions.formatting import extract_figure_expressions, render
from ledgerloom.functions.formulas import derive, quoted
from ledgerloom.narration.evidence import TOPIC_KEY, join_topic_evidence
from ledgerloom.narration.outlook import months_text, weights_text

# (SQL condition, template) for each paragraph, in output order.
PARAGRAPH_TEMPLATES = (
    (
        "revenue IS NOT NULL",
        "Ads revenue was {revenue.ads_actual:money} where {revenue.ads_plan:money} was planned, a difference of "
        "{revenue.ads_variance:money}. User volume accounts for {revenue.volume_effect:money}, price for "
        "{revenue.price_effect:money} and currency for {revenue.fx_effect:money}.",
    ),
    (
        "revenue.best_geo IS NOT NULL",
        "By geo, {revenue.best_geo:code} did best against plan ({revenue.best_variance:money}) and "
        "{revenue.worst_geo:code} did worst ({revenue.worst_variance:money}).",
    ),
    ("notes_text != ''", "Noted on the actuals: {notes_text}"),
    (
        "pay IS NOT NULL",
        "Cash pay differed from plan by {pay.comp_variance:money}: {pay.headcount_effect:money} from the number of "
        "people and {pay.rate_effect:money} from pay per head.",
    ),
    (
        "efficiency IS NOT NULL",
        "The operating margin stood at {efficiency.operating_margin:percent}. Out of revenue, R&D took "
        "{efficiency.rnd_pct_revenue:percent}, sales and marketing {efficiency.snm_pct_revenue:percent} and capital "
        "spending {efficiency.capex_pct_revenue:percent}. Yearly revenue per head ran at "
        "{efficiency.revenue_per_head:money}.",
    ),
    (
        "forecast IS NOT NULL",
        "Expected revenue by month is {months_text}. The models are weighted by their holdout error: {weights_text}.",
    ),
    ("status = 'no_data'", "There is no data from which to answer this question."),
)


def with_answers(evidence: DataFrame) -> DataFrame:
    """Add each topic's ``heading``, ``answer`` and the formatted quarterly ``figures`` cited in the answer."""
    text_df = derive(
        evidence,
        intent_title="initcap(replace(intent, '_', ' '))",
        notes_text="array_join(revenue.event_notes, '; ')",
        months_text=months_text("forecast", ", "),
        weights_text=weights_text("forecast"),
    )
    paragraphs = (
        f"if({condition}, {render(template)}, NULL)"
        for condition, template in PARAGRAPH_TEMPLATES
    )
    figures = (
        f"if({condition}, {figure}, NULL)"
        for condition, template in PARAGRAPH_TEMPLATES
        for figure in extract_figure_expressions(template)
    )
    blank_line = quoted("\n\n")
    return derive(
        text_df,
        heading=render("**{quarter} — {intent_title}**"),
        figures=f"concat_ws(' | ', {', '.join(figures)})",
        answer=f"concat_ws({blank_line}, heading, {', '.join(paragraphs)})",
    )


def answer_questions(
    questions: DataFrame, monthly: DataFrame, forecasts: DataFrame | None = None
) -> DataFrame:
    """Return one templated answer per classified question. Questions without data get a no-data message."""

    def render_answers(evidence: DataFrame) -> DataFrame:
        return with_answers(evidence).select(
            *TOPIC_KEY, "status", "heading", "figures", "answer"
        )

    return join_topic_evidence(questions, monthly, render_answers, forecasts)
