"""Markdown reports for every entity and quarter: business review, board report and earnings summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.formatting import (
    extract_figure_expressions,
    format_money,
    format_percent,
    render,
    render_each,
)
from ledgerloom.functions.formulas import (
    array_expr,
    derive,
    period_end,
    quoted,
    record,
    total,
)
from ledgerloom.narration.outlook import months_text, revenue_outlook, weights_text
from ledgerloom.operators.kpis import (
    EFFICIENCY,
    SEGMENT_DRAG,
    compute_kpis,
    quarterly_kpis,
)
from ledgerloom.operators.monthly import track_slice
from ledgerloom.operators.variance import aggregate_actuals_with_review
from ledgerloom.vocabulary import ACTUAL, ENTITY_KEY, ENTITY_QUARTER_KEY

# Maps each report kind to its report name prefix.
REPORT_KINDS = {"qbr": "QBR", "board": "Board", "earnings": "Earnings"}

# The KPIs used in reports, and the quarterly aggregates they are computed from.
REPORT_KPIS = (
    "operating_margin",
    "fcf",
    "fcf_margin",
    "revenue_yoy",
    "rule_of_40",
    "nrr",
    *EFFICIENCY,
    *SEGMENT_DRAG,
)
REPORT_FIGURES = {
    **{
        flow: total(flow)
        for flow in (
            "revenue",
            "operating_income",
            "frontier_operating_income",
            "cfo",
            "cfi",
        )
    },
    **{cost: total(cost) for cost in ("rnd_expense", "snm_expense", "capex", "sbc")},
    **{
        metric: period_end(metric)
        for metric in ("headcount_total", "cloud_arpu_annual")
    },
}

REVIEW_HEADLINE = """\
- Revenue: {revenue:money}, a change of {revenue_yoy:percent} on the year
- Margins: {operating_margin:percent} operating, {fcf_margin:percent} free cash flow
- Rule of 40 score: {rule_of_40:whole}, {verdict_text}
- Frontier operating result: {frontier_operating_income:money}, a margin drag of {frontier_drag_bps:whole} bps"""
REVIEW_BRIDGE = """\
Ads brought in {ads_actual:money} where {ads_plan:money} was planned. The difference of {ads_variance:money} came from:

- users, {volume_effect:money}
- price, {price_effect:money}
- currency, {fx_effect:money}"""
REVIEW_LINE = (
    "| {item.line} | {item.plan:money} | {item.actual:money} | {item.variance:money} | "
    "{item.variance_pct:signed_percent} |"
)
REVIEW_EFFICIENCY = """\
- Research and development: {rnd_pct_revenue:percent} of revenue
- Sales and marketing: {snm_pct_revenue:percent} of revenue
- Capital spending: {capex_pct_revenue:percent} of revenue
- Stock pay: {sbc_pct_revenue:percent} of revenue
- Yearly revenue per head: {revenue_per_head:money}
- Net revenue retention: {nrr:whole_percent}"""
REVIEW_TEMPLATE = f"""\
# {{entity_label}}: business review, {{quarter}}

## Headline figures

{REVIEW_HEADLINE}

## Revenue bridge

{REVIEW_BRIDGE}

## Profit and loss against plan

| Line | Plan | Actual | Variance | Share of plan |
| :-- | --: | --: | --: | --: |
{{pl_table}}

## Efficiency

{REVIEW_EFFICIENCY}
"""

BOARD = """\
# {entity_label}: board report, {quarter}

{qbr}
## Revenue outlook

{outlook_text}
"""
BOARD_OUTLOOK = (
    "- {months_text}\n\nThe models are weighted by their holdout error: {weights_text}."
)
BOARD_NO_OUTLOOK = (
    "No forecast is available: there is too little revenue history to test one against."
)

EARNINGS_TEMPLATE = (
    "# {entity_label}: earnings summary, {quarter}\n\n"
    "Revenue for the quarter was {revenue_text}, {change_words} ({growth_text}). The operating margin was "
    "{operating_margin_text} and the free cash flow margin {fcf_margin_text}. The frontier segment {frontier_words} "
    "{frontier_text}, and capital spending came to {capex_text} of revenue.\n"
)
EARNINGS_FIGURES = {
    "revenue_text": format_money("revenue"),
    "growth_text": format_percent("revenue_yoy", digits=0),
    "direction": "CASE sign(revenue_yoy) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END",
    "operating_margin_text": format_percent("operating_margin", digits=0),
    "fcf_margin_text": format_percent("fcf_margin", digits=0),
    "frontier_text": format_money("frontier_operating_income"),
    "capex_text": format_percent("capex_pct_revenue", digits=0),
}


def business_review(monthly: DataFrame, entity_assumptions: DataFrame) -> DataFrame:
    """Render a business review for each quarter with actuals and a plan, plus the figures for its four sections."""
    reviews = _with_review(
        _build_report_quarters(monthly, entity_assumptions).filter("has_plan")
    )
    sections = ("headline", "verdict", "bridge", "pl_table", "efficiency")
    return reviews.selectExpr(*ENTITY_QUARTER_KEY, *sections, "qbr AS markdown")


def board_report(
    monthly: DataFrame,
    entity_assumptions: DataFrame,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Render each business review followed by the entity's revenue outlook, which is based on its full history.

    Passing precomputed ``forecasts`` skips model fitting.
    """
    reviews = _with_review(
        _build_report_quarters(monthly, entity_assumptions).filter("has_plan")
    )
    board_reports = _with_board(reviews, revenue_outlook(monthly, forecasts))
    return board_reports.selectExpr(
        *ENTITY_QUARTER_KEY,
        "headline",
        "verdict",
        "outlook.months[0].month AS outlook_start",
        "element_at(outlook.months, -1).month AS outlook_end",
        "board AS markdown",
    )


def earnings_summary(monthly: DataFrame, entity_assumptions: DataFrame) -> DataFrame:
    """Render a one-paragraph summary and its figures for each quarter with actuals. No plan is required."""
    summaries = _with_earnings(
        _with_entity_label(
            quarterly_kpis(track_slice(monthly, [ACTUAL])), entity_assumptions
        )
    )
    return summaries.selectExpr(
        *ENTITY_QUARTER_KEY, *EARNINGS_FIGURES, "earnings AS markdown"
    )


def render_reports(
    monthly: DataFrame,
    entity_assumptions: DataFrame,
    kinds: Sequence[str] = tuple(REPORT_KINDS),
    only_quarters: Sequence[str] | None = None,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per report of the given kinds, with its underlying ``revenue`` and ``revenue_yoy``.

    KPIs, bridges and forecasts are computed once, and only if needed. ``only_quarters`` limits which quarters are
    rendered; growth and the outlook still use the full history.
    """
    unknown = [kind for kind in kinds if kind not in REPORT_KINDS]
    if unknown or not kinds:
        raise ValueError(
            f"Unknown report kind {unknown}; choose from {', '.join(REPORT_KINDS)}"
        )
    quarters = _with_earnings(_build_report_quarters(monthly, entity_assumptions))
    if only_quarters is not None:
        quarters = quarters.filter(col("quarter").isin(list(only_quarters)))
    if "qbr" in kinds or "board" in kinds:
        quarters = _with_review(quarters)
    if "board" in kinds:
        quarters = _with_board(quarters, revenue_outlook(monthly, forecasts))
    reports = array_expr(
        record(
            kind=quoted(kind),
            report_name=f"concat('{prefix}_', replace(quarter, '-'))",
            markdown=kind,
        )
        for kind, prefix in REPORT_KINDS.items()
        if kind in kinds
    )
    rendered = quarters.selectExpr(
        *ENTITY_QUARTER_KEY, "revenue", "revenue_yoy", f"inline({reports})"
    )
    return rendered.filter("markdown IS NOT NULL")


def _build_report_quarters(
    monthly: DataFrame, entity_assumptions: DataFrame
) -> DataFrame:
    quarters = compute_kpis(
        aggregate_actuals_with_review(monthly, REPORT_FIGURES), ENTITY_KEY, REPORT_KPIS
    )
    return _with_entity_label(quarters, entity_assumptions)


def _with_entity_label(quarters: DataFrame, entity_assumptions: DataFrame) -> DataFrame:
    joined = quarters.join(
        entity_assumptions.select(*ENTITY_KEY, "entity_name"), list(ENTITY_KEY), "left"
    )
    return derive(
        joined, entity_label="coalesce(entity_name, concat('Entity ', entity_id))"
    )


def _with_review(quarters: DataFrame) -> DataFrame:
    sections = {
        "headline": REVIEW_HEADLINE,
        "bridge": REVIEW_BRIDGE,
        "efficiency": REVIEW_EFFICIENCY,
    }
    return derive(
        quarters,
        verdict="CASE WHEN rule_of_40 >= 40 THEN 'above' WHEN rule_of_40 < 40 THEN 'below' END",
        verdict_text="coalesce(concat(verdict, ' the bar'), 'not rated')",
        **{
            name: f"concat_ws(' | ', {', '.join(extract_figure_expressions(template))})"
            for name, template in sections.items()
        },
        pl_table=render_each("by_line", REVIEW_LINE, "\n"),
        qbr=f"if(has_plan, {render(REVIEW_TEMPLATE)}, NULL)",
    )


def _with_board(reviews: DataFrame, outlooks: DataFrame) -> DataFrame:
    outlooks = derive(
        outlooks,
        months_text=months_text("outlook", "\n- "),
        weights_text=weights_text("outlook"),
        outlook_text=render(BOARD_OUTLOOK),
    )
    with_outlook = reviews.join(outlooks, list(ENTITY_KEY), "left").fillna(
        {"outlook_text": BOARD_NO_OUTLOOK}
    )
    return derive(with_outlook, board=render(BOARD))


def _with_earnings(quarters: DataFrame) -> DataFrame:
    return derive(
        quarters,
        **EARNINGS_FIGURES,
        change_words="coalesce(concat(direction, ' on the year'), 'with no comparable quarter a year earlier')",
        frontier_words="""CASE
            WHEN frontier_operating_income >= 0.01 THEN 'made an operating profit of'
            WHEN frontier_operating_income <= -0.01 THEN 'made an operating loss of'
            ELSE 'broke even at'
        END""",
        earnings=render(EARNINGS_TEMPLATE),
    )
