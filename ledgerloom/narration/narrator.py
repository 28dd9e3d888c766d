"""Generate answers with a language model and validate them against their evidence.

The library ships no model and calls no service. A *narrator* is any function from a prompt to a reply, supplied by
the caller and run on the executors. It cites computed facts by name instead of writing figures itself. Its reply is
used only if it passes the ``grounding`` checks; otherwise the answer falls back to the template.
"""

import logging
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pandas_udf

from ledgerloom.functions.formatting import render
from ledgerloom.functions.formulas import derive, quoted, record
from ledgerloom.narration import grounding
from ledgerloom.narration.answers import with_answers
from ledgerloom.narration.evidence import TOPIC_KEY, join_topic_evidence
from ledgerloom.session import repartition_evenly

Narrator = Callable[[str], str]

NARRATOR_SETTING = "spark.ledgerloom.narrator"
CALLS_PER_TASK = 4
PROMPT_TEMPLATE = (
    "Answer a finance executive's question about {subject} in fewer than {limit} words, facts included. Start with "
    "what matters most. State a fact only by writing its name in braces, which will be replaced by the whole clause. "
    "Between facts, write nothing but full stops, commas, colons, semicolons and these links: {links}.\n\n"
    "Facts:\n{facts}"
)
# Clause templates for citable facts, grouped by the evidence field that must be non-null for them to apply.
FACT_TEMPLATES = {
    "revenue": {
        "ads_revenue": "ads revenue was {revenue.ads_actual:money} against a plan of {revenue.ads_plan:money}",
        "ads_variance": "ads revenue differed from plan by {revenue.ads_variance:money}",
        "volume_effect": "user volume moved ads revenue by {revenue.volume_effect:money}",
        "price_effect": "price moved ads revenue by {revenue.price_effect:money}",
        "fx_effect": "currency moved ads revenue by {revenue.fx_effect:money}",
    },
    "revenue.best_geo": {
        "best_geo": "{revenue.best_geo:code} did best against plan ({revenue.best_variance:money})",
        "worst_geo": "{revenue.worst_geo:code} did worst against plan ({revenue.worst_variance:money})",
    },
    "pay": {
        "pay_variance": "cash pay differed from plan by {pay.comp_variance:money}",
        "headcount_effect": "headcount moved cash pay by {pay.headcount_effect:money}",
        "rate_effect": "pay per head moved cash pay by {pay.rate_effect:money}",
    },
    "lines": {
        "period": "the quarter {quarter}",
        "revenue_variance": "revenue differed from plan by {lines.revenue_variance:money}",
        "operating_income_variance": "operating income differed from plan by {lines.operating_income_variance:money}",
        "net_income_variance": "net income differed from plan by {lines.net_income_variance:money}",
    },
    "efficiency": {
        "operating_margin": "the operating margin was {efficiency.operating_margin:percent}",
        "rnd_share": "R&D took {efficiency.rnd_pct_revenue:percent} of revenue",
        "snm_share": "sales and marketing took {efficiency.snm_pct_revenue:percent} of revenue",
        "capex_share": "capital spending took {efficiency.capex_pct_revenue:percent} of revenue",
        "revenue_per_head": "yearly revenue per head was {efficiency.revenue_per_head:money}",
    },
    "forecast": {
        "outlook": "the revenue forecast by month is {months_text}",
        "model_weights": "the forecast weighs its models as {weights_text}",
    },
}

# Serialise the grounding module with the task, so executors need only the narrator itself.
cloudpickle.register_pickle_by_value(grounding)


def load_narrator(spark: SparkSession) -> Narrator | None:
    """Load the ``module:function`` configured in ``spark.ledgerloom.narrator``, or return None if it is unset."""
    name = spark.conf.get(NARRATOR_SETTING, None)
    return pkgutil.resolve_name(name) if name else None


def generate_answers(
    questions: DataFrame,
    monthly: DataFrame,
    narrator: Narrator | None,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per classified question with its ``answer``, the ``backend`` used and any ``fallback_reason``.

    The narrator is called once per topic with data, not per question, and never receives the question text.
    """

    def narrate(evidence: DataFrame) -> DataFrame:
        narrated = _with_narration(with_answers(evidence), narrator)
        return derive(
            narrated, fallback_reason="if(status = 'ok', narration.fault, 'no_data')"
        ).selectExpr(
            *TOPIC_KEY,
            "status",
            "if(fallback_reason IS NULL, 'model', 'template') AS backend",
            "fallback_reason",
            "if(fallback_reason IS NULL, narration.text, answer) AS answer",
        )

    return join_topic_evidence(questions, monthly, narrate, forecasts)


def _with_narration(answers: DataFrame, narrator: Narrator | None) -> DataFrame:
    """Add the ``narration`` struct, which holds either validated ``text`` or a failure reason in ``fault``."""
    if narrator is None:
        return derive(
            answers, narration=record(text="string(NULL)", fault="'no_narrator'")
        )

    def narrate_topic(
        subject: str, facts: dict[str, str]
    ) -> tuple[str | None, str | None]:
        facts_text = "\n".join(
            f"{{{name}}}: {clause}" for name, clause in facts.items()
        )
        connectives = ", ".join(grounding.CONNECTIVES)
        prompt = PROMPT_TEMPLATE.format(
            subject=subject,
            limit=grounding.WORD_LIMIT,
            links=connectives,
            facts=facts_text,
        )
        try:
            reply = narrator(prompt).strip() if facts else None
        except Exception:
            logging.getLogger("ledgerloom").exception(
                "The narrator failed, so the template answer is used"
            )
            reply = None
        return grounding.ground_reply(reply, facts)

    def narrate_batch(subjects: pd.Series, facts: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            return pd.DataFrame(
                pool.map(narrate_topic, subjects, facts),
                columns=["text", "fault"],
                dtype=object,
            )

    map_entries = (
        f"{quoted(name)}, if({evidence_field} IS NULL, NULL, {render(template)})"
        for evidence_field, templates in FACT_TEMPLATES.items()
        for name, template in templates.items()
    )
    facts = expr(
        f"map_filter(map({', '.join(map_entries)}), (name, clause) -> clause IS NOT NULL)"
    )
    narrate_udf = pandas_udf(
        narrate_batch, "text string, fault string"
    ).asNondeterministic()
    return repartition_evenly(answers, TOPIC_KEY).withColumn(
        "narration", narrate_udf("intent_title", facts)
    )
