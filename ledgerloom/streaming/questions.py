"""Streaming enrichment of finance questions with headline variances."""

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import in_list_expr
from ledgerloom.narration.evidence import SECTION_INTENTS
from ledgerloom.narration.intents import FORECAST, classify_intent
from ledgerloom.operators.joins import salted_left_join
from ledgerloom.operators.variance import variance_review
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import to_ddl, double_columns
from ledgerloom.streaming.runner import run_stream, read_append_table
from ledgerloom.vocabulary import ENTITY_QUARTER_KEY

QUESTION_EVIDENCE = "question_evidence"
HEADLINE_VARIANCES = "headline_variances"

# Maps each headline metric to the evidence section that determines which intents it applies to.
HEADLINES = {
    "operating_income_variance": "lines",
    "ads_variance": "revenue",
    "comp_variance": "pay",
}
EVIDENCE_COLUMNS = {
    "question_id": "bigint",
    "entity_id": "bigint",
    "quarter": "string",
    "intent": "string",
    "status": "string",
    **double_columns(*HEADLINES),
}


def maintain_question_evidence(
    output: OutputFolder,
    questions_df: DataFrame,
    monthly_df: DataFrame,
    every: str | None = None,
) -> DataFrame:
    """Append one evidence row per new question. Forecast questions are only flagged; the batch job answers them.

    Variances from the static ``monthly_df`` are materialized once at startup rather than for every micro-batch.
    """
    headlines_df = output.write(
        HEADLINE_VARIANCES,
        variance_review(monthly_df).select(*ENTITY_QUARTER_KEY, *HEADLINES),
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        evidence_df = salted_left_join(
            batch_df, headlines_df, ENTITY_QUARTER_KEY, "question_id"
        ).selectExpr(
            *batch_df.columns,
            f"if(intent = '{FORECAST}', 'needs_forecast', if(ads_variance IS NULL, 'no_data', 'ok')) AS status",
            *(
                f"if({in_list_expr('intent', SECTION_INTENTS[section])}, {metric}, NULL) AS {metric}"
                for metric, section in HEADLINES.items()
            ),
        )
        output.append_batch(QUESTION_EVIDENCE, evidence_df, batch_id)

    deduped_df = classify_intent(questions_df).dropDuplicates(["question_id"])
    run_stream(output, QUESTION_EVIDENCE, deduped_df, handle_batch, every)
    return read_append_table(
        output, QUESTION_EVIDENCE, to_ddl(EVIDENCE_COLUMNS)
    ).select(*EVIDENCE_COLUMNS)
