"""Finance question answering and executive reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.publishing import (
    REPORT_KEY,
    REPORTS,
    refresh_reports,
    write_reports,
)
from ledgerloom.narration import answers, evidence, intents, narrator, reports
from ledgerloom.operators.monthly import current_rows
from ledgerloom.queries.inputs import (
    loaded_before,
    current_months,
    load_stored_forecasts,
)
from ledgerloom.sources.outputs import WRITING, OutputFolder
from ledgerloom.sources.tables import read_table, read_tables


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the intent of each finance question using keyword rules."""
    questions = intents.classify_intent(
        read_table(spark, data_dir, "finance_questions")
    )
    return questions.select("question_id", "entity_id", "intent").distinct()


def evidence_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each question with the computed metrics required for its intent."""
    return evidence.evidence_pack(*_load_answer_inputs(spark, data_dir, output_dir))


def answer_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a text answer for each question, citing only computed metrics."""
    answers_df = answers.answer_questions(
        *_load_answer_inputs(spark, data_dir, output_dir)
    )
    return answers_df.select(
        "question_id", "intent", "status", "heading", "figures", "answer"
    )


def llm_narrated_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each question with the session's configured LLM, falling back to the template on failure."""
    questions, monthly, forecasts = _load_answer_inputs(spark, data_dir, output_dir)
    return narrator.generate_answers(
        questions, monthly, narrator.load_narrator(spark), forecasts
    )


def business_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarterly business review per entity: headline KPIs, revenue bridge, profit and loss, and efficiency."""
    return reports.business_review(*_load_months_and_entities(spark, data_dir))


def board_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a board report per entity and quarter: the business review and a six-month revenue outlook."""
    monthly, entities = _load_months_and_entities(spark, data_dir)
    return reports.board_report(monthly, entities, load_stored_forecasts(monthly))


def earnings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-paragraph earnings summary per entity and reported quarter."""
    return reports.earnings_summary(*_load_months_and_entities(spark, data_dir))


def report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = tuple(reports.REPORT_KINDS),
) -> DataFrame:
    """Write each entity's reports by kind and quarter, then read them back and return them."""
    monthly, entities = _load_months_and_entities(spark, data_dir)
    stored_reports = write_reports(
        OutputFolder(spark, output_dir),
        monthly,
        entities,
        kinds,
        load_stored_forecasts(monthly),
    )
    return stored_reports.select(*REPORT_KEY, "report_name", "markdown")


def quarter_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: Sequence[str] = ("2025-Q3",),
    cutoff: str = "2025-10-01 00:00:00Z",
) -> DataFrame:
    """Overwrite the reports for ``quarters``, leaving the rest unchanged, and return each report's refresh outcome.

    An output directory without reports is first initialized with the full report pack as of ``cutoff``.
    """
    output = OutputFolder(spark, output_dir)
    submissions, entities = read_tables(
        spark, data_dir, "monthly_financials", "entity_assumptions"
    )
    if output.state(REPORTS) in (None, WRITING):
        write_reports(
            output, current_rows(submissions.filter(loaded_before(cutoff))), entities
        )
    monthly = current_rows(submissions)
    return refresh_reports(
        output, monthly, entities, quarters, load_stored_forecasts(monthly)
    )


def _load_answer_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Load classified questions, monthly financials and any stored forecasts.

    The classified questions are materialized so that their text is scanned only once.
    """
    questions = intents.classify_intent(
        read_table(spark, data_dir, "finance_questions")
    ).distinct()
    monthly = current_months(spark, data_dir)
    return (
        OutputFolder(spark, output_dir).write("classified_questions", questions),
        monthly,
        load_stored_forecasts(monthly),
    )


def _load_months_and_entities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return current_months(spark, data_dir), read_table(
        spark, data_dir, "entity_assumptions"
    )
