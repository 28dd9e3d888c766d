"""Streaming jobs. Each processes new data since its last run in ``output_dir`` and returns its output table.

Set ``every`` to a trigger interval such as ``"5 minutes"`` to keep the job running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries.inputs import current_months
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.kpis import maintain_quarter_kpis
from ledgerloom.streaming.ledger import maintain_ledger_totals, maintain_plan_tracking
from ledgerloom.streaming.questions import maintain_question_evidence


def stream_ledger_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update monthly account totals from the ledger stream, counting each entry exactly once regardless of lateness."""
    entries = stream_table(spark, data_dir, "ledger_entries")
    return maintain_ledger_totals(OutputFolder(spark, output_dir), entries, every)


def stream_plan_tracking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track booked revenue and spending against each quarter's plan as ledger entries arrive."""
    entries = stream_table(spark, data_dir, "ledger_entries")
    return maintain_plan_tracking(
        OutputFolder(spark, output_dir), entries, current_months(spark, data_dir), every
    )


def stream_quarter_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the gold table and quarterly KPIs as submissions and restatements arrive."""
    submissions = stream_table(spark, data_dir, "monthly_financials")
    return maintain_quarter_kpis(OutputFolder(spark, output_dir), submissions, every)


def stream_question_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Classify finance questions as they arrive and enrich each with the quarter's headline variances."""
    output = OutputFolder(spark, output_dir)
    questions = stream_table(spark, data_dir, "finance_questions")
    return maintain_question_evidence(
        output, questions, current_months(spark, data_dir), every
    )
