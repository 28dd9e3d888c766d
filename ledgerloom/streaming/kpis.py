"""Incremental updates to quarterly KPIs from a stream of monthly submissions and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.formulas import derive
from ledgerloom.functions.periods import shift_quarter
from ledgerloom.jobs.gold import GOLD_TABLE, merge_submissions
from ledgerloom.operators.kpis import quarterly_kpis
from ledgerloom.operators.monthly import with_quarter
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.quarterly import QuarterlyTable, collect_quarters
from ledgerloom.sources.schemas import double_columns
from ledgerloom.streaming.runner import read_maintained_table, run_stream
from ledgerloom.vocabulary import ENTITY_SCENARIO_KEY, SCENARIO_QUARTER_KEY

KPI_COLUMNS = {
    "entity_id": "bigint",
    "scenario": "string",
    "quarter": "string",
    "months": "int",
    **double_columns(
        "revenue",
        "operating_income",
        "cash",
        "operating_margin",
        "fcf_margin",
        "revenue_yoy",
        "rule_of_40",
    ),
}


def _get_latest_records(layers: DataFrame) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(SCENARIO_QUARTER_KEY)} ORDER BY batch_id DESC, compacted)"
    return derive(layers, age=rank_expr).filter("age = 1")


QUARTER_KPIS = QuarterlyTable("quarter_kpis", KPI_COLUMNS, _get_latest_records)


def maintain_quarter_kpis(
    output: OutputFolder, submissions_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert a stream of submissions into the gold table and recompute the KPIs affected by each micro-batch.

    For each entity and scenario in the batch, this covers the batch's quarters and the same quarters a year later,
    whose year-over-year metrics depend on them. The scope comes from the batch rather than from the rows the merge
    changed, so a replay also repairs the KPI table.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_submissions(output, batch_df)
        incoming_df = with_quarter(batch_df)
        affected_quarters = {
            shift_quarter(quarter, offset)
            for quarter in collect_quarters(incoming_df)
            for offset in (0, 4)
        }
        required_quarters = affected_quarters | {
            shift_quarter(quarter, -4) for quarter in affected_quarters
        }
        monthly_df = GOLD_TABLE.read(output).filter(
            col("quarter").isin(list(required_quarters))
        )
        kpis_df = quarterly_kpis(
            monthly_df.join(
                batch_df.select(*ENTITY_SCENARIO_KEY).distinct(),
                list(ENTITY_SCENARIO_KEY),
                "left_semi",
            )
        )
        QUARTER_KPIS.append(
            output,
            kpis_df.filter(col("quarter").isin(list(affected_quarters))),
            batch_id,
        )

    run_stream(output, QUARTER_KPIS.name, submissions_df, handle_batch, every)
    return read_maintained_table(output, QUARTER_KPIS)
