"""Full refresh batch job: rebuild the warehouse, then generate all reports from it."""

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import in_list_expr
from ledgerloom.jobs.forecasts import refresh_forecasts
from ledgerloom.jobs.gold import GOLD, WAREHOUSE
from ledgerloom.jobs.publishing import write_reports
from ledgerloom.jobs.warehouse import build_warehouse, summarize_tables
from ledgerloom.narration.reports import REPORT_KINDS
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import read_table

REFRESH = "refresh"


def full_refresh(output: OutputFolder, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, write all reports from the stored gold table, and return a summary of the written outputs.

    A restart rebuilds everything, so it never depends on partial output from an interrupted run. Only complete
    versions of the forecast store are reused, which avoids refitting entities whose history is unchanged.
    """
    with output.step(REFRESH):
        tables = build_warehouse(output, data_dir)
        output.require(WAREHOUSE)
        entity_assumptions = read_table(output.spark, data_dir, "entity_assumptions")
        reports_df = write_reports(
            output,
            tables[GOLD],
            entity_assumptions,
            forecasts=refresh_forecasts(output, tables[GOLD]),
        )
    return summarize_tables(
        tables | {kind: reports_df.filter(f"kind = '{kind}'") for kind in REPORT_KINDS}
    ).selectExpr(
        "table_name AS output_name",
        f"if({in_list_expr('table_name', REPORT_KINDS)}, 'reports', 'warehouse') AS stage",
        "row_count",
        "entities",
    )
