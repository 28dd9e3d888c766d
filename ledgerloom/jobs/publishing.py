"""Publish reporting and dashboard outputs: the report pack, the KPI feed and one KPI extract per audience."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, when

from ledgerloom.functions.formatting import render
from ledgerloom.functions.formulas import array_expr, derive, quoted, total
from ledgerloom.functions.periods import quarter_start
from ledgerloom.narration.reports import REPORT_KINDS, render_reports
from ledgerloom.operators.dashboards import AUDIENCES, audience_columns, to_json_records
from ledgerloom.operators.kpis import KPIS
from ledgerloom.operators.rollups import FLOWS, STOCKS
from ledgerloom.sources.formats import PAGE_BREAK
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import to_ddl, double_columns
from ledgerloom.vocabulary import ENTITY_QUARTER_KEY, SCENARIO_QUARTER_KEY

REPORTS = "reports"
REPLACED_REPORTS = "replaced_reports"
REPORT_KEY = (*ENTITY_QUARTER_KEY, "kind")
REPORT_PARTITION_COLUMNS = ("kind", "quarter")
# Each report is stored as Markdown under a one-line metadata comment with its name, entity and source metrics.
PAGE_TEMPLATE = "<!-- {report_name} entity {entity_id} revenue {revenue_text} growth {growth_text} -->\n{escaped}"
# Page breaks inside a report are escaped as character references, which Markdown renders as the original character.
ESCAPES = {"&#": "&#38;#", PAGE_BREAK: "&#12;"}

KPI_FEED = "kpi_records"
FEED_COLUMNS = {
    "entity_id": "bigint",
    "scenario": "string",
    "quarter": "string",
    **double_columns(*FLOWS, *STOCKS, *KPIS),
}


def write_reports(
    output: OutputFolder,
    monthly_df: DataFrame,
    entity_assumptions: DataFrame,
    kinds: Sequence[str] = tuple(REPORT_KINDS),
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the stored reports and read them back.

    Reports are written to ``reports/kind=<kind>/quarter=<quarter>`` as UTF-8 Markdown, with a page break after each
    entity's report. Writing one file per report would create millions of small files.
    """
    pages_df = _render_pages(
        render_reports(monthly_df, entity_assumptions, kinds, forecasts=forecasts)
    )
    output.write(REPORTS, pages_df, REPORT_PARTITION_COLUMNS, "pages")
    return read_reports(output)


def refresh_reports(
    output: OutputFolder,
    monthly_df: DataFrame,
    entity_assumptions: DataFrame,
    quarters: Sequence[str],
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Render and write reports for the given quarters only, then read back all stored reports.

    Each report's ``outcome`` is "added", "replaced" or, for the untouched partitions of other quarters, "kept". If
    interrupted, the same refresh must be rerun before the reports can be read.
    """
    quarters = sorted(set(quarters), key=quarter_start)
    refresh_state = f"refreshing {' '.join(quarters)}"
    quarter_filter = col("quarter").isin(quarters)
    if output.state(REPORTS) != refresh_state:
        output.write(
            REPLACED_REPORTS,
            read_reports(output).filter(quarter_filter).select(*REPORT_KEY),
        )
    pages_df = _render_pages(
        render_reports(
            monthly_df, entity_assumptions, only_quarters=quarters, forecasts=forecasts
        )
    )
    output.write_over(
        REPORTS, pages_df, REPORT_PARTITION_COLUMNS, "pages", refresh_state
    )

    replaced_df = derive(output.read(REPLACED_REPORTS), outcome="'replaced'")
    outcome = (
        when(quarter_filter, coalesce("outcome", lit("added")))
        .otherwise("kept")
        .alias("outcome")
    )
    reports_df = read_reports(output).join(replaced_df, list(REPORT_KEY), "left")
    return reports_df.select(
        *REPORT_KEY, "report_name", outcome, "revenue", "revenue_yoy", "markdown"
    )


def read_reports(output: OutputFolder) -> DataFrame:
    """Read the stored reports, one per row. Filters on ``kind`` or ``quarter`` use partition pruning."""
    pages_df = output.read(REPORTS, "page string", "pages")
    if "kind" not in pages_df.columns:
        # An empty report pack has no directories, so partition discovery cannot infer these columns.
        pages_df = derive(pages_df, kind="string(NULL)", quarter="string(NULL)")
    markdown_expr = r"substring(page, instr(page, '\n') + 1)"
    for text, escape in reversed(ESCAPES.items()):
        markdown_expr = f"replace({markdown_expr}, {quoted(escape)}, {quoted(text)})"
    return derive(
        pages_df, header=r"split(substring_index(page, '\n', 1), ' ')"
    ).selectExpr(
        "bigint(header[3]) AS entity_id",
        "quarter",
        "kind",
        "header[1] AS report_name",
        "try_cast(header[5] AS double) AS revenue",
        "try_cast(header[7] AS double) AS revenue_yoy",
        f"{markdown_expr} AS markdown",
    )


def find_report(output: OutputFolder, kind: str, quarter: str, entity_id: int) -> str:
    """Return the Markdown of a single stored report."""
    if kind not in REPORT_KINDS:
        raise ValueError(
            f"Unknown report kind {kind!r}; choose from {', '.join(REPORT_KINDS)}"
        )
    report_filter = (
        (col("kind") == kind)
        & (col("quarter") == quarter)
        & (col("entity_id") == entity_id)
    )
    report = read_reports(output).filter(report_filter).first()
    if report is None:
        raise LookupError(f"Entity {entity_id} has no {kind} report for {quarter}")
    return report.markdown


def write_kpi_feed(output: OutputFolder, kpis_df: DataFrame) -> DataFrame:
    """Overwrite the JSON Lines KPI feed and read back each raw ``record`` with its ``parsed`` struct."""
    records_df = output.write(
        KPI_FEED,
        to_json_records(kpis_df.selectExpr(*FEED_COLUMNS)),
        file_format="lines",
    )
    return records_df.withColumn(
        "parsed", from_json("record", to_ddl(FEED_COLUMNS), {"mode": "FAILFAST"})
    )


def write_audience_extracts(output: OutputFolder, kpis_df: DataFrame) -> DataFrame:
    """Overwrite each ``audiences/<audience>`` with a wide table of that audience's KPIs available in ``kpis_df``.

    Returns one row per audience, summarizing the written extract and listing the configured KPIs that were skipped.
    """
    columns_by_audience = {
        audience: audience_columns(kpis_df, audience) for audience in AUDIENCES
    }
    # Materialize the source once to avoid recomputing it for each audience.
    source_df = output.write(
        "audience_source",
        kpis_df.select(
            *SCENARIO_QUARTER_KEY, *sorted(set().union(*columns_by_audience.values()))
        ),
    )
    extracts = {
        f"audiences/{audience}": source_df.select(*SCENARIO_QUARTER_KEY, *columns)
        for audience, columns in columns_by_audience.items()
    }
    return reduce(
        DataFrame.union,
        map(
            _describe_extract, columns_by_audience, output.write_all(extracts).values()
        ),
    )


def _describe_extract(audience: str, table: DataFrame) -> DataFrame:
    available_kpis = audience_columns(table, audience)
    kpi_lists = {
        "kpis": available_kpis,
        "skipped": [kpi for kpi in AUDIENCES[audience] if kpi not in available_kpis],
    }
    return table.selectExpr(
        f"{quoted(audience)} AS audience",
        *(
            f"cast({array_expr(map(quoted, kpis))} AS array<string>) AS {name}"
            for name, kpis in kpi_lists.items()
        ),
        "count(*) AS row_count",
        f"{' + '.join(['0L', *(f'count({kpi})' for kpi in available_kpis)])} AS values_filled",
        f"{' + '.join(['0D', *(total(f'abs({kpi})') for kpi in available_kpis)])} AS control_total",
    )


def _render_pages(reports_df: DataFrame) -> DataFrame:
    escaped_expr = "markdown"
    for text, escape in ESCAPES.items():
        escaped_expr = f"replace({escaped_expr}, {quoted(text)}, {quoted(escape)})"
    metric_exprs = {
        "revenue_text": "nvl(string(revenue), 'none')",
        "growth_text": "nvl(string(revenue_yoy), 'none')",
    }
    return derive(reports_df, escaped=escaped_expr, **metric_exprs).selectExpr(
        f"{render(PAGE_TEMPLATE)} AS page", *REPORT_PARTITION_COLUMNS
    )
