"""Quarterly and yearly rollups, KPIs and dashboard views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.publishing import (
    FEED_COLUMNS,
    write_audience_extracts,
    write_kpi_feed,
)
from ledgerloom.operators import dashboards, rollups
from ledgerloom.operators.kpis import (
    GROWTH,
    KPIS,
    MARGINS,
    compute_kpis,
    quarterly_kpis,
)
from ledgerloom.operators.monthly import track_slice
from ledgerloom.queries.inputs import current_months, projected_months
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.vocabulary import ACTUAL, BASE_PLAN, SCENARIO_QUARTER_KEY


def quarterly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by entity, scenario and quarter, summing flow measures and taking stock measures at period end."""
    return rollups.quarterly_rollup(current_months(spark, data_dir))


def kpi_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 18 quarterly KPIs per entity and scenario: margins, growth, efficiency, subscription and segment drag."""
    return quarterly_kpis(current_months(spark, data_dir)).select(
        *SCENARIO_QUARTER_KEY, *KPIS
    )


def projected_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 quarterly KPIs for the projected base plan and scenarios."""
    return quarterly_kpis(projected_months(spark, data_dir)).select(
        *SCENARIO_QUARTER_KEY, *KPIS
    )


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by entity, scenario and year, with the share of platform profit consumed by the frontier segment."""
    return rollups.annual_summary(current_months(spark, data_dir))


def audience_kpis(
    spark: SparkSession,
    data_dir: str,
    audiences: Sequence[str] = tuple(dashboards.AUDIENCES),
) -> DataFrame:
    """Return the quarterly metrics for each audience: CFO, CEO, board, investors and departments."""
    return dashboards.audience_kpis(
        quarterly_kpis(current_months(spark, data_dir)), audiences
    )


def audience_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide KPI table per audience and report which of its metrics are missing from the KPI suite."""
    return write_audience_extracts(
        OutputFolder(spark, output_dir), kpi_suite(spark, data_dir)
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarter's headline metrics for each entity and scenario."""
    absolute_metrics = (
        "revenue",
        "cash",
        "headcount_total",
        "platform_operating_income",
        "frontier_operating_income",
    )
    performance_metrics = (
        "revenue_yoy",
        "operating_margin",
        "fcf_margin",
        "rule_of_40",
    )
    efficiency_metrics = (
        "revenue_per_head",
        "capex_pct_revenue",
        "sbc_pct_revenue",
        "nrr",
        "magic_number",
    )
    snapshot = dashboards.latest_snapshot(
        quarterly_kpis(current_months(spark, data_dir))
    )
    return snapshot.select(
        *SCENARIO_QUARTER_KEY,
        *absolute_metrics,
        *performance_metrics,
        *efficiency_metrics,
    )


def trailing_periods(
    spark: SparkSession, data_dir: str, quarters: int = 8, capital_quarters: int = 6
) -> DataFrame:
    """Return the trailing quarters for each entity and scenario, flagging those in the capital allocation view."""
    recent = dashboards.trailing_periods(
        quarterly_kpis(current_months(spark, data_dir)), quarters
    )
    metrics = ("revenue", "operating_margin", "fcf", "rule_of_40", "capex", "sbc")
    return recent.selectExpr(
        *SCENARIO_QUARTER_KEY,
        "recency",
        f"recency <= {capital_quarters:d} AS in_capital_view",
        *metrics,
    )


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-end headcount by entity, scenario and business function."""
    return rollups.department_headcount(current_months(spark, data_dir))


def consolidated_kpis(
    spark: SparkSession, data_dir: str, scenarios: Sequence[str] = (ACTUAL, BASE_PLAN)
) -> DataFrame:
    """Compute consolidated group KPIs. Ratios are computed from group totals, not averaged across entities."""
    quarters = rollups.quarterly_rollup(
        track_slice(current_months(spark, data_dir), scenarios)
    )
    totals = (
        "entities",
        "revenue",
        "operating_income",
        "net_income",
        "cash",
        "headcount_total",
    )
    ratios = (
        *MARGINS,
        *GROWTH,
        "capex_pct_revenue",
        "revenue_per_head",
        "frontier_drag_bps",
    )
    return compute_kpis(rollups.consolidate(quarters), ["scenario"]).select(
        "scenario", "quarter", *totals, *ratios
    )


def peer_kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of cost and efficiency KPIs across peer entities, per quarter of actuals."""
    return dashboards.compute_peer_percentiles(
        quarterly_kpis(track_slice(current_months(spark, data_dir), [ACTUAL]))
    )


def formatted_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format quarterly currency amounts and ratios for reports and dashboard cards."""
    return dashboards.format_headline_figures(
        quarterly_kpis(current_months(spark, data_dir))
    )


def kpi_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quarterly measures and KPIs as JSON Lines, then read the records back and return them."""
    kpis = quarterly_kpis(current_months(spark, data_dir))
    null_count_expr = " + ".join(f"int(parsed.{name} IS NULL)" for name in FEED_COLUMNS)
    return write_kpi_feed(OutputFolder(spark, output_dir), kpis).selectExpr(
        *(f"parsed.{key}" for key in SCENARIO_QUARTER_KEY),
        f"{null_count_expr} AS null_fields",
        "parsed.revenue",
        "parsed.rule_of_40",
        "record",
    )
