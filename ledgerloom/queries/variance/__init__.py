"""Variance queries comparing actuals with plan, and scenarios with the base plan."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import drilldown, monthly, scenarios, variance
from ledgerloom.queries.inputs import current_months
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import read_table
from ledgerloom.vocabulary import ACTUAL, BASE_PLAN, ENTITY_QUARTER_KEY


def align_tracks(
    spark: SparkSession, data_dir: str, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Return actual and planned users, price, currency and ads revenue side by side, by month and geo."""
    return variance.align_tracks(current_months(spark, data_dir), actual, plan)


def revenue_bridge(
    spark: SparkSession, data_dir: str, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Decompose ads revenue variance into volume, price and currency effects by quarter and geo."""
    return variance.revenue_bridge(current_months(spark, data_dir), actual, plan)


def comp_bridge(
    spark: SparkSession, data_dir: str, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Decompose cash compensation variance into headcount and rate effects by quarter and function."""
    return variance.comp_bridge(current_months(spark, data_dir), actual, plan)


def pl_variance(
    spark: SparkSession, data_dir: str, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Compute the variance to plan for eight P&L lines, by entity and quarter."""
    return variance.pl_variance(current_months(spark, data_dir), actual, plan)


def variance_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    actual: str = ACTUAL,
    plan: str = BASE_PLAN,
) -> DataFrame:
    """Write the quarterly variance review with geo, function and line detail, and return the persisted totals."""
    review = variance.variance_review(current_months(spark, data_dir), actual, plan)
    ads_cols = (
        "ads_plan",
        "ads_actual",
        "ads_variance",
        *variance.REVENUE_BRIDGE.factors,
        "ads_foots",
    )
    comp_cols = ("comp_variance", *variance.COMP_BRIDGE.factors, "comp_foots")
    pl_cols = (f"{line}_variance" for line in variance.HEADLINE_LINES)
    return (
        OutputFolder(spark, output_dir)
        .write("variance_review", review)
        .select(*ENTITY_QUARTER_KEY, *ads_cols, *comp_cols, *pl_cols)
    )


def group_variance_drilldown(
    spark: SparkSession, data_dir: str, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Roll up the group's quarterly revenue and compensation bridges by member, region or cost centre, and total."""
    months = current_months(spark, data_dir)
    code_lists = read_table(spark, data_dir, "code_lists")
    return drilldown.group_variance_drilldown(
        months, code_lists, actual=actual, plan=plan
    )


def top_contributors(
    spark: SparkSession, data_dir: str, actual: str = ACTUAL, plan: str = BASE_PLAN
) -> DataFrame:
    """Return the geos with the most favourable and unfavourable ads revenue variance in each quarter."""
    return variance.top_contributors(current_months(spark, data_dir), actual, plan)


def event_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event notes on each entity's actuals, by quarter."""
    return monthly.event_notes(current_months(spark, data_dir))


def scenario_compare(
    spark: SparkSession, data_dir: str, base: str = BASE_PLAN
) -> DataFrame:
    """Compare each submitted scenario with the base plan over the entity's latest year."""
    return scenarios.scenario_compare(current_months(spark, data_dir), base)


def plan_wape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted absolute percentage error (WAPE) of the base plan and each scenario against actuals."""
    return scenarios.plan_wape(current_months(spark, data_dir))
