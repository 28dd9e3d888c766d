"""Accounting checks on submitted and projected monthly financials."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import checks
from ledgerloom.operators.kpis import quarterly_kpis
from ledgerloom.operators.scenarios import scenario_compare
from ledgerloom.operators.variance import variance_review
from ledgerloom.queries.inputs import current_months, projected_months
from ledgerloom.sources.tables import read_table


def balance_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that submitted monthly balance sheets balance to within a dollar for each entity and scenario."""
    return checks.balance_tie_out(current_months(spark, data_dir))


def plan_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that projected monthly balance sheets balance to within a dollar for each entity and scenario."""
    return checks.balance_tie_out(projected_months(spark, data_dir))


def bridge_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that revenue and compensation bridges reconcile to each entity's quarterly variance within a dollar."""
    return checks.bridge_tie_out(variance_review(current_months(spark, data_dir)))


def statement_articulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted months where changes in cash, retained earnings or fixed assets do not match their flows."""
    return checks.statement_articulation(current_months(spark, data_dir))


def kpi_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range quarterly margins and growth rates, which often indicate a unit or logic error."""
    return checks.kpi_range_checks(quarterly_kpis(current_months(spark, data_dir)))


def scenario_direction_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that submitted hiring freezes increase profit and that downturns reduce profit more than revenue."""
    comparison = scenario_compare(current_months(spark, data_dir))
    return checks.scenario_direction_checks(
        comparison, read_table(spark, data_dir, "scenario_library")
    )
