"""Input loaders shared by the query packages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.jobs.forecasts import get_current_forecasts
from ledgerloom.jobs.gold import read_gold
from ledgerloom.operators.monthly import current_rows
from ledgerloom.plans.members import build_complete_plan
from ledgerloom.plans.projection import Assumptions
from ledgerloom.plans.scenarios import with_base_plan
from ledgerloom.session import run_concurrently
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import read_table
from ledgerloom.vocabulary import PLAN_MONTHS

WAREHOUSE_SETTING = "spark.ledgerloom.warehouse"
FORECASTS_SETTING = "spark.ledgerloom.forecasts"


def loaded_before(cutoff: str) -> Column:
    """Return a predicate for submissions loaded before ``cutoff``, e.g. ``2025-01-01 00:00:00Z``."""
    return col("loaded_at") < lit(cutoff).cast("timestamp")


def submitted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current submission for each entity, scenario and month."""
    return current_rows(read_table(spark, data_dir, "monthly_financials"))


def current_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read monthly financials from the gold table if a warehouse is configured, otherwise from current submissions.

    The gold table is already deduplicated, which avoids a shuffle, and it also includes projected months.
    """
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING, None)
    return (
        read_gold(OutputFolder(spark, warehouse_dir))
        if warehouse_dir
        else submitted_months(spark, data_dir)
    )


def load_month_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source rows of ``current_months``, for queries that filter before deduplicating."""
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING, None)
    return (
        current_months(spark, data_dir)
        if warehouse_dir
        else read_table(spark, data_dir, "monthly_financials")
    )


def load_stored_forecasts(monthly: DataFrame) -> DataFrame | None:
    """The forecasts of ``monthly`` from the store that the session names, or None if it names none."""
    store_dir = monthly.sparkSession.conf.get(FORECASTS_SETTING, None)
    return (
        get_current_forecasts(OutputFolder(monthly.sparkSession, store_dir), monthly)
        if store_dir
        else None
    )


def projected_months(
    spark: SparkSession, data_dir: str, months: int = PLAN_MONTHS
) -> DataFrame:
    """Project every entity under the base plan and each scenario in the scenario library."""
    assumptions, library = run_concurrently(
        spark,
        lambda: Assumptions.read(spark, data_dir),
        lambda: read_table(spark, data_dir, "scenario_library"),
    )
    return build_complete_plan(assumptions, with_base_plan(library), months)
