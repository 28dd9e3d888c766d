"""Entry points for building, querying and auditing the gold table and the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import gold, incremental, refresh, warehouse
from ledgerloom.operators import audit, constraints, monthly, rollups, star
from ledgerloom.queries.inputs import (
    loaded_before,
    current_months,
    projected_months,
    submitted_months,
)
from ledgerloom.sources.outputs import WRITING, OutputFolder
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.vocabulary import (
    ACTUAL,
    BASE_PLAN,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
)

HEADLINE_MEASURES = ("revenue", "operating_income", "net_income", "cash")


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold table, its CSV export and the star schema; return each output's row count and control total."""
    tables = warehouse.build_warehouse(OutputFolder(spark, output_dir), data_dir)
    return warehouse.summarize_tables(tables).select(
        "table_name", "row_count", "control_total"
    )


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-01-01 00:00:00Z",
) -> DataFrame:
    """Incrementally load submissions since ``cutoff`` into the warehouse and return change counts per output.

    If no warehouse exists, one is first built as of ``cutoff``. The tables are registered as views after the load.
    """
    output = OutputFolder(spark, output_dir)
    submissions = read_table(spark, data_dir, "monthly_financials")
    if output.state(gold.WAREHOUSE) in (None, WRITING):
        warehouse.build_warehouse(
            output, data_dir, submissions.filter(loaded_before(cutoff))
        )
    rates = read_table(spark, data_dir, "function_assumptions")
    change_counts = incremental.load_submissions(
        output, submissions.filter(~loaded_before(cutoff)), rates
    )
    warehouse.register_views(output)
    return change_counts


def warehouse_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each key, not-null and foreign-key constraint in the star schema, building it if needed."""
    output = OutputFolder(spark, output_dir)
    if not output.was_started(gold.WAREHOUSE):
        warehouse.build_warehouse(output, data_dir)
    return constraints.audit_constraints(
        warehouse.read_warehouse(output), star.STAR_RULES
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and all downstream reports; return each output's row and entity counts."""
    return refresh.full_refresh(OutputFolder(spark, output_dir), data_dir)


def gold_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest monthly submissions to the gold table, without projections, and return the persisted table."""
    return gold.write_gold(
        OutputFolder(spark, output_dir), submitted_months(spark, data_dir)
    )


def clustered_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[str] = (ACTUAL, BASE_PLAN),
) -> DataFrame:
    """Cluster the gold table by scenario and entity, then roll up ``scenarios`` with partition pruning and no shuffle.

    If no gold table exists, one is first written from the latest monthly submissions.
    """
    output = OutputFolder(spark, output_dir)
    if not output.was_started(gold.GOLD):
        gold.write_gold(output, submitted_months(spark, data_dir))
    return rollups.quarterly_rollup(
        monthly.track_slice(gold.cluster_gold(output), scenarios)
    )


def gold_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest monthly submissions as CSV for spreadsheets and return the persisted rows."""
    return gold.export_csv(
        OutputFolder(spark, output_dir), submitted_months(spark, data_dir)
    )


def gold_restatement_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-01-01 00:00:00Z",
) -> DataFrame:
    """Write the gold table as of ``cutoff``, upsert later submissions, and return each month's merge outcome."""
    output = OutputFolder(spark, output_dir)
    submissions = read_table(spark, data_dir, "monthly_financials")
    snapshot = monthly.current_rows(submissions.filter(loaded_before(cutoff)))
    gold.write_gold(output, snapshot)
    gold.merge_submissions(output, submissions.filter(~loaded_before(cutoff)))

    snapshot_ids = snapshot.selectExpr(
        *SCENARIO_MONTH_KEY, "submission_id AS starting_id"
    )
    outcome_expr = "if(starting_id IS NULL, 'inserted', if(starting_id = submission_id, 'unchanged', 'updated'))"
    merged = gold.read_gold(output).join(snapshot_ids, list(SCENARIO_MONTH_KEY), "left")
    return merged.selectExpr(
        *SCENARIO_MONTH_KEY,
        "submission_id",
        f"{outcome_expr} AS outcome",
        *HEADLINE_MEASURES,
    )


def stack_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union submitted and projected months and add display labels. A month present in both appears twice."""
    months_by_origin = {
        "submitted": submitted_months(spark, data_dir),
        "projected": projected_months(spark, data_dir),
    }
    combined = monthly.union_tracks(
        months_by_origin, read_table(spark, data_dir, "scenario_library")
    )
    return combined.select(
        *SCENARIO_MONTH_KEY, "origin", "track_label", "run_mode", *HEADLINE_MEASURES
    )


def track_slice(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[str] = (ACTUAL, BASE_PLAN),
    quarter: str | None = "2025-Q3",
) -> DataFrame:
    """Return the main monthly measures for ``scenarios`` in ``quarter``, or in all quarters if it is None."""
    filtered = monthly.track_slice(current_months(spark, data_dir), scenarios, quarter)
    measures = (
        "revenue",
        "cogs",
        "opex",
        "operating_income",
        "net_income",
        "headcount_total",
        "cash",
    )
    return filtered.select(*SCENARIO_MONTH_KEY, *measures)


def gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scenarios, months and quarters that each entity has submitted."""
    return monthly.gold_catalog(read_table(spark, data_dir, "monthly_financials"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions and ledger entries that violate each uniqueness, not-null and foreign-key constraint."""
    submissions, entries, entities, library, code_lists = read_tables(
        spark,
        data_dir,
        "monthly_financials",
        "ledger_entries",
        "entity_assumptions",
        "scenario_library",
        "code_lists",
    )
    submission_violations = audit.audit_submissions(submissions, entities, library)
    return submission_violations.union(
        audit.audit_ledger(entries, entities, code_lists)
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension for all submitted months and return the persisted table."""
    dates = star.dim_date(read_table(spark, data_dir, "monthly_financials"))
    return OutputFolder(spark, output_dir).write("dim_date", dates)


def code_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the geo, function, segment, scenario and account dimensions and return their persisted members."""
    lookup_tables = read_tables(spark, data_dir, "code_lists", "scenario_library")
    return star.union_dimensions(
        warehouse.load_dimensions(OutputFolder(spark, output_dir), *lookup_tables)
    )


def fact_pl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the P&L fact table at month and account grain, quarantining unknown scenarios and null amounts."""
    return _load_facts(spark, data_dir, output_dir, ["fact_pl"])["fact_pl"]


def fact_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write users, price, currency and ads revenue by geo, quarantining unknown scenarios."""
    return _load_facts(spark, data_dir, output_dir, ["fact_revenue"])["fact_revenue"]


def fact_headcount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write headcount, cash compensation and stock compensation by function, quarantining unknown scenarios."""
    rates = read_table(spark, data_dir, "function_assumptions")
    return _load_facts(spark, data_dir, output_dir, ["fact_headcount"], rates)[
        "fact_headcount"
    ]


def fact_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the balance-sheet, cash-flow and driver facts and return the persisted tables joined on their keys."""
    output = OutputFolder(spark, output_dir)
    months = output.write("current_months", submitted_months(spark, data_dir))
    facts = warehouse.load_facts(
        output, star.STATEMENT_FACTS, months, _build_dimensions(spark, data_dir)
    )
    balances, cash_flows, drivers = facts.values()
    return balances.join(cash_flows, list(star.FACT_KEYS)).join(
        drivers, list(star.FACT_KEYS)
    )


def star_pl_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the group P&L by scenario and account at month, quarter and year grain."""
    dimensions = _build_dimensions(spark, data_dir)
    months = monthly.partition_and_sort_months(
        current_months(spark, data_dir), ENTITY_SCENARIO_KEY
    )
    return star.aggregate_pl_by_period(star.fact_pl(months, dimensions), dimensions)


def _build_dimensions(spark: SparkSession, data_dir: str) -> star.Dimensions:
    return star.split_dimensions(
        star.code_dimensions(
            *read_tables(spark, data_dir, "code_lists", "scenario_library")
        )
    )


def _load_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    fact_names: Sequence[str],
    rates: DataFrame | None = None,
) -> dict[str, DataFrame]:
    output = OutputFolder(spark, output_dir)
    return warehouse.load_facts(
        output,
        fact_names,
        submitted_months(spark, data_dir),
        _build_dimensions(spark, data_dir),
        rates,
    )
