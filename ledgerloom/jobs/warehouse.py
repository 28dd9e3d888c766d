"""Load the warehouse: the gold table, its CSV export, the star schema and the quarantine tables for rejected rows."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.formulas import quoted, summarize
from ledgerloom.jobs.gold import (
    GOLD,
    GOLD_CSV,
    WAREHOUSE,
    gold_table,
    get_stale_quarters,
    read_gold,
    recluster_gold,
    write_gold,
)
from ledgerloom.operators import star
from ledgerloom.operators.monthly import fill_with_projection
from ledgerloom.plans.members import build_complete_plan
from ledgerloom.plans.projection import Assumptions
from ledgerloom.plans.scenarios import with_base_plan
from ledgerloom.session import run_concurrently
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from ledgerloom.sources.schemas import to_ddl
from ledgerloom.sources.tables import create_literal_table, read_tables

REJECTED_MONTHS = "quarantine/months"
REJECTED_AMOUNTS = "quarantine/amounts"
# Broadcast threshold for pay rates. This many take under 100 MB, and each saves shuffling hundreds of fact rows twice.
BROADCAST_RATES = 1_000_000

# The column whose absolute values are summed as each output's control total, to reconcile a load. Dimensions have none.
CONTROL_COLUMNS = {
    GOLD: "revenue",
    GOLD_CSV: "revenue",
    "fact_pl": "amount",
    "fact_revenue": "ads_revenue",
    "fact_headcount": "cash_comp",
    "fact_balance_sheet": "total_assets",
    "fact_cash_flow": "cfo",
    "fact_drivers": "marketing_spend",
}


def load_dimensions(
    output: OutputFolder, code_lists: DataFrame, scenario_library: DataFrame
) -> dict[str, DataFrame]:
    """Write the five code dimensions and read them back."""
    return output.write_all(
        star.split_dimensions(star.code_dimensions(code_lists, scenario_library))
    )


def build_fact_tables(
    facts: Collection[str],
    monthly_df: DataFrame,
    dimensions: star.Dimensions,
    function_assumptions: DataFrame | None,
) -> dict[str, DataFrame]:
    """Build the named fact tables and their quarantine tables. Only ``fact_headcount`` needs the assumptions."""
    builders = {
        "fact_pl": star.fact_pl,
        "fact_revenue": star.fact_revenue,
        "fact_headcount": partial(
            star.fact_headcount, function_assumptions=function_assumptions
        ),
        **{
            fact: partial(star.fact_statement, fact=fact)
            for fact in star.STATEMENT_FACTS
        },
    }
    tables = {fact: builders[fact](monthly_df, dimensions) for fact in facts}
    if "fact_pl" in facts:
        tables[REJECTED_AMOUNTS] = star.rejected_amounts(monthly_df, dimensions)
    if any(fact != "fact_pl" for fact in facts):
        tables[REJECTED_MONTHS] = star.rejected_months(monthly_df, dimensions)
    return tables


def load_facts(
    output: OutputFolder,
    facts: Sequence[str],
    monthly_df: DataFrame,
    dimensions: star.Dimensions,
    function_assumptions: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the tables from ``build_fact_tables`` and read back the fact tables."""
    written_tables = output.write_all(
        build_fact_tables(facts, monthly_df, dimensions, function_assumptions)
    )
    return {fact: written_tables[fact] for fact in facts}


def build_quarterly_outputs(
    gold_df: DataFrame, dimensions: star.Dimensions, function_assumptions: DataFrame
) -> dict[str, DataFrame]:
    """Build the outputs that are derived row by row from gold and partitioned by ``quarter``.

    They preserve gold's partitioning. Shuffles are needed only when the pay rates are too large to broadcast: one for
    the join and another to restore the partitioning.
    """
    if function_assumptions.count() <= BROADCAST_RATES:
        tables = build_fact_tables(
            star.FACT_SCHEMAS, gold_df, dimensions, broadcast(function_assumptions)
        )
    else:
        tables = build_fact_tables(
            star.FACT_SCHEMAS, gold_df, dimensions, function_assumptions
        )
        tables["fact_headcount"] = tables["fact_headcount"].hint("rebalance", "quarter")
    return {GOLD_CSV: gold_df, **tables}


def get_output_format(name: str) -> str:
    """Return the file format of a warehouse output."""
    return "csv.gz" if name == GOLD_CSV else "parquet"


def write_by_quarter(output: OutputFolder, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite one output of ``build_quarterly_outputs``, partitioned by quarter."""
    return output.write(
        name, rows, ["quarter"], get_output_format(name), rebalance=False
    )


def build_warehouse(
    output: OutputFolder, data_dir: str, submissions_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Rebuild all fourteen outputs from the tables in ``data_dir`` and read them back.

    If given, ``submissions_df`` overrides the submissions in ``data_dir``. The plan is projected once and written to
    gold. Downstream tables are then loaded concurrently from the stored gold table, each reading only the columns it
    needs. The ``WAREHOUSE`` step is marked complete only once all outputs are written.
    """
    spark = output.spark
    assumptions = Assumptions.read(spark, data_dir)
    financials_df, scenario_library, code_lists = read_tables(
        spark, data_dir, "monthly_financials", "scenario_library", "code_lists"
    )
    projected_df = build_complete_plan(
        assumptions, with_base_plan(scenario_library), by_entity=True
    )
    monthly_df = fill_with_projection(
        financials_df if submissions_df is None else submissions_df, projected_df
    )

    with output.step(WAREHOUSE):
        gold_df, dimensions = run_concurrently(
            spark,
            lambda: write_gold(output, monthly_df, rebalance=False),
            lambda: load_dimensions(output, code_lists, scenario_library),
        )
        tables = build_quarterly_outputs(
            gold_df, dimensions, assumptions.function_assumptions
        )
        write_tasks = (
            partial(write_by_quarter, output, name, df) for name, df in tables.items()
        )
        dim_date_df, *written_dfs = run_concurrently(
            spark,
            lambda: output.write("dim_date", star.dim_date(gold_df)),
            *write_tasks,
        )
        recluster_gold(output)
    loaded_tables = {
        name: df for name, df in zip(tables, written_dfs) if name in CONTROL_COLUMNS
    }
    return {GOLD: gold_df, "dim_date": dim_date_df, **dimensions, **loaded_tables}


def read_dimensions(output: OutputFolder) -> dict[str, DataFrame]:
    """Read the five code dimensions."""
    table_names = [f"dim_{name}" for name in star.DIMENSION_ATTRIBUTES]
    return dict(
        zip(
            table_names,
            run_concurrently(
                output.spark, *(partial(output.read, name) for name in table_names)
            ),
        )
    )


def read_warehouse(output: OutputFolder) -> dict[str, DataFrame]:
    """Read all fourteen outputs, with ``quarter`` included in facts. Raises if the warehouse is incomplete or stale."""
    if staleness_message := _get_staleness_message(output):
        raise IncompleteOutputError(staleness_message)
    output.require(WAREHOUSE)
    schemas = {
        fact: to_ddl({**columns, "quarter": "string"})
        for fact, columns in star.FACT_SCHEMAS.items()
    }
    schemas = {
        GOLD_CSV: to_ddl(gold_table(output).columns),
        "dim_date": None,
        **schemas,
    }
    read_tasks = (
        partial(output.read, name, schema, get_output_format(name))
        for name, schema in schemas.items()
    )
    tables = dict(zip(schemas, run_concurrently(output.spark, *read_tasks)))
    return {GOLD: gold_table(output).read(output), **read_dimensions(output), **tables}


def register_views(output: OutputFolder) -> None:
    """Register gold, with all merges applied, and the star schema tables as temp views for ``spark.sql``.

    While ``dim_date`` and the fact tables are stale, querying their views raises an error explaining why.
    """
    if staleness_message := _get_staleness_message(output):
        tables = {GOLD: read_gold(output), **read_dimensions(output)}
        for name, columns in {
            "dim_date": dict(star.dim_date(tables[GOLD]).dtypes),
            **star.FACT_SCHEMAS,
        }.items():
            error_expr = f"inline(cast(raise_error({quoted(staleness_message)}) AS array<struct<{to_ddl(columns)}>>))"
            tables[name] = output.spark.range(1).selectExpr(error_expr)
    else:
        tables = read_warehouse(output) | {GOLD: read_gold(output)}
        tables |= {
            fact: tables[fact].select(*columns)
            for fact, columns in star.FACT_SCHEMAS.items()
        }
        del tables[GOLD_CSV]
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, distinct ``entities`` and ``control_total`` for each table, including empty tables.

    The last two are null for tables without an entity column or a control column, respectively.
    """
    table_metadata = [
        {
            "table_name": name,
            "has_entities": "entity_id" in df.columns,
            "has_control": name in CONTROL_COLUMNS,
        }
        for name, df in tables.items()
    ]
    control_dfs = (
        df.selectExpr(
            f"{quoted(name)} AS table_name",
            "entity_id" if "entity_id" in df.columns else "bigint(NULL) AS entity_id",
            f"double({CONTROL_COLUMNS.get(name, 'NULL')}) AS control",
        )
        for name, df in tables.items()
    )
    unioned_df = reduce(DataFrame.union, control_dfs)
    stats_df = summarize(
        unioned_df,
        ["table_name"],
        counted="count(*)",
        entities="count(DISTINCT entity_id)",
        control="sum(abs(control))",
    )
    metadata_schema = {
        "table_name": "string",
        "has_entities": "boolean",
        "has_control": "boolean",
    }
    return (
        create_literal_table(unioned_df.sparkSession, metadata_schema, table_metadata)
        .join(stats_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "coalesce(counted, 0) AS row_count",
            "if(has_entities, coalesce(entities, 0), NULL) AS entities",
            "if(has_control, coalesce(control, 0), NULL) AS control_total",
        )
    )


def _get_staleness_message(output: OutputFolder) -> str | None:
    quarters = ", ".join(get_stale_quarters(output))
    return (
        f"The star in {output.root} is behind gold in {quarters}; run an incremental load"
        if quarters
        else None
    )
