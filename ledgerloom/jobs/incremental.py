"""Incrementally load new and restated months into an existing warehouse.

Every output except the dimensions is derived row by row from gold and, like gold, partitioned by quarter. A load
therefore merges its months into gold and rebuilds only the affected partitions; no projection is run and other
partitions are untouched. The affected quarters are marked stale from the merge until the last write completes.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.formulas import derive, quoted, summarize
from ledgerloom.jobs import gold, warehouse
from ledgerloom.operators import star
from ledgerloom.operators.joins import split_by_keys
from ledgerloom.operators.monthly import current_rows, with_quarter
from ledgerloom.session import run_concurrently
from ledgerloom.sources.outputs import COMPLETE, SWAPPING, WRITING, OutputFolder
from ledgerloom.sources.quarterly import collect_quarters
from ledgerloom.vocabulary import SCENARIO_MONTH_KEY

REJECTED_SUBMISSIONS = "quarantine/submissions"
NEWER_MONTHS = "_staged/newer_months"
KEYS_BEFORE = "_staged/keys_before"
MERGE_STEP = "merge_of_newer_months"
CHANGE_CONDITIONS = {
    "inserted": "sides = 2",
    "replaced": "sides = 3 AND table_name != 'dim_date'",
    "deleted": "sides = 1",
}


def load_submissions(
    output: OutputFolder, batch_df: DataFrame, function_assumptions: DataFrame
) -> DataFrame:
    """Load a batch of submissions into an existing warehouse and return a per-table summary with change counts.

    ``inserted`` and ``deleted`` count keys present only after or only before the load. ``replaced`` counts keys present
    both before and after, in months whose gold row was replaced. Only submissions newer than those in gold are applied,
    so reloading a batch is a no-op. Rows with a null key are quarantined. An interrupted load is completed first, and
    its changes are excluded from the counts.
    """
    if gold.get_stale_quarters(output) and output.state(MERGE_STEP) == WRITING:
        _merge_newer_months(output)
    refresh_stale_outputs(output, function_assumptions)
    tables_before = warehouse.read_warehouse(output)
    null_key_cases = " ".join(
        f"WHEN {key} IS NULL THEN 'null_{key}'"
        for key in ("submission_id", *SCENARIO_MONTH_KEY)
    )
    validated_df = derive(batch_df, reason=f"CASE {null_key_cases} END")
    rejected_df = validated_df.filter("reason IS NOT NULL")
    valid_df = with_quarter(validated_df.filter("reason IS NULL"))
    updates_df, _ = run_concurrently(
        output.spark,
        lambda: output.write(
            NEWER_MONTHS,
            _filter_newer_submissions(
                valid_df.drop("reason"), tables_before[gold.GOLD]
            ),
        ),
        lambda: output.append_batch(
            REJECTED_SUBMISSIONS, rejected_df, gold.compute_content_hash(rejected_df)
        ),
    )

    quarters = collect_quarters(updates_df)
    keys_before_df = output.write(
        KEYS_BEFORE, _select_output_keys(tables_before, updates_df, quarters)
    )
    if quarters:
        _merge_newer_months(output)
        refresh_stale_outputs(output, function_assumptions)
    tables_after = warehouse.read_warehouse(output)

    tagged_keys_df = derive(keys_before_df, side="1").union(
        derive(_select_output_keys(tables_after, updates_df, quarters), side="2")
    )
    key_presence_df = summarize(
        tagged_keys_df, keys_before_df.columns, sides="bit_or(side)"
    )
    change_counts_df = summarize(
        key_presence_df,
        ["table_name"],
        **{
            change_type: f"count_if({condition})"
            for change_type, condition in CHANGE_CONDITIONS.items()
        },
    )
    summary_df = (
        warehouse.summarize_tables(tables_after)
        .join(change_counts_df, "table_name", "left")
        .fillna(0, list(CHANGE_CONDITIONS))
    )
    return summary_df.select(
        "table_name", *CHANGE_CONDITIONS, "row_count", "control_total"
    )


def refresh_stale_outputs(
    output: OutputFolder, function_assumptions: DataFrame
) -> list[str]:
    """Sync all downstream outputs with gold and return the quarters that were stale.

    Every step recomputes its result from gold, so an interrupted run is safe to retry.
    """
    quarters = gold.get_stale_quarters(output)
    if quarters:
        gold.gold_table(output).compact(output)
        gold_df = gold.gold_table(output).read(output)
        tables = warehouse.build_quarterly_outputs(
            gold_df, warehouse.read_dimensions(output), function_assumptions
        )
        run_concurrently(
            output.spark,
            *(
                partial(_overwrite_quarter_partitions, output, name, df, quarters)
                for name, df in tables.items()
            ),
            lambda: output.write("dim_date", star.dim_date(gold_df)),
            lambda: gold.recluster_gold(output),
        )
        output.record(gold.WAREHOUSE, COMPLETE)
    return quarters


def _merge_newer_months(output: OutputFolder) -> None:
    with output.step(MERGE_STEP):
        gold.merge_submissions(output, output.read(NEWER_MONTHS))


def _filter_newer_submissions(
    submissions_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Return the latest submissions that would insert or update a gold row. Any submission supersedes a projected row."""
    existing_df = gold_df.filter(col("quarter").isin(collect_quarters(submissions_df)))
    existing_ids_df = existing_df.selectExpr(
        *SCENARIO_MONTH_KEY, "submission_id AS stored_id"
    )
    joined_df = current_rows(submissions_df).join(
        existing_ids_df, list(SCENARIO_MONTH_KEY), "left"
    )
    return joined_df.filter("stored_id IS NULL OR submission_id > stored_id").select(
        submissions_df.columns
    )


def _overwrite_quarter_partitions(
    output: OutputFolder, name: str, rows: DataFrame, quarters: Sequence[str]
) -> None:
    """Update an output to match ``rows``, overwriting only the given quarter partitions where possible.

    Falls back to a full overwrite if a partition has become empty, because Spark replaces only the partitions it
    writes to, or if a previous full overwrite was interrupted.
    """
    affected_df = rows.filter(col("quarter").isin(list(quarters)))
    if output.state(name) in (COMPLETE, SWAPPING):
        existing_quarters = {
            quarter
            for quarter in quarters
            if output.has_partition(name, "quarter", quarter)
        }
        if existing_quarters <= set(collect_quarters(affected_df)):
            output.write_over(
                name,
                affected_df,
                ["quarter"],
                warehouse.get_output_format(name),
                SWAPPING,
                rebalance=False,
            )
            return
    warehouse.write_by_quarter(output, name, rows)


def _select_output_keys(
    tables: Mapping[str, DataFrame], updates_df: DataFrame, quarters: Sequence[str]
) -> DataFrame:
    """Return ``(table_name, submission_id, member)`` for output rows in the updated months and all ``dim_date`` rows."""

    def join_to_lookup(
        table_names: Sequence[str], lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        table_key_dfs = (
            tables[name]
            .filter(col("quarter").isin(list(quarters)))
            .selectExpr(
                f"{quoted(name)} AS table_name",
                *join_keys,
                f"{star.FACT_MEMBERS.get(name, 0)} AS member",
            )
            for name in table_names
        )
        matched_df, _ = split_by_keys(
            reduce(DataFrame.union, table_key_dfs), lookup_df, join_keys
        )
        return matched_df.join(lookup_df, list(join_keys))

    gold_matches_df = join_to_lookup(
        (gold.GOLD, gold.GOLD_CSV), updates_df, SCENARIO_MONTH_KEY
    )
    fact_matches_df = join_to_lookup(
        star.FACT_SCHEMAS, star.attach_keys(updates_df, tables), star.FACT_KEYS
    )
    key_dfs = (
        df.select("table_name", "submission_id", "member")
        for df in (gold_matches_df, fact_matches_df)
    )
    return reduce(DataFrame.union, key_dfs).union(
        tables["dim_date"].selectExpr("'dim_date'", "0L", "date_key")
    )
