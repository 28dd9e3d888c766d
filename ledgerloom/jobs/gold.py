"""Read and write the gold table, which has one row per entity, scenario and month.

Gold is partitioned by quarter, which suits loads because they touch a few quarters across all entities. Analytical
queries instead read a few scenarios across all quarters and group by entity. For these, gold can also be *clustered*:
written to a second copy partitioned by scenario and bucketed by entity. Reads use that copy while it is up to date.
"""

from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from ledgerloom.operators.monthly import (
    current_rows,
    add_missing_measures,
    with_quarter,
)
from ledgerloom.session import get_partition_count
from ledgerloom.sources.bucketed import BucketedLayout
from ledgerloom.sources.outputs import WRITING, OutputFolder
from ledgerloom.sources.quarterly import QuarterlyTable, collect_quarters
from ledgerloom.sources.schemas import INPUT_SCHEMAS, double_columns
from ledgerloom.vocabulary import (
    ENTITY_MONTH_KEY,
    MEMBER_COLUMN_PATTERN,
    SCENARIO_MONTH_KEY,
)

GOLD = "gold_monthly"
GOLD_CSV = "staging_csv"
# Include the quarter in the deduplication keys so that filters on it still get partition pruning.
GOLD_TABLE = QuarterlyTable(
    GOLD,
    {**INPUT_SCHEMAS["monthly_financials"], "quarter": "string"},
    partial(current_rows, keys=(*SCENARIO_MONTH_KEY, "quarter")),
    SCENARIO_MONTH_KEY,
)
EXTRA_COLUMNS = "gold_further_columns"
CLUSTERED = "gold_clustered"

# The step that is complete while gold and its downstream tables are in sync, and its state prefix after a merge.
WAREHOUSE = "warehouse"
STALE_MARKER = "behind"


def gold_table(output: OutputFolder) -> QuarterlyTable:
    """Return the gold table definition, including all extra geo and function columns added by schema evolution."""
    extra_columns = (output.state(EXTRA_COLUMNS) or "").split()
    return replace(
        GOLD_TABLE, columns={**GOLD_TABLE.columns, **double_columns(*extra_columns)}
    )


def write_gold(
    output: OutputFolder, monthly_df: DataFrame, rebalance: bool = True
) -> DataFrame:
    """Overwrite the gold table and read it back. Downstream outputs must be rebuilt afterwards.

    Without ``rebalance``, each task writes one file per quarter, sorted so that a month's scenarios are adjacent.
    Scenarios share many values, so this greatly improves compression for gold and its downstream outputs.
    """
    if output.was_started(WAREHOUSE):
        output.record(WAREHOUSE, WRITING)
    _invalidate_clustered_copy(output)
    aligned_df = _evolve_and_align_schema(output, monthly_df)
    if not rebalance:
        aligned_df = aligned_df.sortWithinPartitions(
            "quarter", *ENTITY_MONTH_KEY, "scenario"
        )
    return gold_table(output).write(output, aligned_df, rebalance)


def read_gold(output: OutputFolder) -> DataFrame:
    """Read the gold table with all merges applied. Raises if the table is missing or partially written."""
    num_buckets, version = _get_clustering_state(output)
    if not version:
        return gold_table(output).read(output)
    # An empty-string partition value is read back as null.
    return (
        _get_bucketed_layout(output)
        .read(output.spark, output.path(f"{CLUSTERED}/{version}"), num_buckets)
        .fillna({"scenario": ""})
    )


def cluster_gold(output: OutputFolder, num_buckets: int | None = None) -> DataFrame:
    """Write the clustered copy of gold and read it back.

    A scan runs one task per bucket, so ``num_buckets`` defaults to the shuffle partition count. Each version is written
    to its own directory and committed only once complete; earlier versions can then be expired.
    """
    num_buckets = num_buckets or get_partition_count(output.spark)
    version = uuid4().hex
    _get_bucketed_layout(output).write(
        gold_table(output).read(output),
        output.path(f"{CLUSTERED}/{version}"),
        num_buckets,
    )
    output.record(CLUSTERED, f"{num_buckets} {version}")
    return read_gold(output)


def recluster_gold(output: OutputFolder) -> None:
    """Rebuild the clustered copy with the same bucket count if it is stale."""
    num_buckets, version = _get_clustering_state(output)
    if num_buckets and not version:
        cluster_gold(output, num_buckets)


def export_csv(output: OutputFolder, gold_df: DataFrame) -> DataFrame:
    """Overwrite the CSV export of the gold table and read it back."""
    return output.write(GOLD_CSV, gold_df, file_format="csv")


def merge_submissions(output: OutputFolder, submissions_df: DataFrame) -> None:
    """Upsert submissions into the gold table, creating it if needed. Existing rows are neither read nor rewritten.

    A submission replaces an existing row only if it is newer, or if that row was projected. The batch id is a hash of
    the submission ids, so merging a batch is idempotent. In a warehouse, the batch's quarters are marked stale, and
    downstream outputs cannot be read until they are refreshed.
    """
    stale_quarters = get_stale_quarters(output)
    if stale_quarters or output.is_complete(WAREHOUSE):
        if quarters := sorted(
            {*stale_quarters, *collect_quarters(with_quarter(submissions_df))}
        ):
            output.record(WAREHOUSE, " ".join([STALE_MARKER, *quarters]))
    _invalidate_clustered_copy(output)
    aligned_df = _evolve_and_align_schema(output, current_rows(submissions_df))
    gold_table(output).append(
        output, aligned_df, compute_content_hash(submissions_df.select("submission_id"))
    )


def get_stale_quarters(output: OutputFolder) -> list[str]:
    """Return the quarters in which downstream warehouse outputs are out of sync with gold."""
    state, *quarters = (output.state(WAREHOUSE) or "").split(" ")
    return quarters if state == STALE_MARKER else []


def compute_content_hash(df: DataFrame) -> int:
    """Compute an order-independent hash of the distinct rows, for use as a batch id."""
    return (
        df.distinct()
        .selectExpr("coalesce(bit_xor(shiftrightunsigned(xxhash64(*), 1)), 0)")
        .first()[0]
    )


def _evolve_and_align_schema(output: OutputFolder, monthly_df: DataFrame) -> DataFrame:
    """Add new member columns to gold's schema and align ``monthly_df`` to it. Older files read new columns as null."""
    existing_columns = gold_table(output).columns
    if new_columns := [
        name
        for name in monthly_df.columns
        if MEMBER_COLUMN_PATTERN.fullmatch(name) and name not in existing_columns
    ]:
        output.record(
            EXTRA_COLUMNS,
            " ".join(
                name
                for name in (*existing_columns, *new_columns)
                if name not in GOLD_TABLE.columns
            ),
        )
    return add_missing_measures(
        with_quarter(monthly_df),
        filter(MEMBER_COLUMN_PATTERN.fullmatch, existing_columns),
    ).select(*existing_columns, *new_columns)


def _get_bucketed_layout(output: OutputFolder) -> BucketedLayout:
    return BucketedLayout(gold_table(output).columns, "scenario", ENTITY_MONTH_KEY)


def _get_clustering_state(output: OutputFolder) -> tuple[int, str]:
    """Return the clustered copy's bucket count (0 if never clustered) and version (empty if stale or missing)."""
    num_buckets, _, version = (output.state(CLUSTERED) or "0").partition(" ")
    return int(num_buckets), version


def _invalidate_clustered_copy(output: OutputFolder) -> None:
    num_buckets, version = _get_clustering_state(output)
    if version:
        output.record(CLUSTERED, str(num_buckets))
