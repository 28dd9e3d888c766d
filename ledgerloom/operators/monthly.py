"""Operators that deduplicate, filter, union and summarize scenarios in the wide monthly table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.formulas import array_expr, derive, quoted, record, summarize
from ledgerloom.functions.periods import quarter_label, quarter_start, shift_quarter
from ledgerloom.operators.joins import split_by_keys
from ledgerloom.sources.bucketed import is_bucketed_by
from ledgerloom.vocabulary import (
    ACTUAL,
    ENTITY_KEY,
    ENTITY_QUARTER_KEY,
    MEMBER_COLUMN_PATTERN,
    ENTITY_SCENARIO_KEY,
    SCENARIO_LABELS,
    SCENARIO_MONTH_KEY,
)

DISTINCT_NOTES = "sort_array(collect_set(nullif(event_notes, '')))"


def current_rows(
    submissions: DataFrame, keys: Sequence[str] = SCENARIO_MONTH_KEY
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire row with the highest ``submission_id``.

    Spark applies a ``row_number() = 1`` filter both before and after the shuffle, so a heavily resubmitted month
    shuffles only one row per input task. Unlike ``max_by`` on a struct, this form also allows column pruning and
    predicate pushdown on the keys.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY submission_id DESC)"
    return (
        derive(submissions, version=row_number_expr)
        .filter("version = 1")
        .drop("version")
    )


def partition_and_sort_months(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition by ``keys`` and sort each series by month, ascending.

    This single shuffle, skipped if the table is already bucketed, is reused by every downstream aggregation and window
    that includes ``keys``. Sorting makes floating-point sums deterministic, which matters where a tiny difference is
    rounded or used as a divisor.
    """
    partitioned = (
        monthly if is_bucketed_by(monthly, keys) else monthly.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, "month_start")


def with_quarter(monthly: DataFrame) -> DataFrame:
    """Add the ``quarter`` label of each month."""
    return derive(monthly, quarter=quarter_label("month_start"))


def track_slice(
    monthly: DataFrame, scenarios: Sequence[str], quarter: str | None = None
) -> DataFrame:
    """Filter to ``scenarios`` and optionally one quarter. Both filters allow pushdown or partition pruning."""
    filtered = monthly.filter(col("scenario").isin(*scenarios))
    if quarter is None:
        return filtered
    start = quarter_start(quarter)
    next_start = quarter_start(shift_quarter(quarter, 1))
    if "quarter" in filtered.columns:
        return filtered.filter(col("quarter") == quarter)
    return filtered.filter(
        f"month_start >= DATE '{start}' AND month_start < DATE '{next_start}'"
    )


def get_member_codes(wide_df: DataFrame, prefixes: Sequence[str]) -> list[str]:
    """Return the geo or function codes that have a column with any of the ``prefixes``, in column order."""
    matches = map(MEMBER_COLUMN_PATTERN.fullmatch, wide_df.columns)
    return list(
        dict.fromkeys(
            match["member"]
            for match in matches
            if match and match["prefix"] in prefixes
        )
    )


def add_missing_measures(wide_df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Add any missing ``measures`` as null columns."""
    existing = {column.lower() for column in wide_df.columns}
    missing = [measure for measure in measures if measure.lower() not in existing]
    return (
        derive(wide_df, **dict.fromkeys(missing, "double(NULL)"))
        if missing
        else wide_df
    )


def unpivot_members(
    wide_df: DataFrame,
    keys: Sequence[str],
    member_column: str,
    members: Sequence[str],
    /,
    **templates: str,
) -> DataFrame:
    """Unpivot to one row per input row and geo or function. ``templates`` are SQL with ``{}`` for the member code."""
    member_structs = (
        record(
            **{member_column: quoted(member)},
            **{name: template.format(member) for name, template in templates.items()},
        )
        for member in members
    )
    return wide_df.selectExpr(*keys, f"inline({array_expr(member_structs)})")


def union_tracks(
    dfs_by_origin: Mapping[str, DataFrame], scenario_library: DataFrame
) -> DataFrame:
    """Union monthly tables without deduplicating, and add each row's ``origin`` and display ``track_label``."""
    tagged_dfs = (
        derive(df, origin=quoted(origin)) for origin, df in dfs_by_origin.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    when_clauses = " ".join(
        f"WHEN {quoted(code)} THEN {quoted(label)}"
        for code, label in SCENARIO_LABELS.items()
    )
    labelled = unioned.join(
        scenario_library.selectExpr("scenario", "scenario_label AS listed"),
        "scenario",
        "left",
    )
    return derive(
        labelled,
        track_label=f"CASE scenario {when_clauses} ELSE coalesce(listed, scenario) END",
    ).drop("listed")


def fill_with_projection(submissions: DataFrame, projected: DataFrame) -> DataFrame:
    """Union the latest submissions with projected rows for unsubmitted months, using the submissions' schema.

    Geo and function columns that exist only in the projection are kept too. Submitted months are aggregated to one
    row per entity before the join, so the wide rows of a projection partitioned by entity are not shuffled. Nearly
    all rows for months submitted only once also avoid a shuffle.
    """
    scenario_months = summarize(
        submissions.filter("scenario IS NOT NULL"),
        ENTITY_SCENARIO_KEY,
        months="collect_set(month_start)",
    )
    coverage = summarize(
        scenario_months,
        ENTITY_KEY,
        submitted_months="map_from_entries(collect_list(struct(scenario, months)))",
    )
    # After the rebalance, this side has no partitioning the join can reuse, so it is the side that gets shuffled.
    unsubmitted = projected.join(
        coverage.hint("rebalance").hint("shuffle_hash"), list(ENTITY_KEY), "left"
    ).filter(
        "submitted_months[scenario] IS NULL OR NOT array_contains(submitted_months[scenario], month_start)"
    )
    duplicate_keys = summarize(
        submissions, SCENARIO_MONTH_KEY, versions="count(*)"
    ).filter("versions > 1")
    possible_duplicates, unique_rows = split_by_keys(
        submissions, duplicate_keys, SCENARIO_MONTH_KEY
    )
    latest = unique_rows.union(current_rows(possible_duplicates))
    submitted = add_missing_measures(
        latest, filter(MEMBER_COLUMN_PATTERN.fullmatch, projected.columns)
    )
    return submitted.unionByName(unsubmitted, allowMissingColumns=True).selectExpr(
        *submitted.columns
    )


def gold_catalog(monthly: DataFrame) -> DataFrame:
    """Summarize the scenarios, months and quarters loaded for each entity. Duplicate rows do not affect the result."""
    coverage = summarize(
        monthly,
        ENTITY_KEY,
        codes="collect_set(scenario)",
        days="collect_set(month_start)",
    )
    return coverage.selectExpr(
        *ENTITY_KEY,
        "size(codes) AS scenarios_loaded",
        "size(days) AS months",
        "sort_array(codes) AS scenarios",
        f"sort_array(array_distinct(transform(days, first_day -> {quarter_label('first_day')}))) AS quarters",
    )


def event_notes(monthly: DataFrame, scenario: str = ACTUAL) -> DataFrame:
    """Collect one scenario's distinct non-empty notes into a sorted array per entity and quarter."""
    months = with_quarter(track_slice(monthly, [scenario]))
    quarterly_notes = summarize(months, ENTITY_QUARTER_KEY, notes=DISTINCT_NOTES)
    return derive(quarterly_notes, note_count="size(notes)")
