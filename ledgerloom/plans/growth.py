"""Compound drivers over the planning horizon, at a constant rate or at effective-dated rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from ledgerloom.functions.formulas import derive, summarize
from ledgerloom.session import estimate_partition_count
from ledgerloom.vocabulary import PLAN_MONTHS

# Each task sorts the monthly rows of its series; this many rows fit in about 100 MB.
LEVELS_PER_TASK = 500_000


def constant_growth_expr(opening: str, rate: str, months_per_period: int = 1) -> str:
    """Return SQL that compounds ``opening`` at ``rate`` per period to month end. Month 0 includes a month of growth."""
    return f"{opening} * pow(1 + {rate}, (plan_month + 1) / {months_per_period})"


def with_cumulative_growth(
    months: DataFrame, keys: Sequence[str], /, **yearly_rates: str
) -> DataFrame:
    """Add a month-end cumulative growth index (base 1) for each of ``yearly_rates``, which may vary by month.

    Uses a running product rather than a sum of logarithms, so a rate of -1 sets the driver to exactly zero permanently.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("plan_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factors = {
        name: expr(f"pow(1 + {rate}, 1 / 12)") for name, rate in yearly_rates.items()
    }
    return months.withColumns(
        {
            name: product(factor).over(cumulative_window)
            for name, factor in factors.items()
        }
    )


def in_force(
    changes: DataFrame, keys: Sequence[str], months: int = PLAN_MONTHS
) -> DataFrame:
    """Forward-fill effective-dated ``changes`` to every ``plan_month``: each row applies until the next in its series.

    Changes with a negative or null ``plan_month`` apply from the start, with nulls ordered first. Values are null
    before a series' first change. Rows are deduplicated, and conflicts within a month resolve to the greatest row.
    Monthly rows are generated after the shuffle and are partitioned by ``keys``.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, "plan_month")]
    with_effective_month = derive(
        changes, since=f"least(greatest(plan_month, 0), {months})"
    )
    deduplicated = summarize(
        with_effective_month,
        (*keys, "since"),
        change=f"max(struct(since, plan_month, {', '.join(value_cols)}))",
    )
    series = summarize(deduplicated, keys, changes="sort_array(collect_list(change))")
    month_spine = derive(series, plan_month=f"explode(sequence(0, {months - 1}))")
    forward_filled = derive(
        month_spine,
        change="try_element_at(filter(changes, change -> change.since <= plan_month), -1)",
    )
    return forward_filled.select(
        *keys, "plan_month", *(f"change.{name}" for name in value_cols)
    )


def compound_growth(
    opening_levels: DataFrame,
    rates: DataFrame,
    keys: Sequence[str],
    months: int = PLAN_MONTHS,
) -> DataFrame:
    """Return each series' month-end ``level`` and effective ``yearly_rate`` for every ``plan_month``.

    ``opening_levels`` holds each series' ``opening`` level. ``rates`` holds a ``yearly_rate`` for each ``plan_month``
    in which it changes (see ``in_force``). A series without a rate stays constant.

    Series are repartitioned by expected output size before monthly rows are generated, to avoid shuffling those rows.
    """
    placeholder_rates = opening_levels.selectExpr(
        *keys, "int(NULL) AS plan_month", "double(NULL) AS yearly_rate"
    )
    num_partitions = estimate_partition_count(
        opening_levels.sparkSession, opening_levels.count() * months, LEVELS_PER_TASK
    )
    changes = (
        rates.select(placeholder_rates.columns)
        .union(placeholder_rates)
        .repartition(num_partitions, *keys)
    )
    monthly_rates = in_force(changes, keys, months).fillna({"yearly_rate": 0.0})
    with_opening = monthly_rates.join(
        opening_levels.repartition(num_partitions, *keys).hint("shuffle_hash"),
        list(keys),
    )
    with_growth = with_cumulative_growth(with_opening, keys, growth="yearly_rate")
    return with_growth.selectExpr(
        *keys, "plan_month", "yearly_rate", "opening * growth AS level"
    )
