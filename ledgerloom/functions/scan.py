"""Roll forward balances that depend on their own prior value, per series and entirely in the JVM.

A window function cannot reference its own previous result. Instead, each series is collected into an array, each
balance is computed in one fold that retains its intermediate states, and the array is exploded back into rows. Input
that is already partitioned by the series keys is not shuffled.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import summarize
from ledgerloom.functions.timeline import Timeline

# Appending copies the array, so states are built in chunks that are then concatenated. This size minimizes copying.
CHUNK_PERIODS = "int(sqrt(size(_periods)))"
LAST_STATE = "element_at(_states, -1)"
# Matches a string literal, or an identifier that is neither a struct field nor a function name.
IDENTIFIER_PATTERN = re.compile(r"'[^']*'|(?<![\w.])[A-Za-z]\w*(?![\w(])")


@dataclass(frozen=True)
class Balance:
    """A running balance of type double. ``opening`` gives its initial value and ``closing`` each period-end value."""

    opening: str
    closing: str


def scan(df: DataFrame, timeline: Timeline, /, **figures: Balance | str) -> DataFrame:
    """Add a column for each of ``figures``, plus ``prior_<name>`` with each balance's opening value for the period.

    A figure is a ``Balance`` or a plain formula. Formulas reference the period's columns and other figures. A closing
    formula may use its own ``prior_`` value and the balances listed before it, directly or through plain formulas.
    An opening formula is evaluated against the first period's row.

        scan(df, Timeline(["loan"]), interest="prior_debt * rate", debt=Balance("lent", "prior_debt + interest"))

    Each closing formula is evaluated once per period. A task holds one whole series in memory at a time.
    """
    left = f"_one.{timeline.period}"
    right = f"_other.{timeline.period}"
    sorted_periods = f"array_sort(collect_list(_period), (_one, _other) -> if({left} > {right}, 1, -int({left} < {right})))"
    passthrough_columns = (
        name for name in df.columns if name not in (*timeline.keys, *figures)
    )
    periods_df = df.selectExpr(
        *timeline.keys, f"struct({', '.join(passthrough_columns)}) AS _period"
    )
    return scan_packed(
        summarize(periods_df, timeline.keys, _periods=sorted_periods),
        "_periods",
        **figures,
    )


def scan_packed(
    series_df: DataFrame, periods: str, /, **figures: Balance | str
) -> DataFrame:
    """Run ``scan`` on rows that each already hold a whole series in ``periods``, a sorted array of structs.

    Returns one row per period with the series' other columns, the period's fields and the figures, which may use both.
    A field or figure replaces any column with the same name.
    """
    balances = {
        name: figure for name, figure in figures.items() if isinstance(figure, Balance)
    }
    formulas = {
        name: figure for name, figure in figures.items() if name not in balances
    }
    fields = series_df.schema[periods].dataType.elementType.names
    series_columns = [
        name for name in series_df.columns if name not in (periods, *fields, *figures)
    ]
    # A balance's state array starts with its opening value, so the closing value of period i is at index i + 1.
    states = {
        prefix + name: (f"_{name}", offset)
        for name in balances
        for offset, prefix in enumerate(("prior_", ""))
    }

    opening_scope = formulas | {name: f"_periods[0].{name}" for name in fields}
    fold_scope = formulas | {name: f"_periods[_place].{name}" for name in fields}
    fold_scope |= {
        name: f"{array}[_place + {offset}]" for name, (array, offset) in states.items()
    }
    series_df = series_df.withColumnRenamed(periods, "_periods")
    for name, balance in balances.items():
        closing = _expand_formula(
            balance.closing, fold_scope | {f"prior_{name}": LAST_STATE}
        )
        series_df = series_df.selectExpr(
            "*",
            f"{_fold(_expand_formula(balance.opening, opening_scope), closing)} AS _{name}",
        )

    arrays = [
        "_periods",
        *(
            f"slice({array}, {offset + 1}, size(_periods))"
            for array, offset in states.values()
        ),
    ]
    explode_expr = f"inline_outer(arrays_zip({', '.join(arrays)})) AS ({', '.join(['_period', *states])})"
    row_scope = formulas | {name: f"_period.{name}" for name in fields}
    derived_exprs = (
        f"{_expand_formula(formula, row_scope)} AS {name}"
        for name, formula in formulas.items()
    )
    return series_df.selectExpr(*series_columns, explode_expr).selectExpr(
        *series_columns, "_period.*", *states, *derived_exprs
    )


def earlier(column: str, periods: str) -> str:
    """Lag ``column`` by ``periods`` rows in a closing formula; null if out of range. ``periods`` may be a column."""
    return f"get(_periods, _place - ({periods})).{column}"


def _expand_formula(formula: str, scope: Mapping[str, str]) -> str:
    """Recursively replace identifiers in ``formula`` with their expressions from ``scope``."""

    def substitute(match: re.Match) -> str:
        return (
            f"({_expand_formula(scope[match[0]], scope)})"
            if match[0] in scope
            else match[0]
        )

    return IDENTIFIER_PATTERN.sub(substitute, formula)


def _fold(opening: str, closing: str) -> str:
    """Build the array of a balance's opening value and all closing values. Each chunk is seeded with the last state."""
    initial_states = f"cast(array({opening}) AS array<double>)"
    if LAST_STATE not in closing:
        return f"concat({initial_states}, transform(sequence(0, size(_periods) - 1), _place -> double({closing})))"
    indices = f"sequence(_start, least(_start + {CHUNK_PERIODS}, size(_periods)) - 1)"
    chunk = f"aggregate({indices}, slice(_done, -1, 1), (_states, _place) -> concat(_states, array(double({closing}))))"
    chunk_starts = f"sequence(0, size(_periods) - 1, {CHUNK_PERIODS})"
    return f"aggregate({chunk_starts}, {initial_states}, (_done, _start) -> concat(_done, slice({chunk}, 2, {CHUNK_PERIODS})))"
