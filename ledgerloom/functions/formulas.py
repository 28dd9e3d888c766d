"""Helpers for writing finance logic as named SQL formulas that analysts can read."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit


def derive(df: DataFrame, /, **formulas: str) -> DataFrame:
    """Add one column per formula. A formula may reference new columns defined before it.

    An existing column is replaced, but other formulas in the same call still see its old value.
    """
    return df.withColumns({name: expr(formula) for name, formula in formulas.items()})


def summarize(df: DataFrame, keys: Sequence[str], /, **formulas: str) -> DataFrame:
    """Group by ``keys`` and compute one column per aggregate formula."""
    return df.groupBy(*keys).agg(
        *(expr(f"{formula} AS `{name}`") for name, formula in formulas.items())
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Fill nulls in each named column with its default, adding the column if it is missing from ``df``."""
    filled_columns = {
        name: coalesce(name, lit(value))
        for name, value in defaults.items()
        if name in df.columns
    }
    return df.withColumns(
        {name: lit(value) for name, value in defaults.items()} | filled_columns
    )


def record(**fields: str) -> str:
    """Build a struct expression with one field per formula."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {formula}" for name, formula in fields.items())
        + ")"
    )


def array_expr(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column ``name`` as a SQL identifier, so it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def in_list_expr(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that checks ``value`` against the given strings."""
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def null_safe_sum(terms: Iterable[str]) -> str:
    """Sum the terms within a row, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({term}, 0)" for term in terms) + ")"


def array_sum(values: str) -> str:
    """Sum an array of doubles in order, returning 0 for an empty or null array."""
    return f"coalesce(aggregate({values}, 0D, (so_far, item) -> so_far + item), 0)"


def total(measure: str) -> str:
    """Aggregate a flow measure by summing its non-null values, returning 0 if there are none."""
    return f"coalesce(sum({measure}), 0)"


def period_end(measure: str) -> str:
    """Aggregate a point-in-time measure by taking its latest non-null value by month."""
    return f"max_by({measure}, if({measure} IS NULL, NULL, month_start))"
