"""Calendar labels and period indexes. All are based on dates, so they are independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive


def month_number(date_expr: str) -> str:
    """Convert a date to a month index in which consecutive months differ by 1 and January is a multiple of 12."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_from_number(month_index: str) -> str:
    """Convert a ``month_number`` index to the first day of that month."""
    return f"make_date(int({month_index} div 12), {month_index} % 12 + 1, 1)"


def quarter_number(label: str) -> str:
    """Convert a label like ``2025-Q3`` to an index in which consecutive quarters differ by 1."""
    return f"(int(substring_index({label}, '-Q', 1)) * 4 + int(substring_index({label}, '-Q', -1)) - 1)"


def quarter_label(date_expr: str) -> str:
    """Format a date as its calendar quarter, like ``2025-Q3``."""
    return f"concat(year({date_expr}), '-Q', quarter({date_expr}))"


def month_label(date_expr: str) -> str:
    """Format a date as its calendar month, like ``2025-07``."""
    return f"concat(year({date_expr}), '-', lpad(month({date_expr}), 2, '0'))"


def date_key(date_expr: str) -> str:
    """Convert a date to the integer key ``yyyymmdd``."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def with_period_columns(df: DataFrame, date_column: str = "month_start") -> DataFrame:
    """Add ``date_key``, ``year``, ``quarter``, ``month`` and ``fiscal_period`` for a date column."""
    return derive(
        df,
        date_key=date_key(date_column),
        year=f"year({date_column})",
        quarter=quarter_label(date_column),
        month=f"month({date_column})",
        fiscal_period=month_label(date_column),
    )


def quarter_start(label: str) -> date:
    """Return the first day of the quarter for a label like ``2025-Q3``."""
    year, quarter = _parse_quarter(label)
    return date(year, 3 * quarter - 2, 1)


def shift_quarter(label: str, offset: int) -> str:
    """Return the label of the quarter ``offset`` quarters after the given one."""
    year, quarter = _parse_quarter(label)
    year_offset, quarter_index = divmod(quarter - 1 + offset, 4)
    return f"{year + year_offset}-Q{quarter_index + 1}"


def _parse_quarter(label: str) -> tuple[int, int]:
    match = re.fullmatch(r"(\d+)-Q([1-4])", label)
    if not match:
        raise ValueError(f"Expected a quarter like 2025-Q3, got {label!r}")
    return int(match[1]), int(match[2])
