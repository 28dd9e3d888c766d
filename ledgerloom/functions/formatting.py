"""Number formatting and text templates for reports and dashboard cards.

Rounding is half-even on the exact value of the scaled double, regardless of locale. A negative value that rounds to
zero keeps its minus sign, unless it is small enough to be floating-point error.
"""

from collections.abc import Callable
from functools import partial
from string import Formatter

from ledgerloom.functions.formulas import quoted

NULL_PLACEHOLDER = "—"
MONEY_EPSILON = "0.01D"
RATIO_EPSILON = "1e-12"


def format_billions(amount: str) -> str:
    """Format dollars as billions with two decimal places, like ``$3.42B``."""
    return _coalesce_missing(
        _format_dollars(f"{_snap_to_zero(amount, MONEY_EPSILON)} / 1e9", "0.00B")
    )


def format_money(amount: str) -> str:
    """Format dollars for reports: billions from a magnitude of 1e9 (``$3.42B``), else whole millions (``$-58M``)."""
    billions = _format_dollars(f"({amount}) / 1e9", "0.00B")
    millions = _format_dollars(
        f"{_snap_to_zero(amount, MONEY_EPSILON)} / 1e6", "#,##0M"
    )
    return _coalesce_missing(f"if(abs({amount}) >= 1e9, {billions}, {millions})")


def format_card_money(amount: str) -> str:
    """Format dollars for dashboard cards: as in reports, but whole dollars below a million, like ``$712,400``."""
    billions = _format_dollars(f"({amount}) / 1e9", "0.00B")
    millions = _format_dollars(f"({amount}) / 1e6", "0M")
    dollars = _format_dollars(_snap_to_zero(amount, MONEY_EPSILON), "#,##0")
    return _coalesce_missing(
        f"if(abs({amount}) >= 1e9, {billions}, if(abs({amount}) >= 1e6, {millions}, {dollars}))"
    )


def format_percent(ratio: str, digits: int = 1, signed: bool = False) -> str:
    """Format a ratio as a percentage, like ``12.4%``; ``signed`` adds a plus sign to non-negative values."""
    unsigned_pattern = f"{0:.{digits}f}'%'"
    pattern = f"+{unsigned_pattern};-{unsigned_pattern}" if signed else unsigned_pattern
    return _coalesce_missing(
        f"format_number(100 * {_snap_to_zero(ratio, RATIO_EPSILON)}, {quoted(pattern)})"
    )


def format_whole(number: str) -> str:
    """Format a score or a count of basis points as an integer without thousands separators."""
    return _coalesce_missing(
        f"format_number({_snap_to_zero(number, RATIO_EPSILON)}, '0')"
    )


STYLES: dict[str, Callable[[str], str]] = {
    "": str,
    "code": str,
    "money": format_money,
    "card": format_card_money,
    "billions": format_billions,
    "percent": format_percent,
    "signed_percent": partial(format_percent, signed=True),
    "whole_percent": partial(format_percent, digits=0),
    "whole": format_whole,
}


def render(template: str) -> str:
    """Build an expression that renders a template like ``"Revenue was {revenue:money}"`` from the row's columns.

    A placeholder names a column or struct field, and one of ``STYLES``. Without a style the column is treated as
    text, and a null value makes the whole result null.
    """
    parts = []
    for text, column, style, _ in Formatter().parse(template):
        if text:
            parts.append(quoted(text))
        if column:
            parts.append(STYLES[style](column))
    return f"concat({', '.join(parts)})"


def extract_figure_expressions(template: str) -> list[str]:
    """Return the expressions for a template's styled placeholders, in order, without the surrounding text."""
    return [
        STYLES[style](column)
        for _, column, style, _ in Formatter().parse(template)
        if style
    ]


def render_each(items: str, template: str, separator: str) -> str:
    """Render ``template`` for each element of an array, referenced as ``item``, and join the results."""
    return f"array_join(transform({items}, item -> {render(template)}), {quoted(separator)})"


def _format_dollars(scaled_amount: str, pattern: str) -> str:
    return f"format_number({scaled_amount}, '${pattern};$-{pattern}')"


def _snap_to_zero(value: str, epsilon: str) -> str:
    return f"if(abs({value}) < {epsilon}, 0D, {value})"


def _coalesce_missing(text_expr: str) -> str:
    return f"coalesce({text_expr}, '{NULL_PLACEHOLDER}')"
