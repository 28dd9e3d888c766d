"""Pure-Python reference implementations of the Spark number formatting expressions."""

MISSING = "—"


def money(value: float | None) -> str:
    if value is None:
        return MISSING
    value = value if abs(value) >= 0.01 else 0.0
    return f"${value / 1e6:,.0f}M" if abs(value) < 1e9 else billions(value)


def billions(value: float) -> str:
    return f"${value / 1e9:.2f}B"


def card(value: float | None) -> str:
    if value is None or abs(value) >= 1e6:
        return money(value).replace(",", "")
    return f"${value if abs(value) >= 0.01 else 0.0:,.0f}"


def percent(ratio: float | None, style: str = ".1f") -> str:
    return (
        MISSING
        if ratio is None
        else f"{100 * (ratio if abs(ratio) >= 1e-12 else 0.0):{style}}%"
    )


def whole(value: float | None) -> str:
    return MISSING if value is None else f"{value if abs(value) >= 1e-12 else 0.0:.0f}"


def contains_in_order(text: str, substrings: list[str]) -> bool:
    """Return whether all substrings occur in the text in order, without overlapping."""
    for substring in substrings:
        _, found, text = text.partition(substring)
        if not found:
            return False
    return True
