"""Window expressions over the periods of a time series."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Timeline:
    """A window specification partitioned by ``keys`` and ordered by ``period``, with at most one row per period.

    Reduce transactions and repeated submissions to one row per period first. The size of a window partition is then
    bounded by the number of periods, regardless of how many source rows its entity had.
    """

    keys: Sequence[str]
    period: str = "month_start"

    def over(self, frame: str = "") -> str:
        """Build the ``OVER`` clause for this timeline, with an optional window frame."""
        return (
            f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.period} {frame})"
        )

    def prior(self, value: str, periods: int) -> str:
        """Return ``value`` exactly ``periods`` earlier on an integer period. Unlike ``lag``, null if it is missing."""
        return f"first({value}) {self.over(f'RANGE BETWEEN {periods} PRECEDING AND {periods} PRECEDING')}"

    def previous(self, value: str) -> str:
        """Return ``value`` from the previous row."""
        return f"lag({value}) {self.over()}"

    def change(self, balance: str, opening: str = "0") -> str:
        """Return the change in ``balance`` from the previous row, or from ``opening`` for the first row."""
        return f"({balance} - coalesce({self.previous(balance)}, {opening}))"

    def so_far(self, aggregate: str) -> str:
        """Compute a running aggregate up to and including the current row."""
        return f"{aggregate} {self.over('ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')}"

    def overall(self, aggregate: str) -> str:
        """Compute an aggregate over all rows of the series."""
        return f"{aggregate} {self.over('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"

    def position(self) -> str:
        """Return the row number within the series, starting at 1 for the earliest period."""
        return f"row_number() {self.over()}"
