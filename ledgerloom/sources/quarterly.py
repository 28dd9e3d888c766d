"""Quarter-partitioned merge-on-read tables, updated incrementally without rewriting existing data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.formulas import derive
from ledgerloom.operators.joins import split_by_keys
from ledgerloom.sources.outputs import COMPLETE, WRITING, OutputFolder
from ledgerloom.sources.schemas import to_ddl


def collect_quarters(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``quarter`` values of ``df``. Their low cardinality makes them safe to collect."""
    return sorted(row.quarter for row in df.select("quarter").distinct().collect())


@dataclass(frozen=True)
class QuarterlyTable:
    """A Parquet table partitioned by ``quarter``, with a change log of the batches since the last compaction.

    An update only appends a batch. On read, ``resolve`` merges the base table and the change log into one row per
    key. Its input includes ``batch_id`` and ``compacted`` columns, and it must be idempotent: replaying a batch that
    is already in the base table must not change the result.

    Set ``keys`` if ``resolve`` leaves rows with a unique key unchanged. Compaction then copies those rows in their
    stored order, without a shuffle.
    """

    name: str
    columns: Mapping[str, str]
    resolve: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()

    def write(
        self, output: OutputFolder, df: DataFrame, rebalance: bool = True
    ) -> DataFrame:
        """Overwrite the table, discarding any pending changes, and return it as read back from storage."""
        if output.was_started(self._changes(output)):
            # Mark the table as incomplete first, so the old data is never read without its change log.
            output.record(self.name, WRITING)
            self._close_changes(output)
        return output.write(self.name, df, ["quarter"], rebalance=rebalance)

    def append(
        self, output: OutputFolder, changes_df: DataFrame, batch_id: int
    ) -> None:
        """Append a batch, replacing any earlier attempt with the same ID. The first batch becomes the base table."""
        changes_df = changes_df.selectExpr(
            *(f"cast({name} AS {sql_type})" for name, sql_type in self.columns.items())
        )
        if output.resume(self.name, "quarter"):
            output.append_batch(self._changes(output), changes_df, batch_id)
        else:
            output.replace_partitions(
                self.name, derive(changes_df, batch_id=f"{batch_id}L"), "quarter"
            )

    def read(self, output: OutputFolder) -> DataFrame:
        """Read the table with all pending changes applied."""
        changes_df = self._read_changes(output)
        df = (
            output.read(self.name, self._schema())
            if changes_df is None
            else self._resolved(output, changes_df)
        )
        return df.select(*self.columns)

    def compact(self, output: OutputFolder) -> list[str]:
        """Merge pending changes into the base table and return the affected quarters. Safe to retry if interrupted."""
        changes_df = (
            self._read_changes(output) if output.resume(self.name, "quarter") else None
        )
        quarters = [] if changes_df is None else collect_quarters(changes_df)
        if quarters:
            affected_df = self._resolved(output, changes_df, self.keys).filter(
                col("quarter").isin(quarters)
            )
            output.replace_partitions(
                self.name, affected_df, "quarter", rebalance=not self.keys
            )
            self._close_changes(output)
        return quarters

    def _resolved(
        self, output: OutputFolder, changes_df: DataFrame, keys: tuple[str, ...] = ()
    ) -> DataFrame:
        base_df = derive(output.read(self.name, self._schema()), compacted="true")
        changes_df = derive(changes_df, compacted="false")
        if keys:
            matched_df, unmatched_df = split_by_keys(base_df, changes_df, keys)
            merged_df = unmatched_df.unionByName(
                self.resolve(matched_df.unionByName(changes_df))
            )
        else:
            merged_df = self.resolve(base_df.unionByName(changes_df))
        return merged_df.selectExpr(
            *(f"cast({name} AS {sql_type})" for name, sql_type in self.columns.items()),
            "batch_id",
        )

    def _read_changes(self, output: OutputFolder) -> DataFrame | None:
        changes_dir = self._changes(output)
        return (
            output.read(changes_dir, self._schema())
            if output.was_started(changes_dir)
            else None
        )

    def _changes(self, output: OutputFolder) -> str:
        """Return the active change log folder. Once closed by compaction, it is never read again and may be expired."""
        folders = (f"changes-{generation}/{self.name}" for generation in count())
        return next(
            folder for folder in folders if not output.is_complete(f"{folder}.closed")
        )

    def _close_changes(self, output: OutputFolder) -> None:
        output.record(f"{self._changes(output)}.closed", COMPLETE)

    def _schema(self) -> str:
        return to_ddl({**self.columns, "batch_id": "bigint"})
