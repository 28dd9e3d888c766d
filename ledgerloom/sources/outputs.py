"""Job output management. Outputs are plain Parquet, CSV or text directories that any tool can read."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.formulas import identifier
from ledgerloom.session import run_concurrently, get_shared_dir
from ledgerloom.sources import files
from ledgerloom.sources.formats import FORMATS

# Output states: complete, or in progress with a full write, an initial load or a partition swap.
COMPLETE = ""
WRITING = "writing"
CREATING = "creating"
SWAPPING = "swapping"


class IncompleteOutputError(RuntimeError):
    """Raised when an output is missing or only partially written."""


class OutputFolder:
    """Named outputs under one root directory. Only one job may write to it at a time.

    The ``_state/<name>`` marker records each output's in-progress step and is empty once it completes, so a restarted
    job knows which outputs are valid. The marker also identifies the output as managed by this library: a directory
    without one is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Use ``root`` if given, otherwise a new directory under the cluster's shared directory."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_dir(spark)}/ledgerloom-{uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def has_partition(self, name: str, partition_col: str, value: str) -> bool:
        """Return whether the named output has the given partition. ``value`` must not need path escaping."""
        return files.exists(self.spark, f"{self.path(name)}/{partition_col}={value}")

    def state(self, name: str) -> str | None:
        """Return the state of the named output or step, or None if it was never started."""
        return files.read_marker(self.spark, self._state_path(name))

    def was_started(self, name: str) -> bool:
        """Return whether any run has started the named output or step."""
        return self.state(name) is not None

    def is_complete(self, name: str) -> bool:
        """Return whether the named output or step is complete."""
        return self.state(name) == COMPLETE

    def require(self, name: str) -> None:
        """Raise ``IncompleteOutputError`` unless the named output or step is complete."""
        if not self.is_complete(name):
            raise IncompleteOutputError(
                f"{name} in {self.root} is absent or half-written; run its job again"
            )

    def record(self, name: str, state: str) -> None:
        """Record the state of the named output or step if it has changed."""
        if self.state(name) != state:
            files.write_marker(self.spark, self._state_path(name), state)

    @contextmanager
    def step(self, name: str, state: str = WRITING) -> Iterator[None]:
        """Mark ``name`` as in progress, then as complete if the block exits without an error."""
        self.record(name, state)
        yield
        files.write_marker(self.spark, self._state_path(name), COMPLETE)

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a complete output."""
        self.require(name)
        format_spec = FORMATS[file_format]
        return self.spark.read.load(
            self.path(name), format_spec.source, schema, **format_spec.read_options()
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the named output with ``df`` and return the result read back from storage.

        ``rebalance`` is unnecessary when ``df`` comes from an identically partitioned table without a shuffle.
        """
        self._save(name, df, partition_by, file_format, whole=True, rebalance=rebalance)
        return self.read(name, df.schema, file_format).selectExpr(
            *map(identifier, df.columns)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several Parquet tables concurrently and return the results read back from storage."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its ``batch_id`` partition. Replays overwrite it, so the write is idempotent."""
        self._save(name, df.selectExpr("*", f"{batch_id}L AS batch_id"), ["batch_id"])

    def write_over(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        file_format: str,
        state: str,
        rebalance: bool = True,
    ) -> None:
        """Write ``df`` with dynamic partition overwrite, recording ``state`` until the write completes."""
        self._save(
            name, df, partition_by, file_format, state=state, rebalance=rebalance
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions unchanged.

        ``df`` may be derived from the target table. It is fully staged before the table is modified, so
        ``resume`` can finish an interrupted swap.
        """
        if self.resume(name, partition_col):
            self._save(
                name,
                self.write(f"_staged/{name}", df),
                [partition_col],
                state=SWAPPING,
                rebalance=rebalance,
            )
        else:
            self._save(name, df, [partition_col], whole=True, state=CREATING)

    def resume(self, name: str, partition_col: str) -> bool:
        """Finish any interrupted ``replace_partitions`` and return whether there is a table to update.

        Raises ``IncompleteOutputError`` after an interrupted full write, as an update cannot restore the missing rows.
        """
        state = self.state(name)
        if state in (None, CREATING):
            return False
        if state == SWAPPING:
            self._save(
                name, self.read(f"_staged/{name}"), [partition_col], state=SWAPPING
            )
        self.require(name)
        return True

    def _save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        file_format: str = "parquet",
        whole: bool = False,
        state: str = WRITING,
        rebalance: bool = True,
    ) -> None:
        if not self.was_started(name) and files.exists(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} was not written by this library, so it is left alone"
            )
        # Rebalancing splits skewed partitions across tasks and coalesces small ones to reduce the file count.
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and rebalance else df
        )
        format_spec = FORMATS[file_format]
        options = {
            **format_spec.write_options(df),
            "partitionOverwriteMode": "STATIC" if whole else "DYNAMIC",
        }
        with self.step(name, state):
            output_df.write.save(
                self.path(name),
                format_spec.source,
                "overwrite",
                list(partition_by),
                **options,
            )

    def _state_path(self, name: str) -> str:
        return f"{self.root}/_state/{name}"
