"""Shared helpers for running checkpointed streaming queries and reading their output tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import SHUFFLE_PARTITIONS, get_partition_count
from ledgerloom.sources import files
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from ledgerloom.sources.quarterly import QuarterlyTable
from ledgerloom.sources.schemas import to_ddl

# Deduplication state never expires, so default to RocksDB to keep it on disk instead of the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Start queries one at a time, because each temporarily modifies the shared session config.
_QUERY_START_LOCK = Lock()


def run_stream(
    output: OutputFolder,
    table: str,
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Run a streaming query that updates ``table`` through ``handle_batch``, resuming from the table's checkpoint.

    By default this returns once all available data is processed. If ``every`` is a trigger interval such as
    ``"5 minutes"``, it runs until the query is stopped.

    Each micro-batch is materialized before it is handled. The handler can then read it repeatedly without accessing
    the state store again, and runs in the caller's session. This matters because Spark disables adaptive query
    execution (AQE), which splits skewed partitions, in a stateful stream's session.
    """
    checkpoint = output.path(f"_checkpoints/{table}")
    if output.was_started(table) and not files.exists(output.spark, checkpoint):
        raise IncompleteOutputError(
            f"{table} has lost its checkpoint {checkpoint}; start again in a new folder"
        )

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        handle_batch(output.write(f"_batch/{table}", batch_df), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        materialize_and_handle
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _state_defaults(output.spark):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_maintained_table(output: OutputFolder, table: QuarterlyTable) -> DataFrame:
    """Read a table updated by a stream, or return an empty DataFrame if no data has arrived yet."""
    if not output.was_started(table.name):
        return output.spark.createDataFrame([], to_ddl(table.columns))
    return table.read(output)


def read_append_table(output: OutputFolder, table: str, schema: str) -> DataFrame:
    """Read a stream's append-only table, or return an empty DataFrame if no data has arrived yet."""
    return (
        output.read(table, schema)
        if output.was_started(table)
        else output.spark.createDataFrame([], schema)
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query copies them at startup."""
    defaults = {**STATE_SETTINGS, SHUFFLE_PARTITIONS: get_partition_count(spark)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
