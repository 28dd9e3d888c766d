"""Fault injection helpers that interrupt a job at critical points."""

from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter


class Stopped(Exception):
    """Raised to simulate a driver crash."""


def fail_during_swap(name: str):
    """Fail while overwriting the named output, after its old rows are deleted and only one new row is written."""
    original_save = DataFrameWriter.save

    def failing_save(writer, path, *args, **kwargs):
        if Path(path).name != name or Path(path).parent.name.startswith("_"):
            return original_save(writer, path, *args, **kwargs)
        original_save(writer._df.repartition(1).limit(1).write, path, *args, **kwargs)
        raise Stopped(name)

    return patch.object(DataFrameWriter, "save", failing_save)


def fail_before_commit():
    """Fail after a micro-batch is fully written but before it is committed to the checkpoint, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handle_batch):
        def handle_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise Stopped(batch_id)

        return original_foreach_batch(writer, handle_then_fail)

    return patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)
