"""Persist a fitted model's arrays as a Parquet table, so that a later job can apply exactly the same model.

I/O goes through Spark's reader and writer, so any file system available to the session is supported.
"""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

ARRAY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "kind": pa.string(),
        "shape": pa.list_(pa.int64()),
        "cells": pa.binary(),
    }
)


def write_arrays(spark: SparkSession, folder: str, /, **arrays: ArrayLike) -> None:
    """Write numeric arrays losslessly to ``folder``. Fails if the folder already exists."""
    rows = [
        {
            "name": name,
            "kind": array.dtype.str,
            "shape": array.shape,
            "cells": array.tobytes(),
        }
        for name, array in zip(arrays, map(np.asarray, arrays.values()))
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, ARRAY_SCHEMA)).coalesce(
        1
    ).write.parquet(str(folder))


def read_arrays(spark: SparkSession, folder: str, *names: str) -> list[np.ndarray]:
    """Read the named arrays from ``folder``. Raises ``ValueError`` if it holds a different type of model."""
    rows = {
        row.name: row
        for row in spark.read.parquet(str(folder))
        .select(ARRAY_SCHEMA.names)
        .take(len(names))
    }
    if missing := [name for name in names if name not in rows]:
        raise ValueError(f"The model in {folder} lacks {', '.join(missing)}")
    return [
        np.frombuffer(rows[name].cells, rows[name].kind).reshape(rows[name].shape)
        for name in names
    ]
