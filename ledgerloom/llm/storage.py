"""Shared storage utilities: fault-tolerant lineage truncation and direct file I/O from tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import get_shared_dir
from ledgerloom.sources.files import qualify_path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning."""
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back, so Spark plans joins from its actual size."""
    path = _unique_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a materialised ``df``, an upper bound on the files needed for its aggregates."""
    return max(df.rdd.getNumPartitions(), 1)


def create_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Create ``folder`` (by default under the shared directory) and return its URI. Raises if it is not empty."""
    folder = qualify_path(spark, str(folder) if folder else _unique_path(spark))
    file_system, path = resolve_uri(folder)
    if file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty, so it is left alone")
    file_system.create_dir(path)
    return folder


def mounted_path(uri: str) -> str | None:
    """Return the local file system path for ``uri``, or None if it points to remote storage."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return "/" + uri.removeprefix("file:").lstrip("/")
    return None if scheme else uri


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and a path within it."""
    path = mounted_path(uri)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose a partial file."""
    file_system, path = resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _unique_path(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/corpus-{uuid4().hex}"
