"""SparkSession defaults and helpers for shared storage, partition sizing and concurrent actions."""

import math
import re
import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so stages over this limit run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ledgerloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. On a cluster that would put data on one
    machine's disk, so there the missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def get_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, with a minimum of one per core. Local mode defaults to one per core."""
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), num_cores)


def estimate_partition_count(
    spark: SparkSession, row_count: int, rows_per_partition: int
) -> int:
    """Return the partition count that gives about ``rows_per_partition`` rows each, with a minimum of one per core."""
    return max(
        math.ceil(row_count / rows_per_partition), spark.sparkContext.defaultParallelism
    )


def repartition_evenly(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``get_partition_count`` partitions ahead of compute-heavy work.

    Adaptive query execution sizes stages by shuffle bytes, so it would run model fits and projections in too few tasks.
    Set ``min_partitions`` when the work needs more partitions to fit in memory.
    """
    return df.repartition(
        max(get_partition_count(df.sparkSession), min_partitions), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before this returns or raises, so no writes continue in the background after a failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None
