"""Catalog query results, computed once and cached for the test session.

Each query uses only one core on the small test datasets, so several run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerloom.queries.catalog import discover_queries

_POOL = ThreadPoolExecutor(max_workers=6)


@cache
def start(spark: SparkSession, data_dir: str, name: str) -> Future:
    """Submit a query to the thread pool, or return its cached future if already submitted."""
    query = discover_queries()[name]
    return _POOL.submit(lambda: query(spark, data_dir).toArrow())


def run_queries(spark: SparkSession, data_dir: str, *names: str) -> dict[str, pa.Table]:
    """Run the named queries concurrently on ``data_dir`` and return their results by name."""
    futures = {name: start(spark, data_dir, name) for name in names}
    return {name: future.result() for name, future in futures.items()}
