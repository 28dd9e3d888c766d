"""Bucketed Parquet tables, which Spark can group and join on the bucket column without a shuffle."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.formulas import quoted
from ledgerloom.sources.files import qualify_path
from ledgerloom.sources.schemas import to_ddl

# Metadata key that marks the bucket column, so operators know that rows with equal values share a partition.
BUCKETED = "ledgerloom.bucketed"


@dataclass(frozen=True)
class BucketedLayout:
    """A table layout partitioned by ``partition``, bucketed by the first ``order`` column and sorted by ``order``.

    Spark keeps bucketing metadata only in its catalog. Tables are external and their names derive from their paths, so
    any session can re-register them, with or without a metastore.
    """

    columns: Mapping[str, str]
    partition: str
    order: Sequence[str]

    def write(self, df: DataFrame, path: str, num_buckets: int) -> None:
        """Write ``df`` to a new ``path``. One task writes each bucket, giving one file per bucket per partition."""
        uri = qualify_path(df.sparkSession, path)
        writer = (
            df.select(*self.columns)
            .repartition(num_buckets, self.order[0])
            .write.partitionBy(self.partition)
        )
        writer.bucketBy(num_buckets, self.order[0]).sortBy(*self.order).saveAsTable(
            _table_name(uri), "parquet", path=uri
        )

    def read(self, spark: SparkSession, path: str, num_buckets: int) -> DataFrame:
        """Read the table written to ``path`` with ``num_buckets`` buckets, registering it in the catalog if needed."""
        uri = qualify_path(spark, path)
        name = _table_name(uri)
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.columns)}) USING parquet
                PARTITIONED BY ({self.partition})
                CLUSTERED BY ({self.order[0]}) SORTED BY ({", ".join(self.order)}) INTO {num_buckets:d} BUCKETS
                LOCATION {quoted(uri)}"""
            )
            spark.catalog.recoverPartitions(name)
        return (
            spark.table(name)
            .select(*self.columns)
            .withMetadata(self.order[0], {BUCKETED: True})
        )


def is_bucketed_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` comes from a table bucketed by one of ``keys``."""
    return any(BUCKETED in df.schema[key].metadata for key in keys)


def _table_name(uri: str) -> str:
    return f"ledgerloom_{hashlib.sha256(uri.encode()).hexdigest()[:24]}"
