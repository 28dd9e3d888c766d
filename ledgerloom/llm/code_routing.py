"""Distributed multi-index hashing: co-locate each query with only the rows that may fall within its Hamming radius.

Each row is assigned to one bucket for each of the four substrings of its code. A code within radius ``r`` of a query
differs from it by at most ``(r - t) // 4`` bits in some substring ``t``, so the query only probes buckets within that
distance. If those would hold as many rows as the whole index, it falls back to a full scan of one bucket with all rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, expr

from ledgerloom.llm.binary_codes import CODE_BITS
from ledgerloom.llm.storage import materialize

NUM_TABLES = 4
TABLE_BITS = CODE_BITS // NUM_TABLES
ALL_ROWS = -1
TILE_KEY = ("bucket", "shard", "block")


def build_bucket_probes(key_bits: int) -> pa.Table:
    """Build a lookup from ``radius`` to its probes: a ``table`` and a ``flip`` mask to XOR with the query's key.

    A key is the lowest ``key_bits`` bits of a substring. Only radii with fewer probes than there are keys are included.
    """
    table, flip = np.divmod(np.arange(NUM_TABLES << key_bits), 1 << key_bits)
    min_radius = NUM_TABLES * np.bitwise_count(flip) + table
    routable_radii = np.flatnonzero(np.cumsum(np.bincount(min_radius)) < 1 << key_bits)
    radius_idx, probe_idx = np.nonzero(min_radius <= routable_radii[:, None])
    return pa.table(
        {
            "radius": routable_radii[radius_idx],
            "table": table[probe_idx],
            "flip": flip[probe_idx],
        }
    )


def assign_tiles(
    rows: DataFrame, num_rows: int, queries: DataFrame, block_rows: int
) -> DataFrame:
    """Assign ``rows`` and ``queries`` to tiles so that each query shares a ``TILE_KEY`` with every row in its radius.

    Both inputs need ``vec_id`` and ``code`` columns, and queries also need ``radius``. ``num_rows`` is the approximate
    size of ``rows``. To handle skew, each bucket's rows are hashed by id into shards and its queries into blocks, which
    limits a tile to roughly ``block_rows`` of each. Rows are not sent to buckets that no query probes.
    """
    key_bits = min((num_rows // block_rows).bit_length(), TABLE_BITS)
    key_sql = f"(shiftleft(table, {key_bits}) | (shiftright(code, int({TABLE_BITS} * table)) & {(1 << key_bits) - 1}))"
    row_buckets = rows.withColumn(
        "table", expr(f"explode(array_append(sequence(0, {NUM_TABLES - 1}), NULL))")
    )
    row_buckets = row_buckets.selectExpr(
        *rows.columns, f"coalesce({key_sql}, {ALL_ROWS}) AS bucket"
    )
    # Both broadcasts are bounded in size by the key space of four 16-bit substrings.
    probes = broadcast(rows.sparkSession.createDataFrame(build_bucket_probes(key_bits)))
    lookups = queries.join(probes, "radius", "left")
    lookups = lookups.selectExpr(
        *queries.columns, f"coalesce({key_sql} ^ flip, {ALL_ROWS}) AS bucket"
    )

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("bucket").agg(ceil(count("*") / block_rows).alias(output_col))

    grid = broadcast(
        materialize(
            count_splits(row_buckets, "shards").join(
                count_splits(lookups, "blocks"), "bucket"
            )
        )
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = f"pmod(xxhash64(vec_id), {salt_col}s)"
        replicas = f"explode(sequence(0, {replica_col}s - 1))"
        return df.join(grid, "bucket").selectExpr(
            *df.columns, f"{salt} AS {salt_col}", f"{replicas} AS {replica_col}"
        )

    return salt_and_replicate(row_buckets, "shard", "block").unionByName(
        salt_and_replicate(lookups, "block", "shard"), allowMissingColumns=True
    )
