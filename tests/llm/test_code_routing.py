"""Tests for routing queries to buckets against a brute-force comparison of all codes."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.code_routing import (
    TABLE_BITS,
    TILE_KEY,
    build_bucket_probes,
    assign_tiles,
)
from tests.compare import records

BLOCK_ROWS = 20


def generate_clustered_codes(num_clusters: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(num_clusters)
    bits = (rng.random((num_clusters, 64)) < 0.5)[
        rng.integers(0, num_clusters, count)
    ] ^ (rng.random((count, 64)) < 0.04)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def collect_tile_assignments(
    spark, codes: np.ndarray, radii: list[int]
) -> tuple[dict, dict]:
    """Return the row ids and query ids per tile. Ids index into `codes`; the first `len(radii)` are the queries."""
    rows = pa.table({"vec_id": np.arange(len(codes)), "code": codes.view(np.int64)})
    queries = spark.createDataFrame(
        rows[: len(radii)].append_column("radius", pa.array(radii))
    )
    rows_by_tile = defaultdict(list)
    queries_by_tile = defaultdict(list)
    for row in records(
        assign_tiles(spark.createDataFrame(rows), len(codes), queries, BLOCK_ROWS)
    ):
        (rows_by_tile if row["radius"] is None else queries_by_tile)[
            tuple(row[key] for key in TILE_KEY)
        ].append(row["vec_id"])
    return rows_by_tile, queries_by_tile


def test_queries_reach_all_rows_within_radius_and_skewed_buckets_are_split(spark):
    codes = generate_clustered_codes(30, 3000)
    radii = [*range(18), 30, 64] * 10
    codes[::3] = codes[0]
    rows_by_tile, queries_by_tile = collect_tile_assignments(spark, codes, radii)
    colocated = np.zeros((len(radii), len(codes)), bool)
    for tile, queries in queries_by_tile.items():
        colocated[np.ix_(queries, rows_by_tile[tile])] = True
    within_radius = (
        np.bitwise_count(codes[: len(radii), None] ^ codes) <= np.array(radii)[:, None]
    )
    assert colocated[within_radius].all()
    assert (
        max(map(len, [*rows_by_tile.values(), *queries_by_tile.values()]))
        < 2.5 * BLOCK_ROWS
    )


def test_small_radius_queries_probe_few_tiles_and_rows_are_replicated_once_per_substring(
    spark,
):
    codes = generate_clustered_codes(2000, 10_000)
    rows_by_tile, queries_by_tile = collect_tile_assignments(spark, codes, [4] * 500)
    probe_counts = Counter(
        query for queries in queries_by_tile.values() for query in queries
    )
    assert (
        len(probe_counts) == 500
        and max(probe_counts.values()) < 0.06 * len(codes) / BLOCK_ROWS
    )
    assert sum(map(len, rows_by_tile.values())) < 4 * len(codes)


@pytest.mark.parametrize("key_bits", [0, 1, 7, TABLE_BITS])
def test_broadcast_probe_table_size_is_bounded(key_bits):
    assert build_bucket_probes(key_bits).num_rows < 8 << key_bits
