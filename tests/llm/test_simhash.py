"""Tests for SimHash fingerprinting and grouping, checked against reference SQL and all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import queries
from ledgerloom.llm.simhash import (
    SegmentMasks,
    _link_neighbours,
    _build_comparison_tiles,
    group_fingerprints,
    simhash,
    simhash_groups,
)
from tests.compare import records
from tests.llm.corpus import documents, generate_text, reference_connected_components


def all_pairs_components(
    ids: list[int], fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    bits = np.array(fingerprints, np.uint64)
    edges = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return reference_connected_components(ids, np.array(ids)[edges].tolist())


def test_fingerprints_match_reference_sql(spark):
    texts = [
        generate_text(1),
        "One",
        "a B\tc",
        "a b c d e",
        "É\u00a0é\x0bX\x1cy z  z z z z z\r\n",
        " ",
        "",
    ]
    reference_df = documents(spark, enumerate(texts)).selectExpr(
        "text",
        "regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
        r" '[^\\x20\\x09-\\x0D]+', 0) AS words",
        "if(size(words) = 0, array(), sequence(1, greatest(size(words) - 3, 1))) AS starts",
        "transform(starts, at -> xxhash64(array_join(slice(words, at, 4), ' '))) AS hashes",
        "filter(sequence(0, 63), b -> 2 * size(filter(hashes, h -> getbit(h, b) = 1)) > size(hashes)) AS bits",
        "aggregate(bits, 0L, (total, b) -> total | shiftleft(1L, b)) AS expected",
    )
    rows = reference_df.select(
        "expected", simhash(col("text")).alias("found")
    ).collect()
    assert [row.found for row in rows] == [row.expected for row in rows]


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    rows = records(queries.simhash_duplicates(spark, sample_dir))
    assert all(
        row["fingerprint"] == f"{int(row['fingerprint'], 16):016x}" for row in rows
    )
    expected = all_pairs_components(
        [row["doc_id"] for row in rows],
        [int(row["fingerprint"], 16) for row in rows],
        4,
    )
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert len(set(expected.values())) < 0.95 * len(rows)


@pytest.mark.parametrize(
    ("max_distance", "key_length"), [(4, 1), (4, 2), (4, 3), (4, 5), (3, 4), (1, 2)]
)
def test_every_bit_flip_pattern_passes_key_and_chain_filters_from_same_start(
    max_distance, key_length
):
    segment_masks = SegmentMasks(max_distance)
    filters_by_start = [
        (segment_masks.key_masks(start, key_length), segment_masks.chains(start))
        for start in range(segment_masks.size)
    ]
    boundary_bits = [
        bit
        for half in segment_masks.halves(0)
        for bit in (half & -half, 1 << half.bit_length() - 1)
    ]
    for flip_mask in map(sum, combinations(boundary_bits, max_distance)):
        assert any(
            any(flip_mask & key_mask == 0 for key_mask in key_masks)
            and all(
                (flip_mask & mask).bit_count() <= max_flips
                for mask, max_flips in chains
            )
            for key_masks, chains in filters_by_start
        )


@pytest.mark.parametrize(
    ("max_distance", "block_size", "key_length"),
    [(4, 1024, None), (4, 20, 3), (7, 50, 1), (0, 9, 1)],
)
def test_skewed_buckets_and_transitive_chains_match_all_pairs_comparison(
    spark, max_distance, block_size, key_length
):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [centre ^ rng.getrandbits(24) for _ in range(700)]
    for _ in range(400):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
            )
        )
    ids = rng.sample(range(-500, 5000), len(fingerprints))
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": ids,
                "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
            }
        )
    )
    components_df = group_fingerprints(
        fingerprints_df, max_distance, block_size, key_length
    ).select("doc_id", "component_id")
    assert dict(components_df.collect()) == all_pairs_components(
        ids, fingerprints, max_distance
    )


def generate_near_duplicates(
    rng: np.random.Generator, count: int, noise: float
) -> np.ndarray:
    """Simulate fingerprints for near-duplicates of one text. Bits with vote totals near zero flip most often."""
    bits = rng.normal(size=64) + rng.normal(scale=noise, size=(count, 64)) > 0
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def test_two_large_near_duplicate_clusters_in_one_bucket_match_all_pairs_comparison(
    spark,
):
    rng = np.random.default_rng(0)
    segment_mask = np.uint64(SegmentMasks(4).chains(0)[0][0])
    fingerprints = (
        np.concatenate(
            [
                generate_near_duplicates(rng, 3500, 0.4),
                generate_near_duplicates(rng, 2500, 0.3),
            ]
        )
        & ~segment_mask
    )
    ids = rng.permutation(len(fingerprints)).tolist()
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "fingerprint": fingerprints.view(np.int64)})
    )
    components_df = group_fingerprints(fingerprints_df, block_size=30).select(
        "doc_id", "component_id"
    )
    assert dict(components_df.collect()) == all_pairs_components(
        ids, fingerprints.tolist(), 4
    )


def test_tiles_cover_all_bucket_pairs_except_within_largest_component(spark):
    bucket_df = spark.range(100).selectExpr(
        "0 AS start", "0L AS bucket", "id AS fingerprint", "least(id, 15) AS node"
    )
    compared_pairs = {
        tuple(sorted((left.fingerprint, right.fingerprint)))
        for tile in _build_comparison_tiles(bucket_df, share_size=10).collect()
        for left in tile.strays
        for right in tile.others
    }
    assert compared_pairs == {
        (left, right) for left in range(15) for right in range(left, 100)
    }


def test_finds_edges_when_bucket_spans_arrow_batches():
    endpoint_fingerprints = {0: 0, 8: 1 << 63}
    fingerprints = np.array(
        [endpoint_fingerprints.get(node, 0x3F << 6 * node + 6) for node in range(9)],
        np.uint64,
    ).view(np.int64)
    bucket = pa.table(
        {
            "start": [0] * 9,
            "bucket": [7] * 9,
            "fingerprint": fingerprints,
            "node": range(9),
            "reach": [9] * 9,
        }
    )
    (edges,) = _link_neighbours(SegmentMasks(4), bucket.to_batches(max_chunksize=2))
    assert edges.to_pylist() == [{"node": 8, "root": 0}]


def test_handles_edge_case_rows(spark):
    base_text = generate_text(1, 100_000)
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (5, base_text),
        (5, base_text),
        (None, base_text),
        (6, f"{base_text} end"),
    ]
    rows.append((7, f"{base_text} {generate_text(2, 100_000)}"))
    actual = (
        simhash_groups(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
        (5, 5),
        (6, 5),
        (7, 7),
        (None, None),
    ]
    assert simhash_groups(documents(spark, [])).count() == 0
