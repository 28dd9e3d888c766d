"""Tests for multi-index hashing and nearest neighbour search, checked against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from ledgerloom.llm import neighbours, queries
from ledgerloom.llm.binary_codes import (
    CODE_BITS,
    FLIP_PROBABILITIES,
    MultiIndex,
    train_hasher,
    compute_hamming_radii,
)
from ledgerloom.llm.neighbours import build_index, find_nearest_neighbours
from tests.compare import records
from tests.llm.corpus import VECTOR_SCHEMA, create_df, read_sample_rows


def l2_normalise(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(
    num_rows: int, dimensions: int, noise: float, offset: float = 0.0
) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(offset, size=(num_rows // 20, dimensions))
    return centres[rng.integers(0, len(centres), num_rows)] + rng.normal(
        scale=noise, size=(num_rows, dimensions)
    )


def compute_recall(neighbours_df, vectors, every: int, k: int = 5) -> float:
    """Validate ranks and scores, then return recall@k. Vector IDs must be row indices into `vectors`."""
    unit_vectors = l2_normalise(vectors)
    rows = records(neighbours_df, "query_id", "rank")
    hits = 0
    query_ids = range(0, len(unit_vectors), every)
    assert [(row["query_id"], row["rank"]) for row in rows] == [
        (query_id, n + 1) for query_id in query_ids for n in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        top_k, cosines = rows[i * k :][:k], (unit_vectors * unit_vectors[query_id]).sum(
            axis=1
        )
        cosines[query_id] = -2
        assert [row["score"] for row in top_k] == pytest.approx(
            cosines[[row["vec_id"] for row in top_k]], abs=1e-14
        )
        assert top_k == sorted(top_k, key=lambda row: (-row["score"], row["vec_id"]))
        hits += len(
            {row["vec_id"] for row in top_k}
            & set(np.argsort(-cosines, kind="stable")[:k].tolist())
        )
    return hits / len(rows)


@pytest.mark.parametrize("count", [1, 40, 700, 20_000])
def test_probe_returns_each_code_within_radius_once(count):
    rng = np.random.default_rng(count)
    flip_mask = rng.random((count, CODE_BITS)) < rng.random((count, 1))
    codes = (
        np.packbits(flip_mask ^ (rng.random(CODE_BITS) < 0.5), axis=1)
        .view(np.uint64)
        .ravel()
    )
    index, query_codes = MultiIndex(codes), codes[:7]
    for radius in (0, 3, 13, 30, 64):
        matches_by_step = [
            np.column_stack(index.probe(query_codes, np.full(7, radius), step))
            for step in range(radius + 1)
        ]
        within_radius = np.bitwise_count(query_codes[:, None] ^ codes) <= radius
        assert (
            sorted(np.vstack(matches_by_step).tolist())
            == np.argwhere(within_radius).tolist()
        )


def test_neighbour_lookup_scans_small_fraction_of_rows():
    unit_vectors = l2_normalise(generate_clustered_vectors(20_000, 96, noise=0.25))
    hasher = train_hasher(unit_vectors[:3000])
    assert np.allclose(hasher.rotation.T @ hasher.rotation, np.eye(CODE_BITS))
    index = MultiIndex(hasher.codes(unit_vectors))
    kth_scores = np.sort(unit_vectors[:50] @ unit_vectors.T, axis=1)[:, -6]
    radius = int(
        np.median(
            compute_hamming_radii(0.95)[
                FLIP_PROBABILITIES.searchsorted(
                    hasher.flip_chances(np.ones(50), kth_scores)
                )
            ]
        )
    )
    probes = (divmod(step, len(index.tables)) for step in range(radius + 1))
    num_candidates = sum(
        len(index.tables[table_index].lookup(index.codes[:50], distance)[0])
        for distance, table_index in probes
    )
    assert num_candidates < 0.05 * 50 * len(unit_vectors)


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert (
        compute_recall(
            queries.nearest_vectors(spark, sample_dir),
            [row["embedding"] for row in rows],
            50,
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("dimensions", "noise", "offset"), [(8, 0.3, 0), (64, 50, 0), (200, 0.7, 3)]
)
def test_recall_across_shards_for_clustered_unclustered_and_uncentred_vectors(
    spark, dimensions, noise, offset
):
    vectors = generate_clustered_vectors(5000, dimensions, noise, offset)
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df, sample_rows=500),
        vectors_df.filter("vec_id % 4 = 0"),
        block_rows=1000,
    )
    assert compute_recall(neighbours_df, vectors, 4) >= 0.95


def test_full_recall_is_exact_with_many_duplicates(spark):
    vectors = generate_clustered_vectors(3000, 16, noise=1)
    vectors[::3] = vectors[0]
    vectors[1::300] = 2 * vectors[0]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 7 = 0"),
        k=3,
        recall=1,
        block_rows=700,
    )
    assert compute_recall(neighbours_df, vectors, 7, k=3) == 1


def test_saved_index_supports_upserts_and_deletes(spark, tmp_path):
    vectors = generate_clustered_vectors(400, 16, noise=1)
    stale_vectors = np.vstack([vectors[:250], -vectors[250:300]]).tolist()
    index = build_index(
        create_df(
            spark, VECTOR_SCHEMA, [*enumerate(stale_vectors), (999, stale_vectors[0])]
        )
    )
    neighbours.save_index(index, tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        neighbours.save_index(index, tmp_path)
    loaded_index = neighbours.load_index(spark, tmp_path)
    assert loaded_index.size == 301 and np.array_equal(
        loaded_index.hasher.rotation, index.hasher.rotation
    )

    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [*enumerate(vectors.tolist()), (999, None)]
    )
    updated_index = neighbours.update_index(
        loaded_index, vectors_df.filter("vec_id >= 250")
    )
    query_df = vectors_df.filter("vec_id % 10 = 0")
    assert updated_index.size == 400
    recall = compute_recall(
        find_nearest_neighbours(updated_index, query_df, recall=0.02), vectors, 10
    )
    measured_counts = (
        neighbours.measure_recall(updated_index, query_df, recall=0.02)
        .groupBy()
        .sum("found", "neighbours")
        .first()
    )
    assert tuple(measured_counts) == (round(200 * recall), 200) and 0.3 < recall < 1


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1e-200, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 100_000,
    ]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
    )
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    index = build_index(vectors_df)
    actual = [
        (*row[:3], round(row.score, 12))
        for row in sorted(find_nearest_neighbours(index, vectors_df).collect())
    ]
    assert actual == [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1),
    ]
    assert find_nearest_neighbours(index, empty_df).collect() == []
    assert find_nearest_neighbours(build_index(empty_df), vectors_df).collect() == []
    single_vector_index = build_index(vectors_df.filter("vec_id = 1"))
    assert find_nearest_neighbours(
        single_vector_index, vectors_df.filter("vec_id != 2")
    ).collect() == [(3, 1, 1, -1)]
