"""Tests for product quantisation and slice index search, checked against brute-force codebook search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import quantisation, queries
from ledgerloom.llm.model_files import read_arrays
from ledgerloom.llm.quantisation import (
    SliceIndex,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.compare import assert_same_rows, records
from tests.llm.corpus import VECTOR_SCHEMA, run_reference_sql, create_df, table


def pairwise_squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - entries).sum(axis=2)


@pytest.mark.parametrize(
    ("count", "width", "spread"),
    [(1, 2, 5), (64, 4, 2), (64, 4, 40), (65, 1, 9), (256, 8, 999)],
)
def test_slice_index_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    count, width, spread
):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-spread, spread, (count, width))
    points = rng.integers(-spread, spread, (2000, width))
    points[:20] *= 10_000
    assignments, errors = SliceIndex(centroids).nearest(points)
    distances = pairwise_squared_distances(points, centroids)
    assert (assignments == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()


def test_initial_candidate_set_is_small_and_matches_hypercube_search():
    centroids, points = np.split(
        np.random.default_rng(0).normal(0, 32, (1064, 4)).astype(np.int64), [64]
    )
    index = SliceIndex(centroids)
    candidates = np.column_stack(
        index.candidates(points, np.full(len(points), index.initial_radius))
    )
    assert np.array_equal(
        candidates,
        np.argwhere(
            np.abs(points[:, None] - centroids).max(axis=2) <= index.initial_radius
        ),
    )
    assert len(candidates) < 5 * len(points)


def test_training_matches_lloyds_algorithm_and_reconstruction_error_is_bounded(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 6))
    vectors[::3] = vectors[0]
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, reversed(list(enumerate(vectors.tolist())))
    )
    codebooks = train_codebooks(vectors_df, parts=3, entries=100, rounds=3, scale=10)
    decoded_rows = records(
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks), "vec_id"
    )

    errors = 0
    for subspace, points in enumerate(
        np.split(np.floor(vectors * 10).astype(int), 3, axis=1)
    ):
        centroids = points[:100].copy()
        for _ in range(3):
            assignments = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        assert np.array_equal(codebooks.entries[subspace], centroids)
        assert [
            row["code"][subspace] for row in decoded_rows
        ] == pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
        errors += pairwise_squared_distances(points, centroids).min(axis=1)
    assert [row["error"] for row in decoded_rows] == errors.tolist()
    reconstruction_errors = np.linalg.norm(
        [row["embedding"] for row in decoded_rows] - vectors, axis=1
    )
    assert (reconstruction_errors <= (np.sqrt(errors) + math.sqrt(6) / 2) / 10).all()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.compressed_vectors(spark, sample_dir),
        run_reference_sql(sample_dir, "compressed_vectors"),
    )


@pytest.mark.parametrize("count", [3, 150])
def test_query_matches_reference_sql_on_ties_null_labels_and_invalid_vectors(
    spark, tmp_path, count
):
    vectors = (np.random.default_rng(2).integers(-6, 6, (count, 32)) / 512).tolist()
    invalid_vectors = [
        None,
        *(
            [invalid_value] + [0.5] * 31
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows = [
        (n, vector, n % 3 or None)
        for n, vector in enumerate([*invalid_vectors, [0.0] * 32, [1e4] * 32, *vectors])
    ]
    pq.write_table(table(VECTOR_SCHEMA, rows), tmp_path / "embeddings.parquet")
    actual = queries.compressed_vectors(spark, str(tmp_path)).toArrow()
    assert actual.num_rows == count + 2
    assert_same_rows(actual, run_reference_sql(tmp_path, "compressed_vectors"))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (5, [0.0, -0.001]),
        (6, [1.0, 1.0]),
        (6, [1.0, 1.0]),
        (None, [1.0, 0.5]),
    ]
    invalid_rows = [
        (0, None),
        (1, []),
        (2, [1.0] * 3),
        (3, [1.0] * 100_000),
        (4, [1e300, 0.0]),
    ]
    vectors_df = create_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    codebooks = train_codebooks(vectors_df, parts=2, entries=2, scale=4)
    assert codebooks.entries.tolist() == [[[0], [4]], [[-1], [3]]]
    encoded_rows = (
        encode_vectors(vectors_df, codebooks)
        .select("vec_id", "code", "error")
        .collect()
    )
    assert sorted(map(tuple, encoded_rows), key=str) == [
        *((vec_id, None, None) for vec_id in range(5)),
        (5, b"\0\0", 0),
        *[(6, b"\1\1", 1)] * 2,
        (None, b"\1\1", 1),
    ]
    empty_codebooks = train_codebooks(create_df(spark, VECTOR_SCHEMA, []))
    assert {
        row["embedding"]
        for row in records(
            decode_vectors(encode_vectors(vectors_df, empty_codebooks), empty_codebooks)
        )
    } == {None}


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(table(VECTOR_SCHEMA, []), tmp_path / "embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).collect() == []


def test_codebooks_encode_and_decode_after_save_and_load(spark, tmp_path):
    centroids = np.array([[[0], [10]], [[-20], [30]]])
    quantisation.save_codebooks(
        spark, quantisation.Codebooks(centroids, scale=10), tmp_path / "books"
    )
    loaded_codebooks = quantisation.load_codebooks(spark, tmp_path / "books")
    (row,) = records(
        decode_vectors(
            encode_vectors(
                create_df(spark, VECTOR_SCHEMA, [(1, [0.8, -1.0])]), loaded_codebooks
            ),
            loaded_codebooks,
        )
    )
    assert (row["code"], row["error"], row["embedding"]) == (
        bytes([1, 0]),
        2**2 + 10**2,
        [1.05, -1.95],
    )
    with pytest.raises(ValueError, match="lacks centre, rotation"):
        read_arrays(spark, tmp_path / "books", "centre", "rotation")


def test_encodes_only_vectors_at_or_below_norm_limit(spark):
    max_norm = 2.0**30
    codebooks = quantisation.Codebooks(np.zeros((1, 1, 2), np.int64), scale=1)
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        enumerate(
            [[-3.0, 4.0], [0.0, -max_norm], [max_norm, 1000.0], [-max_norm, -max_norm]]
        ),
    )
    assert [
        row["error"] for row in records(encode_vectors(vectors_df, codebooks), "vec_id")
    ] == [25, 2**60, None, None]
