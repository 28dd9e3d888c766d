"""Tests for the epsilon grid order join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from ledgerloom.llm import embeddings, queries
from ledgerloom.llm.embeddings import find_near_duplicate_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    VECTOR_SCHEMA,
    run_reference_sql,
    create_df,
    reference_connected_components,
)


def brute_force_clusters(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir),
        run_reference_sql(sample_dir, "embedding_duplicates"),
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_size"),
    [(3, 0.998, 16), (3, 0.998, 4096), (40, 0.98, 300)],
)
def test_links_and_components_match_brute_force(
    spark, dimensions, min_cosine, block_size
):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(1200, dimensions))
    clustered = scattered[rng.integers(0, 4, 500)] + rng.normal(
        scale=0.14, size=(500, dimensions)
    )
    vectors = rng.permutation(
        np.vstack(
            [scattered, clustered, clustered[:50], clustered[:50], 3 * scattered[:50]]
        )
    )
    labels = rng.integers(0, 2, len(vectors))
    df = create_df(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    actual = find_near_duplicate_vectors(df, min_cosine, block_size=block_size)
    assert sorted(map(tuple, actual.collect())) == brute_force_clusters(
        vectors, labels, min_cosine
    )


def test_distant_block_pairs_are_pruned(spark, monkeypatch):
    near_blocks, pairs = embeddings._near_blocks, []
    monkeypatch.setattr(
        embeddings,
        "_near_blocks",
        lambda *args: pairs.append(near_blocks(*args)) or pairs[0],
    )
    arc = [(n, [np.cos(n / 2000), np.sin(n / 2000)], 0) for n in range(4000)]
    actual = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, arc), np.cos(2.5 / 2000), block_size=40
    )
    assert actual.selectExpr("max(n_links)", "max(component_id)").first() == (4, 0)
    assert pairs[0].count() < 100 * 101 / 2 / 10


def test_float32_prefilter_keeps_pairs_at_threshold(spark):
    threshold_angle = np.arccos(0.99999)
    starts = np.arange(200) / 40
    steps = np.where(
        np.arange(200) % 2, threshold_angle * (1 + 1e-8), threshold_angle * (1 - 1e-8)
    )
    angles = np.column_stack([starts, starts + steps]).ravel().tolist()
    df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(n, [np.cos(angle), np.sin(angle)], 0) for n, angle in enumerate(angles)],
    )
    linked = find_near_duplicate_vectors(df, 0.99999).filter("n_links > 0").collect()
    assert sorted(row.vec_id for row in linked) == [n for n in range(400) if n % 4 < 2]


def test_block_is_shuffled_once_per_range_instead_of_per_pair(spark):
    num_blocks = 3 * embeddings.BLOCKS_PER_RANGE
    pairs = spark.range(num_blocks).selectExpr(
        "id AS left", f"explode(sequence(id, {num_blocks - 1})) AS right"
    )
    tiles = embeddings._group_into_tiles(
        pairs, spark.range(num_blocks).selectExpr("id AS position", "'' AS family")
    )
    assert tiles.count().selectExpr("sum(count)", "max(count)").first() == (
        3 * num_blocks,
        num_blocks * 2 // 3,
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, start=100)
    ]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        (3, [1.0, 0.0, 0.0], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(4, [1e300, 0.0], 0), (5, [1e-300, 0.0], 0), (5, [1e-300, 0.0], 0)]
    rows += [(6, [1.0] * 5000, 0), (7, [2.0] * 5000, 0)]
    linked = [
        (4, 2, 4, True),
        (5, 2, 4, False),
        (5, 2, 4, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    actual = find_near_duplicate_vectors(
        create_df(spark, VECTOR_SCHEMA, rows)
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(singletons + linked, key=str)
    assert find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, [])).count() == 0
