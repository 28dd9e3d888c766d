"""Near-duplicate vector detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``c`` are within ``epsilon = sqrt(2 - 2c)`` of each other, and
projection onto orthonormal axes never increases that distance. Sorting the vectors by grid cell on the leading
principal axes gives contiguous intervals with tight bounding boxes. Two intervals are joined by recursively joining
their subintervals, pruning pairs whose boxes are more than epsilon apart. Spark runs the recursion down to block level,
and each task continues it within its blocks. Pruning never drops a match.

If the vectors span less than epsilon on every axis, nearly all block pairs within a label must be compared. Each task
therefore handles a tile (all pairs from two block ranges), which avoids copying a block once per pair, and computes
cosine similarity only for vectors that are close in the projected space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr

from ledgerloom.llm.components import EDGE_SCHEMA, Forest, connected_components
from ledgerloom.llm.grouping import SaltedGroups, aggregate_array
from ledgerloom.llm.storage import checkpoint, materialize
from ledgerloom.llm.text import limit_batch_bytes
from ledgerloom.session import repartition_evenly

# PCA uses at most this many vector components. A lower limit can loosen the bounding boxes but never drops a match.
MAX_PCA_FEATURES = 1024
PARTS_PER_INTERVAL = 32
BOXES_PER_TASK = 100_000
# Together, these two limits bound task memory (two block ranges) regardless of vector length.
BLOCK_COMPONENTS = 1 << 18
BLOCKS_PER_RANGE = 8
LEAF_VECTORS = 1024
ROUNDING_TOLERANCE = 1e-6
VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class Grid:
    """An epsilon grid defined by orthonormal ``axes`` (one per column) and a cosine similarity threshold."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The grid cell width, which is the maximum distance between matching unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine) + ROUNDING_TOLERANCE

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project equal-length unit vectors of any dimension onto the axes."""
        shared_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :shared_dims] @ self.axes[:shared_dims]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    grid_dimensions: int = 16,
    block_size: int = 4096,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component, which breaks all ties) and ``kept`` (whether the row
    has that id). Other columns are ignored. Similarity is computed in double precision. ``grid_dimensions`` and
    ``block_size`` affect performance only.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite component. Vectors of different lengths are never linked. Identical vectors, including duplicate rows,
    are compared once and weighted by their count. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    limit_batch_bytes(vectors.sparkSession)
    df = vectors.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    # "family" (vector length and label) is the blocking key. Invalid rows use their id as "content" to avoid skew.
    df = df.selectExpr(
        "vec_id",
        "vector",
        f"CASE WHEN {VALID_VECTOR_FILTER} THEN concat(size(vector), ':', string(label)) END AS family",
    ).selectExpr(
        "*",
        "if(family IS NULL, array(vec_id), array(xxhash64(vector), xxhash64(1, vector))) AS content",
    )
    groups = SaltedGroups(df, ["family", "content"], "vec_id")
    summaries = groups.agg(
        *map(
            expr,
            ("min(vec_id) AS node", "count(*) AS copies", "first(vector) AS vector"),
        )
    )
    distinct_df = checkpoint(summaries.filter("family IS NOT NULL"))

    vector_count, max_length = distinct_df.agg(
        count("*"), F.max(F.size("vector"))
    ).first()
    # Each task emits a full moment matrix, so coalesce to give it at least one block of vectors.
    block_count = vector_count // block_size + 1
    pca_df = distinct_df.coalesce(block_count)
    grid = Grid(
        _compute_principal_axes(
            pca_df, min(max_length or 1, MAX_PCA_FEATURES), grid_dimensions
        ),
        min_cosine,
    )
    blocks = _build_grid_ordered_blocks(pca_df, grid, block_size)
    boxes = materialize(
        blocks.drop("members").repartition(block_count // BOXES_PER_TASK + 1)
    )
    task_count, blocks_per_task = (
        boxes.selectExpr("max(task) + 1", "max(number) + 1").fillna(1).first()
    )
    position_expr = f"task * {blocks_per_task} + number"
    pairs = _near_blocks(
        boxes.withColumn("position", expr(position_expr)),
        task_count * blocks_per_task - 1,
        grid,
    )
    tiles = _group_into_tiles(
        pairs, blocks.selectExpr(f"{position_expr} AS position", "family", "members")
    )
    edges = checkpoint(
        tiles.applyInArrow(
            lambda tile: _join_tile(grid, tile), f"{EDGE_SCHEMA}, n_links long"
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(edges, block_count)
    node_stats = (
        distinct_df.drop("vector")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
    )
    return (
        groups.attach(node_stats)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _compute_principal_axes(
    df: DataFrame, feature_count: int, axis_count: int
) -> np.ndarray:
    """Compute the leading principal axes from the first ``feature_count`` components of all normalised vectors."""

    def accumulate_moments(
        total: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for unit_vectors in (
            matrix
            for batch in batches
            for _, matrix in _normalise_by_length(batch["vector"])
        ):
            augmented = np.column_stack(
                [np.ones(len(unit_vectors)), unit_vectors[:, :feature_count]]
            )
            total[: augmented.shape[1], : augmented.shape[1]] += augmented.T @ augmented

    moments = aggregate_array(
        df.select("vector"), (feature_count + 1, feature_count + 1), accumulate_moments
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axis_count].copy()


def _build_grid_ordered_blocks(df: DataFrame, grid: Grid, block_size: int) -> DataFrame:
    """Sort vectors by grid cell and split them into blocks.

    Returns one row per block with ``family``, ``task``, ``number`` within the task, bounding box and ``members``.
    """

    def compute_grid_cells(vectors: pa.Array) -> pa.Array:
        cells = np.zeros((len(vectors), grid.axes.shape[1]), np.int32)
        for indices, unit_vectors in _normalise_by_length(vectors):
            cells[indices] = np.floor(grid.project(unit_vectors) / grid.epsilon)
        return pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), cells.ravel()
        )

    sort_columns = ["family", "cell", "node"]
    sorted_df = (
        df.withColumn("cell", arrow_udf(compute_grid_cells, "array<int>")("vector"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("family", "node", "copies", "vector")
    )
    member = f"struct<node long, copies long, vector {sorted_df.schema['vector'].dataType.simpleString()}>"
    schema = f"family string, task long, number long, low array<double>, high array<double>, members array<{member}>"
    return checkpoint(
        sorted_df.mapInArrow(partial(_split_into_blocks, grid, block_size), schema)
    )


def _near_blocks(boxes: DataFrame, last: int, grid: Grid) -> DataFrame:
    """Find candidate block pairs ``left <= right <= last`` by descending each family's bounding box hierarchy."""
    dimensions = range(grid.axes.shape[1])
    parent_expr = f"position DIV {PARTS_PER_INTERVAL}"
    levels = [boxes]
    while last >= PARTS_PER_INTERVAL:
        low = array(*(F.min(col("low")[axis]) for axis in dimensions)).alias("low")
        high = array(*(F.max(col("high")[axis]) for axis in dimensions)).alias("high")
        levels.append(
            levels[-1]
            .groupBy("family", expr(parent_expr).alias("position"))
            .agg(low, high)
        )
        last //= PARTS_PER_INTERVAL

    gaps = (
        f"greatest(0d, a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}])"
        for axis in dimensions
    )
    within_epsilon = (
        expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= grid.epsilon**2
    )
    pairs = boxes.selectExpr("family", "0L AS left", "0L AS right").distinct()
    for level in reversed(levels):
        for side, alias in (("left", "a"), ("right", "b")):
            children = level.selectExpr(
                "family",
                f"{parent_expr} AS {side}",
                f"(position, low, high) AS {alias}",
            )
            pairs = pairs.join(children, ["family", side])
        pairs = pairs.filter(expr("a.position <= b.position") & within_epsilon)
        pairs = pairs.selectExpr("family", "a.position AS left", "b.position AS right")
    return pairs.drop("family")


def _group_into_tiles(pairs: DataFrame, blocks: DataFrame) -> GroupedData:
    """Group the blocks referenced by ``pairs`` by range pair (``first``, ``second``), deduplicated within each tile."""
    tile_index = pairs.selectExpr(
        f"left DIV {BLOCKS_PER_RANGE} AS first",
        f"right DIV {BLOCKS_PER_RANGE} AS second",
        "explode(array(left, right)) AS position",
    ).distinct()
    # Blocks are evenly sized. Repartition explicitly, or Spark treats their wide rows as skew and over-splits the join.
    tile_index, blocks = (
        repartition_evenly(df, ["position"]) for df in (tile_index, blocks)
    )
    tile_keys = ["family", "first", "second"]
    return repartition_evenly(
        blocks.join(tile_index.hint("shuffle_hash"), "position"), tile_keys
    ).groupBy(*tile_keys)


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise equal-length vectors into matrix rows, scaling them first to avoid overflow when squaring."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalise_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, _normalise_vectors(vectors.take(indices))


def _split_into_blocks(
    grid: Grid, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_block_slices() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        """Yield batch slices keyed by family and block index within that family."""
        prev_family, offset = None, 0
        for batch in batches:
            start = 0
            for family, rows in groupby(batch["family"].to_pylist()):
                prev_family, offset, stop = (
                    family,
                    offset if family == prev_family else 0,
                    start + len(list(rows)),
                )
                capacity = min(
                    block_size,
                    math.ceil(BLOCK_COMPONENTS / len(batch["vector"][start])),
                )
                while start < stop:
                    size = min(stop - start, capacity - offset % capacity)
                    yield (family, offset // capacity), batch.slice(
                        start, size
                    ).drop_columns("family")
                    start, offset = start + size, offset + size

    partition_id = TaskContext.get().partitionId()
    for block_index, ((family, _), slices) in enumerate(
        groupby(iter_block_slices(), key=lambda item: item[0])
    ):
        members = pa.concat_arrays(
            [batch_slice.to_struct_array() for _, batch_slice in slices]
        )
        points = grid.project(_normalise_vectors(members.field("vector")))
        block_key = {
            "family": [family],
            "task": [partition_id],
            "number": [block_index],
        }
        box = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
        yield pa.record_batch(
            {
                **block_key,
                **box,
                "members": pa.ListArray.from_arrays([0, len(members)], members),
            }
        )


def _join_tile(grid: Grid, tile: pa.Table) -> pa.Table:
    """Join two block ranges, returning each matched node with its link count and the smallest node connected to it."""
    tile = tile.sort_by("position")
    blocks = tile["members"].combine_chunks()
    nodes, copies, vectors = blocks.flatten().flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy().astype(float)
    unit_vectors = _normalise_vectors(vectors)
    range_ids = np.repeat(
        tile["position"].to_numpy() // BLOCKS_PER_RANGE,
        blocks.value_lengths().to_numpy(),
    )
    side_indices = (
        np.flatnonzero(range_ids == tile[side][0].as_py())
        for side in ("first", "second")
    )
    forest = Forest()
    n_links = np.zeros(len(nodes))
    points = grid.project(unit_vectors)
    for leaf_pair in _find_candidate_leaf_pairs(points, grid.epsilon, *side_indices):
        left, right = _filter_by_distance(points, grid.epsilon, *leaf_pair)
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= grid.min_cosine) & (
            left[:, None] < right
        )
        if is_match.any():
            forest.link_matrix(nodes[left], nodes[right], is_match)
            adjacency = is_match.astype(float)
            n_links[left] += adjacency @ copies[right]
            n_links[right] += copies[left] @ adjacency
    linked_nodes, roots = forest.roots()
    n_links = n_links[np.argsort(nodes)].astype(np.int64)
    return pa.table(
        {"node": linked_nodes, "root": roots, "n_links": n_links[n_links > 0]}
    )


def _find_candidate_leaf_pairs(
    points: np.ndarray, epsilon: float, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect two intervals of ``points`` down to leaf size, pruning distant or reverse-ordered pairs."""
    left = _filter_by_bounding_box(points, epsilon, left, right)
    right = _filter_by_bounding_box(points, epsilon, right, left) if len(left) else left
    if not len(right) or left[0] >= right[-1]:
        return
    if max(len(left), len(right)) <= LEAF_VECTORS:
        yield left, right
        return
    for child_pair in product(
        *(
            np.array_split(side, 1 + (len(side) > LEAF_VECTORS))
            for side in (left, right)
        )
    ):
        yield from _find_candidate_leaf_pairs(points, epsilon, *child_pair)


def _filter_by_bounding_box(
    points: np.ndarray, epsilon: float, rows: np.ndarray, box_rows: np.ndarray
) -> np.ndarray:
    """Return the ``rows`` within epsilon of the bounding box of ``box_rows``.

    This can prune rows even when the two intervals' boxes touch.
    """
    candidates = points[rows]
    box_points = points[box_rows]
    gaps = candidates - candidates.clip(box_points.min(axis=0), box_points.max(axis=0))
    return rows[np.einsum("ij,ij->i", gaps, gaps) <= epsilon**2]


def _filter_by_distance(
    points: np.ndarray, epsilon: float, left_rows: np.ndarray, right_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of each interval that are within epsilon of a point in the other.

    One float32 matrix product computes all squared distances. The threshold allows for worst-case rounding error.
    """
    left, right = points[left_rows].astype(np.float32), points[right_rows].astype(
        np.float32
    )
    left_sq_norms, right_sq_norms = (
        np.einsum("ij,ij->i", side, side) for side in (left, right)
    )
    left = np.column_stack([-2 * left, left_sq_norms, np.ones_like(left_sq_norms)])
    right = np.column_stack([right, np.ones_like(right_sq_norms), right_sq_norms])
    threshold = epsilon**2 + 8 * left.shape[1] * float(np.finfo(np.float32).eps)
    sq_distances = left @ right.T
    has_neighbour = sq_distances.min(axis=1) <= threshold
    return (
        left_rows[has_neighbour],
        right_rows[
            sq_distances[has_neighbour].min(axis=0, initial=np.inf) <= threshold
        ],
    )
