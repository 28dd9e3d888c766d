"""Approximate nearest neighbour search by cosine: retrieve candidates by binary code, then rerank by original vector.

No single Hamming radius suits all data, so it is chosen per query. Any vector that could beat the current k-th best
has a smaller angle to the query, and the radius is the Hamming distance that such a vector's code is unlikely to
exceed. Each query first searches the few rows that share its code prefix. When its true neighbours are close, this
gives a small radius for the full index search, which then probes only a few buckets. When there are no close
neighbours, the radius stays large and the cost approaches a brute-force scan of all codes.
"""

import math
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.binary_codes import (
    CODE_BITS,
    FLIP_PROBABILITIES,
    Hasher,
    MultiIndex,
    train_hasher,
    compute_hamming_radii,
)
from ledgerloom.llm.code_routing import TILE_KEY, assign_tiles
from ledgerloom.llm.grouping import SaltedGroups
from ledgerloom.llm.model_files import read_arrays, write_arrays
from ledgerloom.llm.storage import materialize
from ledgerloom.llm.vectors import as_matrix, most_common_length, is_finite, peak
from ledgerloom.session import repartition_evenly

HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
CELL_ROWS = 1024
QUERIES_PER_BATCH = 64
COMPONENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class VectorIndex:
    """A ``hasher``, the stored ``rows`` it encoded (``vec_id``, ``vector``, ``code``), and their count, ``size``."""

    hasher: Hasher
    rows: DataFrame
    size: int


def build_index(
    vectors: DataFrame, sample_rows: int = 5000, seed: int = 0
) -> VectorIndex:
    """Index each row's ``embedding``, training the hasher on a seeded sample of at most ``sample_rows`` rows.

    A row is skipped if its ``vec_id`` is null, or if its vector is null, empty or zero, has a null or non-finite
    component, or differs from the most common length. Rows that share an id must be exact duplicates, and count once.
    Other columns are ignored. Empty input produces an empty index.
    """
    valid = _filter_valid_vectors(vectors)
    length, size = most_common_length(valid, col("vector"))
    valid = valid.where(F.size("vector") == length)
    sample_key = xxhash64(lit(seed), "vec_id")
    # Downsample first, otherwise every task would return a full-size sample of its own.
    downsampled = valid.where(pmod(sample_key, lit(size // (2 * sample_rows) + 1)) == 0)
    sample = downsampled.orderBy(sample_key).limit(sample_rows).toArrow()["vector"]
    hasher = train_hasher(
        (
            Directions(sample, length).units()
            if len(sample)
            else np.zeros((1, length or 1))
        ),
        seed,
    )
    return VectorIndex(hasher, materialize(_with_codes(valid, hasher)), size)


def update_index(index: VectorIndex, vectors: DataFrame) -> VectorIndex:
    """Return the index with a batch of ``vectors`` upserted. Only the batch is encoded, using the existing rotation.

    Each row replaces the indexed row with the same ``vec_id``. A row with an invalid vector, such as null, deletes
    that id. An empty index is untrained, so it is built from the batch instead.
    """
    if not index.size:
        return build_index(vectors)
    unchanged = index.rows.join(
        vectors.select(col("vec_id").cast("long")), "vec_id", "left_anti"
    )
    valid = _filter_valid_vectors(vectors).where(
        F.size("vector") == len(index.hasher.centre)
    )
    rows = materialize(unchanged.unionByName(_with_codes(valid, index.hasher)))
    return VectorIndex(index.hasher, rows, rows.count())


def save_index(index: VectorIndex, folder: str) -> None:
    """Save to a ``folder`` with no existing index. The hasher is written last, so a partial write cannot be loaded."""
    index.rows.write.parquet(f"{folder}/rows")
    write_arrays(index.rows.sparkSession, f"{folder}/hasher", **asdict(index.hasher))


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index written by ``save_index``."""
    hasher = Hasher(*read_arrays(spark, f"{folder}/hasher", "centre", "rotation"))
    rows = spark.read.parquet(f"{folder}/rows")
    return VectorIndex(hasher, rows, rows.count())


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    block_rows: int = 16_384,
) -> DataFrame:
    """Find the approximate top ``k`` indexed rows by cosine similarity for each query, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine of the original
    vectors. Ties go to the smaller ``vec_id``, and a query gets fewer than ``k`` rows only if the index has no more.
    ``recall`` is the target probability that the radius covers the k-th neighbour; closer neighbours are more likely to
    be found, and 1 makes the search exact. Each task handles about ``block_rows`` indexed rows and as many queries.

    ``queries`` has the same schema and validity rules as the input to ``build_index``. Queries are deduplicated. The
    result is empty if there are no queries or the index is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    search = NeighbourSearch(index.hasher, k, compute_hamming_radii(recall))
    valid = _filter_valid_vectors(queries).where(
        F.size("vector") == len(index.hasher.centre)
    )
    encoded = materialize(_with_codes(valid.dropDuplicates(["vec_id"]), index.hasher))

    cell_hits = materialize(
        search.within(
            _cells(index, encoded.withColumn("floor", lit(-math.inf))), "cell", "piece"
        )
    )
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    thresholds = cell_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    encoded = materialize(
        search.with_radii(
            encoded.join(thresholds, "vec_id", "left").fillna({"floor": -math.inf})
        )
    )
    global_hits = search.within(
        assign_tiles(
            _prune_duplicate_vectors(index.rows, k), index.size, encoded, block_rows
        ),
        *TILE_KEY,
    )

    rank = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        cell_hits.union(global_hits)
        .selectExpr("query_id", rank, "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Count the true ``neighbours`` per ``query_id``, and how many are ``found`` by a search at the given ``recall``.

    The ground truth comes from a full-radius search, which can cost as much as brute force, so pass a sample of the
    queries. If measured recall drops after updates, the hasher should be retrained.
    """
    exact, approx = (
        find_nearest_neighbours(index, queries, k, target_recall)
        for target_recall in (1, recall)
    )
    joined = exact.join(
        approx.selectExpr("query_id", "vec_id", "true AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.groupBy("query_id").agg(
        count("*").alias("neighbours"), count("hit").alias("found")
    )


class Directions:
    """Vectors and their norms, rescaled by powers of two to avoid overflow when squaring while preserving cosines."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray, length: int):
        matrix = as_matrix(vectors, length)
        self.vectors = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))

    def units(self) -> np.ndarray:
        """Return the vectors normalised to unit length."""
        return self.vectors / self.norms[:, None]

    def cosines(
        self, idx: np.ndarray, other: "Directions", other_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine of each (``idx``, ``other_idx``) row pair. Equal pairs give bit-identical results."""
        dots = np.empty(len(idx))
        batch_size = COMPONENTS_PER_BATCH // self.vectors.shape[1] + 1
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(idx), batch_size)
        ):
            dots[batch] = np.einsum(
                "ij,ij->i",
                self.vectors.take(idx[batch], 0),
                other.vectors.take(other_idx[batch], 0),
            )
        return dots / (self.norms[idx] * other.norms[other_idx])


class CodedRows(Directions):
    """A task's indexed rows or queries, deduplicated and sorted by id."""

    def __init__(self, rows: pa.Table, length: int):
        self.ids, indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        self.codes = rows["code"].to_numpy()[indices].view(np.uint64)
        self.floors = rows["floor"].to_numpy()[indices]
        super().__init__(rows["vector"].take(indices), length)
        self.rough = self.units().astype(np.float32)

    def may_reach_floor(
        self, idx: np.ndarray, other: "CodedRows", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (``idx``, ``other_idx``) row pairs that need an exact cosine. ``idx`` must be ascending.

        The float32 error is below one rounding error per component, so no pair that meets its threshold is dropped.
        """
        cosines = np.empty(len(idx), np.float32)
        bounds = np.flatnonzero(np.diff(idx, prepend=-1, append=-1))
        for start, stop in pairwise(bounds.tolist()):
            np.dot(
                other.rough.take(other_idx[start:stop], 0),
                self.rough[idx[start]],
                out=cosines[start:stop],
            )
        return cosines >= self.floors.take(idx) - (self.rough.shape[1] + 2) * float(
            np.finfo(np.float32).eps
        )


@dataclass(frozen=True)
class NeighbourSearch:
    """The per-task top-k search. ``radii`` holds the Hamming radius for each entry of ``FLIP_PROBABILITIES``."""

    hasher: Hasher
    k: int
    radii: np.ndarray

    def with_radii(self, queries: DataFrame) -> DataFrame:
        """Add the Hamming ``radius`` expected to cover the rows that meet each query's score threshold, ``floor``."""

        def compute_radii(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            centre_dists = self._spreads(Directions(vectors, len(self.hasher.centre)))
            return pa.array(self._radii(centre_dists, thresholds.to_numpy()))

        return queries.withColumn(
            "radius", arrow_udf(compute_radii, "long")("vector", "floor")
        )

    def within(self, df: DataFrame, *keys: str) -> DataFrame:
        """Find the top hits in each group. Rows with a non-null ``floor`` (the minimum hit score) are the queries."""
        groups = repartition_evenly(df, keys).groupBy(*keys)
        return groups.applyInArrow(
            lambda group: self._search_group(group), from_arrow_schema(HIT_SCHEMA)
        )

    def _spreads(self, queries: Directions) -> np.ndarray:
        return np.linalg.norm(queries.units() - self.hasher.centre, axis=1)

    def _radii(self, centre_dists: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return self.radii[
            FLIP_PROBABILITIES.searchsorted(
                self.hasher.flip_chances(centre_dists, thresholds)
            )
        ]

    def _search_group(self, group: pa.Table) -> pa.Table:
        is_query = group["floor"].is_valid()
        length = len(self.hasher.centre)
        queries = CodedRows(group.filter(is_query), length)
        rows = CodedRows(group.filter(pc.invert(is_query)), length)
        tables = MultiIndex(rows.codes)
        centre_dists = self._spreads(queries)
        batches = np.array_split(
            np.arange(len(queries.ids)), len(queries.ids) // QUERIES_PER_BATCH + 1
        )
        return pa.Table.from_batches(
            [
                self._hits(queries, batch, centre_dists, rows, tables)
                for batch in batches
            ],
            HIT_SCHEMA,
        )

    def _hits(
        self,
        queries: CodedRows,
        active: np.ndarray,
        centre_dists: np.ndarray,
        rows: CodedRows,
        tables: MultiIndex,
    ) -> pa.RecordBatch:
        """Probe at increasing distances until each ``active`` query has covered its radius, which hits may shrink."""
        hit_queries = np.empty(0, int)
        hit_rows = np.empty(0, int)
        hit_scores = np.empty(0)
        for step in range(CODE_BITS + 1):
            radii = self._radii(centre_dists[active], queries.floors[active])
            active = active[radii >= step]
            radii = radii[radii >= step]
            if not len(active):
                break
            query_idx, row_idx = tables.probe(queries.codes[active], radii, step)
            is_candidate = queries.may_reach_floor(
                query_idx := active.take(query_idx), rows, row_idx
            )
            query_idx = query_idx[is_candidate]
            row_idx = row_idx[is_candidate]
            cosines = queries.cosines(query_idx, rows, row_idx)
            is_hit = (cosines >= queries.floors[query_idx]) & (
                queries.ids[query_idx] != rows.ids[row_idx]
            )
            hit_queries = np.append(hit_queries, query_idx[is_hit])
            hit_rows = np.append(hit_rows, row_idx[is_hit])
            hit_scores = np.append(hit_scores, cosines[is_hit])
            order = np.lexsort((hit_rows, -hit_scores, hit_queries))
            ranks = np.arange(len(order)) - hit_queries[order].searchsorted(
                hit_queries[order]
            )
            kth = order[ranks == self.k - 1]
            top_k = order[ranks < self.k]
            queries.floors[hit_queries[kth]] = hit_scores[kth]
            hit_queries = hit_queries[top_k]
            hit_rows = hit_rows[top_k]
            hit_scores = hit_scores[top_k]
        return pa.record_batch(
            [queries.ids[hit_queries], rows.ids[hit_rows], hit_scores],
            schema=HIT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    return df.where(
        col("vec_id").isNotNull() & is_finite(col("vector")) & (peak(col("vector")) > 0)
    )


def _with_codes(df: DataFrame, hasher: Hasher) -> DataFrame:
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.array(
            hasher.codes(Directions(vectors, len(hasher.centre)).units()).view(np.int64)
        )

    return df.withColumn("code", arrow_udf(encode, "long")("vector"))


def _cells(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Assign rows and queries to a ``cell`` by code prefix, salting oversized cells into evenly sized ``piece``s."""
    cell = col("code").bitwiseAND((1 << (index.size // CELL_ROWS).bit_length()) - 1)
    combined = index.rows.unionByName(queries, allowMissingColumns=True).withColumn(
        "cell", cell
    )
    cells = SaltedGroups(combined, ["cell"], "vec_id")
    oversized = cells.agg(ceil(count("*") / (2 * CELL_ROWS)).alias("pieces")).where(
        "pieces > 1"
    )
    return cells.attach(oversized).withColumn(
        "piece", expr("pmod(xxhash64(vec_id), coalesce(pieces, 1))")
    )


def _prune_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Duplicates tie on score, so the rest can never be returned.

    Spark also applies the filter before the shuffle, so heavily duplicated vectors do not cause skew.
    """
    rank = "dense_rank() OVER (PARTITION BY xxhash64(vector), xxhash64(1, vector) ORDER BY vec_id)"
    return df.withColumn("place", expr(rank)).where(col("place") <= k + 1).drop("place")
