"""Compress vectors to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors, each encoded as the index of the nearest centroid in its codebook.
Nearest-centroid search uses slicing (Nene and Nayar, 1997): a radius selects a range of sorted centroid coordinates in
every dimension, each range becomes a bitmask, and distances are computed only for the intersection of the masks.

Components are scaled to integers first. All arithmetic is then exact, so the codebooks and codes are deterministic
regardless of partitioning or task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, asc_nulls_last, col, lit, when

from ledgerloom.llm.model_files import read_arrays, write_arrays
from ledgerloom.llm.vectors import as_matrix, most_common_length, is_finite, peak

MAX_ENTRIES = 256
MASK_BITS = 64
# Capping squared norms at this value divided by the subvector count keeps sums of squared distances within 64 bits.
MAX_SQUARED_NORM = 2.0**60


class SliceIndex:
    """Exact nearest-neighbour index for one codebook, whose ``entries`` are integer centroids, one per row.

    Stores the sorted centroid coordinates for each dimension, plus a prefix bitmask of the centroids before each sorted
    position. A range query on one dimension is then the XOR of two prefix masks.
    """

    def __init__(self, entries: np.ndarray):
        self.entries, num_entries = entries, len(entries)
        order = np.argsort(entries.T, axis=1)
        self.coordinates = np.take_along_axis(entries.T, order, axis=1)
        one_hot = np.eye(
            num_entries, -(-num_entries // MASK_BITS) * MASK_BITS, dtype=bool
        )
        entry_masks = np.packbits(one_hot, axis=1, bitorder="little").view(np.uint64)
        self.prefixes = np.pad(
            np.bitwise_or.accumulate(entry_masks[order], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )
        # The distance between neighbouring centroids approximates the distance from a point to its nearest centroid.
        nearest_sq_dists = np.sort(
            np.square(entries[:, None] - entries).sum(axis=2), axis=1
        )[:, min(1, num_entries - 1)]
        self.initial_radius = int(np.sqrt(np.median(nearest_sq_dists)))

    def candidates(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (point, centroid) pairs within the point's radius in every dimension."""
        masks = np.tile(self.prefixes[0, -1], (len(points), 1))
        for coordinates, prefixes, values in zip(
            self.coordinates, self.prefixes, points.T
        ):
            low = coordinates.searchsorted(values - radii)
            high = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[high] ^ prefixes[low]
        bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little").view(bool)
        return np.divmod(np.flatnonzero(bits), bits.shape[1])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, breaking ties by lowest index.

        A candidate within the radius is closer than any centroid outside the slices. Unresolved points are retried with
        the radius set to the distance to their best candidate, or doubled if they had no candidates.
        """
        assignments, errors = np.zeros((2, len(points)), np.int64)
        pending = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        while len(pending):
            point_idx, entry_idx = self.candidates(points[pending], radii)
            diffs = points[pending[point_idx]] - self.entries[entry_idx]
            sq_dists = np.einsum("ij,ij->i", diffs, diffs)
            min_sq_dists, best_idx = np.full((2, len(pending)), np.iinfo(np.int64).max)
            np.minimum.at(min_sq_dists, point_idx, sq_dists)
            is_nearest = sq_dists == min_sq_dists[point_idx]
            np.minimum.at(best_idx, point_idx[is_nearest], entry_idx[is_nearest])
            assignments[pending], errors[pending] = best_idx, min_sq_dists
            next_radii = np.where(
                best_idx < len(self.entries),
                np.ceil(np.sqrt(min_sq_dists)).astype(np.int64),
                2 * radii + 1,
            )
            pending = pending[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return assignments, errors


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in ``entries``, indexed by (subvector, centroid, dimension) and scaled by ``scale``."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """The length of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    @cached_property
    def indexes(self) -> list[SliceIndex]:
        """The nearest-neighbour index for each codebook."""
        return [SliceIndex(entries) for entries in self.entries]

    def fits(self, vector: Column) -> Column:
        """Return whether a vector can be encoded with these codebooks."""
        return (F.size(vector) == self.length) & _is_quantisable(
            vector, len(self.entries), self.scale
        )

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return integer subvectors, nearest centroids and squared distances by (subvector, row), skipping nulls."""
        subvectors = _split_subvectors(
            vectors, self.length, len(self.entries), self.scale
        )
        assignments, errors = zip(
            *(index.nearest(points) for index, points in zip(self.indexes, subvectors))
        )
        return subvectors, np.array(assignments), np.array(errors)


def train_codebooks(
    vectors_df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train a k-means codebook for each of ``parts`` equal-length, contiguous subvectors of the ``embedding`` column.

    Each component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the vectors with the
    smallest ``vec_id`` (nulls last, ties broken by vector), so fewer than ``entries`` vectors yield smaller codebooks.
    Each iteration updates every centroid to the floored mean of its assigned subvectors; centroids of empty clusters
    are unchanged. An iteration scans all rows once and shuffles only per-centroid partial sums.

    Training uses the most common vector length divisible by ``parts``. Vectors that ``encode_vectors`` cannot encode
    are skipped; if none remain, the codebooks are empty. Rows are not deduplicated. Other columns are ignored.
    """
    if min(parts, scale, entries) < 1 or entries > MAX_ENTRIES:
        raise ValueError(
            f"parts and scale must be positive, and entries from 1 to {MAX_ENTRIES} to fit a byte"
        )
    vector = col("embedding")
    valid_df = vectors_df.select("vec_id", vector).filter(
        _is_quantisable(vector, parts, scale)
    )
    length, num_vectors = most_common_length(valid_df, vector)
    train_df = valid_df.filter(F.size(vector) == length)
    seeds = [
        row.embedding
        for row in train_df.orderBy(asc_nulls_last("vec_id"), vector).take(entries)
    ]
    codebooks = Codebooks(
        _split_subvectors(
            pa.array(seeds, pa.list_(pa.float64())), length, parts, scale
        ),
        scale,
    )
    for _ in range(rounds if num_vectors else 0):
        codebooks = _update_centroids(codebooks, train_df.select(vector))
    return codebooks


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a new directory at ``path``. Codes cannot be decoded without them."""
    write_arrays(spark, path, entries=codebooks.entries, scale=codebooks.scale)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by ``save_codebooks``."""
    entries, scale = read_arrays(spark, path, "entries", "scale")
    return Codebooks(entries, int(scale))


def encode_vectors(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode ``embedding``, adding ``code`` (one byte per subvector) and ``error`` (total squared quantisation error).

    Ties are broken by lowest centroid index. Both columns are null if the vector is null or empty, does not match the
    codebooks' vector length, has a null or non-finite component, or is large enough that its error could overflow 64
    bits (a norm above one million with the default parts and scale). Rows are encoded independently, so duplicates are
    preserved and empty input yields empty output. Existing ``code`` and ``error`` columns are overwritten.
    """

    def encode_batch(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        codes = np.zeros((len(vectors), len(codebooks.entries)), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        if is_valid.any():
            _, assignments, sq_dists = codebooks.assign(vectors)
            codes[is_valid], errors[is_valid] = assignments.T, sq_dists.sum(axis=0)
        fields = [pa.array(map(bytes, codes), pa.binary()), pa.array(errors)]
        return pa.StructArray.from_arrays(
            fields, ["code", "error"], mask=pa.array(~is_valid)
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once per struct field.
    encode_udf = arrow_udf(encode_batch, "code binary, error long").asNondeterministic()
    vector = col("embedding")
    encoded_df = vectors_df.withColumn(
        "code", encode_udf(when(codebooks.fits(vector), vector))
    )
    return encoded_df.withColumns(
        {"code": col("code")["code"], "error": col("code")["error"]}
    )


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or overwrite ``embedding`` with the vector reconstructed from ``code``. Null codes decode to null."""
    # Components were floored, so reconstruct at the midpoint of each quantisation bin.
    centroids = (codebooks.entries + 0.5) / codebooks.scale
    part_idx = np.arange(len(codebooks.entries))

    def decode_batch(codes: pa.Array) -> pa.Array:
        vectors = (
            code and centroids[part_idx, np.frombuffer(code, np.uint8)].ravel()
            for code in codes.to_pylist()
        )
        return pa.array(vectors, pa.list_(pa.float64()))

    return encoded_df.withColumn(
        "embedding", arrow_udf(decode_batch, "array<double>")("code")
    )


def _is_quantisable(vector: Column, parts: int, scale: int) -> Column:
    """Return whether a vector splits evenly into ``parts`` and has a finite norm that avoids integer overflow."""
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    size = F.size(vector)
    limit = MAX_SQUARED_NORM / parts / scale**2
    # F.aggregate is interpreted (no codegen), so evaluate it only for the few vectors that could be near the limit.
    is_small = is_finite(vector) & (F.pow(peak(vector), 2) * size <= limit / 2)
    return (size > 0) & (size % parts == 0) & (is_small | (squared_norm <= limit))


def _split_subvectors(
    vectors: pa.Array, length: int, parts: int, scale: int
) -> np.ndarray:
    """Quantise vectors to integers and reshape them to (subvector, row, dimension)."""
    quantised = np.floor(as_matrix(vectors, length) * scale).astype(np.int64)
    return np.ascontiguousarray(
        quantised.reshape(len(quantised), parts, length // parts).swapaxes(0, 1)
    )


def _update_centroids(codebooks: Codebooks, vectors_df: DataFrame) -> Codebooks:
    """Run one k-means iteration, collecting at most one row per centroid component to the driver."""
    partial_sums_df = vectors_df.mapInArrow(
        partial(_compute_centroid_sums, codebooks),
        "cell long, total long, members long",
    )
    totals_df = partial_sums_df.groupBy("cell").agg(
        F.sum(col("total").cast("decimal(38, 0)")), F.sum("members")
    )
    centroids = codebooks.entries.copy()
    for flat_idx, total, count in totals_df.collect():
        centroids.flat[flat_idx] = int(total) // count
    return replace(codebooks, entries=centroids)


def _compute_centroid_sums(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's partial sum and count for each component of every centroid with assigned subvectors."""
    totals = np.zeros_like(codebooks.entries)
    counts = np.zeros(codebooks.entries.shape[:2], np.int64)
    part_idx = np.arange(len(totals))[:, None]
    for batch in batches:
        subvectors, assignments, _ = codebooks.assign(batch["embedding"])
        np.add.at(totals, (part_idx, assignments), subvectors)
        np.add.at(counts, (part_idx, assignments), 1)
    counts = counts.repeat(totals.shape[2])
    flat_idx = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cell": flat_idx,
            "total": totals.ravel()[flat_idx],
            "members": counts[flat_idx],
        }
    )
