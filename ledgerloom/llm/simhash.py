"""Detect near-duplicate documents with SimHash, pruning candidates by the pigeonring principle.

Each fingerprint is split into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there is
a segment from which every chain of ``n`` consecutive segments contains at most ``n * d / (d + 1)`` of those bits (Qin
and Xiao, "Pigeonring", 2018). The chain's prefix forms the shuffle key, and the rest prunes candidates within a bucket.

Large near-duplicate groups cause bucket skew, and an all-pairs comparison would mostly produce redundant edges. Skewed
buckets therefore get a sorted-neighbourhood pass first, which connects most of the group. Only the outliers left
outside the bucket's largest component are then compared against the whole bucket. No connections are missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    when,
)

from ledgerloom.llm.components import (
    EDGE_SCHEMA,
    Forest,
    connected_components,
    merge_components,
)
from ledgerloom.llm.grouping import SaltedGroups
from ledgerloom.llm.storage import checkpoint, partition_count, materialize
from ledgerloom.llm.text import limit_batch_bytes
from ledgerloom.session import repartition_evenly

BITS = 64
HASH_SEED = 42
# The key length is chosen so that a bucket holds at most roughly this many unrelated fingerprints.
EXPECTED_BUCKET_SIZE = 64
BUCKET_KEY = ["start", "bucket"]
# Window size for skewed buckets: each fingerprint is first compared with this many successors in sort order.
SORTED_NEIGHBOURS = 64
# Outliers are compared with a skewed bucket in chunks of this many blocks. Larger chunks reduce shuffle replication.
BLOCKS_PER_SHARE = 16


@dataclass(frozen=True)
class SegmentMasks:
    """Bitmasks for the segments of a fingerprint, given a maximum Hamming distance."""

    max_distance: int

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def halves(self, start: int) -> list[int]:
        """Return the masks for both halves of each segment, in ring order from segment ``start``."""
        bounds = [BITS * half // (2 * self.size) for half in range(2 * self.size + 1)]
        masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
        return masks[2 * start :] + masks[: 2 * start]

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return (mask, distance threshold) for each chain from ``start``. The last is the full Hamming check."""
        masks = list(accumulate(self.halves(start)))[1::2]
        return [
            (mask, length * self.max_distance // self.size)
            for length, mask in enumerate(masks, 1)
        ]

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return masks such that two fingerprints within every chain threshold up to ``length`` match on at least one.

        Each differing bit excludes one half-segment, and the thresholds require the n-th differing bit to be at least
        n segments after ``start``.
        """
        halves = self.halves(start)[: 2 * length]
        return [
            sum(halves) - sum(halves[half] for half in excluded)
            for excluded in combinations(range(2 * length), length - 1)
            if all(half >= 2 * n for n, half in enumerate(excluded, 1))
        ]

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length that limits random collisions to ``EXPECTED_BUCKET_SIZE`` per bucket."""
        for length in range(1, self.size):
            if (
                num_fingerprints
                <= EXPECTED_BUCKET_SIZE << self.key_masks(0, length)[0].bit_count()
            ):
                return length
        return self.size


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles. Text shorter than a shingle counts as one shingle; text that is null or has no words yields 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def simhash_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (see ``simhash``) and ``component_id``, the smallest id
    in the component, so labels are deterministic. Other columns are ignored. Buckets with more than ``block_size``
    fingerprints are treated as skewed, which affects only performance.

    Texts that are null or have no words share fingerprint zero and therefore one component. Texts are never truncated.
    Duplicate rows get the same result. Rows with a null id get a null component. Empty input yields empty output.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    limit_batch_bytes(docs_df.sparkSession)
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint(
        docs_df.select(col("doc_id").cast("long"), fingerprint)
    )
    return group_fingerprints(fingerprints_df, max_distance, block_size)


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 4,
    block_size: int = 1024,
    key_length: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to materialised ``doc_id`` and ``fingerprint`` rows, as described in ``simhash_groups``.

    ``key_length`` is the number of segments used to build a shuffle key. Longer chains give smaller buckets but more
    keys per fingerprint, without changing the result. The default is derived from the distinct fingerprint count.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    ring = SegmentMasks(max_distance)
    num_partitions = partition_count(fingerprints_df)
    fingerprint_groups = SaltedGroups(
        fingerprints_df.select("doc_id", "fingerprint"), ["fingerprint"], "doc_id"
    )
    distinct_df = checkpoint(
        fingerprint_groups.agg(F.min("doc_id").alias("node"))
        .dropna()
        .coalesce(num_partitions)
    )
    entries = _bucket_entries(
        distinct_df, ring, key_length or ring.key_length(distinct_df.count())
    )
    roots_df = _find_component_roots(entries, ring, block_size, num_partitions)
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "node"))
    grouped_df = fingerprint_groups.attach(distinct_df.join(roots_df, "node", "left"))
    return grouped_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _bucket_entries(
    distinct_df: DataFrame, ring: SegmentMasks, key_length: int
) -> DataFrame:
    """Explode each fingerprint into one row per bucket key: the chain's start segment and a hash of the masked bits."""
    key_exprs = [
        f"named_struct('start', {start}, 'bucket', xxhash64({signed_mask}L, fingerprint & {signed_mask}L))"
        for start in range(ring.size)
        for signed_mask in np.array(ring.key_masks(start, key_length), np.uint64).view(
            np.int64
        )
    ]
    return distinct_df.selectExpr(
        "fingerprint", "node", f"inline(array({', '.join(key_exprs)}))"
    )


def _find_component_roots(
    entries: DataFrame, ring: SegmentMasks, block_size: int, num_partitions: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component of near-duplicate fingerprints."""
    buckets = SaltedGroups(entries, BUCKET_KEY, "fingerprint")
    skewed_keys_df = materialize(
        buckets.agg((count("*") > block_size).alias("crowded"))
        .filter("crowded")
        .coalesce(num_partitions)
    )
    entries = buckets.attach(skewed_keys_df)
    # Only skewed buckets span partitions. Rotate the bits by a per-bucket amount so the sorted neighbours vary.
    rotation_expr = "shiftleft(fingerprint, int(bucket & 63)) | shiftrightunsigned(fingerprint, 64 - int(bucket & 63))"
    sorted_df = (
        entries.withColumn("order", expr(f"if(crowded, {rotation_expr}, 0)"))
        .repartitionByRange(*BUCKET_KEY, "order")
        .sortWithinPartitions(*BUCKET_KEY, "order")
        .selectExpr(
            *BUCKET_KEY,
            "fingerprint",
            "node",
            f"if(crowded, {SORTED_NEIGHBOURS}, {block_size}) AS reach",
        )
    )
    roots_df = connected_components(
        sorted_df.mapInArrow(partial(_link_neighbours, ring), EDGE_SCHEMA),
        num_partitions,
    )
    if skewed_keys_df.isEmpty():
        return roots_df
    skewed_df = entries.filter("crowded").join(roots_df, "node", "left")
    skewed_df = materialize(
        skewed_df.selectExpr(
            *BUCKET_KEY, "fingerprint", "coalesce(root, node) AS node"
        ).coalesce(num_partitions)
    )
    outlier_edges_df = _build_comparison_tiles(
        skewed_df, block_size * BLOCKS_PER_SHARE
    ).mapInArrow(partial(_link_tiles, ring), EDGE_SCHEMA)
    return connected_components(roots_df.union(outlier_edges_df), num_partitions)


def _build_comparison_tiles(skewed_df: DataFrame, share_size: int) -> DataFrame:
    """Build bounded chunk pairs that compare each bucket's outliers (``strays``) with all its entries (``others``).

    Fingerprints already known to be connected share a ``node``. Outliers are those outside the bucket's largest
    component (``core``).
    """
    largest_components_df = (
        skewed_df.groupBy(*BUCKET_KEY, "node")
        .count()
        .groupBy(*BUCKET_KEY)
        .agg(expr("max((count, node)) AS core"))
    )
    buckets = SaltedGroups(skewed_df, BUCKET_KEY, "fingerprint")
    outlier_chunks_expr = f"ceil((size - core.count) / {share_size})"
    core_chunks_expr = f"ceil(core.count / {share_size})"
    chunk_id_expr = "if(stray, pmod(hash(fingerprint), stray_shares), stray_shares + pmod(hash(fingerprint), core_shares))"
    tiled_df = (
        buckets.attach(
            buckets.agg(count("*").alias("size")).join(
                largest_components_df, BUCKET_KEY
            )
        )
        .filter("size > core.count")
        .selectExpr(
            "*",
            f"{outlier_chunks_expr} AS stray_shares",
            f"{core_chunks_expr} AS core_shares",
        )
        .selectExpr("*", "node != core.node AS stray", f"{chunk_id_expr} AS share")
        .selectExpr(
            "*",
            "explode(sequence(0L, stray_shares + if(stray, core_shares, 0) - 1)) AS partner",
        )
        .withColumns(
            {"low": least("share", "partner"), "high": greatest("share", "partner")}
        )
    )
    tile_key = [*BUCKET_KEY, "low", "high"]
    agg_exprs = (
        expr(
            f"collect_list((fingerprint, node)) FILTER (WHERE share = {chunk_col}) AS {alias}"
        )
        for alias, chunk_col in (("strays", "low"), ("others", "high"))
    )
    return (
        repartition_evenly(tiled_df, tile_key)
        .groupBy(*tile_key)
        .agg(*agg_exprs)
        .select("start", "strays", "others")
    )


def _link_neighbours(
    ring: SegmentMasks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each entry to its matches among the next ``reach`` entries in its bucket, including across batches."""
    forest, carryover = Forest(), []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        for start in pc.unique(batch["start"]).to_pylist():
            entries = batch.filter(pc.equal(batch["start"], start)).drop_columns(
                "start"
            )
            buckets, fingerprints, nodes, max_window = (
                column.to_numpy() for column in entries
            )
            window_sizes = np.minimum(
                np.searchsorted(buckets, buckets, "right")
                - np.arange(len(buckets))
                - 1,
                max_window,
            )
            roots = nodes[
                _label_components(
                    fingerprints.view(np.uint64), window_sizes, ring.chains(start)
                )
            ]
            forest.link(nodes[nodes != roots], roots[nodes != roots])
        tail = batch[-batch["reach"][-1].as_py() :]
        carryover = [tail.filter(pc.equal(tail["bucket"], tail["bucket"][-1]))]
    yield forest.to_batch()


def _label_components(
    fingerprints: np.ndarray, window_sizes: np.ndarray, chains: list[tuple[int, int]]
) -> np.ndarray:
    """Label each fingerprint with its component's lowest index, comparing ``i`` with the next ``window_sizes[i]``."""
    active = roots = np.arange(len(fingerprints))
    for offset in range(1, window_sizes.max() + 1):
        active = active[window_sizes[active] >= offset]
        matches = active[
            _filter_by_distance(
                fingerprints[active] ^ fingerprints[active + offset], chains
            )
        ]
        roots = merge_components(roots, matches, matches + offset)
    return roots


def _link_tiles(
    ring: SegmentMasks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link outliers to their matches, using one forest per task so retries emit the same edges for any row order."""
    forest = Forest()
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        chains = ring.chains(tile["start"].as_py())
        fingerprints, nodes = (
            field.to_numpy() for field in tile["others"].values.flatten()
        )
        for outlier in tile["strays"].as_py():
            matches = nodes[
                _filter_by_distance(
                    (fingerprints ^ outlier["fingerprint"]).view(np.uint64), chains
                )
            ]
            if len(matches := np.unique(matches[matches != outlier["node"]])):
                forest.link(matches, np.full(len(matches), outlier["node"]))
    yield forest.to_batch()


def _filter_by_distance(
    xor_diffs: np.ndarray, chains: list[tuple[int, int]]
) -> np.ndarray:
    """Return the indices of ``xor_diffs`` within every chain threshold. The bucket key already enforces the first."""
    candidates = np.arange(len(xor_diffs))
    for mask, threshold in chains[1:] or chains:
        match_idx = np.flatnonzero(
            np.bitwise_count(xor_diffs & np.uint64(mask)) <= threshold
        )
        candidates = candidates[match_idx]
        xor_diffs = xor_diffs[match_idx]
    return candidates
