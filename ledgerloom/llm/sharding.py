"""Balance shards by byte size without splitting groups, using Karmarkar-Karp differencing (1982).

The algorithm is sequential, so it is applied hierarchically. Each batch of groups is partitioned into one balanced bin
per shard, and those bins become the next level's items. A few batches from each level are reserved for the final pass,
which uses their smaller items to correct the imbalance from coarse bins and oversized groups.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from ledgerloom.functions.formulas import identifier
from ledgerloom.llm.grouping import SaltedGroups, with_offsets
from ledgerloom.llm.storage import checkpoint, partition_count

ROW_OVERHEAD_BYTES = 8
CHANGE_BATCHES = 2


def assign_shards(
    docs_df: DataFrame,
    shards: int = 24,
    group_key: Column | None = None,
    batch_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Assign each document to one of ``shards`` size-balanced shards, co-locating rows with the same ``group_key``.

    The default key is the text. A group above the target shard size gets its own shard, and the rest remain balanced.
    Returns a manifest with one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the full text plus 8),
    ``text_crc32``, ``shard`` and ``slot``, the zero-based position within the shard in an order randomised by ``seed``.
    Other columns are ignored. Each task processes at most a small multiple of ``batch_size`` groups per tree level.

    Ties are broken by hash, so the result does not depend on row order or partitioning. Null texts have zero length
    and checksum 0, and all nulls form one group. Duplicate rows and rows with a null id each get their own slot.
    Empty input yields empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    group_key = col("text") if group_key is None else group_key
    # Hash collisions are harmless: colliding groups are assigned to the same shard.
    metadata_df = docs_df.select(
        "doc_id",
        (octet_length(_text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        xxhash64(group_key).alias("item"),
        xxhash64(lit(seed), "doc_id").alias("lot"),
    )
    metadata_df = checkpoint(metadata_df)
    groups = SaltedGroups(metadata_df, ["item"], "lot")
    num_partitions = partition_count(metadata_df)
    group_sizes_df = checkpoint(
        groups.agg(F.sum("size").alias("bytes")).coalesce(num_partitions)
    )
    assigned_df = groups.attach(
        group_sizes_df.join(
            _balance_shards(group_sizes_df, shards, max(batch_size, 8 * shards)), "item"
        )
    )
    manifest_df = with_offsets(
        checkpoint(assigned_df.coalesce(num_partitions)),
        "shard",
        ["lot", "doc_id", "item"],
        lit(1),
        "slot",
    )
    return manifest_df.select("doc_id", "size", "text_crc32", "shard", "slot")


def join_shard_manifest(docs_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Join document columns onto the manifest, one row per manifest row. Manifest columns take precedence on conflict.

    The join key combines id and checksum, so rows with null or duplicate ids still match the correct text.
    """
    doc_columns = [
        name for name in docs_df.columns if name.lower() not in manifest_df.columns
    ]
    join_key = concat_ws(":", "doc_id", crc32(_text_bytes())).alias("identity")
    doc_struct = struct(*(col(identifier(name)) for name in doc_columns)).alias(
        "document"
    )
    # Deduplicate and join on the same key so the texts are shuffled only once.
    deduplicated_df = docs_df.select(join_key, doc_struct).dropDuplicates(["identity"])
    joined_df = manifest_df.withColumn(
        "identity", concat_ws(":", "doc_id", "text_crc32")
    ).join(deduplicated_df, "identity")
    return joined_df.select(*manifest_df.columns, "document.*")


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new ``output_dir`` as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in filename order yields rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(str(output_dir))


def karmarkar_karp(sizes: Sequence[int], num_bins: int) -> list[int]:
    """Return a zero-based bin index for each size, such that the bin totals are approximately equal.

    Each size starts as its own partial partition. The two partitions with the largest spread are repeatedly merged,
    pairing the largest subset of one with the smallest of the other, until one remains. A partition stores only its
    non-empty subsets, as (total, representative item) pairs in descending order.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for position in range(num_bins - len(second), len(first)):
            (total, root), (child_total, child) = first[position], second.pop()
            first[position] = (total + child_total, root)
            merges.append((child, root))
        subsets = sorted(first + second, reverse=True)
        min_total = subsets[-1][0] if len(subsets) == num_bins else 0
        heapq.heappush(heap, (min_total - subsets[0][0], tiebreaker, subsets))
    bin_by_item = {
        root: bin_idx
        for _, _, subsets in heap
        for bin_idx, (_, root) in enumerate(subsets)
    }
    for child, root in reversed(merges):
        bin_by_item[child] = bin_by_item[root]
    return [bin_by_item[item] for item in range(len(sizes))]


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _balance_shards(
    group_sizes_df: DataFrame, shards: int, batch_size: int
) -> DataFrame:
    """Assign each ``item`` to a ``shard``, balancing total ``bytes`` across shards."""
    items_df = group_sizes_df.selectExpr("0 AS level", "item", "bytes")
    num_items = group_sizes_df.count()
    reserved_dfs, level_dfs = [], []
    while (num_batches := math.ceil(num_items / batch_size)) > CHANGE_BATCHES + 1:
        batched_df = items_df.withColumn(
            "batch", pmod(xxhash64("item"), lit(num_batches))
        )
        reserved_dfs.append(
            batched_df.filter(col("batch") < CHANGE_BATCHES).drop("batch")
        )
        binned_df = _partition_batches(
            batched_df.filter(col("batch") >= CHANGE_BATCHES), num_batches, shards
        )
        level_dfs.append(
            binned_df.selectExpr("item", "bytes", f"batch * {shards} + part AS bundle")
        )
        bin_sizes_df = (
            level_dfs[-1].groupBy("bundle").agg(F.sum("bytes").alias("bytes"))
        )
        items_df = bin_sizes_df.selectExpr(
            f"{len(level_dfs)} AS level", "bundle AS item", "bytes"
        )
        num_items = (num_batches - CHANGE_BATCHES) * shards

    root_df = _partition_batches(
        reduce(DataFrame.unionByName, reserved_dfs, items_df).selectExpr(
            "*", "0L AS batch"
        ),
        1,
        shards,
    )
    assigned_df = root_df.filter(col("level") == len(level_dfs)).selectExpr(
        "item", "part AS shard"
    )
    for level, binned_df in reversed(list(enumerate(level_dfs))):
        inherited_df = binned_df.join(
            assigned_df.withColumnRenamed("item", "bundle"), "bundle"
        ).select("item", "shard")
        assigned_df = (
            root_df.filter(col("level") == level)
            .selectExpr("item", "part AS shard")
            .unionByName(inherited_df)
        )
    return assigned_df


def _partition_batches(
    items_df: DataFrame, num_batches: int, num_bins: int
) -> DataFrame:
    """Add ``part``, each item's bin index within its ``batch``. The input has at most ``num_batches`` batches."""

    def assign_bins(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("level", "ascending"), ("item", "ascending")])
        return batch.append_column(
            "part",
            pa.array(karmarkar_karp(batch["bytes"].to_pylist(), num_bins), pa.int32()),
        )

    schema = "level int, item long, bytes long, batch long, part int"
    return checkpoint(
        items_df.groupBy("batch")
        .applyInArrow(assign_bins, schema)
        .coalesce(num_batches)
    )
