"""Tests for Karmarkar-Karp differencing and balanced shard assignment."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.sharding import (
    assign_shards,
    karmarkar_karp,
    join_shard_manifest,
    write_shards,
)
from tests.compare import index_by_key, records
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, read_sample_rows, table


def totals(sizes, num_shards: int) -> list[int]:
    return sorted(np.bincount(karmarkar_karp(sizes, num_shards), sizes, num_shards))


def reference_shard_totals(sizes, num_shards: int) -> list[int]:
    """Return sorted shard totals from a naive Karmarkar-Karp implementation using dense k-tuples."""
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [
                left + right
                for left, right in zip(sorted(first, reverse=True), sorted(second))
            ]
        )
    return sorted(partitions[0])


def validate_and_get_shard_bytes(manifest: list[dict], texts: dict) -> list[int]:
    """Check that slots are contiguous and identical texts share a shard, then return sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for row in manifest:
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        assert (
            shard_by_text.setdefault(texts[row["doc_id"]], row["shard"]) == row["shard"]
        )
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(
        np.bincount(
            [row["shard"] for row in manifest], [row["size"] for row in manifest]
        )
    )


def test_karmarkar_karp_matches_textbook_examples():
    assert totals([8, 7, 6, 5, 4], 2) == [14, 16]
    assert totals([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert karmarkar_karp([], 3) == []


@settings(database=None, deadline=None)
@given(st.integers(), st.integers(1, 40), st.integers(1, 6))
def test_karmarkar_karp_matches_reference(seed, count, parts):
    sizes = random.Random(seed).sample(range(10**12), count)
    assert totals(sizes, parts) == reference_shard_totals(sizes, parts)


def test_query_balances_shards_by_bytes(spark, sample_dir):
    manifest = records(queries.balanced_shards(spark, sample_dir))
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    shard_sizes = validate_and_get_shard_bytes(manifest, texts)
    assert (len(manifest), len(shard_sizes)) == (len(texts), 24)
    assert shard_sizes[-1] < 1.001 * shard_sizes[0]
    assert {(row["law"], row["grown_shard"]) for row in manifest} == {("bytes", None)}


def test_query_shard_sizes_match_reference(spark, tmp_path):
    texts = ["x" * length for length in random.Random(0).sample(range(100_000), 90)]
    texts = dict(enumerate(texts + texts[:10]))
    pq.write_table(
        table(DOCUMENT_SCHEMA, texts.items()), tmp_path / "documents.parquet"
    )
    group_sizes = [
        (len(text) + 8) * count for text, count in Counter(texts.values()).items()
    ]
    assert validate_and_get_shard_bytes(
        records(queries.balanced_shards(spark, str(tmp_path))), texts
    ) == reference_shard_totals(group_sizes, 24)


def test_multilevel_merge_balances_skewed_groups_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = {
        doc_id: f"{doc_id} " + "x" * rng.randint(50, 300) for doc_id in range(3000)
    }
    texts |= dict.fromkeys(range(3000, 3300), "y" * 200) | dict.fromkeys(
        range(4000, 5500), "z" * 200
    )
    manifest_df = assign_shards(documents(spark, texts), shards=5, batch_size=40)
    *balanced_sizes, largest_size = validate_and_get_shard_bytes(
        records(manifest_df), texts
    )
    assert largest_size == 1500 * 208
    assert balanced_sizes[-1] - balanced_sizes[0] < 100

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    rerun_df = assign_shards(
        documents(session, reversed(texts.items())), shards=5, batch_size=40
    )
    assert index_by_key(rerun_df, "doc_id") == index_by_key(manifest_df, "doc_id")


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "é" * 3_000_000),
        (5, "twice"),
        (5, "twice"),
        (None, "nameless"),
    ]
    docs_df = documents(spark, rows)
    manifest_df = assign_shards(docs_df, shards=3)
    assert validate_and_get_shard_bytes(records(manifest_df), dict(rows)) == [
        32,
        34,
        6_000_008,
    ]

    write_shards(join_shard_manifest(docs_df, manifest_df), tmp_path / "shards")
    written_shards = [
        pq.read_table(shard_dir).to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard)))
        for shard in written_shards
    )
    assert Counter(
        (row["doc_id"], row["text"]) for shard in written_shards for row in shard
    ) == Counter(rows)
    assert assign_shards(documents(spark, [])).count() == 0
