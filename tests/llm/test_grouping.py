"""Tests for the shared grouping helpers, connected components and atomic file writes."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from ledgerloom.llm import components
from ledgerloom.llm.grouping import SaltedGroups, aggregate_array, with_offsets
from ledgerloom.llm.storage import create_folder, publishing
from tests.compare import records
from tests.llm.corpus import reference_connected_components


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session without automatic broadcast joins or partition coalescing, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_salting_attaches_aggregates_and_spreads_hot_key_across_partitions(cluster):
    groups = SaltedGroups(
        cluster.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key"),
        ["key"],
        "id",
    )
    rows = records(
        groups.attach(groups.agg(count("*").alias("rows"))).withColumn(
            "task", spark_partition_id()
        )
    )
    assert {row["id"]: row["rows"] for row in rows} == {
        row_id: 1 if row_id % 2 else 3000 for row_id in range(6000)
    }
    assert np.bincount([row["task"] for row in rows if row["key"] == 0]).max() < 1600


def test_offsets_are_running_totals_in_hash_order_including_null_keys(cluster):
    df = cluster.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "xxhash64(id DIV 2) AS lot"
    )
    actual = records(
        with_offsets(df, "key", ["lot", "id"], col("id"), "offset"), "lot", "id"
    )
    for key in (None, 1, 2):
        ids, offsets = zip(
            *((row["id"], row["offset"]) for row in actual if row["key"] == key)
        )
        assert list(offsets) == [0, *accumulate(ids)][:-1]


def test_aggregate_array_sums_across_partitions(cluster):
    def add_counts(acc, batches):
        for batch in batches:
            np.add.at(
                acc, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() % 3001), 1
            )

    expected = np.zeros((2, 3001))
    np.add.at(expected, (np.arange(9000) % 2, np.arange(9000) % 3001), 1)
    assert np.array_equal(
        aggregate_array(cluster.range(9000), expected.shape, add_counts), expected
    )
    assert not aggregate_array(cluster.range(0), expected.shape, add_counts).any()


def test_connected_components_handles_long_chains_and_stars_across_partitions(cluster):
    rng = random.Random(1)
    shuffled = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((node, node + 1) for node in range(-400, -100)),
    ]
    edges += [(2000, node) for node in range(1000, 1300)] + [
        (5000, 5000),
        (7, 8),
        (8, 7),
    ]
    actual = dict(
        components.connected_components(
            cluster.createDataFrame(edges, components.EDGE_SCHEMA), 8
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_forest_preserves_components_when_compacting_edges(monkeypatch):
    monkeypatch.setattr(components, "PENDING_LINKS", 10)
    edge_batches = np.random.default_rng(1).integers(0, 400, (40, 2, 6))
    forest = components.Forest()
    for left, right in edge_batches:
        forest.link(left, right)
    edges = edge_batches.transpose(0, 2, 1).reshape(-1, 2).tolist()
    assert dict(zip(*forest.roots())) == reference_connected_components(
        edge_batches.ravel().tolist(), edges
    )


def test_file_write_is_atomic_and_non_empty_folder_is_rejected(spark, tmp_path):
    folder = create_folder(spark, f"file://{tmp_path}/new")
    with pytest.raises(InterruptedError), publishing(f"{folder}/data") as file:
        file.write(b"half")
        raise InterruptedError("made-up loss of the executor")
    assert not (tmp_path / "new" / "data").exists()
    with publishing(f"{folder}/data") as file:
        file.write(b"whole")
    assert (tmp_path / "new" / "data").read_bytes() == b"whole"
    with pytest.raises(FileExistsError):
        create_folder(spark, folder)
