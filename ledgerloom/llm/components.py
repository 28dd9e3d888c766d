"""Connected components over an edge list, used to cluster near duplicates.

Two steps alternate until every component is a star centred on its smallest node: merging the edges within each
partition, and the "large star" step of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from ledgerloom.llm.grouping import SaltedGroups
from ledgerloom.llm.storage import materialize

EDGE_SCHEMA = "node long, root long"
PENDING_LINKS = 1 << 19


def merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]`` and return the new ``root``, the smallest index in each node's component."""
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        root = root.copy()
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


class Forest:
    """A per-task union-find that compacts to one edge per node, so dense clusters are never emitted as all pairs."""

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._pending = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each ``left[i]`` and ``right[i]``."""
        self._links.append(np.stack([left, right]))
        self._pending += len(left)
        if self._pending > max(PENDING_LINKS, self._links[0].shape[1]):
            self._links, self._pending = [np.stack(self.roots())], 0

    def link_matrix(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Connect ``left[i]`` to ``right[j]`` wherever ``adjacency[i, j]`` is true, without enumerating all pairs.

        Rows that share a first neighbour use it as a hub, so those rows and their neighbours need only one edge each.
        """
        rows = np.flatnonzero(adjacency.any(axis=1))
        hubs = adjacency[rows].argmax(axis=1)
        for hub in np.unique(hubs):
            hub_rows = rows[hubs == hub]
            members = np.concatenate(
                [left[hub_rows], right[adjacency[hub_rows].any(axis=0)]]
            )
            self.link(members, np.full(len(members), right[hub]))

    def roots(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted nodes and, for each, the smallest node in its component."""
        nodes, endpoints = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        return (
            nodes,
            nodes[merge_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))],
        )

    def to_batch(self) -> pa.RecordBatch:
        """Return a record batch with one ``(node, root)`` edge per non-root node."""
        nodes, roots = self.roots()
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def connected_components(links: DataFrame, max_files: int) -> DataFrame:
    """Map each node to the smallest node in its component, given edges as the long columns ``node`` and ``root``.

    Root nodes are omitted from the result. The edge count never grows, and the edges are materialised in at most
    ``max_files`` files per iteration.
    """
    links = links.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        links = materialize(
            links.repartition("node")
            .coalesce(max_files)
            .mapInArrow(_merge_edges, EDGE_SCHEMA)
        )
        symmetric_edges = links.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        neighbourhoods = SaltedGroups(symmetric_edges, ["node"], "neighbour")
        node_stats = neighbourhoods.agg(
            F.min("neighbour").alias("lowest"), count("*").alias("degree")
        )
        unconverged = node_stats.filter("lowest < node AND degree > 1")
        if unconverged.isEmpty():
            return links
        links = (
            neighbourhoods.attach(unconverged)
            .filter("neighbour > node")
            .select(
                col("neighbour").alias("node"), coalesce("lowest", "node").alias("root")
            )
        )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        forest.link(batch["node"].to_numpy(), batch["root"].to_numpy())
    yield forest.to_batch()
