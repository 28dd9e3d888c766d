"""Gradient-boosted regression trees with squared error (Friedman, 2001), one model per series.

Each series has only dozens of training rows, too few to use NumPy efficiently, so training is vectorized over a batch
of series. Each model trains on its own rows. Padding rows have zero weight and sums run in row order, so each fit is
independent of the rest of the batch.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LAGS = (1, 2, 3, 12)
MIN_SAMPLES = 18
NUM_TREES = 300
MAX_DEPTH = 3
NUM_LEAVES = 2**MAX_DEPTH
NUM_SPLITS = NUM_LEAVES - 1
LEARNING_RATE = 0.05
ROW_SAMPLE_RATE = 0.9
COLUMN_SAMPLE_RATE = 0.9
L2_REGULARISATION = 1
SEED = 42


class Forest(NamedTuple):
    """Complete binary trees in heap order, indexed by tree, series and node. Unsplit nodes send all rows left."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def empty(cls, count: int) -> "Forest":
        """Allocate a zero-filled forest for ``count`` series."""
        shape = (NUM_TREES, count, NUM_SPLITS)
        return cls(
            np.zeros(shape, dtype=int),
            np.zeros(shape),
            np.zeros((NUM_TREES, count, NUM_LEAVES)),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of all tree predictions, given one feature row per series."""
        tree, series = np.indices(self.leaves.shape[:2], sparse=True)
        node = np.zeros(self.leaves.shape[:2], dtype=int)
        for _ in range(MAX_DEPTH):
            goes_right = (
                features[series, self.columns[tree, series, node]]
                > self.thresholds[tree, series, node]
            )
            node = 2 * node + 1 + goes_right
        return np.cumsum(self.leaves[tree, series, node - NUM_SPLITS], axis=0)[-1]


def forecast(
    samples: Sequence[np.ndarray],
    drivers: Sequence[np.ndarray],
    months: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    forecast_months: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Train one model per series and forecast recursively, feeding predictions back as lag features.

    ``samples`` holds each series' flattened training rows: the target, its ``LAGS``, the month of the year and the
    drivers. During prediction, ``drivers`` are held constant and lags that fall on missing months are forward-filled.
    """
    num_columns = 2 + len(LAGS) + len(drivers[0])
    tables = [rows.reshape(-1, num_columns) for rows in samples]
    means = np.array([table[:, 0].mean() for table in tables])
    scales = np.array([np.ptp(table[:, 0]) or 1.0 for table in tables])
    features = np.full((len(tables), num_columns - 1, max(map(len, tables))), np.inf)
    targets = np.zeros((len(tables), features.shape[2]))
    for series, table in enumerate(tables):
        features[series, :, : len(table)] = table[:, 1:].T
        targets[series, : len(table)] = (table[:, 0] - means[series]) / scales[series]
    forest = _train(features, targets)

    histories = [list(observed) for observed in values]
    for step in range(max(map(len, forecast_months))):
        active_series = [
            series
            for series, periods in enumerate(forecast_months)
            if step < len(periods)
        ]
        step_features = np.zeros((len(tables), num_columns - 1))
        for series in active_series:
            month = forecast_months[series][step]
            all_months = np.concatenate([months[series], forecast_months[series]])
            lag_indices = (
                np.searchsorted(all_months, month - np.array(LAGS), side="right") - 1
            )
            step_features[series] = [
                *(histories[series][i] for i in lag_indices),
                month % 12 + 1,
                *drivers[series],
            ]
        predicted = means + scales * forest.predict(step_features)
        for series in active_series:
            histories[series].append(predicted[series])
    return [
        np.array(history[len(observed) :])
        for history, observed in zip(histories, values)
    ]


def _train(features: np.ndarray, targets: np.ndarray) -> Forest:
    """Fit the boosted trees. ``features`` is indexed by series, column and row, with ``inf`` in padding rows."""
    num_series, num_features, num_rows = features.shape
    series = np.arange(num_series)[:, None]
    is_valid = np.isfinite(features[:, 0])

    # Sort each column once. Thresholds are midpoints between adjacent distinct values; rows use flat indices.
    order = np.argsort(features, axis=2, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=2)
    next_values = np.concatenate(
        [sorted_values[:, :, 1:], np.full((num_series, num_features, 1), np.inf)],
        axis=2,
    )
    midpoints = (sorted_values + next_values) / 2
    can_split = np.ascontiguousarray((sorted_values < next_values).T, dtype=np.float32)
    rows_by_rank = np.ascontiguousarray((order + num_rows * series[:, :, None]).T)
    row_offsets = series * num_features * num_rows + np.arange(num_rows)

    row_masks = (
        np.random.default_rng([SEED, 0]).random((num_rows, NUM_TREES)).T
        < ROW_SAMPLE_RATE
    )
    column_permutations = (
        np.random.default_rng([SEED, 1])
        .random((NUM_TREES, num_features))
        .argsort(axis=1)
    )
    forest = Forest.empty(num_series)
    residuals = targets.copy()
    for tree, (columns, thresholds, leaves) in enumerate(zip(*forest)):
        is_sampled = is_valid & row_masks[tree]
        sampled_columns = np.sort(
            column_permutations[tree, : int(COLUMN_SAMPLE_RATE * num_features)]
        )
        rows = rows_by_rank.take(sampled_columns, axis=1)
        split_mask = can_split.take(sampled_columns, axis=1)
        ranked_residuals = residuals.astype(np.float32).take(rows)
        node = np.zeros((num_series, num_rows), dtype=np.int8)
        for depth in range(MAX_DEPTH):
            level = np.arange(2**depth - 1, 2 ** (depth + 1) - 1, dtype=np.int8)
            in_node = (
                np.where(is_sampled, node, -1).take(rows)[:, None]
                == level[:, None, None]
            )
            rank, column, has_gain = _find_best_splits(
                in_node, ranked_residuals, split_mask
            )
            columns[:, level] = sampled_columns[column]
            thresholds[:, level] = np.where(
                has_gain, midpoints[series, sampled_columns[column], rank], np.inf
            )
            split = series * NUM_SPLITS + node
            node = (
                2 * node
                + 1
                + (
                    features.take(row_offsets + num_rows * columns.take(split))
                    > thresholds.take(split)
                )
            )
        leaf = series * NUM_LEAVES + node - NUM_SPLITS
        sums = np.bincount(leaf.ravel(), (residuals * is_sampled).ravel(), leaves.size)
        counts = np.bincount(leaf.ravel(), is_sampled.ravel(), leaves.size)
        leaves.flat = LEARNING_RATE * sums / (counts + L2_REGULARISATION)
        residuals -= leaves.take(leaf)
    return forest


def _find_best_splits(
    in_node: np.ndarray, residuals: np.ndarray, can_split: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rank and column of the best split per series and node, and whether its gain is positive.

    ``in_node`` is indexed by rank, node, column and series; the other arguments omit the node axis. This function
    dominates training time, so arrays are updated in place.
    """
    left_stats = np.empty((len(in_node), 2, *in_node.shape[1:]), dtype=np.float32)
    sums, counts = left_stats[:, 0], left_stats[:, 1]
    counts[...] = in_node
    np.multiply(counts, residuals[:, None], out=sums)
    # Cumulative sum over ranks. Adding whole slices is several times faster than np.cumsum along the first axis.
    for previous, current in pairwise(left_stats):
        current += previous

    scores = _compute_leaf_scores(sums[-1] - sums, counts[-1] - counts)
    scores += _compute_leaf_scores(sums, counts)
    parent_scores = scores[-1].max(axis=1)
    scores *= can_split[:, None]
    column_scores = scores.max(axis=0)
    column = column_scores.argmax(axis=1)
    node, series = np.indices(column.shape, sparse=True)
    return (
        scores[:, node, column, series].argmax(axis=0).T,
        column.T,
        (column_scores.max(axis=1) > parent_scores).T,
    )


def _compute_leaf_scores(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the loss reduction for each candidate leaf. Modifies both arguments in place."""
    counts += L2_REGULARISATION
    sums *= sums
    sums /= counts
    return sums
