"""Binary hashing of unit vectors and exact Hamming radius search over the resulting codes.

Each code stores the sign bits of a vector after a rotation learned by iterative quantisation (ITQ; Gong and Lazebnik,
2011). Search uses multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

CODE_BITS = 64
ROTATION_ITERATIONS = 20
SUBSTRING_BITS = (4, 16)
FLIP_PROBABILITIES = np.linspace(0, 1, 257)


@dataclass(frozen=True)
class Hasher:
    """A trained ITQ hasher: the mean vector ``centre`` and a ``rotation`` matrix with one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        return (
            np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )

    def flip_chances(self, distances: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the probability that a bit differs between two unit vectors with a given cosine similarity.

        Both are assumed to lie at ``distances`` from the centre. The result is their angle at the centre divided by pi
        (Charikar, 2002).
        """
        chords = np.sqrt(2 - 2 * cosines.clip(max=1))
        return (
            2
            * np.arcsin((chords / (2 * distances.clip(min=1e-12))).clip(max=1))
            / np.pi
        )


def train_hasher(vectors: np.ndarray, seed: int = 0) -> Hasher:
    """Train a hasher on unit vectors by rotating their top principal components to minimise quantisation error."""
    centre = vectors.mean(axis=0)
    axes = np.linalg.eigh((vectors - centre).T @ (vectors - centre)).eigenvectors[
        :, -CODE_BITS:
    ]
    projected = (vectors - centre) @ axes
    rotation = _nearest_rotation(
        np.random.default_rng(seed).standard_normal((axes.shape[1], CODE_BITS))
    )
    for _ in range(ROTATION_ITERATIONS):
        # Regularise towards the current rotation to stabilise directions that the data leaves unconstrained.
        rotation = _nearest_rotation(
            projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
        )
    return Hasher(centre, axes @ rotation)


def compute_hamming_radii(recall: float) -> np.ndarray:
    """Return the Hamming radius needed to reach the target ``recall`` for each value in ``FLIP_PROBABILITIES``."""
    flips = np.arange(CODE_BITS, 0, -1)
    probs = FLIP_PROBABILITIES[:, None]
    binomial_coeffs = np.array([math.comb(CODE_BITS, count) for count in flips], float)
    tail_probs = np.cumsum(
        binomial_coeffs * probs**flips * (1 - probs) ** (CODE_BITS - flips), axis=1
    )
    return (tail_probs > 1 - recall).sum(axis=1)


class SubstringTable:
    """A hash table that buckets codes by their bits in the range ``[start, stop)``."""

    def __init__(self, codes: np.ndarray, start: int, stop: int):
        self.shift = np.uint64(start)
        self.mask = np.uint64((1 << stop) - (1 << start))
        keys = self.keys(codes)
        all_keys = np.arange(1 << (stop - start))
        self.rows = np.argsort(keys)
        self.sizes = np.bincount(keys, minlength=len(all_keys))
        self.codes, self.ends = codes[self.rows], np.cumsum(self.sizes)
        self.flips = [
            all_keys[np.bitwise_count(all_keys) == count]
            for count in range(stop - start + 2)
        ]

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Extract the substring that serves as each code's bucket key."""
        return ((codes & self.mask) >> self.shift).view(np.int64)

    def lookup(self, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the table positions and per-query counts of rows whose key differs by exactly ``distance`` bits."""
        buckets = self.keys(codes)[:, None] ^ self.flips[distance]
        sizes = self.sizes[buckets]
        positions = np.arange(sizes.sum()) + (
            self.ends[buckets].ravel() - np.cumsum(sizes)
        ).repeat(sizes.ravel())
        return positions, sizes.sum(axis=1)


class MultiIndex:
    """An index with one hash table per code substring, each with roughly as many buckets as there are codes."""

    def __init__(self, codes: np.ndarray):
        num_tables = round(
            CODE_BITS / np.clip(math.log2(max(len(codes), 1)), *SUBSTRING_BITS)
        )
        boundaries = [CODE_BITS * i // num_tables for i in range(num_tables + 1)]
        self.codes = codes
        self.tables = [
            SubstringTable(codes, *bit_range) for bit_range in pairwise(boundaries)
        ]

    def probe(
        self, codes: np.ndarray, radii: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs within ``radii`` that are first found at ``step``, ordered by query.

        Steps probe the tables round-robin, increasing the substring distance by one bit per round. A row missed by
        steps 0 to ``r`` exceeds the probed distance in every substring, so its total Hamming distance exceeds ``r``.
        """
        distance, table_idx = divmod(step, len(self.tables))
        positions, counts = self.tables[table_idx].lookup(codes, distance)
        query_idx = np.arange(len(codes))
        diffs = codes.repeat(counts) ^ self.tables[table_idx].codes.take(positions)
        in_radius = np.flatnonzero(
            np.bitwise_count(diffs) <= radii[query_idx].astype(np.uint8).repeat(counts)
        )
        diffs = diffs.take(in_radius)
        is_new = np.ones(len(in_radius), bool)
        for i, table in enumerate(self.tables):
            if i != table_idx:
                is_new &= np.bitwise_count(diffs & table.mask) >= distance + (
                    i < table_idx
                )
        new_hits = in_radius.compress(is_new)
        query_idx = query_idx.repeat(
            np.diff(new_hits.searchsorted(np.cumsum(counts)), prepend=0)
        )
        return query_idx, self.tables[table_idx].rows.take(positions.take(new_hits))


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
