"""Latent semantic analysis of overlapping passages using randomised SVD (Halko, Martinsson and Tropp, 2011).

Texts are encoded as arrays of term ids, with 0 for out-of-vocabulary words. The passage-term matrix is never
materialised: each task multiplies its own passages by a thin matrix and emits only vocabulary-sized partial sums.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.grouping import aggregate_array
from ledgerloom.llm.text import row_slices

TERM_DTYPE = np.dtype("<i4")
# A passage spans two adjacent strides of a text, so consecutive passages overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
OVERSAMPLING = 16
GATHER_ROWS = 64
SLICE_BYTES = 1 << 19


class Passages:
    """A sparse passage-term count matrix for a batch of texts.

    Each term is counted once per stride to downweight repetition. A short text has one passage; an empty text has none.
    """

    def __init__(self, texts: Sequence[np.ndarray]):
        self.texts = texts
        lengths = np.array([len(terms) for terms in texts], np.int64)
        stride_counts = np.maximum(-(-lengths // STRIDE), 2) * (lengths > 0)
        stride_offsets = np.cumsum(stride_counts) - stride_counts
        padded = np.zeros(stride_counts.sum() * STRIDE, TERM_DTYPE)
        for offset, terms in zip(stride_offsets.tolist(), texts):
            padded[offset * STRIDE : offset * STRIDE + len(terms)] = terms
        self._strides = _deduplicate_within_rows(padded.reshape(-1, STRIDE))
        text_indices = np.repeat(np.arange(len(texts)), stride_counts)
        self._opening = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        self.text = text_indices[self._opening]
        self.first_word = (self._opening - stride_offsets[self.text]) * STRIDE

    def distinct_terms(self) -> np.ndarray:
        """Return one row of distinct term ids per passage, with zeros in the unused positions."""
        return _deduplicate_within_rows(
            np.hstack([self._strides[self._opening], self._strides[self._opening + 1]])
        )

    def frequencies(self, vocab_size: int) -> np.ndarray:
        """Count the passages containing each term. Index 0 holds the total number of passages."""
        counts = np.bincount(self.distinct_terms().ravel(), minlength=vocab_size)
        counts[0] = len(self.text)
        return counts

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``term_matrix``, which has one row per term. Its row 0 must be zero."""
        stride_sums = _sum_selected_rows(term_matrix, self._strides)
        return stride_sums[self._opening] + stride_sums[self._opening + 1]

    def transposed_times(
        self, passage_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the transpose of this matrix by ``passage_matrix``, which has one row per passage.

        Returns the ids of the terms that occur and their rows of the product.
        """
        stride_sums = np.zeros(
            (len(self._strides) + 1, passage_matrix.shape[1]), np.float32
        )
        stride_sums[self._opening] = passage_matrix
        stride_sums[self._opening + 1] += passage_matrix
        positions = np.flatnonzero(self._strides)
        packed_pairs = np.sort(
            self._strides.ravel()[positions].astype(np.int64) << 32
            | positions // STRIDE
        )
        return _sum_by_key(stride_sums, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF)


@dataclass(frozen=True)
class LatentSpace:
    """Each term's passage-level IDF and its weighted coordinates on the leading singular vectors.

    ``unseen_idf`` is the IDF of a term that appears in no passage.
    """

    idf: np.ndarray
    term_vectors: np.ndarray
    unseen_idf: float

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return L2-normalised embeddings and their original norms. Passages with no known terms get zero vectors."""
        vectors = passages.times(self.term_vectors)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        vectors /= norms.clip(min=1e-12)[:, None]
        return vectors, norms


def iter_passage_slices(terms: pa.Array) -> Iterator[tuple[slice, Passages]]:
    """Split a binary column of term ids into small row slices and yield each slice with its passages."""
    for row_slice in row_slices(terms, SLICE_BYTES):
        yield row_slice, Passages(
            [np.frombuffer(text, TERM_DTYPE) for text in terms[row_slice].to_pylist()]
        )


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    vocab_size: int,
    rank: int,
    power_iterations: int,
    seed: int,
) -> LatentSpace:
    """Decompose the stacked TF-IDF matrix of all passages in the ``terms`` column of ``corpus`` and ``queries``.

    Both inputs are weighted equally, so the queries are represented regardless of corpus size. Fitting takes one pass
    over the corpus for frequencies, one for range finding, one per power iteration and one for the final rotation.
    """

    def aggregate(
        df: DataFrame,
        shape: tuple[int, ...],
        add: Callable[[np.ndarray, Passages], None],
    ) -> np.ndarray:
        def accumulate_partition(
            total: np.ndarray, batches: Iterator[pa.RecordBatch]
        ) -> None:
            for batch in batches:
                for _, passages in iter_passage_slices(batch["terms"]):
                    add(total, passages)

        return aggregate_array(df.select("terms"), shape, accumulate_partition)

    def accumulate_frequencies(total: np.ndarray, passages: Passages) -> None:
        total += passages.frequencies(vocab_size)

    corpus_freqs, query_freqs = (
        aggregate(df, (vocab_size,), accumulate_frequencies) for df in (corpus, queries)
    )
    frequencies = corpus_freqs + query_freqs
    idf = np.log((1 + frequencies[0]) / (1 + frequencies)) + 1
    idf[0] = 0

    def aggregate_balanced(
        shape: tuple[int, ...], add: Callable[[np.ndarray, Passages], None]
    ) -> np.ndarray:
        return aggregate(corpus, shape, add) / max(corpus_freqs[0], 1) + aggregate(
            queries, shape, add
        ) / max(query_freqs[0], 1)

    def apply_idf(matrix: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(matrix * idf[:, None], np.float32)

    def accumulate_power_step(total: np.ndarray, passages: Passages) -> None:
        term_ids, sums = passages.transposed_times(passages.times(basis))
        total[term_ids] += sums

    def accumulate_gram(total: np.ndarray, passages: Passages) -> None:
        projected = passages.times(basis)
        total += projected.T @ projected

    sketch_size = min(rank + OVERSAMPLING, vocab_size)
    basis = apply_idf(
        np.random.default_rng(seed).standard_normal((vocab_size, sketch_size))
    )
    for _ in range(1 + power_iterations):
        basis = apply_idf(
            np.linalg.qr(
                aggregate_balanced(basis.shape, accumulate_power_step) * idf[:, None]
            ).Q
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        aggregate_balanced((sketch_size, sketch_size), accumulate_gram)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-rank:]
    term_vectors = np.ascontiguousarray(
        basis @ eigenvectors[:, top_indices], np.float32
    )
    return LatentSpace(idf, term_vectors, float(np.log(1 + frequencies[0]) + 1))


def _deduplicate_within_rows(rows: np.ndarray) -> np.ndarray:
    """Sort each row and replace its duplicate values with zero."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
    return rows


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``, and append a row of zeros."""
    sums = np.zeros((len(indices) + 1, matrix.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    for start in range(0, len(indices), GATHER_ROWS):
        gathered = matrix.take(indices[start : start + GATHER_ROWS], axis=0)
        sums[start : start + len(gathered)] = ones @ gathered
    return sums


def _sum_by_key(
    matrix: np.ndarray, keys: np.ndarray, indices: np.ndarray, fan_in: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and, for each, the sum of the ``matrix`` rows selected by ``indices``.

    ``keys`` must be sorted and the last row of ``matrix`` must be zero. NumPy has no fast ragged sum, so this uses a
    tree reduction that sums ``fan_in`` rows at a time and recurses on frequent keys.
    """
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(starts, append=len(keys))
    n_chunks = -(-counts // fan_in)
    padded = np.full(n_chunks.sum() * fan_in, -1)
    padded[
        np.arange(len(keys))
        + np.repeat((np.cumsum(n_chunks) - n_chunks) * fan_in - starts, counts)
    ] = indices
    sums = _sum_selected_rows(matrix, padded.reshape(-1, fan_in))
    keys = np.repeat(keys[starts], n_chunks)
    is_reduced = np.repeat(n_chunks == 1, n_chunks)
    if is_reduced.all():
        return keys, sums[:-1]
    frequent_keys, frequent_sums = _sum_by_key(
        sums, keys[~is_reduced], np.flatnonzero(~is_reduced)
    )
    return np.concatenate([keys[is_reduced], frequent_keys]), np.concatenate(
        [sums[:-1][is_reduced], frequent_sums]
    )
