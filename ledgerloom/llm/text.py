"""Vectorised character- and word-level operations on text in Arrow batches."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
BLOCK_BYTES = 1 << 18
ROW_OVERHEAD = 16
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Spark's default suits narrow rows. With documents, it makes every task allocate and copy buffers of 64 MB or more.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def row_slices(values: pa.Array, target_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split a string or binary array into row slices of about ``target_bytes`` each, without splitting any value."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


class TextBlock:
    """Texts concatenated into one array of code points, with a newline before and after each text."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self.bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [
            func(chr(code)) for code in self._alphabet.tolist()
        ]
        return lookup_table.take(self.codes)

    def split(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's start index into the sorted block ``positions``, followed by the total count."""
        return np.searchsorted(positions, self.bounds)


def text_blocks(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield (row slice, text block) pairs, with blocks sized to fit in the CPU cache."""
    for row_slice in row_slices(texts, target_bytes):
        yield row_slice, TextBlock(decode_texts(texts[row_slice]))


def document_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield small slices of each batch, paired with a ``TextBlock`` of their ``text`` column."""
    return (
        (batch[row_slice], block)
        for batch in batches
        for row_slice, block in text_blocks(batch["text"])
    )


def folded_word_character(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of runs of equal non-zero values. The array must begin and end with zero."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    nonzero_runs = np.flatnonzero(values[boundaries])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def span_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of ``values[start:stop]`` for each span."""
    prefix_sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=prefix_sums[1:])
    return prefix_sums[stops] - prefix_sums[starts]


def span_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of ``values[start:stop]`` for each span."""
    powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
    sums = span_sums(values * powers, starts, stops, np.uint64)
    # Reversing the powers and dividing by the highest gives the inverse powers without a second cumprod.
    return (
        sums
        * powers[len(values) - 1 - starts]
        * np.uint64(pow(HASH_BASE_INVERSE, len(values), 1 << 64))
    )


def hash_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Distribute unsigned 64-bit values uniformly across ``2 ** bits`` buckets."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(HASH_BASE)
    return (mixed >> np.uint64(64 - bits)).view(np.int64)
