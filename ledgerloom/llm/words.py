"""Tokenise documents into normalised words and flag word positions using corpus-wide matches."""

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from ledgerloom.llm.text import (
    TextBlock,
    decode_texts,
    hash_bucket,
    row_slices,
    runs,
    span_hashes,
)

WORD_CHARACTER = re.compile(r"\w")
# Sentinel for a character that can only be normalised together with the rest of its word.
IRREGULAR_CODE_POINT = 0x110000
# One occurrence of a word span: its 96-bit digest and start position.
OCCURRENCE_SCHEMA = "digest long, digest_tail int, rank double, doc_id long, word int"


class WordBatch:
    """A tokenised batch of documents with batch-wide word indices. Document ``n`` starts at word ``firsts[n]``."""

    def __init__(self, docs: pa.RecordBatch):
        self.docs = docs
        self.texts = decode_texts(docs["text"])
        # Words cannot be flagged in a document with a null id, so treat it as empty.
        self.named = [
            text if has_id else ""
            for text, has_id in zip(self.texts, docs["doc_id"].is_valid().to_pylist())
        ]
        self.block = TextBlock(self.named)
        self.characters = self.block.map(_normalise_character, np.uint32)
        self.starts, self.stops = runs(self.characters > 0)
        self.firsts = self.block.split(self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each normalised word."""
        hashes = span_hashes(self.characters, self.starts, self.stops)
        irregular = np.unique(
            np.searchsorted(
                self.stops,
                np.flatnonzero(self.characters == IRREGULAR_CODE_POINT),
                "right",
            )
        )
        if len(irregular):
            text = "\n".join(["", *self.named])
            block = TextBlock(
                [
                    _normalise_text(text[self.starts[word] : self.stops[word]])
                    for word in irregular
                ]
            )
            hashes[irregular] = span_hashes(
                block.codes.astype(np.uint32), block.bounds[:-1], block.bounds[1:] - 1
            )
        return mix_hashes(hashes)

    def rows(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the document row index for each word index."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def bounds_at(self, delimiter: re.Pattern) -> np.ndarray:
        """Return the word indices that start a document or follow a ``delimiter`` match, then the total word count."""
        texts = zip(self.block.bounds.tolist(), self.named)
        match_ends = [
            offset + match.end()
            for offset, text in texts
            for match in delimiter.finditer(text)
        ]
        return np.union1d(self.firsts, np.searchsorted(self.starts, match_ends))

    def located(
        self, word_indices: np.ndarray, *columns: str
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return each word's document ``columns``, ``doc_id`` and position within the document (``word``)."""
        rows = self.rows(word_indices)
        doc_columns = {
            name: self.docs[name].take(rows) for name in (*columns, "doc_id")
        }
        return {
            **doc_columns,
            "word": (word_indices - self.firsts[rows]).astype(np.int32),
        }

    def marked(self, column: str) -> np.ndarray:
        """Return a boolean mask of the words that ``with_word_positions`` listed in ``column``."""
        mask = np.zeros(len(self), bool)
        positions = self.docs[column]
        mask[
            positions.flatten().to_numpy()
            + self.firsts[:-1].repeat(positions.value_lengths().fill_null(0))
        ] = True
        return mask

    def runs(self, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, stop)`` for each run of words with the same non-zero label within a document."""
        doc_rows = np.arange(len(self.texts)).repeat(np.diff(self.firsts))
        starts, stops = (
            bounds - 1
            for bounds in runs(np.pad((doc_rows << 8 | labels) * (labels > 0), 1))
        )
        return zip(self.rows(starts).tolist(), starts.tolist(), stops.tolist())

    def edge(self, row: int, word_index: int) -> int:
        """Return the split offset before a word, keeping leading punctuation and indentation with that word."""
        text = self.texts[row]
        offset = self.block.bounds[row]
        if word_index == self.firsts[row + 1]:
            return len(text)
        if word_index == self.firsts[row]:
            return 0
        start = int(self.stops[word_index - 1] - offset)
        gap = text[start : self.starts[word_index] - offset]
        return start + (gap.rfind("\n") + 1 or gap.rfind(" ") + 1 or len(gap))


def iter_word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[WordBatch]:
    """Lazily tokenise a task's documents in small batches."""
    return (
        WordBatch(batch[rows])
        for batch in batches
        for rows in row_slices(batch["text"])
    )


def first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each digest. The input must match ``OCCURRENCE_SCHEMA``.

    Spark also applies the filter before the shuffle, so a digest found in every document shuffles one row per task.
    All other occurrences are duplicates by definition, so no join back on the digest is needed.
    """
    row_number_expr = "row_number() OVER (PARTITION BY digest, digest_tail ORDER BY rank, doc_id, word)"
    return occurrences.withColumn("place", expr(row_number_expr)).filter("place = 1")


def with_word_positions(
    docs: DataFrame, positions: DataFrame, column: str
) -> DataFrame:
    """Add each document's ``word`` positions as the array ``column``, whose size is bounded by the document length."""
    # Each task holds few positions per document, so map-side aggregation would not reduce the shuffle.
    grouped = positions.select("doc_id", "word").repartition("doc_id").groupBy("doc_id")
    return docs.join(grouped.agg(collect_list("word").alias(column)), "doc_id", "left")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash so that sums of hashes remain well distributed."""
    return hash_bucket(hashes, 64).view(np.uint64)


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _normalise_character(character: str) -> int:
    """Return a word character's normalised code point or ``IRREGULAR_CODE_POINT``, and 0 for a separator."""
    if unicodedata.category(character)[0] == "M":
        return (
            0
            if "VARIATION SELECTOR" in unicodedata.name(character, "")
            else IRREGULAR_CODE_POINT
        )
    if not WORD_CHARACTER.match(character):
        return 0
    folded = _normalise_text(character)
    is_jamo = "ᄀ" <= folded <= "ᇿ"
    return (
        ord(folded)
        if len(folded) == 1 and not is_jamo and not unicodedata.combining(folded)
        else IRREGULAR_CODE_POINT
    )
