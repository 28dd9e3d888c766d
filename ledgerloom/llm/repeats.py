"""Substring deduplication: remove duplicate paragraphs, lines or sentences across a corpus.

Each text unit is normalised and hashed, and the digests are grouped across the corpus to find first occurrences. These
are joined back to the documents, and all other occurrences are removed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.passages import PassageSearch
from ledgerloom.llm.text import limit_batch_bytes
from ledgerloom.llm.words import (
    OCCURRENCE_SCHEMA,
    WordBatch,
    first_occurrences,
    with_word_positions,
    iter_word_batches,
)

# Delimiter for each unit type. Sentences under 20 characters, such as abbreviations, are merged with the next one.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n\s*\n"),
    "line": re.compile(r"\n"),
    "sentence": re.compile(r"\n|[.!?](?<=[^.!?\n]{20}.) +|[。！？]"),
}
SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("step", pa.string())]
)
CLEANED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("removed", pa.list_(SPAN_TYPE)),
        ("removed_words", pa.int64()),
    ]
)


def deduplicate_text_units(
    docs_df: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    ``unit`` is "paragraph", "line" or "sentence" (lines further split at sentence boundaries). Units are compared by
    their words, ignoring case, punctuation, whitespace and Unicode compatibility forms; a unit with no words is merged
    with its neighbour. Occurrences are ordered by ascending numeric ``rank`` (nulls last), ``doc_id`` and position, so
    duplicates within a document are removed too. Runs of adjacent duplicates with fewer than ``min_words`` words are
    kept; increase it to preserve common phrases.

    If ``passage_words`` is set, a second step also removes duplicate passages of at least that many words, even when
    the enclosing units differ.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed`` spans and ``removed_words``. Each
    span has zero-based, half-open character offsets into the original text, and its ``step`` is the unit type or
    "passage". Other columns are ignored.

    Rows with a null id, or with text that is null, empty or has no words, pass through unchanged. Texts are never
    truncated. Rows that share an id must be exact duplicates: they count as one document and get the same result.
    Empty input yields empty output.
    """
    if unit not in UNIT_DELIMITERS or passage_words is not None and passage_words < 1:
        raise ValueError(
            f"unit must be one of {', '.join(UNIT_DELIMITERS)}, and passage_words positive if given"
        )
    limit_batch_bytes(docs_df.sparkSession)
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    docs_df = docs_df.select(
        col("doc_id").cast("long"), col("text").cast("string"), rank.alias("rank")
    )
    units = TextUnits(unit, min_words)
    marked_df = with_word_positions(
        docs_df,
        first_occurrences(docs_df.mapInArrow(units.occurrences, OCCURRENCE_SCHEMA)),
        "first_units",
    )
    passages = (
        PassageSearch(passage_words, units.words_to_end) if passage_words else None
    )
    if passages:
        marked_df = passages.mark(docs_df, marked_df)
    return marked_df.mapInArrow(
        partial(_remove_duplicate_spans, units, passages),
        from_arrow_schema(CLEANED_SCHEMA),
    )


@dataclass(frozen=True)
class TextUnits:
    """Hashing and duplicate detection for one of the unit types in ``UNIT_DELIMITERS``."""

    kind: str
    min_words: int

    def occurrences(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the digest and position of every unit."""
        for words in iter_word_batches(batches):
            hashes, bounds = words.hashes(), words.bounds_at(UNIT_DELIMITERS[self.kind])
            digest_bytes = b"".join(
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(bounds.tolist())
            )
            digest_fields = np.frombuffer(
                digest_bytes, [("head", "<i8"), ("tail", "<i4"), ("unused", "<i4")]
            )
            digests = {
                "digest": digest_fields["head"],
                "digest_tail": digest_fields["tail"],
            }
            yield pa.record_batch({**digests, **words.located(bounds[:-1], "rank")})

    def words_to_end(self, words: WordBatch) -> np.ndarray:
        """Return the word count from each word to the end of its unit, or 0 if the unit is a first occurrence."""
        bounds = words.bounds_at(UNIT_DELIMITERS[self.kind])
        is_duplicate = ~words.marked("first_units")[bounds[:-1]]
        return (
            (bounds[1:] * is_duplicate).repeat(np.diff(bounds)) - np.arange(len(words))
        ).clip(min=0)

    def repeated(self, words: WordBatch) -> np.ndarray:
        """Return a mask of the words to remove: runs of duplicate units with at least ``min_words`` words."""
        should_remove = self.words_to_end(words) > 0
        for _, start, stop in words.runs(should_remove):
            should_remove[start:stop] = stop - start >= self.min_words
        return should_remove


def _remove_duplicate_spans(
    units: TextUnits, passages: PassageSearch | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    step_names = (None, units.kind, "passage")
    for words in iter_word_batches(batches):
        step_ids = np.where(
            units.repeated(words), 1, 2 * passages.repeated(words) if passages else 0
        )
        texts = []
        removed_spans = [[] for _ in words.texts]
        removed_counts = [0] * len(words.texts)
        for row, start, stop in words.runs(step_ids):
            removed_spans[row].append(
                (
                    words.edge(row, start),
                    words.edge(row, stop),
                    step_names[step_ids[start]],
                )
            )
            removed_counts[row] += stop - start
        for text, spans in zip(words.texts, removed_spans):
            offsets = [0, *(offset for span in spans for offset in span[:2]), len(text)]
            texts.append(
                "".join(
                    text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
                )
            )
        texts = pa.array(
            texts,
            pa.string(),
            mask=words.docs["text"].is_null().to_numpy(zero_copy_only=False),
        )
        yield pa.record_batch(
            [
                words.docs["doc_id"],
                texts,
                pa.array(removed_spans, pa.list_(SPAN_TYPE)),
                removed_counts,
            ],
            schema=CLEANED_SCHEMA,
        )
