"""Detect passages that duplicate earlier text in the corpus, regardless of line boundaries.

A passage is a duplicate if its fixed-length word windows are. Comparing all windows would shuffle one digest per word,
so they are winnowed first (Schleimer, Wilkerson and Aiken, 2003): a window's anchor is the minimum hash of its n-grams.
Adjacent windows usually share an anchor and identical windows always do, so runs of windows whose anchor occurs only
once can be skipped without missing any duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import span_hashes
from ledgerloom.llm.words import (
    OCCURRENCE_SCHEMA,
    WordBatch,
    first_occurrences,
    mix_hashes,
    with_word_positions,
    iter_word_batches,
)

ANCHOR_WORDS = 8


@dataclass(frozen=True)
class PassageSearch:
    """A search for duplicate passages of at least ``window_words`` words.

    ``known_repeats`` returns, for each word, the length of the known duplicate span starting at that word. Windows
    contained in such a span are not compared.
    """

    window_words: int
    known_repeats: Callable[[WordBatch], np.ndarray]

    def mark(self, docs: DataFrame, marked: DataFrame) -> DataFrame:
        """Add the columns ``repeated`` needs to ``marked``, which is ``docs`` plus those ``known_repeats`` needs."""
        by_anchor = docs.mapInArrow(
            self._anchors, "anchor long, doc_id long, word int"
        ).groupBy("anchor")
        counts = by_anchor.agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in ("doc_id", "word")),
        )
        marked = with_word_positions(
            marked, counts.filter("count = 1"), "lone_stretches"
        )
        return with_word_positions(
            marked,
            first_occurrences(marked.mapInArrow(self._windows, OCCURRENCE_SCHEMA)),
            "first_windows",
        )

    def repeated(self, words: WordBatch) -> np.ndarray:
        """Return a mask of the words covered by a compared window that duplicates an earlier one."""
        starts = self._compared(words, words.hashes())
        duplicate_starts = starts[~words.marked("first_windows")[starts]]
        deltas = np.zeros(len(words) + 1, int)
        deltas[duplicate_starts] += 1
        deltas[duplicate_starts + self.window_words] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def _stretches(
        self, words: WordBatch, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position, its anchor, and whether it starts a run of windows with that anchor."""
        positions = np.arange(len(words))
        ngram_size = min(ANCHOR_WORDS, self.window_words)
        starts = positions[
            positions + self.window_words
            <= words.firsts[1:].repeat(np.diff(words.firsts))
        ]
        if not len(starts):
            return starts, hashes[:0], np.zeros(0, bool)
        ngram_hashes = mix_hashes(
            span_hashes(
                hashes, positions, (positions + ngram_size).clip(max=len(words))
            )
        )
        count = len(words) - self.window_words + 1
        max_offset = self.window_words - ngram_size
        anchors = reduce(
            np.minimum, (ngram_hashes[i : i + count] for i in range(max_offset + 1))
        )[starts]
        # Also split a run where its anchor enters or leaves, or periodic text could put duplicate windows in one run.
        is_run_start = np.isin(starts, words.firsts) | (
            anchors == ngram_hashes[starts + max_offset]
        )
        is_run_start[1:] |= (anchors[1:] != anchors[:-1]) | (
            anchors[:-1] == ngram_hashes[starts[:-1]]
        )
        return starts, anchors, is_run_start

    def _compared(self, words: WordBatch, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate duplicate windows, excluding known duplicates."""
        starts, _, is_run_start = self._stretches(words, hashes)
        is_unique = words.marked("lone_stretches")[starts[is_run_start]][
            np.cumsum(is_run_start) - 1
        ]
        return starts[
            ~is_unique & (self.known_repeats(words)[starts] < self.window_words)
        ]

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in iter_word_batches(batches):
            starts, anchors, is_run_start = self._stretches(words, words.hashes())
            yield pa.record_batch(
                {
                    "anchor": anchors[is_run_start].view(np.int64),
                    **words.located(starts[is_run_start]),
                }
            )

    def _windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in iter_word_batches(batches):
            starts = self._compared(words, hashes := words.hashes())
            head, tail = (
                span_hashes(h, starts, starts + self.window_words)
                for h in (hashes, mix_hashes(hashes))
            )
            digests = {
                "digest": head.view(np.int64),
                "digest_tail": (tail >> np.uint64(32)).astype(np.int32),
            }
            yield pa.record_batch({**digests, **words.located(starts, "rank")})
