"""Detect benchmark contamination in a corpus, including both copied and paraphrased items.

Every document passage is compared with every benchmark passage by cosine similarity in a latent semantic space.
Each candidate is then verified by its longest common subsequence (LCS) with the item and its overlap with the answer.
Both checks weight words by inverse document frequency (IDF), so sharing only common words does not produce a match.

A fixed-rank space loses resolution as the benchmark grows, so verbatim copies and quotations are also looked up in an
n-gram hash index, which finds them regardless of cosine similarity.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.latent import (
    PASSAGE_WORDS,
    TERM_DTYPE,
    LatentSpace,
    Passages,
    fit_latent_space,
    iter_passage_slices,
)
from ledgerloom.llm.storage import checkpoint, materialize
from ledgerloom.llm.text import (
    TextBlock,
    folded_word_character,
    hash_bucket,
    limit_batch_bytes,
    runs,
    span_hashes,
    text_blocks,
)

MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "near_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
COSINES_PER_BATCH = 1 << 20
PREFIX_HASH_BITS = 23
# Bound the vocabulary and latent space for any benchmark. Words are hashed to WORD_BITS bits and mapped to at most
# TERMS term ids. IDF is computed per term, so words that collide on a term get a lower weight.
WORD_BITS, TERMS = 24, 1 << 16
# Trailing fraction of an item's words used as the answer when none is provided.
CLOSING_SHARE = 0.25
# Unicode character name prefixes for scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    "CJK ",
    "IDEOGRAPHIC ",
    "HIRAGANA",
    "KATAKANA",
    "THAI ",
    "LAO ",
    "KHMER ",
    "MYANMAR ",
    "YI ",
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a contamination search.

    A passage is a candidate for an item if their latent cosine similarity is at least ``min_cosine``, scaled down for
    items shorter than a passage. It is a copy if it contains ``copy_overlap`` of the item in order, or ``quote_words``
    consecutive words of it. It is a paraphrase if it contains ``paraphrase_overlap`` of the item in order and
    ``answer_overlap`` of the answer in any order. Exact matches of a whole item, or of ``quote_words`` consecutive
    words, bypass candidate selection.

    To exclude chance matches at any item length, the total IDF of the matched words must exceed the IDF of an unseen
    word. Items longer than ``section_words`` are split evenly into sections, and matching any section is sufficient.
    Each task loads about ``part_bytes`` of the benchmark at a time; this setting does not affect the results.
    """

    rank: int = 128
    power_iterations: int = 0
    min_cosine: float = 0.5
    copy_overlap: float = 0.7
    quote_words: int = 20
    paraphrase_overlap: float = 0.5
    answer_overlap: float = 0.5
    section_words: int = 256
    part_bytes: int = 4 << 20
    seed: int = 0


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item or one of its sections, with the text and answer encoded as term ids.

    ``onward`` extends ``terms`` with the first words of the next section, since a quotation may cross the boundary.
    ``earlier`` is the zero-based index of the section within its item.
    """

    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray
    onward: np.ndarray
    earlier: int


class Match(NamedTuple):
    """The position and scores of a match between a text and the benchmark section at index ``section``."""

    section: int
    near_word: int
    cosine: float
    overlap: float
    answer_overlap: float


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: Column | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document (``doc_id``, ``text``).

    Words are case-insensitive runs of letters and digits, or single characters in scripts written without spaces,
    such as Chinese, Japanese and Thai. ``answer`` is a benchmark column; an item without an answer is treated as a
    completion task whose last quarter is the answer. Returns one row per matching document and item, with ``doc_id``,
    ``item_id``, ``overlap`` (the fraction of the whole item found), and the best match's ``near_word`` position,
    ``cosine`` and ``answer_overlap``. Ties go to the earliest match. Other input columns are ignored.

    Null or empty texts and documents with a null id never match. Texts are never truncated. Duplicate items are
    deduplicated, while duplicate documents each produce their own matches. If either input is empty, so is the result.
    """
    limit_batch_bytes(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    answer = (lit(None) if answer is None else answer).cast("string").alias("answer")
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string"), answer
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 1
    )
    n_parts = math.ceil(total_bytes / search.part_bytes)
    items = materialize(
        items.withColumn("part", pmod(xxhash64(*items.columns), lit(n_parts))).coalesce(
            n_parts
        )
    )
    # Build the vocabulary from the benchmark only, since other words cannot contribute to a match.
    words = items.mapInArrow(_distinct_words, "word long").distinct().toArrow()["word"]
    vocabulary = pd.Index(np.sort(words.to_numpy()))
    schema = from_arrow_schema(MATCH_SCHEMA)
    result = docs.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table(), schema)
    if vocabulary.empty:
        return result

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [terms.tobytes() for terms in _encode_terms(vocabulary, texts)], pa.binary()
        )

    encode = arrow_udf(encode_texts, "binary")
    n_terms = min(len(vocabulary), TERMS) + 1
    corpus = checkpoint(docs.select("doc_id", encode("text").alias("terms")))
    items = items.select(
        "item_id",
        encode("text").alias("terms"),
        encode("answer").alias("answer"),
        "part",
    )
    space = fit_latent_space(
        corpus, items, n_terms, search.rank, search.power_iterations, search.seed
    )
    for part in range(n_parts):
        if sections := _split_into_sections(
            items.where(col("part") == part).toArrow(), space, search
        ):
            result = result.union(
                materialize(
                    corpus.mapInArrow(
                        Matcher(sections, space, search).match_batches, schema
                    )
                )
            )
    return result


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: Column | None = None,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, matching ``item_ids`` and the maximum ``overlap`` per input row.

    See ``find_benchmark_matches`` for the matching rules. Unmatched documents get empty ``item_ids`` and overlap 0.
    """
    matches = find_benchmark_matches(docs, benchmark, answer, search)
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "overlap IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(overlap, 0) AS overlap",
        )
    )


def weighted_lcs_length(
    terms: np.ndarray, weights: np.ndarray, windows: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``terms`` and any row of ``windows``."""
    dp = np.zeros((len(windows), windows.shape[1] + 1))
    for term, weight in zip(terms.tolist(), weights.tolist()):
        dp[:, 1:] = np.maximum.accumulate(
            np.maximum(dp[:, 1:], dp[:, :-1] + weight * (windows == term)), axis=1
        )
    return float(dp.max())


def _split_into_sections(
    items: pa.Table, space: LatentSpace, search: SearchConfig
) -> list[BenchmarkItem]:
    """Split encoded items into sections, in order, skipping items whose total IDF is too low to rule out chance."""
    result = []
    for item in items.to_pylist():
        terms, answer = (
            np.frombuffer(item[name], TERM_DTYPE) for name in ("terms", "answer")
        )
        if space.idf[terms].sum() > space.unseen_idf:
            sections = np.array_split(
                terms, math.ceil(len(terms) / search.section_words)
            )
            for i, (section, start) in enumerate(
                zip(sections, accumulate(map(len, sections), initial=0))
            ):
                suffix = section[-math.ceil(len(section) * CLOSING_SHARE) :]
                extended = terms[start : start + len(section) + search.quote_words - 1]
                result.append(
                    BenchmarkItem(
                        item["item_id"],
                        section,
                        answer if len(answer) else suffix,
                        extended,
                        i,
                    )
                )
    return result


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (batch[name] for batch in batches for name in ("text", "answer")):
        for hashes, _ in _hash_words(texts):
            yield pa.record_batch({"word": np.unique(hashes)})


def _hash_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes of each text block, along with each text's start offset into them."""
    for _, block in text_blocks(texts):
        characters = block.map(folded_word_character, np.uint32)
        starts, stops = _find_word_spans(block, characters)
        yield hash_bucket(
            span_hashes(characters, starts, stops), WORD_BITS
        ), block.split(starts)


def _find_word_spans(
    block: TextBlock, characters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and stop offsets. In unspaced scripts, a word is one character plus its combining marks."""
    in_word = characters > 0
    unspaced = block.map(_is_unspaced, bool)
    if not unspaced.any():
        return runs(in_word)
    base_idx = np.flatnonzero(
        block.map(lambda character: unicodedata.category(character)[0] != "M", bool)
    )
    is_boundary = np.zeros(len(in_word), bool)
    is_boundary[base_idx[1:]] = unspaced[base_idx[1:]] | unspaced[base_idx[:-1]]
    return runs((np.cumsum(is_boundary) + 1) * in_word)


def _is_unspaced(character: str) -> bool:
    return (
        unicodedata.name(character, "")
        .removeprefix("HALFWIDTH ")
        .startswith(UNSPACED_SCRIPTS)
    )


def _encode_terms(vocabulary: pd.Index, texts: pa.Array) -> Iterator[np.ndarray]:
    for hashes, text_offsets in _hash_words(texts):
        vocab_idx = vocabulary.get_indexer(hashes)
        yield from np.split(
            np.where(vocab_idx < 0, 0, vocab_idx % TERMS + 1).astype(TERM_DTYPE),
            text_offsets[1:-1],
        )


class NgramIndex:
    """A hash index of every n-gram of ``quote_words`` words in the items. Shorter items are indexed whole."""

    def __init__(self, items: Sequence[BenchmarkItem], quote_words: int):
        texts = [item.onward for item in items]
        sizes = np.array([len(text) for text in texts])
        ngram_lengths = sizes.clip(max=quote_words)
        item, pos = _ragged_range(sizes - ngram_lengths + 1)
        starts = (np.cumsum(sizes) - sizes)[item] + pos
        terms = np.concatenate(texts).astype(np.uint64)
        hashes = span_hashes(terms, starts, starts + ngram_lengths[item])
        order = np.argsort(hashes, kind="stable")
        # Deduplicate n-grams within each item; otherwise repetitive texts would match at every pair of positions.
        order = order[
            np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(item[order]) != 0))
        ]
        self.hashes = hashes[order]
        self.item = item[order].astype(np.int32)
        self.word = pos[order].astype(np.int32)
        self.lengths = np.unique(ngram_lengths)
        prefix_filter = np.zeros(1 << PREFIX_HASH_BITS, bool)
        prefix_filter[self._openings(terms, starts)] = True
        self.opens = np.packbits(prefix_filter, bitorder="little")

    def find(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """Return one (text index, first matched word offset, item index, implied item start) tuple per alignment."""
        # Separate texts with term 0, which appears in no item, so a match cannot cross a text boundary.
        terms = np.concatenate(
            [part for text in texts for part in (text, np.zeros(1, TERM_DTYPE))]
        ).astype(np.uint64)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        prefix_hashes = self._openings(terms, np.arange(len(terms) - self.lengths[0]))
        candidates = np.flatnonzero(
            self.opens[prefix_hashes >> 3] >> (prefix_hashes & 7).astype(np.uint8) & 1
        )
        starts = np.repeat(candidates, len(self.lengths))
        stops = np.add.outer(candidates, self.lengths).ravel()
        starts = starts[stops < len(terms)]
        stops = stops[stops < len(terms)]
        hashes = span_hashes(terms, starts, stops)
        low, high = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        hit, offset = _ragged_range((high - low) * (terms[stops - 1] > 0))
        entry = low[hit] + offset
        text_idx = np.searchsorted(text_offsets, starts[hit], "right") - 1
        pos = starts[hit] - text_offsets[text_idx]
        matches = np.column_stack(
            [text_idx, pos, self.item[entry], pos - self.word[entry]]
        )
        return map(
            tuple,
            matches[
                np.unique(matches[:, [0, 2, 3]], axis=0, return_index=True)[1]
            ].tolist(),
        )

    def _openings(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hash_bucket(
            span_hashes(terms, starts, starts + self.lengths[0]), PREFIX_HASH_BITS
        )


class Matcher:
    """Matches the passages in a corpus partition against the benchmark passages."""

    def __init__(
        self, items: Sequence[BenchmarkItem], space: LatentSpace, search: SearchConfig
    ):
        self.items = items
        self.space = space
        self.search = search
        self.first_sections = np.array(
            [item_idx - item.earlier for item_idx, item in enumerate(items)]
        )
        weights = np.array([space.idf[item.terms].sum() for item in items])
        self.shares_of_item = (
            weights / np.bincount(self.first_sections, weights)[self.first_sections]
        )
        queries = Passages([item.terms for item in items])
        self.query_item = queries.text
        self.query_word = queries.first_word
        self.query_vectors, query_norms = space.embed(queries)
        lengths = np.array([len(item.terms) for item in items])[queries.text]
        self.min_cosines = (
            search.min_cosine * np.sqrt((lengths / PASSAGE_WORDS).clip(max=1))
        ).astype(np.float32)
        self.quotations = NgramIndex(items, search.quote_words)
        # A single rare word can inflate cosine similarity, so also require a minimum projection onto the query:
        # first in the latent space, then over the terms that the passage and query actually share.
        self.min_reach = search.paraphrase_overlap / 2
        self.min_latent_reach = query_norms * self.min_reach
        terms = queries.distinct_terms()
        squared_idf = space.idf[terms] ** 2
        self.query_cells = pd.Index(
            self._cells(np.arange(len(terms)), terms)[terms > 0]
        )
        self.cell_shares = np.append(
            (squared_idf / squared_idf.sum(axis=1, keepdims=True))[terms > 0], 0
        )

    def match_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``MATCH_SCHEMA`` batches with one row per matching document and item."""
        for batch in batches:
            groups = {}
            for rows, passages in iter_passage_slices(batch["terms"]):
                for text_idx, match in self._matches(passages):
                    groups.setdefault(
                        (rows.start + text_idx, self.first_sections[match.section]), []
                    ).append(match)
            rows = [
                {"doc_id": batch["doc_id"][i].as_py(), **self._summed(group)}
                for (i, _), group in groups.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, MATCH_SCHEMA)

    def _summed(self, matches: Sequence[Match]) -> dict:
        """Return the best match for one document and item, with overlap aggregated across the item's sections."""
        *_, best = ranked = sorted(
            matches, key=lambda match: (match.overlap, -match.near_word)
        )
        by_section = {match.section: match.overlap for match in ranked}
        overlap = round(
            sum(
                self.shares_of_item[section] * fraction
                for section, fraction in by_section.items()
            ),
            9,
        )
        return best._asdict() | {
            "item_id": self.items[best.section].item_id,
            "overlap": overlap,
        }

    def _matches(self, passages: Passages) -> Iterator[tuple[int, Match]]:
        """Yield (text index, match) for verified candidates and quotations. Duplicate alignments are checked once."""
        term_mask = np.zeros(len(self.space.idf), bool)
        seen = set()
        fully_matched = set()
        for text_idx, pos, item_idx, start, cosine in self._candidates(passages):
            if (text_idx, item_idx, start) not in seen:
                seen.add((text_idx, item_idx, start))
                item = self.items[item_idx]
                if overlaps := self._check(
                    item, passages.texts[text_idx], start, term_mask
                ):
                    if overlaps[0] == 1:
                        fully_matched.add((text_idx, item_idx))
                    yield text_idx, Match(item_idx, pos, cosine, *overlaps)
        for text_idx, pos, item_idx, start in self.quotations.find(passages.texts):
            if (text_idx, item_idx) not in fully_matched:
                item = self.items[item_idx]
                terms = passages.texts[text_idx]
                quotation = item.onward[pos - start :][: self.search.quote_words]
                is_significant = self.space.idf[quotation].sum() > self.space.unseen_idf
                if is_significant and np.array_equal(
                    terms[pos : pos + len(quotation)], quotation
                ):
                    overlaps = self._check(item, terms, start, term_mask, quoted=True)
                    if overlaps[0] == 1:
                        fully_matched.add((text_idx, item_idx))
                    vectors, _ = self.space.embed(
                        Passages([terms[pos : pos + PASSAGE_WORDS]])
                    )
                    query_slice = slice(
                        *np.searchsorted(self.query_item, [item_idx, item_idx + 1])
                    )
                    cosine = float((self.query_vectors[query_slice] @ vectors[0]).max())
                    yield text_idx, Match(item_idx, pos, cosine, *overlaps)

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, passage word offset, item index, implied item start, cosine) for each candidate."""
        vectors, norms = self.space.embed(passages)
        terms = passages.distinct_terms()
        batch_size = max(1, COSINES_PER_BATCH // len(self.query_vectors))
        for offset in range(0, len(vectors), batch_size):
            cosines = vectors[offset : offset + batch_size] @ self.query_vectors.T
            hit, query = np.divmod(
                np.flatnonzero(cosines >= self.min_cosines), cosines.shape[1]
            )
            keep_mask = (
                cosines[hit, query] * norms[offset + hit]
                >= self.min_latent_reach[query]
            )
            hit, query = hit[keep_mask], query[keep_mask]
            shared_idx = self.query_cells.get_indexer(
                self._cells(query, terms[offset + hit]).ravel()
            )
            keep_mask = (
                self.cell_shares[shared_idx].reshape(-1, PASSAGE_WORDS).sum(axis=1)
                >= self.min_reach
            )
            hit, query = hit[keep_mask], query[keep_mask]
            text_idx = passages.text[offset + hit]
            pos = passages.first_word[offset + hit]
            columns = (
                text_idx,
                pos,
                self.query_item[query],
                pos - self.query_word[query],
                cosines[hit, query],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _cells(self, query_idx: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return query_idx[:, None] * len(self.space.idf) + terms

    def _check(
        self,
        item: BenchmarkItem,
        text: np.ndarray,
        start: int,
        term_mask: np.ndarray,
        quoted: bool = False,
    ) -> tuple[float, float] | None:
        """Return the ordered item overlap and unordered answer overlap near ``start``, or None if there is no match.

        The LCS must fit in a window of twice the item's length, so scattered words do not add up to a match. It is
        skipped if the unordered overlap is already too low. ``term_mask`` is a scratch buffer that is all false between
        calls. If ``quoted`` is true, the text matches regardless of the overlap thresholds.
        """
        margin = PASSAGE_WORDS + len(item.terms) // 4
        region = text[
            max(start - margin, 0) : start + len(item.terms) + len(item.answer) + margin
        ]
        term_mask[region] = True
        item_mask = term_mask[item.terms]
        answer_mask = term_mask[item.answer]
        term_mask[region] = False
        weights = self.space.idf[item.terms]
        answer_weights = self.space.idf[item.answer]
        answer_overlap = round(answer_weights @ answer_mask / answer_weights.sum(), 9)
        threshold = (
            self.search.paraphrase_overlap
            if answer_overlap >= self.search.answer_overlap
            else self.search.copy_overlap
        )
        threshold = (
            0 if quoted else max(threshold, self.space.unseen_idf / weights.sum())
        )
        if round(weights @ item_mask / weights.sum(), 9) < threshold:
            return None
        length = len(item.terms)
        windows = sliding_window_view(np.pad(region, length), 2 * length)[
            :: length // 2 + 1
        ]
        overlap = round(
            weighted_lcs_length(item.terms[item_mask], weights[item_mask], windows)
            / weights.sum(),
            9,
        )
        return (overlap, answer_overlap) if overlap >= threshold else None


def _ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two parallel arrays."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )
