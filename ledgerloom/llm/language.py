"""Language identification with support for mixed-language text.

A word's candidate languages are those that use its script. Each candidate is scored with hashed character n-grams,
and the Viterbi algorithm finds the best label sequence, applying a penalty for each language switch.
"""

import bisect
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.llm.text import (
    BLOCK_BYTES,
    TextBlock,
    folded_word_character,
    hash_bucket,
    limit_batch_bytes,
    runs,
    text_blocks,
)

UNDETERMINED = "und"
# Maps the first code point of each range of Unicode blocks to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0750: "Arabic",
    0x0780: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0xF900: "Han",
    0xFB00: "Other",
    0xFB50: "Arabic",
    0xFE00: "Other",
    0x20000: "Han",
    0x40000: "Other",
}
SCRIPTS = ("None", *dict.fromkeys(SCRIPT_RANGES.values()))
RANGE_STARTS = tuple(SCRIPT_RANGES)
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Feature vector layout for each language: n-gram counts by bucket, word counts by script, then the text count.
TEXT_COUNT_INDEX = BUCKETS + len(SCRIPTS)
# Interpolation weight of the n-gram distribution pooled over all languages, so no n-gram has zero probability.
SMOOTHING = 0.01
EXCLUDED_SCORE = -1e4
VITERBI_WINDOW = 1024
# Each word has one score per language, so the text block size shrinks with every multiple of this many languages.
LANGUAGES_PER_BLOCK = 256
SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]
)
PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, script usage and observed n-gram buckets with their ``gains``.

    A gain is a bucket's log probability relative to the smoothing baseline shared by all languages. Only observed
    buckets need to be stored, which takes at most 400 KB per language.
    """

    languages: Sequence[str]
    log_prior: np.ndarray
    uses_script: np.ndarray
    gains: Sequence[tuple[np.ndarray, np.ndarray]]


class Words:
    """A text block tokenised into words (same-script runs of letters and marks), with hashed n-grams per letter."""

    def __init__(self, block: TextBlock):
        scripts = block.map(_get_script_index, np.uint8)
        self.starts, self.stops = runs(scripts)
        self.lengths = self.stops - self.starts
        self.scripts = scripts[self.starts]
        self.per_text = block.split(self.starts)
        letters = block.map(
            lambda character: _get_script_index(character)
            and folded_word_character(character),
            np.uint64,
        )
        positions = np.flatnonzero(scripts)
        unigrams = letters[positions]
        bigrams = unigrams << np.uint64(21) | letters[positions - 1]
        trigrams = bigrams << np.uint64(21) | letters[positions + 1]
        self.ngrams = [
            hash_bucket(codes, BUCKET_BITS) for codes in (unigrams, bigrams, trigrams)
        ]


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.01
) -> LanguageModel:
    """Train a model of every ``lang`` in ``docs`` on the full ``text`` of its rows. Unlabelled rows are ignored.

    A language is a candidate for each script that accounts for at least ``min_script_share`` of its words.
    """
    limit_batch_bytes(docs.sparkSession)
    labelled_df = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).where("lang IS NOT NULL")
    counts = labelled_df.mapInArrow(
        _count_features, "lang string, cell long, count long"
    ).groupBy("lang", "cell")
    totals = dict(
        _group_by_language(counts.agg(F.sum("count").alias("count")).toArrow())
    )
    ngrams = []
    other_counts = np.zeros((len(totals), len(SCRIPTS) + 1))
    pooled = np.full(BUCKETS, 1 / BUCKETS)
    for lang_index, lang_totals in enumerate(totals.values()):
        feature_ids = lang_totals["cell"].to_numpy()
        counts = lang_totals["count"].to_numpy()
        is_ngram = feature_ids < BUCKETS
        ngrams.append(
            (
                feature_ids[is_ngram].astype(np.uint16),
                counts[is_ngram] / counts[is_ngram].sum(),
            )
        )
        pooled[feature_ids[is_ngram]] += ngrams[-1][1]
        other_counts[lang_index, feature_ids[~is_ngram] - BUCKETS] = counts[~is_ngram]
    baseline = SMOOTHING / (1 - SMOOTHING) * pooled / (len(totals) + 1)
    gains = [
        (buckets, np.log1p(probs / baseline[buckets]).astype(np.float32))
        for buckets, probs in ngrams
    ]
    script_counts = other_counts[:, :-1]
    text_counts = other_counts[:, -1] + 1
    uses_script = (script_counts > 0) & (
        script_counts >= min_script_share * script_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        list(totals), np.log(text_counts / text_counts.sum()), uses_script, gains
    )


def predict_language(
    text: Column, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``spans``. See ``identify_languages`` for details."""
    if switch_penalty <= 0:
        raise ValueError("switch_penalty must be positive")

    def predict_batch(texts: pa.Array) -> pa.Array:
        blocks = text_blocks(
            texts, BLOCK_BYTES // (1 + len(model.languages) // LANGUAGES_PER_BLOCK)
        )
        predictions = (
            pa.array(_identify_block(block, model, switch_penalty), PREDICTION_TYPE)
            for _, block in blocks
        )
        return pa.concat_arrays([pa.array([], PREDICTION_TYPE), *predictions])

    # Mark the UDF nondeterministic so the optimiser does not evaluate it for a filter and again for the projection.
    return arrow_udf(
        predict_batch, from_arrow_type(PREDICTION_TYPE)
    ).asNondeterministic()(text.cast("string"))


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, based only on each row's full ``text``.

    ``spans`` lists the single-language segments by character offset (zero-based, stop exclusive). Each language switch
    subtracts ``switch_penalty`` from the log likelihood. ``lang_pred`` is the language with the most letters, with ties
    broken alphabetically. ``score`` is its share of the letters, multiplied by the probability that its spans are in
    that language.

    The result is "und" with score 0 and no spans if the text is null or has no letters, or if the model has no
    languages. Letters in a script unknown to the model lower the score; a text with only such letters gets the most
    common language and score 0. Rows are classified independently, so duplicates are preserved and empty input produces
    empty output. Existing columns with the three output names are overwritten.
    """
    limit_batch_bytes(docs.sparkSession)
    predictions_df = docs.withColumn(
        "lang_pred", predict_language(col("text"), model, switch_penalty)
    )
    return predictions_df.withColumns(
        {field.name: col("lang_pred")[field.name] for field in PREDICTION_TYPE}
    )


def viterbi(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Decode the best label sequence from ``scores[language, word]`` as ``(start, stop, language)`` word spans.

    The score of the best path ending in a given language and word is that language's cumulative score plus an offset:
    the largest gain so far from switching into it. Offsets are computed for a whole window of words at a time, and each
    pass over the window allows one more switch within it.
    """
    cumulative = np.cumsum(scores, axis=1, dtype=np.float64)
    offsets = np.zeros_like(cumulative)
    for window_start in range(0, scores.shape[1] - 1, VITERBI_WINDOW):
        window = offsets[:, window_start : window_start + VITERBI_WINDOW + 1]
        prev_cumulative = cumulative[
            :, window_start : window_start + window.shape[1] - 1
        ]
        window[:, 1:] = window[:, :1]
        best_scores = None
        while not np.array_equal(
            best_scores, best_scores := (prev_cumulative + window[:, :-1]).max(axis=0)
        ):
            window[:, 1:] = best_scores - penalty - prev_cumulative
            np.maximum.accumulate(window, axis=1, out=window)
    spans, stop = [], scores.shape[1]
    while stop:
        language = int((cumulative[:, stop - 1] + offsets[:, stop - 1]).argmax())
        start = int(offsets[language, :stop].searchsorted(offsets[language, stop - 1]))
        spans.append((start, stop, language))
        stop = start
    return spans[::-1]


def _get_script_index(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return 0
    return SCRIPTS.index(
        SCRIPT_RANGES[RANGE_STARTS[bisect.bisect(RANGE_STARTS, ord(character)) - 1]]
    )


def _group_by_language(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    """Group rows by ``lang``, sorted by language name."""
    table = table.sort_by("lang")
    starts = np.flatnonzero(
        np.diff(table["lang"].combine_chunks().dictionary_encode().indices, prepend=-1)
    ).tolist()
    return (
        (table["lang"][start].as_py(), table[start:stop])
        for start, stop in pairwise([*starts, len(table)])
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero feature counts for each batch and language."""
    for language, rows in (
        group for batch in batches for group in _group_by_language(pa.table(batch))
    ):
        counts = np.zeros(TEXT_COUNT_INDEX + 1, np.int64)
        counts[TEXT_COUNT_INDEX] = len(rows)
        for _, block in text_blocks(rows["text"].combine_chunks()):
            words = Words(block)
            for feature_ids in (*words.ngrams, BUCKETS + words.scripts.astype(int)):
                np.add.at(counts, feature_ids, 1)
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "cell": feature_ids,
                "count": counts[feature_ids],
            }
        )


def _score_words(
    words: Words, model: LanguageModel, is_known: np.ndarray
) -> np.ndarray:
    """Compute gains by language and word. The n-gram orders overlap, so they are averaged rather than summed."""
    word_offsets = np.cumsum(words.lengths) - words.lengths
    scores = np.empty((len(model.languages), len(word_offsets)), np.float32)
    for language, (observed_buckets, gains) in enumerate(model.gains):
        gain_lookup = np.zeros(BUCKETS, np.float32)
        gain_lookup[observed_buckets] = gains
        letter_scores = sum(gain_lookup.take(buckets) for buckets in words.ngrams)
        scores[language] = np.add.reduceat(letter_scores, word_offsets) / len(
            words.ngrams
        )
    return (
        np.where(
            model.uses_script.take(words.scripts, axis=1),
            scores,
            np.float32(EXCLUDED_SCORE),
        )
        * is_known
    )


def _identify_block(
    block: TextBlock, model: LanguageModel, penalty: float
) -> Iterator[tuple[str, float, list]]:
    words = Words(block)
    is_known = model.uses_script.any(axis=0)[words.scripts]
    scores = _score_words(words, model, is_known)
    known_letter_counts = words.lengths * is_known
    has_letter = np.logical_or.reduceat(block.map(str.isalpha, bool), block.bounds[:-1])
    for text_index, (first, last) in enumerate(
        zip(words.per_text.tolist(), words.per_text[1:].tolist())
    ):
        if not (has_letter[text_index] and model.languages):
            yield UNDETERMINED, 0.0, []
            continue
        scores[:, first] += model.log_prior
        spans, letter_counts, logits = [], {}, {}
        for start, stop, language in viterbi(scores[:, first:last], penalty):
            start = first + start
            stop = first + stop
            offset = block.bounds[text_index]
            spans.append(
                (
                    words.starts[start] - offset,
                    words.stops[stop - 1] - offset,
                    model.languages[language],
                )
            )
            letter_counts[language] = (
                letter_counts.get(language, 0) + known_letter_counts[start:stop].sum()
            )
            logits[language] = logits.get(language, 0) + scores[:, start:stop].sum(
                axis=1, dtype=np.float64
            )
        best = max(sorted(letter_counts), key=letter_counts.get)
        odds = np.exp(logits[best] - logits[best].max())
        yield model.languages[best], letter_counts[best] / words.lengths[
            first:last
        ].sum() * odds[best] / odds.sum(), spans
