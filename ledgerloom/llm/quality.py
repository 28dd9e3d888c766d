"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. A label model combines their votes into a probability of good
quality. These soft labels train a linear scorer on hashed words, word shapes and word attributes, which also covers
documents on which the labelling functions abstain. Both stages use character classes, repeated phrases, word length,
and a spelling score based on the corpus's own character bigram statistics.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    signum,
    xxhash64,
)

from ledgerloom.llm.grouping import aggregate_array
from ledgerloom.llm.storage import checkpoint, materialize
from ledgerloom.llm.text import (
    HASH_BASE,
    TextBlock,
    document_blocks,
    hash_bucket,
    limit_batch_bytes,
    runs,
    span_hashes,
    span_sums,
    text_blocks,
)
from ledgerloom.llm.weak_labels import fit_label_model

# Each labelling function is SQL over the ``text_signals`` columns: 1 votes good, -1 votes bad, and 0 or null abstains.
LOOPING = "looped_words > 0.5"
GIBBERISH = "spelling < 0"
UNBROKEN = "overlong_words > 0.3"
READABLE = f"NOT ({LOOPING} OR {GIBBERISH} OR {UNBROKEN})"
LABELLING_FUNCTIONS = {
    "plain_prose": f"int(plain_words >= 0.8 AND {READABLE})",
    "varied_prose": f"int(fresh_words >= 0.6 AND lower_case >= 0.8 AND {READABLE})",
    "full_sentences": f"int(sentence_ends BETWEEN 0.02 AND 0.3 AND plain_words >= 0.6 AND {READABLE})",
    "looping": f"-int({LOOPING})",
    "gibberish": f"-int({GIBBERISH})",
    "unbroken": f"-int({UNBROKEN})",
    "little_prose": "-int(plain_words < 0.4)",
    "many_symbols": "-int(symbols > 0.05)",
    "many_non_words": "-int(non_words > 0.3)",
    "shouting": "-int(upper_case > 0.4)",
    "many_digits": "-int(digits > 0.4)",
    "stuttering": "-int(echoed_words > 0.3)",
    "monotony": "-int(fresh_words < 0.4)",
    "run_on": "-int(words >= 200 AND sentence_ends < 0.005)",
}
# In order: word count, fractions of non-whitespace characters, fractions of words, and mean spelling score.
SIGNALS = (
    "words",
    *("lower_case", "upper_case", "digits", "symbols"),
    *(
        "plain_words",
        "non_words",
        "echoed_words",
        "fresh_words",
        "sentence_ends",
        "looped_words",
        "overlong_words",
    ),
    "spelling",
)
# Synthetic corruptions: repeat the text's first words, apply a Caesar shift, or strip all non-letters.
CORRUPTIONS = (
    "repeat(substring_index(left(text, 100), ' ', 5) || ' ', 30)",
    f"translate(text, '{ascii_lowercase}', '{ascii_lowercase[1:]}a')",
    r"regexp_replace(text, r'\P{L}', '')",
)
TEXTS_PER_CORRUPTED_COPY = 16
SPACE, LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL = range(7)
STOPS = ".!?。！？…"
PAUSES = ",;:'\"()-–—‘’“”«»¿¡、，"
# ``fresh_words`` counts the distinct words within each non-overlapping window of this many words.
DIVERSITY_WINDOW = 64
# A word is overlong above this many cased letters. Only those count, as all cased scripts put spaces between words.
MAX_WORD_LENGTH = 40
SPELLING_THRESHOLDS = (-1.0, 0.0, 0.5)
BUCKET_BITS = 16
TRAINING_ROWS_PER_TASK = 2500
GRADIENT_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    """A scorer with one weight per hash bucket, the corpus's bigram PMI, and each labelling function's accuracy."""

    weights: np.ndarray
    intercept: float
    affinities: np.ndarray
    accuracies: Mapping[str, float]


class Tokens:
    """The whitespace-separated words in a block of texts, with the class of each character."""

    def __init__(self, block: TextBlock, bigram_pmi: np.ndarray):
        self.block = block
        self.kinds = block.map(_classify_character, np.uint8)
        self.starts, self.stops = runs(self.kinds != SPACE)
        self.per_text = block.split(self.starts)
        self.counts = np.diff(self.per_text)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        folded = block.map(_fold_character, np.uint64)
        self.hashes = span_hashes(folded, self.starts, self.stops)
        self.echoed = self.hashes == self.previous(self.hashes)
        self.overlong = (
            span_sums(block.map(_has_case, bool), self.starts, self.stops, np.int32)
            > MAX_WORD_LENGTH
        )
        # A word's bigrams include those formed with its leading and trailing spaces.
        bigram_scores = bigram_pmi.take(_hash_bigrams(folded))
        self.spelling = (
            span_sums(bigram_scores, self.starts - 1, self.stops)
            / (self.stops - self.starts + 1)
            / 1000
        )

        # ``looped`` flags words that end a trigram seen earlier in the same text.
        ngram_hashes = self.hashes
        base = np.uint64(HASH_BASE)
        for _ in range(2):
            ngram_hashes = (
                hash_bucket(self.previous(ngram_hashes), 64).view(np.uint64)
                + self.hashes
            )
        self.looped = pd.Index(
            ngram_hashes + self.text.view(np.uint64) * base
        ).duplicated()

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word ``values`` by one word, filling the first word of each text with 0."""
        shifted = np.roll(values, 1)
        shifted[self.per_text[:-1][self.counts > 0]] = 0
        return shifted

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word ``values`` over each text, returning 0 for texts without words."""
        return np.bincount(self.text, values, len(self.counts)) / self.counts.clip(
            min=1
        )

    def features(self) -> np.ndarray:
        """Return four hashed features per word: the word, its shape, the shape bigram ending at it, and its attributes.

        A shape is the word's sequence of character classes with runs of letters or digits collapsed, plus whether it
        repeats the previous word. The attributes are its binned spelling score and ``looped`` and ``overlong`` flags.
        """
        classes = self.kinds[
            (self.kinds != np.roll(self.kinds, 1))
            | (self.kinds > DIGIT)
            | (self.kinds == SPACE)
        ]
        shapes = span_hashes(classes, *runs(classes != SPACE)) + self.echoed
        shape_bigrams = (self.previous(shapes) + np.uint64(1)) * np.uint64(
            HASH_BASE
        ) ^ shapes
        spelling_bins = np.digitize(self.spelling, SPELLING_THRESHOLDS) + 2
        attributes = ~np.select(
            [self.looped, self.overlong], [0, 1], spelling_bins
        ).astype(np.uint64)
        return hash_bucket(
            np.stack([self.hashes, shapes, shape_bigrams, attributes]), BUCKET_BITS
        )


def compute_bigram_pmi(docs: DataFrame) -> np.ndarray:
    """Compute the corpus-wide pointwise mutual information (PMI) of each character bigram bucket, scaled by 1000.

    A word's mean PMI is its *spelling* score. In any script, the score is positive for words in the corpus's
    languages and negative for random letters.
    """

    def add_bigram_counts(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for _, block in document_blocks(batches):
            acc.ravel()[:] += np.bincount(
                _hash_bigrams(block.map(_fold_character, np.uint64)), minlength=acc.size
            )

    counts = aggregate_array(
        docs.select(col("text").cast("string")), (256, 256), add_bigram_counts
    )
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    return (
        np.rint(1000 * np.log((counts + 1) / (expected + 1))).astype(np.int32).ravel()
    )


def text_signals(text: Column, bigram_pmi: np.ndarray) -> Column:
    """Return a struct of the ``SIGNALS`` used by the labelling functions. All are 0 for null or blank text."""

    def extract_signals(texts: pa.Array) -> pa.Array:
        columns = np.hstack(
            [
                _compute_signals(Tokens(block, bigram_pmi))
                for _, block in text_blocks(texts)
            ]
        )
        return pa.StructArray.from_arrays(list(columns), SIGNALS)

    # Mark the UDF as nondeterministic so that the optimiser does not evaluate it once per signal.
    signals_udf = arrow_udf(
        extract_signals, ", ".join(f"{name} double" for name in SIGNALS)
    ).asNondeterministic()
    return signals_udf(text.cast("string"))


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, str] = LABELLING_FUNCTIONS,
    max_training_rows: int = 20_000,
    regularisation: float = 1e-5,
    seed: int = 0,
) -> QualityModel:
    """Train a quality scorer on the unlabelled ``text`` of ``docs``.

    The label model is fitted on the votes for all documents. The scorer is a logistic regression trained on its soft
    labels for at most ``max_training_rows`` distinct texts, sampled by seeded hash, so duplicates count once in that
    step. A corpus may lack some kinds of low-quality text, so each of the ``CORRUPTIONS`` is applied to copies of a
    sixteenth of the sample, and these are labelled in the same way. Each task fits a random partition, and the
    resulting weights are averaged.

    Null and blank texts are ignored. If there are no others, the model scores every non-blank text 0.5.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        col("text").cast("string"), xxhash64(lit(seed), "text").alias("lot")
    )
    votes = array(
        *(
            coalesce(signum(expr(rule)).cast("byte"), lit(0))
            for rule in labellers.values()
        )
    )
    bigram_pmi = compute_bigram_pmi(texts)

    def with_votes(df: DataFrame) -> DataFrame:
        with_signals = df.withColumn(
            "signals", text_signals(col("text"), bigram_pmi)
        ).select("*", "signals.*")
        return with_signals.where("words > 0").select(*df.columns, votes.alias("votes"))

    labelled = checkpoint(with_votes(texts).drop("text"))
    label_model = fit_label_model(labelled, len(labellers))
    selected = checkpoint(labelled.distinct().orderBy("lot").limit(max_training_rows))
    sample = materialize(texts.join(broadcast(selected), "lot").dropDuplicates(["lot"]))
    num_rows = max(selected.count(), 1)
    when_clauses = " ".join(
        f"WHEN {i} THEN {corruption}" for i, corruption in enumerate(CORRUPTIONS)
    )
    corrupted = sample.selectExpr(
        "lot", f"CASE pmod(lot, {TEXTS_PER_CORRUPTED_COPY}) {when_clauses} END AS text"
    ).dropna()
    sample = sample.unionByName(with_votes(corrupted)).withColumn(
        "posterior", label_model.posterior(col("votes"))
    )

    def add_weights(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        if examples := list(_iter_training_batches(batches, bigram_pmi)):
            posteriors, *features = map(np.concatenate, zip(*examples))
            acc += len(posteriors) * np.append(
                _fit_scorer(posteriors, *features, regularisation), 1
            )

    partitioned = sample.repartition(math.ceil(num_rows / TRAINING_ROWS_PER_TASK))
    weighted_sum = aggregate_array(partitioned, ((1 << BUCKET_BITS) + 2,), add_weights)
    weights = weighted_sum[:-1] / max(weighted_sum[-1], 1)
    return QualityModel(
        weights[:-1],
        float(weights[-1]),
        bigram_pmi,
        dict(zip(labellers, label_model.accuracies)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and ``kept``, true if ``score >= threshold``.

    Null and blank texts score 0. The score averages over words, so length alone does not affect it. Rows are scored
    independently, so duplicates are preserved and empty input produces empty output. Existing ``score`` and ``kept``
    columns are overwritten.
    """

    def predict(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows, block in text_blocks(texts):
            tokens = Tokens(block, model.affinities)
            logits = (
                tokens.mean(model.weights.take(tokens.features()).sum(axis=0))
                + model.intercept
            )
            scores[rows] = _sigmoid(logits) * (tokens.counts > 0)
        return pa.array(scores)

    limit_batch_bytes(docs.sparkSession)
    # Mark the UDF as nondeterministic so that the optimiser does not evaluate it for both a filter and the column.
    score = arrow_udf(predict, "double").asNondeterministic()(
        col("text").cast("string")
    )
    return docs.withColumn("score", score).withColumn("kept", col("score") >= threshold)


def _fold_character(character: str) -> int:
    return ord(" " if character.isspace() else character.lower()[0])


def _has_case(character: str) -> bool:
    return character.lower() != character.upper()


def _hash_bigrams(folded: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a bucket, using one byte per character. ASCII characters never collide."""
    codes = np.where(folded < 128, folded, folded | np.uint64(128)).astype(np.uint8)
    return codes[:-1].astype(np.intp) << 8 | codes[1:]


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return (
        DIGIT
        if character.isdigit()
        else STOP if character in STOPS else PAUSE if character in PAUSES else SYMBOL
    )


def _compute_signals(tokens: Tokens) -> np.ndarray:
    """Compute a matrix with one row per entry of ``SIGNALS`` and one column per text."""
    lengths = tokens.stops - tokens.starts
    lower, upper, digits, symbols = (
        span_sums(tokens.kinds == kind, tokens.starts, tokens.stops, np.int32)
        for kind in (LOWER, UPPER, DIGIT, SYMBOL)
    )
    non_word = (
        (symbols > 0)
        | (lower + upper == 0)
        | tokens.overlong
        | (tokens.spelling < SPELLING_THRESHOLDS[0])
    )
    plain = ~non_word & ~tokens.echoed & ~tokens.looped & (digits == 0) & (upper <= 1)
    positions = np.arange(len(lengths))
    window_starts = (
        positions - (positions - tokens.per_text[tokens.text]) % DIVERSITY_WINDOW
    )
    # Sorting by window and hash only reorders words within their own window, and therefore within their own text.
    sorted_keys = np.sort(window_starts << 32 | hash_bucket(tokens.hashes, 32))
    distinct = np.diff(sorted_keys, prepend=-1) != 0
    sentence_end = plain & (tokens.kinds[tokens.stops - 1] == STOP)
    mean_word_length = tokens.mean(lengths).clip(min=1)
    char_fractions = [
        tokens.mean(count) / mean_word_length
        for count in (lower, upper, digits, symbols)
    ]
    word_signals = (
        plain,
        non_word,
        tokens.echoed,
        distinct,
        sentence_end,
        tokens.looped,
        tokens.overlong,
        tokens.spelling,
    )
    return np.array(
        [tokens.counts, *char_fractions, *map(tokens.mean, word_signals)], float
    )


def _iter_training_batches(
    batches: Iterable[pa.RecordBatch], bigram_pmi: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the posteriors, per-text feature counts, and sparse feature buckets and values for each block of texts."""
    for rows, block in document_blocks(batches):
        tokens = Tokens(block, bigram_pmi)
        keys, counts = np.unique(
            tokens.text << BUCKET_BITS | tokens.features(), return_counts=True
        )
        text_idx, buckets = np.divmod(keys, 1 << BUCKET_BITS)
        yield rows["posterior"].to_numpy().copy(), np.bincount(
            text_idx
        ), buckets, counts / tokens.counts[text_idx]


def _fit_scorer(
    posteriors: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    regularisation: float,
) -> np.ndarray:
    """Fit a logistic regression on soft labels with Nesterov's method. Return the bucket weights, then the intercept.

    Features are normalised by each text's word count, so their squared norm, including the intercept, is at most five.
    This bounds the curvature of the loss by 1.25, which makes a fixed step size safe.
    """
    offsets = np.cumsum(lengths) - lengths
    weights = lookahead = np.zeros((1 << BUCKET_BITS) + 1)
    for step in range(GRADIENT_STEPS):
        logits = (
            np.add.reduceat(lookahead.take(buckets) * values, offsets) + lookahead[-1]
        )
        errors = (_sigmoid(logits) - posteriors) / len(posteriors)
        grad = (
            np.bincount(buckets, errors.repeat(lengths) * values, 1 << BUCKET_BITS)
            + regularisation * lookahead[:-1]
        )
        prev_weights = weights
        weights = lookahead - np.append(grad, errors.sum()) / (1.25 + regularisation)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
