"""Tests for the weak supervision label model and the quality scorer trained on its labels."""

import math
import random
from bisect import bisect
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import quality, queries
from ledgerloom.llm.quality import score_quality, text_signals, train_quality_model
from ledgerloom.llm.text import HASH_BASE
from ledgerloom.llm.weak_labels import fit_label_model
from tests.compare import index_by_key, records
from tests.llm.corpus import documents, generate_text, read_sample_rows

NEUTRAL = np.zeros(1 << 16, np.int32)


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic prose corrupted in one of three ways, selected by the seed."""
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 30)),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: generate_text(doc_id) if doc_id % 5 else generate_corrupted_text(doc_id)
        for doc_id in range(400)
    }
    return train_quality_model(
        documents(spark, texts | {400: None, 401: ""}), max_training_rows=250
    )


@pytest.fixture(scope="module")
def sample_model(spark, sample_dir):
    return train_quality_model(
        queries.read_corpus_table(spark, sample_dir, "documents")
    )


def reference_score(text: str, model) -> float:
    """Compute the expected quality score of a text, one word at a time."""

    def polynomial_hash(values) -> int:
        return (
            sum(value * HASH_BASE**power for power, value in enumerate(values, 1))
            % 2**64
        )

    def get_weight(feature: int) -> float:
        return model.weights[(feature ^ feature >> 29) * HASH_BASE % 2**64 >> 48]

    words = text.lower().split()
    seen_ngrams = set()
    margins = []
    previous_shape = 0
    for i, (raw_word, word) in enumerate(zip(text.split(), words)):
        runs = [
            (char_class, len(list(run)))
            for char_class, run in groupby(map(quality._classify_character, raw_word))
        ]
        char_classes = [
            char_class
            for char_class, length in runs
            for _ in range(length if char_class > quality.DIGIT else 1)
        ]
        shape = polynomial_hash(char_classes) + (i > 0 and word == words[i - 1])
        codes = [
            code if code < 128 else code % 128 + 128 for code in map(ord, f" {word} ")
        ]
        spelling_score = (
            np.mean(
                [
                    model.affinities[256 * left + right]
                    for left, right in pairwise(codes)
                ]
            )
            / 1000
        )
        ngram = tuple(words[max(i - 2, 0) : i + 1])
        spelling_bin = bisect(quality.SPELLING_THRESHOLDS, spelling_score)
        word_category = (
            0
            if ngram in seen_ngrams
            else 1 if sum(map(str.islower, word)) > 40 else 2 + spelling_bin
        )
        features = (
            polynomial_hash(map(ord, word)),
            shape,
            (previous_shape + 1) * HASH_BASE % 2**64 ^ shape,
            2**64 - 1 - word_category,
        )
        margins.append(sum(map(get_weight, features)))
        seen_ngrams.add(ngram)
        previous_shape = shape
    return 1 / (1 + math.exp(-np.mean(margins) - model.intercept))


def test_label_model_matches_row_by_row_expectation_maximisation(spark):
    rng = random.Random(0)
    rows = [
        [rng.choice([label] * 3 + [-label, 0]) for _ in range(4)]
        for label in rng.choices([1, 1, -1], k=200)
    ]
    prior, accuracies = 0.5, [0.8] * 4
    for _ in range(200):
        correct_counts, vote_counts, positives = Counter(), Counter(), 0
        for votes in rows:
            odds = (
                prior
                / (1 - prior)
                * math.prod((a / (1 - a)) ** vote for a, vote in zip(accuracies, votes))
            )
            positives += odds / (1 + odds)
            correct_counts.update(
                {
                    n: (odds if vote > 0 else 1) / (1 + odds)
                    for n, vote in enumerate(votes)
                    if vote
                }
            )
            vote_counts.update(n for n, vote in enumerate(votes) if vote)
        prior, accuracies = (positives + 1) / 202, [
            max((correct_counts[n] + 8) / (vote_counts[n] + 10), 0.5) for n in range(4)
        ]
    label_model = fit_label_model(spark.createDataFrame(pa.table({"votes": rows})), 4)
    assert [label_model.prior, *label_model.accuracies] == pytest.approx(
        [prior, *accuracies], abs=1e-6
    )


def test_query_matches_reference_scores(spark, sample_dir, sample_model):
    scores = index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    for doc in read_sample_rows(sample_dir, "documents")[:150]:
        assert scores[doc["doc_id"]]["score"] == pytest.approx(
            reference_score(doc["text"], sample_model)
        )


def test_spam_gibberish_and_overlong_words_score_low(spark, sample_model):
    # All three texts are synthetic low-quality examples.
    rng = random.Random(0)
    consonants = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) + "." * (n % 9 == 8)
        for n in range(200)
    )
    texts = ["buy cheap pills now. " * 100, consonants, "a" * 5000]
    assert (
        max(
            row["score"]
            for row in records(
                score_quality(documents(spark, enumerate(texts)), sample_model)
            )
        )
        < 0.3
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((30_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((30_000, 5)) < 0.7)
    label_model = fit_label_model(
        spark.createDataFrame(pa.table({"votes": votes.tolist()})), 5
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.prior == pytest.approx(0.7, abs=0.02)
    posteriors = (
        label_model.posterior(lit(row_votes))
        for row_votes in ([0] * 5, [-1, 0, 0, 1, 1])
    )
    abstain_posterior, conflict_posterior = spark.range(1).select(*posteriors).first()
    assert (
        abstain_posterior == pytest.approx(label_model.prior)
        and conflict_posterior < 0.5
    )


def test_text_signals_match_hand_computed_values(spark):
    (signals,) = (
        spark.range(1)
        .select(text_signals(lit("The cat cat SAT | 42 down."), NEUTRAL + 250))
        .first()
    )
    expected_ratios = [
        12 / 20,
        4 / 20,
        2 / 20,
        1 / 20,
        3 / 7,
        2 / 7,
        1 / 7,
        6 / 7,
        1 / 7,
    ]
    assert list(signals) == pytest.approx([7, *expected_ratios, 0, 0, 0.25])
    (signals,) = (
        spark.range(1)
        .select(text_signals(lit(f"a b c A b c {'d' * 41} {'字' * 41}"), NEUTRAL))
        .first()
    )
    assert (signals["looped_words"], signals["overlong_words"]) == (1 / 8, 1 / 8)


def test_scores_agree_with_held_out_manual_labels(spark, sample_dir):
    scores = index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    labels = read_sample_rows(sample_dir, "labels")
    predictions_by_label = [
        [scores[row["doc_id"]]["kept"] for row in labels if row["quality"] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[1]) > 0.98
        and np.mean(predictions_by_label[0]) < 0.1
    )


def test_handles_edge_case_rows(spark, model):
    corrupted_tail_text = generate_text(1, 20_000) + " | ".join(
        generate_text(2, 200_000).split()
    )
    rows = [
        (1, None),
        (2, " \n"),
        (3, generate_text(900, 200_000)),
        (4, corrupted_tail_text),
        (5, generate_corrupted_text(901)),
        (5, generate_corrupted_text(901)),
    ]
    rows.append((None, generate_text(902, 10)))
    scored_rows = sorted(
        records(score_quality(documents(spark, rows), model)),
        key=lambda row: row["doc_id"] or 9,
    )
    assert [row["kept"] for row in scored_rows] == [
        False,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert (
        scored_rows[0]["score"] == scored_rows[1]["score"] == 0
        and scored_rows[4] == scored_rows[5]
    )
    assert score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("texts", "low", "high"),
    [([], 0.5, 0.5), ([generate_text(n) for n in range(30)], 0.9, 1)],
)
def test_model_trained_on_empty_or_clean_corpus_accepts_prose(spark, texts, low, high):
    trained_model = train_quality_model(documents(spark, enumerate(texts)))
    (row,) = records(
        score_quality(documents(spark, {1: generate_text(99)}), trained_model)
    )
    assert row["kept"] and low <= row["score"] <= high
