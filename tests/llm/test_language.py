"""Tests for language identification: decoding, spans, scripts and held-out accuracy."""

import random
import unicodedata
import zlib
from collections import Counter
from itertools import groupby, product
from string import ascii_lowercase

import numpy as np
import pytest

from ledgerloom.llm import language, queries
from ledgerloom.llm.language import identify_languages, train_language_model, viterbi
from ledgerloom.llm.text import folded_word_character, hash_bucket
from tests.compare import index_by_key, records
from tests.llm.corpus import documents, generate_text, read_sample_rows

TRAINING = [
    (doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate(["aa", "bb", "bb", "cc"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*TRAINING, (98, None, "aa"), (99, "Ελληνικά", None)])
    )


def predict_languages(spark, model, *texts) -> list[dict]:
    return records(
        identify_languages(documents(spark, enumerate(texts)), model), "doc_id"
    )


def plain_words(text: str) -> list[tuple[str, np.ndarray]]:
    """Return each word's script and the hash buckets of the unigram, bigram and trigram at each letter."""
    scripts = [
        (
            unicodedata.name(char).split()[0]
            if unicodedata.category(char)[0] in "LM"
            else ""
        )
        for char in text
    ]
    letters = [
        *(
            folded_word_character(char) if script else 0
            for char, script in zip(text, scripts)
        ),
        0,
    ]
    words = []
    for script, positions in groupby(range(len(text)), scripts.__getitem__):
        bigrams = {i: letters[i] << 21 | letters[i - 1] for i in positions}
        codes = [
            code
            for i, bigram in bigrams.items()
            for code in (letters[i], bigram, bigram << 21 | letters[i + 1])
        ]
        words += (
            [(script, hash_bucket(np.array(codes, np.uint64), language.BUCKET_BITS))]
            if script
            else []
        )
    return words


def reference_viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Run the textbook Viterbi algorithm on a word-by-language score matrix."""
    switch_costs = penalty * (1 - np.eye(scores.shape[1]))
    path_scores = scores[0]
    backpointers = []
    for word_scores in scores[1:]:
        backpointers.append((path_scores - switch_costs).argmax(axis=1))
        path_scores = (path_scores - switch_costs).max(axis=1) + word_scores
    labels = [path_scores.argmax()]
    for predecessors in reversed(backpointers):
        labels.append(predecessors[labels[-1]])
    return np.array(labels[::-1])


def reference_language_predictions(
    training: list[tuple[str, str]], texts: list[str]
) -> list[tuple[str, float]]:
    """Return each text's language and score using a dense, smoothed n-gram model trained word by word."""
    doc_counts = Counter(lang for _, lang in training)
    langs = sorted(doc_counts)
    counts = np.zeros((len(doc_counts), language.BUCKETS))
    script_counts = [Counter() for _ in langs]
    for text, lang in training:
        for script, buckets in plain_words(text):
            np.add.at(counts[langs.index(lang)], buckets, 1)
            script_counts[langs.index(lang)][script] += 1
    probs = counts / counts.sum(axis=1, keepdims=True)
    log_probs = np.log(
        0.99 * probs
        + 0.01 * (probs.sum(axis=0) + 1 / language.BUCKETS) / (len(langs) + 1)
    )

    def predict(text: str) -> tuple[str, float]:
        if not (words := plain_words(text)):
            return "und", 0.0
        allowed = [
            [counter[script] >= 0.01 * counter.total() for counter in script_counts]
            for script, _ in words
        ]
        scores = np.where(
            allowed,
            [log_probs[:, buckets].sum(axis=1) / 3 for _, buckets in words],
            language.EXCLUDED_SCORE,
        )
        scores[0] += np.log([doc_counts[lang] + 1 for lang in langs])
        labels = reference_viterbi(scores, 12.0)
        ngrams_per_lang = np.bincount(labels, [len(buckets) for _, buckets in words])
        dominant = ngrams_per_lang.argmax()
        log_scores = scores[labels == dominant].sum(axis=0)
        return (
            langs[dominant],
            ngrams_per_lang[dominant]
            / ngrams_per_lang.sum()
            / np.exp(log_scores - log_scores[dominant]).sum(),
        )

    return list(map(predict, texts))


def test_query_matches_reference_predictions(spark, tmp_path):
    mixed = [
        f"{generate_text(n, n % 7 + 1)} {generate_text(n, n % 5 + 1, 'bb')} {generate_text(n, n % 3 + 1, 'cc')}"
        for n in range(60)
    ]
    unlabelled = [
        *mixed,
        *mixed[:2],
        None,
        "",
        "12 + 3",
        generate_text(7, 3000, "bb").upper(),
    ]
    rows = [
        *TRAINING,
        *((doc_id, text, None) for doc_id, text in enumerate(unlabelled, 100)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    training = [
        (text, lang)
        for doc_id, text, lang in TRAINING
        if zlib.crc32(b"%d" % doc_id) % 5
    ]
    langs, scores = zip(
        *reference_language_predictions(training, [text or "" for _, text, _ in rows])
    )
    predictions = records(queries.document_languages(spark, str(tmp_path)), "doc_id")
    assert tuple(row["lang_pred"] for row in predictions) == langs
    assert [row["score"] for row in predictions] == pytest.approx(scores, abs=1e-4)
    assert sum(0.3 < score < 0.9 for score in scores) > 30


@pytest.mark.parametrize("window", [1, 3, 1024])
def test_viterbi_matches_exhaustive_search(monkeypatch, window):
    monkeypatch.setattr(language, "VITERBI_WINDOW", window)
    rng = np.random.default_rng(0)
    paths = np.array(list(product(range(3), repeat=8)))
    for penalty in rng.uniform(0.01, 3, 40):
        scores = rng.normal(size=(3, 8))
        path_scores = scores[paths, range(8)].sum(axis=1) - penalty * (
            np.diff(paths) != 0
        ).sum(axis=1)
        decoded = [
            label
            for start, stop, label in viterbi(scores, penalty)
            for _ in range(start, stop)
        ]
        assert decoded == paths[path_scores.argmax()].tolist()


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    predictions = index_by_key(queries.document_languages(spark, sample_dir), "doc_id")
    docs = read_sample_rows(sample_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (doc_id, text, lang if zlib.crc32(b"%d" % doc_id) % 5 else "secret")
        for doc_id, text, lang in TRAINING
    ]
    assert queries.train_corpus_language_model(documents(spark, rows)).languages == [
        "aa",
        "bb",
        "cc",
    ]


def test_spans_split_on_language_change_but_not_on_single_loanword(spark, model):
    parts = {
        "aa": generate_text(100, 20),
        "bb": generate_text(101, 60, "bb"),
        "cc": generate_text(102, 1, "cc"),
    }
    text = "\n".join(parts.values())
    mixed, with_loanword = predict_languages(
        spark, model, text, f"{generate_text(100)} zu {generate_text(101)}"
    )
    assert {
        span["lang"]: text[span["start"] : span["stop"]] + "."
        for span in mixed["spans"]
    } == parts
    letter_counts = {lang: sum(map(str.isalpha, part)) for lang, part in parts.items()}
    assert (mixed["lang_pred"], mixed["score"]) == (
        "bb",
        pytest.approx(letter_counts["bb"] / sum(letter_counts.values())),
    )
    assert [span["lang"] for span in with_loanword["spans"]] == ["aa"]


def test_edge_case_rows(spark, model):
    late_switch_text = f"{generate_text(1, 50_000)} {generate_text(2, 100_000, 'bb')}"
    predictions = predict_languages(
        spark,
        model,
        None,
        "",
        "12 \u0301 ?",
        "Ελληνικά 中文",
        late_switch_text,
        "бавеги",
        "бавеги",
    )
    assert [
        (row["lang_pred"], round(row["score"], 1), len(row["spans"]))
        for row in predictions
    ] == [
        *[("und", 0, 0)] * 3,
        ("bb", 0, 1),
        ("bb", 0.7, 2),
        *[("cc", 1, 1)] * 2,
    ]
    assert predict_languages(spark, model) == []
    assert predict_languages(spark, model, None)[0]["lang_pred"] == "und"
    assert (
        predict_languages(spark, train_language_model(documents(spark, [])), "words")[
            0
        ]["lang_pred"]
        == "und"
    )


def test_model_supports_hundreds_of_languages(spark):
    def make_text(lang_id: int, seed: int) -> str:
        letters = random.Random(lang_id).sample(ascii_lowercase, 12)
        return " ".join(
            random.Random(seed).choices(
                ["".join(letters[start : start + 4]) for start in range(9)], k=40
            )
        )

    trained_model = train_language_model(
        documents(spark, [(n, make_text(n, 0), f"l{n}") for n in range(300)])
    )
    predictions = predict_languages(
        spark, trained_model, *(make_text(lang_id, 1) for lang_id in range(300))
    )
    assert [row["lang_pred"] for row in predictions] == [
        f"l{lang_id}" for lang_id in range(300)
    ]


def test_letter_count_ties_are_broken_by_language_name(spark, model):
    predictions = predict_languages(
        spark, model, "бавегидо kamitoyo", "kamitoyo бавегидо"
    )
    assert [(row["lang_pred"], round(row["score"], 3)) for row in predictions] == [
        ("aa", 0.5)
    ] * 2
