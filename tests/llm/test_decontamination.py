"""Tests for benchmark decontamination: latent semantic retrieval and candidate verification."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm import decontamination, queries
from ledgerloom.llm.decontamination import (
    SearchConfig,
    find_benchmark_matches,
    flag_contaminated,
    weighted_lcs_length,
)
from ledgerloom.llm.latent import STRIDE, TERM_DTYPE, Passages, fit_latent_space
from tests.compare import index_by_key, records
from tests.llm.corpus import (
    documents,
    create_df,
    generate_text,
    read_sample_rows,
    tokenize,
)

BENCHMARK_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "text": pa.string(), "solution": pa.string()}
)


def build_dense_term_matrix(texts: list[np.ndarray], num_terms: int) -> np.ndarray:
    """Build the dense passage-by-term matrix naively, as a reference."""
    rows = []
    for text in filter(len, texts):
        strides = [
            np.isin(range(num_terms), text[start : start + STRIDE])
            for start in range(0, max(len(text), 2 * STRIDE), STRIDE)
        ]
        rows += [1.0 * left + right for left, right in zip(strides, strides[1:])]
    return np.array(rows) * (np.arange(num_terms) > 0)


def reference_lcs_overlap(item: list[str], text: list[str]) -> float:
    """Return the fraction of the item's words in its longest common subsequence with the text, using bit vectors."""
    position_masks = {}
    for position, word in enumerate(item):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word in text:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return 1 - unmatched.bit_count() / len(item)


def contains_near_duplicate(item: list[str], text: list[str]) -> bool:
    """Return whether any window of twice the item's length contains at least 70% of its words in order."""
    windows = (text[start : start + 2 * len(item)] for start in range(len(text)))
    return reference_lcs_overlap(item, text) >= 0.7 and any(
        reference_lcs_overlap(item, window) >= 0.7 for window in windows
    )


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    texts = [
        (rng.zipf(1.5, length) % 50).astype(TERM_DTYPE)
        for length in (0, 1, 16, 17, 33, 3000)
    ]
    passages = Passages(texts)
    matrix = build_dense_term_matrix(texts, 50)
    term_vectors = np.vstack([np.zeros(4), rng.normal(size=(49, 4))]).astype(np.float32)
    assert np.allclose(passages.times(term_vectors), matrix @ term_vectors, atol=1e-4)
    terms, sums = passages.transposed_times(passages.times(term_vectors))
    assert sorted(terms) == np.flatnonzero(matrix.any(axis=0)).tolist()
    assert np.allclose(sums, (matrix.T @ matrix @ term_vectors)[terms], atol=1e-2)
    assert passages.frequencies(50).tolist() == [
        len(matrix),
        *(matrix > 0).sum(axis=0)[1:],
    ]


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    texts = [
        (1 + 30 * (n % 4) + rng.integers(0, 30, 64)).astype(TERM_DTYPE)
        for n in range(200)
    ]
    corpus = spark.createDataFrame(
        pa.table({"terms": [text.tobytes() for text in texts]})
    ).repartition(5)
    space = fit_latent_space(corpus, corpus, 121, rank=4, power_iterations=2, seed=0)
    expected = np.linalg.svd(
        build_dense_term_matrix(texts, 121) * space.idf, full_matrices=False
    ).U[:, :4]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    actual, _ = space.embed(Passages(texts))
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=0.01)


def test_weighted_lcs_matches_recursive_definition():
    rng = np.random.default_rng(0)
    weights = rng.random(6)
    for left, right in rng.integers(0, 6, (30, 2, 12)):

        @cache
        def lcs(i: int, j: int) -> float:
            if not (i and j):
                return 0
            gain = weights[left[i - 1]] * (left[i - 1] == right[j - 1])
            return max(lcs(i - 1, j), lcs(i, j - 1), lcs(i - 1, j - 1) + gain)

        assert weighted_lcs_length(left, weights[left], right[None]) == pytest.approx(
            lcs(12, 12)
        )


def test_flags_exactly_the_documents_that_quote_an_item(spark, sample_dir):
    def normalise(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        item["item_id"]: normalise(item["text"])
        for item in read_sample_rows(sample_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalise(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    flags = records(queries.contaminated_documents(spark, sample_dir))
    assert {row["doc_id"]: row["item_ids"] for row in flags} == expected
    assert (
        sum(row["contaminated"] for row in flags)
        == sum(map(bool, expected.values()))
        > 10
    )


def test_paraphrase_matches_equal_brute_force_regardless_of_benchmark_partitioning(
    spark,
):
    rng = random.Random(0)
    items = {
        n: generate_text(1000 + n, rng.choice([12, 30, 60, 200])) for n in range(40)
    }
    texts = {n: generate_text(n, 300) for n in range(200)}
    for item_id, item in items.items():
        words = [
            word if i % 6 != 2 else "rather, something"
            for i, word in enumerate(item.upper().split())
        ]
        texts[item_id] = (
            f"{generate_text(item_id, rng.randint(1, 200))} {' '.join(words)}\n{generate_text(500 + item_id, 30)}"
        )
    docs = documents(spark, texts)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items.items())
    unpartitioned, partitioned = (
        index_by_key(
            find_benchmark_matches(docs, benchmark, search=config).drop("cosine"),
            "doc_id",
            "item_id",
        )
        for config in (SearchConfig(), SearchConfig(part_bytes=8000))
    )
    assert unpartitioned == partitioned
    assert unpartitioned.keys() == {(n, n) for n in items}
    texts, items = (
        {key: tokenize(text) for key, text in side.items()} for side in (texts, items)
    )
    assert unpartitioned.keys() == {
        (n, key)
        for n in texts
        for key in items
        if contains_near_duplicate(items[key], texts[n])
    }


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = [f"word{i}" for i in range(30)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    texts = {
        1: f"{paraphrase} so it is Ulm, in 1879",
        2: f"{paraphrase} but who knows",
        3: "Ulm 1879",
    }
    texts[4] = " ".join(word for i, word in enumerate(question) if i % 5 >= 3)
    texts[5] = " ".join(reversed(question)) + " Ulm 1879"
    benchmark = create_df(
        spark, BENCHMARK_SCHEMA, [(9, " ".join(question), "Ulm (1879)")]
    )
    (match,) = records(
        find_benchmark_matches(
            documents(spark, texts), benchmark, answer=col("solution")
        )
    )
    assert (
        match["doc_id"],
        match["answer_overlap"],
        0.5 <= match["overlap"] < 0.7,
    ) == (1, 1, True)


def test_long_quotation_matches_despite_low_overlap(spark):
    item = generate_text(1, 100)
    texts = {
        num_words: f"{generate_text(2)} {' '.join(item.split()[10 : 10 + num_words])} {generate_text(3)}"
        for num_words in (8, 30)
    }
    (match,) = records(
        find_benchmark_matches(
            documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, [(7, item)])
        )
    )
    assert match["doc_id"] == 30 and match["overlap"] < 0.5


def test_verbatim_text_matches_with_low_rank_latent_space(spark):
    items = {
        n: generate_text(1000 + n, 8 + n % 12 if n % 2 else 300) for n in range(200)
    }
    # For long items, quote 20 words near the boundary between the item's two sections.
    quotes = {
        n: item if n % 2 else " ".join(item.split()[120 + n // 5 :][:20])
        for n, item in items.items()
    }
    texts = {
        n: f"{generate_text(n, 10 + n % 16)} open {quote} close {generate_text(500 + n, 30)}"
        for n, quote in quotes.items()
    }
    matches = find_benchmark_matches(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items.items()),
        search=SearchConfig(rank=16),
    )
    assert index_by_key(matches, "doc_id", "item_id").keys() == {(n, n) for n in items}


def test_very_long_item_matches_full_copy_and_large_excerpt(spark):
    item = generate_text(1, 30_000)
    texts = {
        1: item,
        2: f"{generate_text(2)} {item[-5000:]}",
        3: generate_text(3, 3000),
    }
    matches = find_benchmark_matches(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, [(7, item)])
    )
    excerpt_overlap = pytest.approx(5000 / len(item), rel=0.05)
    assert sorted(matches.select("doc_id", "item_id", "overlap").collect()) == [
        (1, 7, 1),
        (2, 7, excerpt_overlap),
    ]


def test_item_with_high_document_frequency_still_matches(spark):
    items = {n: generate_text(1000 + n, 20) for n in range(150)}
    texts = {
        n: f"{generate_text(n, 5 + n % 16)} {items[0] if n % 3 == 0 else ''} {generate_text(2000 + n, 20)}"
        for n in range(600)
    }
    matches = find_benchmark_matches(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items.items())
    )
    assert index_by_key(matches, "doc_id", "item_id").keys() == {
        (doc_id, 0) for doc_id in range(0, 600, 3)
    }


def test_short_and_cjk_items_match_without_false_positives(spark):
    # The questions and surrounding texts are synthetic.
    items = {
        1: "Who painted Zorvath's violet harbour?",
        2: "of the",
        3: "小明有三个苹果又买了五个梨，他现在一共有多少水果？",
    }
    items[4] = "東京タワーの高さは何メートルですか"
    texts = {
        n: f"{generate_text(n, 20)} of the {generate_text(500 + n, 20)}"
        for n in range(10, 200)
    }
    texts |= {
        1: f"{generate_text(1)} {items[1].upper()} {generate_text(2)}",
        2: "Who painted Zorvath's other violet harbour?",
    }
    texts |= {
        3: f"老师问{items[3]}请回答",
        4: f"問題{items[4]}と聞いた",
        5: "今天天气很好，他在公园散步。",
    }
    matches = find_benchmark_matches(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items.items())
    )
    actual = sorted(matches.select("doc_id", "item_id", "overlap").collect())
    assert actual == [(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 4, 1)]


def test_tied_matches_resolve_to_first_occurrence_despite_term_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "TERMS", 512)
    items = {n: generate_text(1000 + n, 40) for n in range(60)}
    texts = {n: generate_text(n, 200) for n in range(50)} | {
        99: f"{generate_text(1, 100)} {items[7]} {generate_text(2, 300)} {items[7]}"
    }
    (match,) = records(
        find_benchmark_matches(
            documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, items.items())
        )
    )
    assert (match["doc_id"], match["item_id"], match["overlap"]) == (
        99,
        7,
        1,
    ) and 68 < match["near_word"] < 140


def test_edge_case_rows(spark):
    item = generate_text(1, 30)
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, item), (3, None), (4, ""), (5, "ka"), (None, "?")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item),
        (4, f"{generate_text(2, 200_000)} {item}"),
        (5, "ka"),
    ]
    flags = flag_contaminated(documents(spark, rows), benchmark).collect()
    assert sorted(map(tuple, flags), key=lambda row: row[0] or 0) == [
        *((doc_id, False, [], 0) for doc_id in (None, 1, 2)),
        *((doc_id, True, [1, 2], 1) for doc_id in (3, 3, 4)),
        (5, False, [], 0),
    ]
    assert flag_contaminated(documents(spark, []), benchmark).count() == 0
    assert flag_contaminated(
        documents(spark, {1: item}), benchmark.limit(0)
    ).collect() == [(1, False, [], 0)]
