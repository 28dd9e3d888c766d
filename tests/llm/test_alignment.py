"""Tests for cross-tokenizer alignment against a reference that tokenises whole texts and merges the token lists."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from ledgerloom.llm import alignment, queries
from ledgerloom.llm.alignment import (
    align_tokens,
    count_links,
    label_groups,
    summarise_alignments,
    alignment_summary,
)
from ledgerloom.llm.tokenising import (
    Tokenizer,
    WordTokenCache,
    load_byte_level_tokenizer,
    load_sentencepiece_tokenizer,
    tokenise,
)
from tests.compare import records
from tests.llm.corpus import documents, generate_text, read_sample_rows

# Fragments used to generate edge-case texts.
EDGE_CASE_CHARS = [
    *" " * 12,
    *map(chr, (0, 0x1C, 0x85, 0xA0, 0x301, 0x2003, 0x3000)),
    *"\n\t\r.'9é中😀ж",
]
EDGE_CASE_CHARS += ["  ", "the", "it's", "'ll", "<s>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def pair(spark, paths) -> tuple[Tokenizer, Tokenizer]:
    return load_byte_level_tokenizer(spark, paths[0]), load_sentencepiece_tokenizer(
        spark, paths[1]
    )


@pytest.fixture(scope="module")
def plain_groups(paths):
    """Return a reference function that maps a text to its alignment groups, as (A ids, B ids) pairs."""
    a = tokenizers.Tokenizer.from_file(paths[0])
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True

    def piece_byte_length(token_id: int) -> int:
        return (
            1
            if b.is_byte(token_id)
            else len(b.id_to_piece(token_id).replace("▁", " ").encode())
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text or "▁" in text:
            return []
        a_encoding = a.encode(" " + text, add_special_tokens=False)
        b_ids = b.encode(text)
        a_ends = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
        b_ends = dict(zip(accumulate(map(piece_byte_length, b_ids)), b_ids))
        groups = [([], [])]
        for end in sorted(a_ends.keys() | b_ends.keys()):
            for side, ends in zip(groups[-1], (a_ends, b_ends)):
                side += [ends[end]] if end in ends else []
            groups += [([], [])] if end in a_ends and end in b_ends else []
        return groups[:-1]

    return align_text


def reference_summaries(rows: list[tuple], plain_groups) -> Counter:
    aligned = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {}
    summaries = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts.get(b_id, 0), count)
    for doc_id, groups in aligned:
        serialised = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        link_counts = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        link_stats = (
            len(link_counts),
            sum(count == best for count, best in link_counts),
            sum(count for count, _ in link_counts),
        )
        summaries[
            doc_id,
            *token_counts,
            len(groups),
            *link_stats,
            serialised and hashlib.sha256(serialised.encode()).hexdigest(),
        ] += 1
    return summaries


def test_label_groups_converges_on_long_run_of_staggered_tokens():
    a_lengths = [3, 1, *[2] * 5000, 1, 1, 1]
    b_lengths = [1, 2, *[2] * 5000, 1, 3]
    a_groups, b_groups = label_groups(np.array(a_lengths), np.array(b_lengths))
    assert (a_groups.tolist(), b_groups.tolist()) == (
        [0, *[1] * 5001, 2, 2, 2],
        [0, 0, *[1] * 5001, 2],
    )


@pytest.mark.parametrize("by_words", [True, False])
def test_per_word_encoding_matches_whole_text_encoding(pair, plain_groups, by_words):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(30))) + "▁" * (n % 50 == 0)
        for n in range(5000)
    ]
    assert all(tokenizer.keeps_words_apart for tokenizer in pair)
    actual = tokenise(
        pa.array(texts),
        [Tokenizer(tokenizer.shared, tokenizer.runs, by_words) for tokenizer in pair],
    )
    for side, ids in enumerate(actual):
        assert ids.to_pylist() == [
            [token_id for group in plain_groups(text) for token_id in group[side]]
            for text in texts
        ]


@pytest.mark.parametrize("capacity", [0, 20_000, 1 << 20])
def test_word_cache_preserves_ids_and_respects_capacity(pair, capacity):
    rng = random.Random(1)
    cache = WordTokenCache(len(pair), capacity)
    for size in (0, 300, 1, 0, 300, 300, 300):
        texts = [
            "".join(rng.choices([*EDGE_CASE_CHARS, "▁"], k=rng.randrange(30)))
            for _ in range(size)
        ]
        batch = pa.array([None, *texts], pa.string())
        assert tokenise(batch, pair, cache) == tokenise(batch, pair)
        assert cache.size <= capacity


def test_word_cache_does_not_evict_frequent_word():
    cache = WordTokenCache(1, capacity=4000)
    encode_counts = Counter()

    def encode(words: pa.Array) -> list[pa.Array]:
        encode_counts.update(words.to_pylist())
        return [pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))]

    for batch in range(50):
        words = [*(b"%d-%d" % (batch, i) for i in range(20)), b"the"]
        assert cache.recall(pa.array(words), encode)[0].to_pylist() == list(
            map(list, words)
        )
    assert encode_counts[b"the"] == 1 and len(cache.words) < 200


def test_groups_decode_identically_on_both_sides_and_reconstruct_text(spark, pair):
    texts = {
        1: "Unbelievably, 12345 naïve cafés\n\n  中文 😀<|endoftext|>",
        2: " ",
        3: generate_text(3, lang="cc"),
    }
    for row in records(align_tokens(documents(spark, texts), *pair)):
        decoded = {"a": {}, "b": {}}
        for (side, groups), tokenizer in zip(decoded.items(), pair):
            for token_id, group in zip(
                row["alignment"][f"{side}_ids"], row["alignment"][f"{side}_groups"]
            ):
                groups[group] = (
                    groups.get(group, b"") + tokenizer.spellings[token_id].as_py()
                )
        assert decoded["a"] == decoded["b"] and list(decoded["a"]) == list(
            range(len(decoded["a"]))
        )
        assert b"".join(decoded["a"].values()).decode() == " " + row["text"]


def test_query_matches_brute_force(spark, sample_dir, plain_groups):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    actual = queries.token_alignments(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == reference_summaries(rows, plain_groups)


def test_tied_links_are_all_best_and_plan_has_one_python_eval(spark, pair, capsys):
    aligned = align_tokens(
        documents(spark, enumerate(["17", "27", "17", "27", "37"])), *pair
    )
    counts = count_links(
        aligned.select(alignment_summary(aligned["alignment"])["links"].alias("links"))
    )
    by_token = {
        pair[0].spellings[row["a_id"]].as_py(): (row["count"], row["is_best"])
        for row in records(counts)
    }
    assert by_token == {b" 17": (2, True), b" 27": (2, True), b" 37": (1, False)}
    counts.select("link").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_edge_case_rows(spark, pair, plain_groups):
    rows = [
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (4, "twice over"),
        (4, "twice over"),
        (None, "a b"),
        (5, "x" * 100_000),
    ]
    rows += [(6, generate_text(6, 150_000)), (7, "\n")]
    for subset in (rows, rows[:1], rows[:3], []):
        actual = summarise_alignments(
            align_tokens(documents(spark, subset), *pair)
        ).collect()
        assert Counter(map(tuple, actual)) == reference_summaries(subset, plain_groups)


def test_group_spans_are_contiguous_and_match_decoded_tokens(spark, pair, plain_groups):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                None,
                "",
                "▁",
                " ",
                *("".join(rng.choices(EDGE_CASE_CHARS, k=20)) for _ in range(100)),
            ]
        )
    )
    spans = records(
        alignment.explode_group_spans(
            align_tokens(documents(spark, texts), *pair), pair[0]
        ),
        "doc_id",
        "group",
    )
    for doc_id, text in texts.items():
        doc_spans = [row for row in spans if row["doc_id"] == doc_id]
        assert [(row["a_ids"], row["b_ids"]) for row in doc_spans] == plain_groups(text)
        for row, start in zip(doc_spans, [0, *(row["stop"] for row in doc_spans)]):
            span_bytes = b" " * (row["group"] == 0) + text.encode()[start : row["stop"]]
            decoded = (
                tokenizer.spellings.take(row[side]).to_pylist()
                for tokenizer, side in zip(pair, ("a_ids", "b_ids"))
            )
            assert (row["start"], *map(b"".join, decoded)) == (
                start,
                span_bytes,
                span_bytes,
            )
