"""Tests for deduplicating text units such as lines, sentences and paragraphs."""

import re
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from ledgerloom.llm import queries
from ledgerloom.llm.repeats import deduplicate_text_units
from tests.compare import index_by_key, records
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    reference_remove_repeats,
    tokenize,
)


def collect_texts_by_id(df) -> dict:
    return {row["doc_id"]: row["text"] for row in records(df)}


@pytest.mark.parametrize("min_words", [1, 20])
def test_line_deduplication_matches_brute_force(spark, sample_dir, min_words):
    seen, expected = set(), {}
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        lines = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", doc["text"]):
            words = tuple(re.findall(r"\w+", line.casefold()))
            lines.append(
                (
                    words in seen if words else bool(lines) and lines[-1][0],
                    len(words),
                    line,
                )
            )
            seen.add(words)
        runs = [list(run) for _, run in groupby(lines, key=lambda line: line[0])]
        retained_runs = (
            run
            for run in runs
            if not run[0][0] or sum(line[1] for line in run) < min_words
        )
        expected[doc["doc_id"]] = "".join(
            line[2] for run in retained_runs for line in run
        )
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    assert (
        collect_texts_by_id(deduplicate_text_units(docs_df, "line", min_words))
        == expected
    )


def test_deleting_removed_spans_reproduces_cleaned_text(spark, sample_dir):
    cleaned_by_id = index_by_key(queries.repeated_passages(spark, sample_dir), "doc_id")
    docs = read_sample_rows(sample_dir, "documents")
    first_doc_by_text = {}
    assert len(cleaned_by_id) == len(docs)
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        text = doc["text"]
        result = cleaned_by_id[doc["doc_id"]]
        for span in reversed(result["removed"]):
            text = text[: span["start"]] + text[span["stop"] :]
        assert text == result["text"]
        if (
            first_doc_by_text.setdefault(doc["text"], doc) is not doc
            and len(doc["text"].split()) > 50
        ):
            assert text == ""
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    expected = reference_remove_repeats(texts, min_words=20)
    assert {
        doc_id: tokenize(row["text"]) for doc_id, row in cleaned_by_id.items()
    } == expected
    for doc_id, row in cleaned_by_id.items():
        assert row["removed_words"] == len(tokenize(texts[doc_id])) - len(
            expected[doc_id]
        )
        assert bool(row["removed"]) == bool(row["removed_words"])


def test_min_words_limits_coincidental_sentence_matches(spark, sample_dir):
    cleaned_rows = records(
        deduplicate_text_units(
            queries.read_corpus_table(spark, sample_dir, "documents"), "sentence", 20
        )
    )
    assert sum(not row["removed"] for row in cleaned_rows) > 0.8 * len(cleaned_rows)


def test_sentence_deduplication_detects_passage_within_line(spark):
    passage = generate_text(0, 60)
    texts = {
        n: f"{generate_text(n)} Café {n} {passage} {generate_text(-n - 9)} Read our terms of use."
        for n in (1, 2)
    }
    docs_df = documents(spark, texts)
    cleaned_by_id = index_by_key(
        deduplicate_text_units(docs_df, "sentence", min_words=20), "doc_id"
    )
    first_sentence = passage[: passage.index(".") + 1]
    assert cleaned_by_id[1]["removed"] == []
    assert (
        cleaned_by_id[2]["text"]
        == f"{generate_text(2)} Café 2 {first_sentence} {generate_text(-11)} Read our terms of use."
    )
    assert cleaned_by_id[2]["removed_words"] == 50


def test_normalises_units_and_keeps_occurrence_with_lowest_rank(spark):
    docs_df = documents(
        spark,
        {
            1: "own\n\nThe ﬁrst\nSTRASSE!\n \nend",
            2: "the first  straße",
            3: "the first\n\nend",
        },
    )
    cleaned_df = deduplicate_text_units(
        docs_df, "paragraph", rank=expr("nullif(doc_id, 1)")
    )
    assert collect_texts_by_id(cleaned_df) == {
        1: "own\n\n",
        2: "the first  straße",
        3: "the first\n\nend",
    }


def test_line_in_every_document_is_deduplicated_map_side_before_shuffle(spark, capsys):
    cleaned_df = deduplicate_text_units(
        documents(spark, {n: f"own {n}\nAll rights reserved." for n in range(300)})
    )
    cleaned_df.explain()
    assert re.search(
        r"Exchange hashpartitioning\(digest.*\n.*WindowGroupLimit.*Partial",
        capsys.readouterr().out,
    )
    assert [
        doc_id
        for doc_id, text in collect_texts_by_id(cleaned_df).items()
        if "rights" in text
    ] == [0]


def test_handles_edge_case_rows(spark):
    long_text = "again\n" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "---\n---"),
        (4, "a\nb\na"),
        (4, "a\nb\na"),
        (None, "a\na"),
        (5, long_text),
    ]
    cleaned_rows = deduplicate_text_units(documents(spark, rows)).collect()
    assert sorted(map(tuple, cleaned_rows), key=lambda row: row[0] or 0) == [
        (None, "a\na", [], 0),
        (1, None, [], 0),
        (2, "", [], 0),
        (3, "---\n---", [], 0),
        *[(4, "a\nb\n", [(4, 5, "line")], 1)] * 2,
        (5, "again\n", [(6, len(long_text), "line")], 199_999),
    ]
    assert deduplicate_text_units(documents(spark, [])).count() == 0
    assert collect_texts_by_id(deduplicate_text_units(documents(spark, {1: None}))) == {
        1: None
    }
