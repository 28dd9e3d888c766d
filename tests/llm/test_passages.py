"""Tests for passage deduplication at arbitrary word offsets. All texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.repeats import deduplicate_text_units
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    reference_remove_repeats,
    table,
    tokenize,
)


def remove_repeated_passages(docs_df, min_words: int = 20):
    return deduplicate_text_units(docs_df, passage_words=min_words)


def collect_texts_by_id(df) -> dict:
    return dict(df.select("doc_id", "text").collect())


def test_query_keeps_only_first_occurrence_of_lines_and_passages(spark, tmp_path):
    words = [f"word{number}" for number in range(60)]
    passage = (
        f"{' '.join(words[:27])}. {' '.join(words[27:33])}. {' '.join(words[33:])}"
    )
    line = "- Released under a free licence.\n"
    cases = {
        1: (f"First {passage} one.\n{line}Thank you.", None),
        2: (f"Second {passage} two.", "Second two."),
        3: (f"Third {' '.join(words[3:23])} three.", "Third three."),
        4: (f"Fourth {' '.join(words[3:22])} four.", None),
        5: (f"Fifth.\n{line}Five.\nThank you.", "Fifth.\nFive.\n"),
        6: ("Tiny text", None),
        7: ("Tiny text", ""),
        8: ("甲\n版权所有，未经许可不得转载", None),
        9: (f"版权所有，未经许可不得转载\n{passage} 乙", "乙"),
    }
    pq.write_table(
        table(DOCUMENT_SCHEMA, [(doc_id, text) for doc_id, (text, _) in cases.items()]),
        tmp_path / "documents.parquet",
    )
    expected = {
        doc_id: text if cleaned_text is None else cleaned_text
        for doc_id, (text, cleaned_text) in cases.items()
    }
    cleaned_by_id = {
        row.doc_id: row
        for row in queries.repeated_passages(spark, str(tmp_path)).collect()
    }
    assert {doc_id: row.text for doc_id, row in cleaned_by_id.items()} == expected
    assert cleaned_by_id[9].removed == [
        (0, 14, "line"),
        (14, 15 + len(passage), "passage"),
    ]


@pytest.mark.parametrize("min_words", [3, 9, 20])
def test_overlapping_and_periodic_repeats_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    texts = {
        n: " ".join(
            rng.choices(["a", "bb", "a.", "bb\n"], [9, 9, 1, 1], k=rng.randrange(90))
        )
        for n in range(300)
    }
    texts |= {
        300 + n: " ".join(f"w{n}x{i % (1 + n % 15)}" for i in range(21 + n // 15))
        for n in range(300)
    }
    cleaned_texts = collect_texts_by_id(
        remove_repeated_passages(documents(spark, texts), min_words)
    )
    assert {
        doc_id: tokenize(text) for doc_id, text in cleaned_texts.items()
    } == reference_remove_repeats(texts, min_words)


def test_words_are_normalised(spark):
    texts = {
        1: "The ﬁrst Straße, café ＡＢ",
        2: "own\nthe FIRST strasse café ab!\nend",
    }
    assert collect_texts_by_id(remove_repeated_passages(documents(spark, texts))) == {
        1: texts[1],
        2: "own\nend",
    }


def test_handles_edge_case_rows(spark):
    text = generate_text(1)
    long_text = "again\n" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "---\n---"),
        (4, text),
        (4, text),
        (None, text),
        (5, long_text),
    ]
    cleaned_rows = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted(map(tuple, cleaned_rows), key=lambda row: row[0] or 0) == [
        (None, text, [], 0),
        (1, None, [], 0),
        (2, "", [], 0),
        (3, "---\n---", [], 0),
        *[(4, text, [], 0)] * 2,
        (5, "again\n", [(6, len(long_text), "line")], 199_999),
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert collect_texts_by_id(
        remove_repeated_passages(documents(spark, {1: None}))
    ) == {1: None}
    assert collect_texts_by_id(
        remove_repeated_passages(documents(spark, {None: text}))
    ) == {None: text}
