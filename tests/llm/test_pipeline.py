"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm.storage import materialize
from tests.compare import records
from tests.llm.corpus import documents, generate_text, read_sample_rows

BENCHMARK_ITEM = generate_text(999, 40)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 400, lang), lang, lang)
    for doc_id, lang in enumerate(["aa", "aa", "aa", "bb"] * 15)
]
CLEAN_DOCS += [(60, generate_text(60, 100_000), None, None)]
UNKNOWN_LANGUAGE_DOCS = [
    (100, None),
    (101, ""),
    (102, "123 456"),
    (103, "Ελληνικά γράμματα"),
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[-1][1].upper() + " End."),
    (None, generate_text(202)),
]
CONTAMINATED_DOC = (300, f"{generate_text(300)} {BENCHMARK_ITEM}")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def collect_pipeline_outputs(
    spark, data_dir: str, rows: list[tuple]
) -> list[list[dict]]:
    docs_df = documents(spark, rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "sharding" or output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        stage_outputs.append(records(output_df))
    return stage_outputs


def ids(rows) -> Counter:
    return Counter(row["doc_id"] if isinstance(row, dict) else row[0] for row in rows)


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    duplicate_row = CLEAN_DOCS[1]
    language_filtered, deduplicated, decontaminated, mixed, sharded = (
        collect_pipeline_outputs(
            spark,
            data_dir,
            [
                *CLEAN_DOCS,
                duplicate_row,
                *UNKNOWN_LANGUAGE_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
            ],
        )
    )
    assert ids(language_filtered) == ids(
        [*CLEAN_DOCS, duplicate_row, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    )
    assert ids(deduplicated) == ids([*CLEAN_DOCS, CONTAMINATED_DOC])
    assert ids(decontaminated) == ids(CLEAN_DOCS)
    # The two small sources are upsampled to their caps, and the single long document makes up the remainder.
    assert ids(mixed) == ids(CLEAN_DOCS + CLEAN_DOCS[:-1])
    assert all(row in decontaminated for row in mixed)
    assert ids(sharded) == ids(mixed) and all(
        row["text"] == CLEAN_DOCS[row["doc_id"]][1] for row in sharded
    )
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(sharded)


def test_empty_input_returns_no_rows(spark, data_dir):
    assert collect_pipeline_outputs(spark, data_dir, []) == [[]] * 5


def test_language_filter_keeps_text_at_threshold_and_unlabelled_corpus(spark, data_dir):
    at_threshold, below_threshold = (
        (900 + extra, f"{'kamitoyo ' * 50}{'λ' * (400 + extra)}") for extra in (0, 1)
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark,
        documents(spark, [*CLEAN_DOCS[:8], at_threshold, below_threshold]),
        data_dir,
    )
    assert ids(filtered_df.collect()) == ids([*CLEAN_DOCS[:8], at_threshold])
    unlabelled_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS[:1]), data_dir
    )
    assert ids(unlabelled_df.collect()) == ids(
        UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS[:1]
    )


def test_downstream_stages_handle_edge_case_rows(spark, data_dir):
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, generate_text(3, 640)),
            (3, generate_text(3, 640)),
            (None, generate_text(4, 640)),
        ],
    )
    ids_by_stage = {
        name: ids(stage(spark, docs_df, data_dir).collect())
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    assert ids_by_stage["near_duplicates"] == {1: 1, 3: 1}
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["sharding"]
        == {1: 1, 2: 1, 3: 2, None: 1}
    )
    assert ids_by_stage["source_mix"].keys() == {3, None}


def test_sample_corpus_is_deduplicated_decontaminated_and_evenly_sharded(
    spark, sample_dir
):
    sharded = records(corpus_pipeline.run(spark, sample_dir))
    texts = {row["doc_id"]: row["text"] for row in sharded}
    shard_sizes = Counter()
    assert len(set(texts.values())) == len(texts) > 700
    assert not any(
        item["text"] in text
        for item in read_sample_rows(sample_dir, "benchmark")
        for text in texts.values()
    )
    assert set(ids(sharded).values()) == {1, 2}
    for row in sharded:
        shard_sizes[row["shard"]] += row["size"]
    assert len(shard_sizes) == 24 and max(shard_sizes.values()) < 1.01 * min(
        shard_sizes.values()
    )
