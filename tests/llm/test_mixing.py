"""Tests for source mixing: token targets, Sainte-Laguë quotas and the sampling plan."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import mix_sources, sample_whole_documents
from tests.compare import assert_same_rows, index_by_key, records
from tests.llm.corpus import run_reference_sql, documents, read_sample_rows

WEIGHTS = {"big": 1.0, "mid": 2.3, "other": 0.7, "small": 9.0}
SETTINGS = {"scale": 1.2, "max_epochs": 2.5, "block_tokens": 16, "shards": 5}


def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["big"] * 150
        + ["mid"] * 60
        + ["other"] * 30
        + ["small"] * 4
        + ["unweighted"] * 3
    )
    return documents(
        spark,
        [
            (doc_id, "w " * rng.randint(0, 90), None, name)
            for doc_id, name in enumerate(sources)
        ],
    )


def build_mix_plan(spark, **overrides):
    weights = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight double"
    )
    return mix_sources(corpus(spark), weights, **{**SETTINGS, **overrides})


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(spark)


def test_query_targets_match_reference_sql_and_are_met_within_one_block(
    spark, sample_dir
):
    actual = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("taken"), run_reference_sql(sample_dir, "source_targets")
    )
    sources = {
        doc["doc_id"]: doc["source"]
        for doc in read_sample_rows(sample_dir, "documents")
    }
    sampled_tokens = Counter()
    for row in records(actual):
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_tokens[sources[row["doc_id"]], row["target"]] += row["taken"]
    assert all(
        abs(num_tokens - target) <= 16
        for (_, target), num_tokens in sampled_tokens.items()
    )


def test_quotas_match_sequential_highest_quotient_allocation(mix):
    sources = {row["source"]: row for row in records(mix.documents) if row["target"]}
    assert sources.keys() == WEIGHTS.keys()
    assert sources["small"]["target"] == 2.5 * sources["small"]["source_size"]
    assert sources["big"]["target"] / sources["other"]["target"] == pytest.approx(
        1 / 0.7
    )

    total_blocks = round(sum(row["target"] for row in sources.values()) / 16)
    allocated = Counter()
    expected = Counter()
    for shard in range(5):
        while allocated.total() < (shard + 1) * total_blocks // 5:
            eligible = [
                name
                for name in sorted(sources)
                if 16 * allocated[name] < 2.5 * sources[name]["source_size"]
            ]
            selected = max(
                eligible,
                key=lambda name: sources[name]["target"] / (2 * allocated[name] + 1),
            )
            allocated[selected] += 1
            expected[selected, shard] += 1
    assert {
        (row["source"], row["shard"]): row["blocks"]
        for row in records(mix.quotas)
        if row["blocks"]
    } == expected


def test_query_matches_sequential_read_of_shuffled_sources_up_to_quota(
    spark, sample_dir
):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    actual = index_by_key(queries.source_mix(spark, sample_dir), "doc_id")
    docs_by_source = defaultdict(list)
    for doc in records(
        docs.select("doc_id", "source", xxhash64(lit(0), "doc_id").alias("lot")),
        "source",
        "lot",
    ):
        docs_by_source[doc["source"]].append(actual[doc["doc_id"]])
    quotients = [
        (-source_docs[0]["target"] / (2 * allocated + 1), source)
        for source, source_docs in docs_by_source.items()
        for allocated in range(math.ceil(2 * source_docs[0]["source_size"] / 16))
    ]
    total_blocks = round(
        sum(source_docs[0]["target"] for source_docs in docs_by_source.values()) / 16
    )
    blocks = Counter(source for _, source in sorted(quotients)[:total_blocks])
    expected = Counter()
    for source, source_docs in docs_by_source.items():
        remaining = 16 * blocks[source]
        for doc in source_docs * 2:
            expected[doc["doc_id"]] += min(doc["size"], remaining)
            remaining -= min(doc["size"], remaining)
    assert {doc_id: row["taken"] for doc_id, row in actual.items()} == dict(expected)


def test_quotient_ties_are_broken_by_source_name(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * 32, None, source)
            for doc_id, source in enumerate([None, "b", "a"])
        ],
    )
    mix = mix_sources(
        docs, docs.selectExpr("source", "1 AS weight"), scale=2 / 3, shards=1
    )
    assert dict(mix.quotas.select("source", "blocks").collect()) == {
        "a": 2,
        "b": 1,
        None: 1,
    }


def test_pieces_fill_quotas_and_sum_to_sampled_tokens(mix):
    by_document = Counter()
    by_quota = Counter()
    by_epoch = defaultdict(list)
    for piece in records(mix.pieces, "first_token"):
        by_document[piece["doc_id"]] += piece["tokens"]
        by_quota[piece["source"], piece["shard"]] += piece["tokens"]
        by_epoch[piece["doc_id"], piece["epoch"]] += range(
            piece["first_token"], piece["first_token"] + piece["tokens"]
        )
    assert by_document == {
        row["doc_id"]: row["taken"] for row in records(mix.documents) if row["taken"]
    }
    assert all(
        math.ceil(by_quota[row["source"], row["shard"]] / 16) == row["blocks"]
        for row in records(mix.quotas)
    )
    assert all(tokens == list(range(len(tokens))) for tokens in by_epoch.values())


def test_at_most_one_document_per_source_is_truncated_and_copy_counts_are_rounded(
    spark, mix
):
    docs = [row for row in records(mix.documents) if row["size"]]
    assert (
        max(
            Counter(
                row["source"] for row in docs if row["taken"] % row["size"]
            ).values()
        )
        == 1
    )
    expected_copies = {
        row["doc_id"]: math.floor(row["taken"] / row["size"] + 0.5) for row in docs
    }
    actual_copies = Counter(
        row["doc_id"] for row in records(sample_whole_documents(corpus(spark), mix))
    )
    assert actual_copies == {
        doc_id: count for doc_id, count in expected_copies.items() if count
    }


def test_sampling_depends_on_seed_but_not_on_shuffle_partitions(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    assert index_by_key(build_mix_plan(session).documents, "doc_id") == index_by_key(
        mix.documents, "doc_id"
    )
    assert index_by_key(
        build_mix_plan(spark, seed=1).documents, "doc_id"
    ) != index_by_key(mix.documents, "doc_id")


def test_edge_case_rows(spark):
    rows = [
        (1, None, None, "A"),
        (2, " \t\x0b", None, "A"),
        (3, "x y " * 900, None, "b"),
        (4, "w " * 500_000),
    ]
    rows += [rows[2], (None, "w " * 200, None, "b")]
    actual = (
        queries.build_corpus_mix(documents(spark, rows))
        .documents.drop("source")
        .collect()
    )
    assert sorted(map(tuple, actual), key=lambda row: row[0] or 0) == [
        (None, 200, 2000, 4000, 400),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        *[(3, 900, 2000, 4000, 1800)] * 2,
        (4, 500_000, 500_000, 749_000, pytest.approx(749_000, abs=8)),
    ]
    empty_mix = queries.build_corpus_mix(documents(spark, []))
    assert [df.count() for df in empty_mix] == [0, 0, 0]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = documents(spark, {1: "", 2: ""})
    weights = spark.sql("SELECT string(NULL) AS source, 1 AS weight")
    mix = mix_sources(docs, weights, scale=9, max_epochs=2, size=col("doc_id") * 64)
    assert dict(mix.documents.select("doc_id", "taken").collect()) == {1: 128, 2: 256}
