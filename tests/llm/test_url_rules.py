"""Tests for URL rule matching backed by sorted digest arrays."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries, url_rules
from ledgerloom.llm.url_rules import (
    DigestArray,
    RuleIndex,
    build_rule_index,
    apply_url_rules,
)
from tests.compare import assert_same_rows, records
from tests.llm.corpus import PAGE_SCHEMA, run_reference_sql, create_df

RULE_SCHEMA = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))


def make_rule_index(spark, rules, **options) -> RuleIndex:
    return build_rule_index(
        spark.createDataFrame(pa.Table.from_pylist(list(rules), RULE_SCHEMA)), **options
    )


def collect_verdicts(spark, index: RuleIndex, urls, **options) -> list[tuple]:
    rows = records(
        apply_url_rules(
            create_df(spark, PAGE_SCHEMA, enumerate(urls)), index, **options
        ),
        "page_id",
    )
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir),
        run_reference_sql(sample_dir, "url_verdicts"),
    )


def test_multi_segment_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "cc", "é", "dd"], k=rng.randint(2, 4)))
        return host, "".join(["/", *rng.choices("/xyß", k=4)][: rng.randint(0, 5)])

    verdicts = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    rules = [
        {"host": host, "path": path, "verdict": verdict}
        for (host, path), verdict in verdicts.items()
    ]
    assert (
        len(make_rule_index(spark, rules, folder=tmp_path, segment_keys=40).segments)
        > 8
    )
    url_parts = [generate_host_and_path() for _ in range(1000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in verdicts
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                verdicts.get(longest_match, "allow"),
            )
        )
    assert (
        collect_verdicts(
            spark,
            RuleIndex.open(tmp_path),
            [f"https://{host}{path}?q" for host, path in url_parts],
        )
        == expected
    )


def test_remote_segments_are_memory_mapped_from_copies_fetched_by_spark(
    spark, monkeypatch
):
    index = make_rule_index(spark, queries.URL_RULES)
    monkeypatch.setattr(url_rules, "mounted_path", {}.get)
    assert collect_verdicts(spark, index, ["http://a.com/de/"]) == [
        ("a.com", "/de/", "com/de/", "block")
    ]


def test_lookup_resolves_digest_collisions():
    # The digests are hard-coded to force collisions.
    segment = DigestArray(
        pa.record_batch({"digest": [-5, 7, 7, 7], "key": ["low", "a", "b", "c"]})
    )
    matches = segment.find(
        np.array([7, 7, -5, 9, 0]), pa.array(["c", "unknown", "a", "b", "a"])
    )
    assert [entry["key"] for entry in matches] == ["c"]


def test_handles_edge_case_urls(spark):
    long_host = "x." * 50_000 + "example.org"
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "http://ÉXAMPLE.ORG": ("Éxample.org", "", None, "block"),
        "http://notexample.org/es/#x": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.Example.org/en/12?u=http://b.com/fr/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None, "block"),
        f"http://{long_host}/es/": (long_host, "/es/", "example.org/es/", "block"),
    }
    index = make_rule_index(spark, queries.URL_RULES)
    assert (
        collect_verdicts(spark, index, [*cases, *cases], default="block")
        == [*cases.values()] * 2
    )
    assert collect_verdicts(spark, index, []) == []


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        (None, "/", "block"),
        ("b.co", "m/", "block"),
    ]
    index = make_rule_index(
        spark, (dict(zip(RULE_SCHEMA.names, rule)) for rule in rules)
    )
    urls = ["http://a.com", "http://b.com/"]
    assert collect_verdicts(spark, index, urls) == [
        ("a.com", "", "a.com", "block"),
        ("b.com", "/", None, "allow"),
    ]
    assert [
        row[3] for row in collect_verdicts(spark, make_rule_index(spark, []), urls)
    ] == ["allow"] * 2
    with pytest.raises(ValueError, match="verdict"):
        make_rule_index(spark, [{"host": "a.com", "verdict": "deny"}])
