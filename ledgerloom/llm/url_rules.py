"""URL allowlist and blocklist matching by host and path, for arbitrarily large rule sets.

Spark sorts the rules into segment files of 64-bit digests and their full keys. Tasks memory-map the segments, so URLs
are never shuffled, and the rules use the page cache shared by all workers on a node instead of heap memory.
"""

import json
import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    regexp_extract,
    translate,
)

from ledgerloom.llm.storage import (
    checkpoint,
    mounted_path,
    create_folder,
    open_file,
    publishing,
)
from ledgerloom.llm.text import decode_texts

ALLOW, BLOCK = "allow", "block"
# Must match the seed of Spark's built-in xxhash64, which hashes the rule keys.
HASH_SEED = 42
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MANIFEST_FILE = "manifest.json"
RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class RuleIndex:
    """A persisted rule index, hash-partitioned by key digest modulo ``len(segments)``. Empty segments are None.

    It has one key per rule (host plus path), and one key per host that lists the path lengths of that host's rules.
    """

    folder: str
    segments: Sequence[str | None]
    max_labels: int

    @classmethod
    def open(cls, folder: str) -> "RuleIndex":
        """Load the index that ``build_rule_index`` wrote to ``folder``, a URI or a path mounted on every node."""
        with open_file(f"{folder}/{MANIFEST_FILE}") as manifest:
            return cls(**{**json.loads(manifest.read()), "folder": str(folder)})


class DigestArray:
    """An index segment: entries sorted by ``digest``, each with its full ``key``."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries
        self.digests = entries["digest"].to_numpy()

    def find(self, digests: np.ndarray, keys: pa.Array) -> Iterator[dict]:
        """Yield the entries matching ``keys``, comparing full keys to resolve hash collisions."""
        pending = np.arange(len(digests))
        positions = np.searchsorted(self.digests, digests)
        while len(pending):
            digest_matches = (positions < len(self.digests)) & (
                self.digests.take(positions, mode="clip") == digests[pending]
            )
            pending = pending[digest_matches]
            positions = positions[digest_matches]
            entries = self.entries.take(positions)
            yield from entries.filter(
                pc.equal(entries["key"], keys.take(pending))
            ).to_pylist()
            positions = positions + 1


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return _lower_ascii(coalesce(regexp_extract(url, HOST_PATH_PATTERN, 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, HOST_PATH_PATTERN, 2), lit(""))


def build_rule_index(
    rules: DataFrame, folder: str | None = None, segment_keys: int = 1_000_000
) -> RuleIndex:
    """Build an index in a new ``folder`` from rules with ``host``, ``path`` and ``verdict`` ("allow" or "block").

    A null path is treated as empty and matches every path. For duplicate rules, block takes precedence. Rules that can
    never match are dropped: those with a null host, a slash in the host, or a non-empty path without a leading slash.
    Raises ``ValueError`` for an unknown verdict.
    """
    if not rules.filter(
        col("verdict").isNull() | ~col("verdict").isin(ALLOW, BLOCK)
    ).isEmpty():
        raise ValueError(f"The verdict of a rule must be {ALLOW!r} or {BLOCK!r}")
    rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    entries_df = checkpoint(
        rules.filter("NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .selectExpr(
            "stack(2, host || path, verdict, NULL, host, NULL, length(path)) AS (key, verdict, path_length)",
            "size(split(host, '[.]')) AS labels",
        )
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
            F.max("labels").alias("labels"),
        )
    )
    key_count, max_labels = entries_df.agg(count("*"), F.max("labels")).first()
    segment_count = max(1, math.ceil(key_count / segment_keys))
    folder = create_folder(rules.sparkSession, folder)
    prefix = uuid4().hex

    def write_segment(key: tuple[pa.Scalar, ...], segment: pa.Table) -> pa.Table:
        name = f"{prefix}-{key[0].as_py():05d}.arrow"
        segment = (
            segment.select(["digest", "key", "verdict", "path_lengths"])
            .sort_by("digest")
            .combine_chunks()
        )
        with publishing(f"{folder}/{name}") as stream, pa.ipc.new_file(
            stream, segment.schema
        ) as writer:
            writer.write_table(segment)
        return pa.table({"segment": [key[0].as_py()], "name": [name]})

    hashed_df = entries_df.selectExpr(
        "*",
        "xxhash64(key) AS digest",
        f"pmod(xxhash64(key), {segment_count}) AS segment",
    )
    file_names = dict(
        hashed_df.groupBy("segment")
        .applyInArrow(write_segment, "segment long, name string")
        .collect()
    )
    index = RuleIndex(
        folder,
        [file_names.get(segment_id) for segment_id in range(segment_count)],
        max_labels or 1,
    )
    with publishing(f"{folder}/{MANIFEST_FILE}") as manifest:
        manifest.write(json.dumps(asdict(index)).encode())
    return index


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule`` and its ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match (host plus
    path) takes precedence, with ties broken by the longer host. If no rule matches, the verdict is ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path. There is no URL length limit. Rows are
    evaluated independently, so duplicates are preserved and empty input gives empty output. Existing columns with any
    of the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}")
    if mounted_path(index.folder) is None:
        for name in filter(None, index.segments):
            pages.sparkSession.sparkContext.addFile(f"{index.folder}/{name}")

    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        look_up = partial(
            _look_up,
            [name and _mmap_segment(index.folder, name) for name in index.segments],
        )
        for hosts, paths in batches:
            hosts = decode_texts(hosts)
            domains = {
                host: _domain_suffixes(host, index.max_labels) for host in set(hosts)
            }
            host_entries = look_up(
                {domain for suffixes in domains.values() for domain in suffixes}
            )
            candidates = [
                _candidate_rule_keys(domains[host], path, host_entries)
                for host, path in zip(hosts, decode_texts(paths))
            ]
            matches = look_up({rule for rules in candidates for rule in rules})
            best_rules = (
                max((rule for rule in rules if rule in matches), key=len, default=None)
                for rules in candidates
            )
            yield pa.array(
                [
                    (rule, default if rule is None else matches[rule]["verdict"])
                    for rule in best_rules
                ],
                RULE_MATCH_TYPE,
            )

    rule_match = arrow_udf(match_rules, "rule string, verdict string")("host", "path")
    return (
        pages.withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("rule", rule_match)
        .withColumns({"rule": col("rule.rule"), "verdict": col("rule.verdict")})
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _mmap_segment(folder: str, name: str) -> DigestArray:
    """Memory-map a segment from its mounted path or, for remote storage, from this executor's ``SparkFiles`` copy."""
    path = mounted_path(f"{folder}/{name}") or SparkFiles.get(name)
    return DigestArray(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))


def _look_up(segments: Sequence[DigestArray | None], keys: set[str]) -> dict[str, dict]:
    key_array = pa.array(list(keys), pa.string())
    digests = np.array(
        [xxhash.xxh64_intdigest(key.encode(), HASH_SEED) for key in keys], np.uint64
    ).view(np.int64)
    segment_ids, matches = digests % len(segments), {}
    for segment_id, segment in enumerate(segments):
        if segment:
            indices = np.flatnonzero(segment_ids == segment_id)
            matches.update(
                (entry["key"], entry)
                for entry in segment.find(digests[indices], key_array.take(indices))
            )
    return matches


def _domain_suffixes(host: str, max_labels: int) -> list[str]:
    """Return the host and its parent domains, longest first, skipping those with more than ``max_labels`` labels."""
    labels = host.split(".")[-max_labels:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _candidate_rule_keys(
    domains: list[str], path: str, host_entries: dict[str, dict]
) -> list[str]:
    return [
        domain + path[:length]
        for domain in domains
        if domain in host_entries
        for length in host_entries[domain]["path_lengths"]
        if length <= len(path)
    ]
