"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.queries import get_reference_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
# Syllables for three synthetic languages; the last uses Cyrillic script.
SYLLABLES = {
    "aa": "ka ki ku ta to mi mo na ne ra ri sa shi wa yo ko ma no".split(),
    "bb": "berg dorf hof lich ung sch ver zu eck pf ach ie eu tz ög ül".split(),
    "cc": "ба ве ги до жу зе ки ло му на по ре си ту".split(),
}
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """score kept rank size lot item salt _salt node root rule host shard slot offset fingerprint terms
    copies row spans votes weight origin vector family code error alignment links floor cell place a``b""".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate a single line of random ten-word sentences."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples that fill the leading columns of ``schema``. Remaining columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions in the operators."""
    extra_cols = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table(schema, rows))
        .repartition(3)
        .selectExpr("*", *extra_cols)
    )


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping or ``(doc_id, text, lang, source)`` tuples."""
    return create_df(
        spark, DOCUMENT_SCHEMA, rows.items() if isinstance(rows, Mapping) else rows
    )


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB to get the expected result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(get_reference_sql(query_name)).to_arrow_table()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def tokenize(text: str) -> list[str]:
    """Split text into case-folded words."""
    return re.findall(r"\w+", text.casefold())


def reference_remove_repeats(
    texts: Mapping[int, str], min_words: int
) -> dict[int, list[str]]:
    """Remove duplicate lines and passages by brute force and return each document's remaining words."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_indices = tokenize(text), set()
        line_spans = pairwise(
            accumulate((len(tokenize(line)) for line in text.split("\n")), initial=0)
        )
        window_spans = ((i, i + min_words) for i in range(len(words) - min_words + 1))
        for span_type, spans in (("line", line_spans), ("window", window_spans)):
            for start, stop in spans:
                if (key := (span_type, " ".join(words[start:stop]))) in seen:
                    duplicate_indices.update(range(start, stop))
                seen.add(key)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    return remaining_words
