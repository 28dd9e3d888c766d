"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that can be expressed in SQL have a DuckDB
reference implementation in a ``.sql`` file of the same name next to this module, which the tests compare against.
"""

import hashlib
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, try_sum

from ledgerloom.llm import (
    alignment,
    decontamination,
    embeddings,
    language,
    mixing,
    neighbours,
    quality,
    quantisation,
    repeats,
    sharding,
    simhash,
    tokenising,
    url_rules,
    warc,
)
from ledgerloom.llm.grouping import SaltedGroups
from ledgerloom.llm.storage import materialize
from ledgerloom.llm.vectors import is_finite
from ledgerloom.sources.tables import create_literal_table

URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 24


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the reference SQL for the named query."""
    return (
        resources.files(__package__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the language model's 20% holdout set. Null ids are always held out."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(True))


def train_corpus_language_model(docs_df: DataFrame) -> language.LanguageModel:
    """Train the language identification model on the documents outside the holdout set."""
    return language.train_language_model(docs_df.filter(~is_held_out(col("doc_id"))))


def build_corpus_mix(docs_df: DataFrame) -> mixing.MixPlan:
    """Plan a training mix of 1.5x the corpus, with cyclic source weights 5, 2, 1 and up to two epochs per document."""
    return mixing.mix_sources(
        docs_df,
        mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS),
        scale=1.5,
        max_epochs=2,
        shards=SHARDS,
    )


def build_shard_manifest(docs_df: DataFrame) -> DataFrame:
    """Build the manifest for size-balanced shards. Assignments are not guaranteed to be stable if a shard is added."""
    return sharding.assign_shards(docs_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and duplicate passages of at least 20 words, and report the removed spans."""
    return repeats.deduplicate_text_units(
        read_corpus_table(spark, data_dir, "documents"), unit="line", passage_words=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules_df = create_literal_table(
        spark, dict.fromkeys(("host", "path", "verdict"), "string"), URL_RULES
    )
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(
        pages_df, url_rules.build_rule_index(rules_df)
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise duplicate payloads to revisit records, and read every record back."""
    catalogue = warc.write_archives(read_corpus_table(spark, data_dir, "pages"))
    normalised = warc.normalise_archives(
        catalogue, revisits=warc.find_revisits(catalogue, min_payload_bytes=0)
    )
    return warc.read_archives(spark, normalised.folder).select(
        warc.parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id(col("refers_to")).alias("refers_to"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors that share a label and are connected by a cosine similarity of at least 0.98."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing verbatim or paraphrased benchmark items, and report the matching items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs_df, benchmark_df)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_corpus_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).documents.drop("source")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups_df = simhash.simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, co-locating identical texts."""
    return build_shard_manifest(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on heuristic labels from the same corpus."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs_df, quality.train_quality_model(docs_df)).drop(
        "text"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans using a model trained without the 20% holdout set."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    texts_df = docs_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "text"
    )
    return language.identify_languages(
        texts_df, train_corpus_language_model(docs_df)
    ).drop("text")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's 16-byte code and quantisation error, its label's total error and a codebook hash."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    codebooks = quantisation.train_codebooks(
        vectors_df, parts=16, entries=64, rounds=2, scale=256
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    encoded_df = quantisation.encode_vectors(vectors_df, codebooks)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = materialize(
        encoded_df.selectExpr("vec_id", "struct(label) AS label", "code", "error")
    )
    label_groups = SaltedGroups(encoded_df, ["label"], "vec_id")
    return label_groups.attach(
        label_groups.agg(try_sum("error").alias("label_error"))
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and summarise how common the aligned pairs are."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_tokenizer = tokenising.load_byte_level_tokenizer(
        spark, f"{model_dir}/byte_bpe_50k.json"
    )
    sentencepiece_tokenizer = tokenising.load_sentencepiece_tokenizer(
        spark, f"{model_dir}/piece_bpe_32k.model"
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    return alignment.summarise_alignments(
        alignment.align_tokens(docs_df, byte_tokenizer, sentencepiece_tokenizer)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours by cosine of each vector whose id is divisible by 50."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )
