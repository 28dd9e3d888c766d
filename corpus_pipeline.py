"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. Every stage except the last returns its retained
rows unmodified and preserves the input schema, regardless of column names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from ledgerloom.llm import decontamination, language, mixing, queries, sharding, simhash
from ledgerloom.llm.storage import partition_count, materialize
from ledgerloom.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents written mainly in one of the corpus languages, based only on their text.

    Drops texts that are null, contain no letters, use an unknown script or have no dominant language. The 0.5 score
    threshold is inclusive. Texts are never truncated, and duplicate rows get the same result. If there are no ``lang``
    labels to train on, all rows are kept.
    """
    model = queries.train_corpus_language_model(docs)
    if not model.languages:
        return docs
    return docs.filter(
        language.predict_language(col("text"), model)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the smallest id in each group.

    Null texts and texts with no words form one group. Rows with the same id are deduplicated to one row. Rows with a
    null id are dropped because later stages cannot reference them. Texts are fingerprinted without truncation.
    """
    groups = simhash.simhash_groups(docs, shingle_words=4, max_distance=4)
    id_stats = groups.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) AS stays"), count("*").alias("rows")
    )
    duplicates = materialize(
        id_stats.filter("NOT stays OR rows > 1")
        .select("doc_id", "stays")
        .coalesce(partition_count(docs))
    )
    same_id = docs["doc_id"] == duplicates["doc_id"]
    unique_docs = docs.filter("doc_id IS NOT NULL").join(
        duplicates, same_id, "left_anti"
    )
    if duplicates.filter("stays").isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(duplicates.filter("stays"), same_id, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the benchmark in ``data_dir``.

    Rows with null or empty text or a null id are kept, as are all rows if the benchmark is empty. Duplicate rows get
    the same result, and texts are never truncated. A single match drops a document, so no tie-breaking is needed.
    """
    matches = decontamination.find_benchmark_matches(
        docs, queries.read_corpus_table(spark, data_dir, "benchmark")
    )
    return docs.join(matches, docs["doc_id"] == matches["doc_id"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears up to twice, unsplit and with its original id.

    Null texts and texts with no words contribute nothing and are dropped. A null source is treated as its own source.
    Within a source, rows with the same id (including null) are sampled equally often. Tie-breaking is seeded, so
    results are deterministic. Texts are counted in full, and the document that crosses a source's target is included
    if at least half of it fits.
    """
    return mixing.sample_whole_documents(docs, queries.build_corpus_mix(docs))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a shard and slot, balancing shards by byte size and co-locating identical texts.

    Manifest columns come first and replace input columns with the same name. Every row gets its own slot, including
    duplicates and rows with a null text or id. Texts are never split; one larger than the target shard size gets its
    own shard. Ties are broken by hash, so results are deterministic.
    """
    return sharding.join_shard_manifest(docs, queries.build_shard_manifest(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result to shared storage."""
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(
        run(build_session("corpus-pipeline"), arguments.data), arguments.output
    )


if __name__ == "__main__":
    main()
