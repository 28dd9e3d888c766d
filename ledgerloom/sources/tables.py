"""Input table readers. Each table is stored in the data directory as a ``<table>.parquet`` file or directory."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from ledgerloom.session import run_concurrently
from ledgerloom.sources import files
from ledgerloom.sources.schemas import INPUT_SCHEMAS, to_ddl, double_columns
from ledgerloom.vocabulary import MEMBER_COLUMN_PATTERN


class InputError(ValueError):
    """Raised when an input table or one of its declared columns is missing."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Monthly submissions may have extra geo and function columns."""
    path, schema = _validate_source(spark, data_dir, name)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path, schema = _validate_source(spark, data_dir, name, may_be_empty=True)
    if not files.is_directory(spark, path):
        # A file stream requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Mapping]
) -> DataFrame:
    """Build a small parameter DataFrame in the JVM. Columns omitted from a row are null."""
    records = from_json(
        lit(json.dumps(rows)), f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def _validate_source(
    spark: SparkSession, data_dir: str, name: str, may_be_empty: bool = False
) -> tuple[str, str]:
    """Return the table's path and schema after checking for missing columns, which Spark would read as null."""
    path = f"{data_dir}/{name}.parquet"
    declared_schema = INPUT_SCHEMAS[name]
    try:
        source_cols = {
            column.lower(): column for column in spark.read.parquet(path).columns
        }
    except AnalysisException as error:
        if may_be_empty and error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return path, to_ddl(declared_schema)
        raise InputError(f"Table {name} cannot be read from {path}") from error
    missing_cols = [column for column in declared_schema if column not in source_cols]
    if missing_cols:
        raise InputError(
            f"Table {name} at {path} lacks the columns {', '.join(missing_cols)}"
        )
    extra_cols = (
        source_cols[column]
        for column in source_cols
        if column not in declared_schema and name == "monthly_financials"
    )
    return path, to_ddl(
        declared_schema
        | double_columns(*filter(MEMBER_COLUMN_PATTERN.fullmatch, extra_cols))
    )
