"""Write pages to WARC archives, make whole-file gzip archives splittable, and read records by offset.

An archive compressed as a single gzip stream can only be read sequentially. ``normalise_archives`` decompresses it once
and rewrites each record as its own gzip member, with a sidecar index of offsets. Payloads are never shuffled:
duplicates are detected from their digests alone and replaced with revisit records during the same rewrite.
"""

import gzip
import io
import json
import string
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, regexp_extract, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.grouping import SaltedGroups
from ledgerloom.llm.storage import checkpoint, create_folder, open_file, publishing
from ledgerloom.llm.text import limit_batch_bytes
from ledgerloom.llm.warc_records import Record, build_html_response, read_records
from ledgerloom.session import repartition_evenly

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
PAGE_URN_PREFIX = "<urn:x-page:"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
BATCH_BYTES, ROW_BYTES = 4 << 20, 1 << 10

# Maps each metadata column to its WARC header field.
METADATA_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
}
INDEX_SCHEMA = f"file string, offset long, length long, {', '.join(f'{name} string' for name in METADATA_HEADERS)}"
CATALOGUE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_key": pa.string(),
    }
)
REPORT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "file": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*METADATA_HEADERS, "refers_to"], pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class NormalisationResult(NamedTuple):
    """The output folder, and a report of the new ``file``, ``records`` count and any ``error`` per ``archive``."""

    folder: str
    report: DataFrame


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Returns null for any other record id."""
    return regexp_extract(record_id, f"^{PAGE_URN_PREFIX}(-?\\d+):", 1).try_cast("long")


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    date: str = UNKNOWN_DATE,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as response records in whole-file gzip archives.

    Each task streams its rows into archives of about ``archive_bytes`` uncompressed, in a new ``folder``. Other input
    columns are ignored. Returns a catalogue with one row per record: ``archive``, ``record_id``, ``page_id``,
    ``payload_bytes`` and the content hash ``payload_key``. Only archives listed in the catalogue are valid, because
    failed tasks may leave orphan files.

    Null HTML is written as an empty payload, and HTML is never truncated. A null or empty URL becomes ``about:blank``,
    and characters not allowed in a header are percent-encoded. Every row produces a record, including duplicates and
    rows with a null id. Empty input produces no archives.
    """
    limit_batch_bytes(pages.sparkSession)
    folder = create_folder(pages.sparkSession, folder)
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        col("html").cast("binary"),
    )
    write = partial(_write_partition, folder, date, archive_bytes)
    catalogue = pages.mapInArrow(
        lambda batches: _to_record_batches(write(batches), CATALOGUE_SCHEMA),
        from_arrow_schema(CATALOGUE_SCHEMA),
    )
    return checkpoint(catalogue)


def find_revisits(catalogue: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Find records with duplicate payloads. Returns ``archive``, ``record_id`` and the original's id as ``refers_to``.

    Among identical payloads, the original is the record with the smallest page id (nulls last, ties broken by record
    id). Payloads smaller than ``min_payload_bytes`` are not deduplicated.
    """
    eligible_df = catalogue.where(col("payload_bytes") >= min_payload_bytes)
    payload_groups = SaltedGroups(eligible_df, ["payload_key"], "record_id")
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    duplicates_df = payload_groups.agg(
        original_id.alias("refers_to"), count("*").alias("copies")
    ).where("copies > 1")
    return (
        payload_groups.attach(duplicates_df)
        .where("record_id != refers_to")
        .select("archive", "record_id", "refers_to")
    )


def normalise_archives(
    archives: DataFrame,
    folder: str | None = None,
    revisits: DataFrame | None = None,
    salvage: bool = False,
) -> NormalisationResult:
    """Rewrite each archive in the ``archive`` column with one gzip member per record, plus a sidecar index.

    Records are copied byte for byte, except that those in ``revisits`` (see ``find_revisits``) have their payload
    removed. A task holds one record and one archive's revisits in memory at a time. The index has one JSON line per
    record.

    Null and duplicate paths are skipped, and an empty archive produces an empty output archive. A corrupt archive fails
    the job unless ``salvage`` is set, in which case the records before the corruption are kept and the error is
    included in the report.
    """
    folder = create_folder(archives.sparkSession, folder)
    inputs_df = archives.select("archive").dropna().distinct()
    if revisits is not None:
        revisits_by_archive = revisits.groupBy("archive").agg(
            expr("collect_list((record_id, refers_to)) AS revisits")
        )
        inputs_df = inputs_df.join(revisits_by_archive, "archive", "left")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            original_ids = {
                revisit["record_id"]: revisit["refers_to"]
                for revisit in row.get("revisits") or []
            }
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["archive"], folder, original_ids, salvage)],
                REPORT_SCHEMA,
            )

    report = repartition_evenly(inputs_df, []).mapInArrow(
        normalise_partition, from_arrow_schema(REPORT_SCHEMA)
    )
    return NormalisationResult(folder, checkpoint(report))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: each record's ``file``, ``offset``, ``length``, id, type, URL and date."""
    return spark.read.json(
        str(folder),
        schema=INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    where: Column | str = "true",
    split_bytes: int = 4 << 20,
) -> DataFrame:
    """Read records from normalised archives, fetching only the gzip members whose index rows satisfy ``where``.

    Each archive is split across tasks in ranges of ``split_bytes``. Returns ``record_id``, ``record_type``, ``url``,
    ``date``, ``refers_to``, the ``payload_bytes`` and ``payload_digest`` of the full payload, and the stored
    ``payload``, which is empty for revisit records.
    """
    index_df = read_index(spark, folder).where(where)
    members_df = index_df.selectExpr(
        "file", "offset", "length", f"offset DIV {split_bytes} AS split"
    )
    sorted_df = repartition_evenly(members_df, ["file", "split"]).sortWithinPartitions(
        "file", "offset"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _fetch_records(folder, batches), RECORD_SCHEMA
        ),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    # A retried task may receive its rows in a different order, so it must not overwrite another attempt's archives.
    task_context = TaskContext.get()
    prefix = (
        f"{folder}/part-{task_context.partitionId():05d}-{task_context.taskAttemptId()}"
    )

    def assign_archives() -> Iterator[tuple[str, dict]]:
        bytes_written = 0
        for page in _iter_rows(batches):
            yield f"{prefix}-{bytes_written // archive_bytes:05d}{ARCHIVE_SUFFIX}", page
            bytes_written += len(page["html"] or b"") + ROW_BYTES

    for archive, pages in groupby(assign_archives(), key=itemgetter(0)):
        archive_id = xxhash.xxh64_hexdigest(archive.encode())
        with (
            publishing(archive) as file,
            gzip.GzipFile("", "wb", compresslevel=1, fileobj=file, mtime=0) as stream,
        ):
            for record_index, (_, page) in enumerate(pages):
                payload = page["html"] or b""
                record_id = (
                    f"{PAGE_URN_PREFIX}{page['page_id']}:{archive_id}:{record_index}>"
                )
                url = quote(page["url"] or UNKNOWN_URL, safe=string.punctuation)
                record = build_html_response(record_id, url, date, payload)
                stream.write(bytes(record))
                # SHA-1 collisions can be crafted, so a second hash must also match before a payload is deduplicated.
                payload_key = f"{record['WARC-Payload-Digest']}:{xxhash.xxh3_64_hexdigest(payload)}"
                yield dict(
                    zip(
                        CATALOGUE_SCHEMA.names,
                        (
                            archive,
                            record_id,
                            page["page_id"],
                            len(payload),
                            payload_key,
                        ),
                    )
                )


def _normalise_archive(
    archive: str, folder: str, original_ids: dict[str, str], salvage: bool
) -> dict:
    stem = archive.rpartition("/")[2].removesuffix(ARCHIVE_SUFFIX).lstrip("._")
    file_name = f"{stem}-{xxhash.xxh64_hexdigest(archive.encode())}{ARCHIVE_SUFFIX}"
    report = {"archive": archive, "file": file_name, "records": 0, "error": None}
    offset = 0
    # The index is committed last, so it is never visible before its archive.
    with (
        publishing(f"{folder}/{file_name}{INDEX_SUFFIX}") as index,
        publishing(f"{folder}/{file_name}") as target,
        open_file(archive) as source,
    ):
        try:
            for record in read_records(gzip.GzipFile(mode="rb", fileobj=source)):
                if original_id := original_ids.get(record["WARC-Record-ID"]):
                    record = record.as_revisit(original_id)
                length = target.write(
                    gzip.compress(bytes(record), compresslevel=6, mtime=0)
                )
                entry = {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                    **_extract_metadata(record),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset += length
                report["records"] += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not salvage:
                raise ValueError(
                    f"{archive} is damaged after {report['records']} records: {error}"
                ) from error
            report["error"] = str(error)
    return report


def _fetch_records(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file_name, members in groupby(_iter_rows(batches), key=itemgetter("file")):
        with io.BufferedReader(open_file(f"{folder}/{file_name}"), 1 << 18) as file:
            for member in members:
                file.seek(member["offset"])
                (record,) = read_records(
                    io.BytesIO(gzip.decompress(file.read(member["length"])))
                )
                size, digest = record.full_payload()
                payload_fields = {
                    "payload_bytes": size,
                    "payload_digest": digest,
                    "payload": record.split_block()[1],
                }
                yield {
                    **_extract_metadata(record),
                    "refers_to": record["WARC-Refers-To"],
                    **payload_fields,
                }


def _extract_metadata(record: Record) -> dict[str, str | None]:
    return {column: record[field] for column, field in METADATA_HEADERS.items()}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b"")) + ROW_BYTES
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
