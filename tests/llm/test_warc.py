"""Tests for WARC round trips, revisit records, and recompressing whole-file gzip archives to be splittable."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from ledgerloom.llm import queries, warc
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    PAGE_SCHEMA,
    run_reference_sql,
    create_df,
    read_sample_rows,
    table,
)

# Synthetic third-party records: an older WARC version, lowercase and folded headers, and delimiters in the payload.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n\tline\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 17\r\n\r\n\r\n\r\nWARC/1.0\r\n\xff\x00\n\r\n\r\n",
]
EDGE_CASE_PAGES = [
    (5, None, None),
    (2, "", ""),
    (9, "http://é.org/a b\r\nWARC-Type: revisit", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (-3, "http://b.org/", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (7, "http://c.org/", "long " * 2_000_000),
]


def normalise_content(
    spark, tmp_path, content: bytes, **options
) -> warc.NormalisationResult:
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    paths_df = spark.createDataFrame(
        [[f"{tmp_path}/crawl.warc.gz"]] * 2 + [[None]], "archive string"
    )
    return warc.normalise_archives(paths_df, **options)


def test_archived_pages_matches_sql_and_python_references(spark, sample_dir):
    actual = queries.archived_pages(spark, sample_dir).toArrow()
    first_page_ids = {}
    expected = []
    assert_same_rows(actual, run_reference_sql(sample_dir, "archived_pages"))
    for page in sorted(
        read_sample_rows(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_page_ids.get(payload)
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                "response" if first_id is None else "revisit",
                first_id,
            )
        )
        first_page_ids.setdefault(payload, page["page_id"])
    assert [tuple(row.values()) for row in records(actual, "page_id")] == expected


@pytest.mark.parametrize(
    "pages",
    [EDGE_CASE_PAGES + [(page_id, "u", "copy") for page_id in range(10, 400)], []],
)
def test_archived_pages_matches_sql_on_edge_cases_and_empty_input(
    spark, tmp_path, pages
):
    pq.write_table(table(PAGE_SCHEMA, pages), tmp_path / "pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        run_reference_sql(tmp_path, "archived_pages"),
    )


def test_payloads_round_trip_and_revisits_resolve_across_archives(spark):
    pages = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[2],
        (None, "http://d.org/", EDGE_CASE_PAGES[2][2]),
    ]
    catalogue_df = warc.write_archives(
        create_df(spark, PAGE_SCHEMA, pages), archive_bytes=1
    )
    assert catalogue_df.select("archive").distinct().count() == len(pages)
    output_dir, _ = warc.normalise_archives(
        catalogue_df, revisits=warc.find_revisits(catalogue_df, min_payload_bytes=1)
    )
    df = warc.read_archives(spark, output_dir, split_bytes=100)
    by_id = {
        row["record_id"]: row
        for row in records(
            df.withColumn("page_id", warc.parse_page_id(df["record_id"]))
        )
    }

    restored = [
        (row["page_id"], by_id[row["refers_to"] or key]["payload"].decode())
        for key, row in by_id.items()
    ]
    assert sorted(restored, key=str) == sorted(
        ((page_id, html or "") for page_id, _, html in pages), key=str
    )
    assert {
        row["page_id"] for row in by_id.values() if row["record_type"] == "response"
    } == {5, 2, -3, 7}
    assert {row["url"] for row in by_id.values()} > {
        "about:blank",
        "http://%C3%A9.org/a%20b%0D%0AWARC-Type:%20revisit",
    }


def test_written_archive_is_single_gzip_member(spark):
    (archive,) = {
        row.archive
        for row in warc.write_archives(
            create_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES).coalesce(1)
        ).collect()
    }
    decompressor = zlib.decompressobj(wbits=31)
    assert (
        decompressor.decompress(Path(archive.removeprefix("file:")).read_bytes()).count(
            b"WARC-Record-ID"
        )
        == 5
    )
    assert decompressor.unused_data == b""


def test_third_party_records_are_preserved_as_gzip_members_at_indexed_offsets(
    spark, tmp_path
):
    output_dir, report_df = normalise_content(
        spark,
        tmp_path,
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        folder=tmp_path / "out",
    )
    (report_row,) = records(report_df)
    content = (tmp_path / "out" / report_row["file"]).read_bytes()
    index = records(warc.read_index(spark, output_dir), "offset")
    assert [
        gzip.decompress(content[row["offset"] :][: row["length"]]) for row in index
    ] == THIRD_PARTY_RECORDS
    assert sum(row["length"] for row in index) == len(content)
    (resource,) = records(
        warc.read_archives(spark, output_dir, where="record_type = 'resource'")
    )
    assert resource["payload"] == b"\r\n\r\nWARC/1.0\r\n\xff\x00\n"


def test_truncated_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    # Deliberately truncate the last record.
    truncated = gzip.compress(b"".join(THIRD_PARTY_RECORDS)[:-9])
    with pytest.raises(PythonException, match="damaged after 1 records"):
        normalise_content(spark, tmp_path, truncated)
    output_dir, report_df = normalise_content(spark, tmp_path, truncated, salvage=True)
    assert report_df.select("records", "error").collect() == [
        (1, "The archive ends inside the block of a record")
    ]
    assert warc.read_archives(spark, output_dir).count() == 1
