"""Tests that streaming results are independent of batch boundaries, arrival order, failures and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.jobs.compaction import compact_tables
from ledgerloom.queries import streams
from ledgerloom.queries.catalog import discover_queries, load_reference_sql
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.ledger import REJECTED_STREAM_ENTRIES, maintain_ledger_totals
from ledgerloom.streaming.runner import STATE_SETTINGS
from tests import awkward, rows
from tests.compare import assert_same_rows, column, records, run_sql
from tests.faults import fail_before_commit, fail_during_swap

# (query name, source table, target table) for each streaming query.
STREAMS = [
    ("stream_ledger_totals", "ledger_entries", "ledger_totals"),
    ("stream_plan_tracking", "ledger_entries", "plan_tracking"),
    ("stream_quarter_kpis", "monthly_financials", "quarter_kpis"),
    ("stream_question_evidence", "finance_questions", "question_evidence"),
]


@pytest.mark.parametrize(("name", "source", "table"), STREAMS)
def test_stream_recovers_from_failures_with_duplicate_and_late_rows(
    spark, tmp_path, name, source, table
):
    tables = awkward.tables()
    query = discover_queries()[name]
    data_dir = rows.create_data_dir(
        tmp_path / "in", **{**tables, source: tables[source][0::3]}
    )
    with fail_before_commit(), pytest.raises(StreamingQueryException, match="Stopped"):
        query(spark, data_dir, tmp_path / "out")

    rows.add_files(tmp_path / "in", **{source: tables[source][1::3]})
    with fail_during_swap(table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        query(spark, data_dir, tmp_path / "out")

    rows.add_files(tmp_path / "in", **{source: tables[source][2::3]})
    assert_same_rows(
        query(spark, data_dir, tmp_path / "out"),
        run_sql(data_dir, load_reference_sql()[name]),
    )


def test_valid_and_quarantined_entries_are_deduplicated_across_batches(spark, tmp_path):
    duplicates = [rows.entry(0, "sbc", "1.10"), rows.entry(0, "suspense", 1)]
    for new_entries in (
        [],
        [rows.entry(0, "SBC", "0.05"), rows.entry(0, "sbc", None)],
        [],
    ):
        data_dir = rows.add_files(
            tmp_path / "in", ledger_entries=duplicates * 2 + new_entries
        )
    output = OutputFolder(spark, tmp_path / "out")
    stream_df = stream_table(spark, data_dir, "ledger_entries", files_per_batch=1)
    (total,) = maintain_ledger_totals(output, stream_df).collect()
    assert (str(total.amount), total.entries) == ("1.15", 2)
    reasons = Counter(
        row["reason"] for row in records(output.read(REJECTED_STREAM_ENTRIES))
    )
    assert reasons == {"unknown_account": 1, "null_amount": 1}
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


@pytest.mark.parametrize(("name", "source", "table"), STREAMS[:3])
def test_late_row_writes_only_affected_entity_and_compaction_preserves_results(
    spark, tmp_path, name, source, table
):
    def make_source_row(entity_id: int) -> dict:
        if source == "ledger_entries":
            return rows.entry(0, "sbc", entity_id, entity_id)
        return rows.submission(next(offsets), entity_id=entity_id, revenue=entity_id)

    offsets = cycle(range(3))
    query = discover_queries()[name]
    out_dir = tmp_path / "out"
    data_dir = rows.create_data_dir(
        tmp_path / "in",
        **{source: [make_source_row(entity_id) for entity_id in range(50)]}
    )
    query(spark, data_dir, out_dir)
    files_before = set(out_dir.rglob("*.parquet"))

    rows.add_files(tmp_path / "in", **{source: [make_source_row(7)]})
    expected = run_sql(data_dir, load_reference_sql()[name])
    assert_same_rows(query(spark, data_dir, out_dir), expected)
    new_parts = (
        pq.ParquetFile(file).read(["entity_id"])
        for file in set(out_dir.rglob("*.parquet")) - files_before
    )
    assert {
        entity_id for part in new_parts for entity_id in part["entity_id"].to_pylist()
    } == {7}

    assert compact_tables(OutputFolder(spark, out_dir))[table] == ["2024-Q1"]
    assert_same_rows(
        spark.read.parquet(str(out_dir / table)).select(*expected.column_names),
        expected,
    )


def test_batch_replay_after_compaction_is_idempotent(spark, tmp_path):
    data_dir = rows.add_files(tmp_path / "in", ledger_entries=[rows.entry(0, "sbc", 1)])
    out_dir = tmp_path / "out"
    streams.stream_ledger_totals(spark, data_dir, out_dir)
    rows.add_files(tmp_path / "in", ledger_entries=[rows.entry(0, "sbc", 2)])
    with fail_before_commit(), pytest.raises(StreamingQueryException, match="Stopped"):
        streams.stream_ledger_totals(spark, data_dir, out_dir)
    compact_tables(OutputFolder(spark, out_dir))
    rows.add_files(tmp_path / "in", ledger_entries=[rows.entry(0, "sbc", 4)])
    assert column(streams.stream_ledger_totals(spark, data_dir, out_dir), "amount") == [
        7
    ]


def test_restatement_updates_next_year_yoy_growth(spark, tmp_path):
    months = [
        rows.submission(0, revenue=100),
        rows.submission(12, revenue=150),
        rows.submission(24, revenue=300),
    ]
    streams.stream_quarter_kpis(
        spark,
        rows.add_files(tmp_path / "in", monthly_financials=months),
        tmp_path / "out",
    )
    data_dir = rows.add_files(
        tmp_path / "in", monthly_financials=[rows.submission(12, revenue=200)]
    )
    kpis_df = streams.stream_quarter_kpis(spark, data_dir, tmp_path / "out")
    assert column(kpis_df, "revenue_yoy", "quarter") == [None, 1, 0.5]


@pytest.mark.parametrize("name", [name for name, _, _ in STREAMS])
def test_empty_input_file_produces_empty_table(spark, tmp_path, name):
    assert (
        discover_queries()[name](
            spark, rows.create_data_dir(tmp_path / "in"), tmp_path / "out"
        ).count()
        == 0
    )


def test_stream_starts_with_empty_source_dir(spark, tmp_path):
    (tmp_path / "ledger_entries.parquet").mkdir()
    assert (
        streams.stream_ledger_totals(spark, str(tmp_path), tmp_path / "out").count()
        == 0
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path):
    OutputFolder(spark, tmp_path / "out").write("ledger_totals", spark.range(1))
    with pytest.raises(IncompleteOutputError, match="lost its checkpoint"):
        streams.stream_ledger_totals(
            spark, rows.create_data_dir(tmp_path / "in"), tmp_path / "out"
        )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    session = spark.newSession()
    data_dir = rows.add_files(tmp_path / "in", ledger_entries=[rows.entry(0, "sbc", 1)])
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            streams.stream_ledger_totals,
            session,
            data_dir,
            tmp_path / "out",
            every="1 second",
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            rows.add_files(tmp_path / "in", ledger_entries=[rows.entry(0, "sbc", 2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert column(future.result(), "amount") == [3]
