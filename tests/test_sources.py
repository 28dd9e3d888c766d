"""Tests for reading inputs and for output recovery after reruns and failures."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from ledgerloom.functions.formulas import summarize
from ledgerloom.session import get_shared_dir
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from ledgerloom.sources.quarterly import QuarterlyTable
from ledgerloom.sources.tables import InputError, read_table
from tests import rows
from tests.compare import column
from tests.faults import Stopped, fail_during_swap

TABLE = QuarterlyTable(
    "table",
    {"id": "int", "amount": "int", "quarter": "string"},
    lambda df: summarize(
        df,
        ["id", "quarter"],
        amount="max_by(amount, batch_id)",
        batch_id="max(batch_id)",
    ),
)


def make_quarterly_df(spark, *values):
    return spark.sql(
        f"FROM VALUES {', '.join(map(str, values))} AS t(id, amount, quarter)"
    )


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="monthly_financials cannot be read"):
        read_table(spark, str(tmp_path), "monthly_financials")


def test_missing_columns_raise_input_error(spark, tmp_path):
    table = rows.create_arrow_table(
        "monthly_financials", [rows.submission(0)]
    ).drop_columns(["revenue", "cfo"])
    pq.write_table(table, tmp_path / "monthly_financials.parquet")
    with pytest.raises(InputError, match="lacks the columns revenue, cfo"):
        read_table(spark, str(tmp_path), "monthly_financials")


def test_shared_dir_uses_configured_checkpoint_dir():
    session = Mock(conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert OutputFolder(session).root.startswith("hdfs://cluster/shared/ledgerloom-")


def test_local_mode_without_checkpoint_dir_reuses_one_temp_dir():
    checkpoint_dirs = [None]
    context = Mock(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = Mock(conf={}, sparkContext=context)
    assert get_shared_dir(session) == get_shared_dir(session)
    assert Path(get_shared_dir(session)).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_rerun_overwrites_all_partitions(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write("table", make_quarterly_df(spark, (1, 10, "2024-Q1")), ["quarter"])
    assert column(
        output.write(
            "table", make_quarterly_df(spark, (2, 20, "2024-Q2")), ["quarter"]
        ),
        "amount",
        "id",
    ) == [20]


def test_write_does_not_overwrite_unmanaged_dir(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path).write("table", spark.range(1))
    assert (tmp_path / "table" / "notes.txt").read_text() == "keep"


def test_failed_write_leaves_output_incomplete_until_rewritten(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write("table", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        output.write(
            "table",
            spark.range(1).selectExpr("bigint(raise_error('made-up failure')) AS id"),
        )
    with pytest.raises(IncompleteOutputError):
        output.read("table")
    assert output.write("table", spark.range(2)).count() == 2


def test_csv_round_trip_preserves_single_control_characters(spark, tmp_path):
    notes_df = spark.createDataFrame(
        list(enumerate(["\0", "", None, "\f"])), "id int, note string"
    )
    stored_df = OutputFolder(spark, tmp_path).write(
        "notes", notes_df, file_format="csv"
    )
    assert column(stored_df, "note", "id") == ["\0", "", None, "\f"]


@pytest.fixture
def updated(spark, tmp_path) -> OutputFolder:
    """Return an output folder with a three-row base table and one uncompacted change batch."""
    output = OutputFolder(spark, tmp_path)
    TABLE.append(
        output,
        make_quarterly_df(
            spark, (1, 10, "2024-Q1"), (2, 20, "2024-Q2"), (3, 30, "2024-Q2")
        ),
        batch_id=0,
    )
    TABLE.append(
        output,
        make_quarterly_df(spark, (2, 21, "2024-Q2"), (4, 40, "2024-Q3")),
        batch_id=1,
    )
    return output


def test_append_merges_on_read_without_rewriting_base_table(spark, updated):
    assert column(TABLE.read(updated), "amount", "id") == [10, 21, 30, 40]
    assert column(updated.read("table"), "amount", "id") == [10, 20, 30]


def test_compaction_rewrites_only_changed_partitions(spark, updated):
    unchanged_partition = Path(updated.path("table")) / "quarter=2024-Q1"
    files_before = sorted(unchanged_partition.iterdir())
    assert TABLE.compact(updated) == ["2024-Q2", "2024-Q3"]
    assert column(updated.read("table"), "amount", "id") == [10, 21, 30, 40]
    assert sorted(unchanged_partition.iterdir()) == files_before
    assert TABLE.compact(updated) == []


def test_interrupted_compaction_is_completed_by_next_append(spark, updated):
    with fail_during_swap("table"), pytest.raises(Stopped):
        TABLE.compact(updated)
    with pytest.raises(IncompleteOutputError):
        TABLE.read(updated)

    TABLE.append(updated, make_quarterly_df(spark, (5, 50, "2024-Q1")), batch_id=2)
    assert column(TABLE.read(updated), "amount", "id") == [10, 21, 30, 40, 50]


def test_rebuild_discards_previous_change_batches(spark, updated):
    TABLE.write(updated, make_quarterly_df(spark, (2, 22, "2024-Q2")))
    assert column(TABLE.read(updated), "amount", "id") == [22]
