"""Tests for incremental batch loads into an existing warehouse."""

import shutil
from pathlib import Path

import pytest

from ledgerloom.cli import main
from ledgerloom.jobs import gold, incremental, warehouse
from ledgerloom.session import run_concurrently
from ledgerloom.sources.outputs import IncompleteOutputError, OutputFolder
from ledgerloom.sources.tables import read_table
from tests import rows
from tests.compare import assert_same_rows, column, index_by_key
from tests.faults import Stopped, fail_during_swap

LATE_OLD_VERSION = rows.submission(0, revenue=-1)
STORED = [
    rows.submission(0, revenue=1),
    rows.submission(3, revenue=2, tax=5, mau_eu=7),
    rows.submission(4, revenue=3),
]
RESTATED = rows.submission(3, revenue=20, hc_research=1, comp_research=8)
# Before this batch, month 24 of the base plan exists only as a projected row.
BATCH = [
    LATE_OLD_VERSION,
    RESTATED,
    RESTATED,
    rows.submission(24, "base_plan", revenue=9),
    rows.submission(9, "draft"),
]
TABLES = {
    "entity_assumptions": [rows.entity()],
    "function_assumptions": [rows.function("research", sbc_rate=0.5)],
    "code_lists": [
        *rows.code_lists(),
        {"code": "mena", "list_name": "geo", "sort_order": 9},
    ],
}


def collect_output_tables(output: OutputFolder) -> dict:
    tables = warehouse.read_warehouse(output)
    tables |= {
        name: output.read(name)
        for name in (warehouse.REJECTED_AMOUNTS, warehouse.REJECTED_MONTHS)
    }
    return dict(
        zip(
            tables,
            run_concurrently(
                output.spark, *(table.toArrow for table in tables.values())
            ),
        )
    )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("warehouses")
    data_dir = rows.create_data_dir(
        folder / "in", monthly_financials=STORED + BATCH, **TABLES
    )
    initial_df = rows.create_df(spark, "monthly_financials", STORED)
    run_concurrently(
        spark,
        lambda: warehouse.build_warehouse(
            OutputFolder(spark, folder / "starting"), data_dir, initial_df
        ),
        lambda: warehouse.build_warehouse(
            OutputFolder(spark, folder / "rebuilt"), data_dir
        ),
    )
    return folder


@pytest.fixture(scope="module")
def rebuilt(spark, built) -> dict:
    return collect_output_tables(OutputFolder(spark, built / "rebuilt"))


@pytest.fixture
def output(spark, built, tmp_path) -> OutputFolder:
    return OutputFolder(
        spark, shutil.copytree(built / "starting", tmp_path / "warehouse")
    )


@pytest.fixture
def load(spark, built, output):
    rates_df = read_table(spark, str(built / "in"), "function_assumptions")
    return lambda batch: incremental.load_submissions(
        output, rows.create_df(spark, "monthly_financials", batch), rates_df
    )


def test_load_matches_full_rebuild_writes_only_affected_partitions_and_is_idempotent(
    output, load, rebuilt
):
    def list_partition_files(quarter: str) -> set[Path]:
        return set(Path(output.root).glob(f"[!_]*/quarter={quarter}/*"))

    unaffected_files = list_partition_files("2024-Q1")
    batch = [*BATCH, rows.submission(5, month_start=None)]
    changes = {
        name: tuple(row.values())[1:4]
        for name, row in index_by_key(load(batch), "table_name").items()
    }
    assert {name: counts for name, counts in changes.items() if any(counts)} == {
        **dict.fromkeys((gold.GOLD, gold.GOLD_CSV), (1, 2, 0)),
        **dict.fromkeys(
            ("fact_balance_sheet", "fact_cash_flow", "fact_drivers"), (0, 2, 0)
        ),
        "dim_date": (1, 0, 0),
        "fact_pl": (0, 2, 17),
        "fact_revenue": (0, 0, 1),
        "fact_headcount": (1, 0, 1),
    }
    for name, table in collect_output_tables(output).items():
        assert_same_rows(table, rebuilt[name])
    assert unaffected_files and list_partition_files("2024-Q1") == unaffected_files

    files_after_load = list_partition_files("*")
    assert {row[1:4] for row in load(batch).collect()} == {(0, 0, 0)}
    assert list_partition_files("*") == files_after_load
    assert output.read(incremental.REJECTED_SUBMISSIONS).select("reason").collect() == [
        ("null_month_start",)
    ]


def test_interrupted_load_blocks_reads_and_recovers_on_retry(output, load, rebuilt):
    for table in (gold.GOLD, "fact_pl"):
        with fail_during_swap(table), pytest.raises(Stopped):
            load(BATCH)
        with pytest.raises(
            IncompleteOutputError, match="behind gold in 2024-Q2, 2024-Q4, 2026-Q1"
        ):
            warehouse.read_warehouse(output)
    load(BATCH)
    for name, table in collect_output_tables(output).items():
        assert_same_rows(table, rebuilt[name])


def test_gold_view_reflects_merge_immediately_and_fact_views_fail_until_refreshed(
    spark, output, load, capsys
):
    gold.merge_submissions(
        output, rows.create_df(spark, "monthly_financials", [RESTATED])
    )
    warehouse.register_views(output)
    assert spark.sql(
        "SELECT revenue FROM gold_monthly WHERE month_start = '2024-04-01'"
    ).collect() == [(20,)]
    for statement in (
        "SELECT count(*) FROM fact_pl",
        "SELECT cfo FROM fact_cash_flow WHERE entity_id = 1",
    ):
        with pytest.raises(Exception, match="behind gold in 2024-Q2"):
            spark.sql(statement).collect()

    load([])
    main(
        [
            "sql",
            "SELECT max(amount) FROM fact_pl WHERE date_key = 20240401",
            "--output",
            output.root,
        ]
    )
    assert "20.0|" in capsys.readouterr().out


def test_new_geo_column_propagates_to_gold_csv_export_and_star_schema(
    spark, built, output
):
    batch_df = rows.create_df(
        spark, "monthly_financials", [rows.submission(6, mau_eu=1)]
    ).selectExpr("*", "4D AS adsrev_mena")
    incremental.load_submissions(
        output, batch_df, read_table(spark, str(built / "in"), "function_assumptions")
    )
    tables = warehouse.read_warehouse(output)
    for name in (gold.GOLD, gold.GOLD_CSV):
        assert column(tables[name].filter("scenario = 'actual'"), "adsrev_mena") == [
            None,
            None,
            None,
            4,
        ]
    revenue_df = (
        tables["fact_revenue"]
        .join(tables["dim_geo"], "geo_key")
        .filter("date_key = 20240701")
    )
    assert sorted(revenue_df.select("geo_code", "ads_revenue").collect()) == [
        ("eu", None),
        ("mena", 4),
    ]


def test_audit_command_fails_on_orphaned_foreign_key(spark, output, capsys):
    orphan_sql = "SELECT 1L AS entity_id, 20240101 AS date_key, 77 AS scenario_key"
    spark.sql(orphan_sql).write.parquet(
        output.path("fact_drivers/quarter=2024-Q1"), mode="append"
    )
    with pytest.raises(SystemExit, match="1 of 62 rules"):
        main(["audit", "--output", output.root])
    stdout = capsys.readouterr().out
    assert "fact_drivers breaks orphan_scenario_key" in stdout and "77|" in stdout
