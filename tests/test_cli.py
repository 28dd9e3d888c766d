"""Tests for the command-line interface."""

import pytest

from ledgerloom.cli import main
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.sources.outputs import OutputFolder
from tests import rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path) -> str:
    submissions = [
        rows.submission(0, "base_plan", hc_research=1, comp_research=1e6),
        rows.submission(0, revenue=2e9, hc_research=1, comp_research=4e6),
    ]
    entities = [rows.entity(entity_name="Zoë\f& Co")]
    return rows.create_data_dir(
        tmp_path / "in", monthly_financials=submissions, entity_assumptions=entities
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    listed_queries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_queries] == list(discover_queries())


def test_run_passes_parameters_and_stores_result(spark, data_dir, tmp_path):
    parameters = ["--set", "quarter=2024-Q1", "--set", 'scenarios=["actual"]']
    main(
        [
            "run",
            "track_slice",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
            *parameters,
        ]
    )
    assert OutputFolder(spark, tmp_path / "out").read("results/track_slice").select(
        "revenue"
    ).collect() == [(2e9,)]


def test_run_rejects_unknown_parameter(data_dir):
    with pytest.raises(SystemExit, match="scenarios, quarter"):
        main(["run", "track_slice", "--data", data_dir, "--set", "month=3"])


def test_ask_prints_answer(data_dir, capsys):
    main(
        [
            "ask",
            "How is the budget?",
            "--data",
            data_dir,
            "--entity",
            "1",
            "--quarter",
            "2024-Q1",
        ]
    )
    assert "Cash pay differed from plan by $3M" in capsys.readouterr().out


def test_report_prints_stored_report(data_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out")]
    main(
        [
            "run",
            "report_pack",
            "--data",
            data_dir,
            *output_args,
            "--set",
            'kinds=["earnings"]',
            "--show",
            "0",
        ]
    )
    main(["report", "earnings", *output_args, "--entity", "1", "--quarter", "2024-Q1"])
    assert (
        "# Zoë\f& Co: earnings summary, 2024-Q1\n\nRevenue for the quarter was $2.00B"
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit, match="no earnings report"):
        main(
            [
                "report",
                "earnings",
                *output_args,
                "--entity",
                "2",
                "--quarter",
                "2024-Q1",
            ]
        )
