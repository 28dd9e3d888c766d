"""Tests for the CLI in an environment where executors cannot import the library."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import ledgerloom


def test_cli_runs_query_and_ships_code_to_executors(sample_dir, tmp_path):
    root = str(Path(ledgerloom.__file__).parents[1])
    script = f"import runpy, sys; sys.path.insert(0, {root!r}); runpy.run_module('ledgerloom.llm', run_name='__main__')"
    command = [
        sys.executable,
        "-c",
        script,
        "archived_pages",
        "--data",
        sample_dir,
        "--output",
        "result",
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
        timeout=300,
    )
    assert len(pq.read_table(tmp_path / "result")) == len(
        pq.read_table(f"{sample_dir}/pages.parquet")
    )
