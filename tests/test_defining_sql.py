"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from ledgerloom.queries.catalog import load_reference_sql
from tests.compare import assert_same_rows, run_sql
from tests.results import start

REFERENCE_SQL = load_reference_sql()


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Submit the queries for all selected tests up front and yield their futures."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    futures = {
        (case["name"], case["folder"]): start(
            spark, folders[case["folder"]], case["name"]
        )
        for case in cases
    }
    yield futures
    for future in futures.values():
        future.cancel()


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, folders, name, folder):
    expected = run_sql(folders[folder], REFERENCE_SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name, folder].result(), expected)
