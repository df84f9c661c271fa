"""Test that every query with an exact result matches its brute-force reference SQL."""

from importlib import import_module

import pytest

from starcast.queries.catalog import all_queries
from tests.support import assert_rows, run_sql

STATEMENTS = {
    name: statement
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_query_matches_reference_sql(result_of, folders, name, folder):
    expected = run_sql(STATEMENTS[name], folders[folder])
    assert len(expected) > 0
    assert_rows(result_of(name, folder), expected)
