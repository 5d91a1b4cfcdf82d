"""Test each query against its SQL definition and on empty tables."""

import pytest

from tests.comparison import assert_matches_definition
from windrow.catalog import queries
from windrow.definitions import load_definitions


@pytest.mark.parametrize("name", load_definitions())
def test_query_matches_sql_definition(spark, folder, name):
    assert_matches_definition(
        queries()[name](spark, folder), load_definitions()[name], folder
    )


@pytest.mark.parametrize("name", queries())
def test_query_handles_empty_tables(spark, empty_folder, name):
    result = queries()[name](spark, empty_folder)
    if name in load_definitions():
        assert_matches_definition(result, load_definitions()[name], empty_folder)
    else:
        assert result.collect() == []
