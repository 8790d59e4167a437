"""Check that each catalog query with a SQL definition returns the same rows as that SQL."""

import pytest

from linkmill.queries.catalog import all_queries
from linkmill.queries.definitions import statement_names, get_query_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", sorted(all_queries().keys() & statement_names()))
def test_query_matches_sql_definition(result, data_dir, name):
    assert_matches_sql(result, data_dir, get_query_sql(name))
