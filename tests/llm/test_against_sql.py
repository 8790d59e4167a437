"""Tests that compare query results with equivalent SQL run in DuckDB."""

import duckdb
import pytest

from linkmill.llm import queries
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import sample_dir


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual_df = query(spark, sample_dir())
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, sorted_rows(expected))
