"""Tests for the digest index: deduplication results, incremental batches and the query plan."""

from hashlib import sha256

import pytest

from linkmill.llm.exact_dedup import DigestIndex
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df

DEDUP_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, f"{tmp_path}/the index", n_buckets=4)


def test_whitespace_is_collapsed_but_not_trimmed(spark, index):
    rows = [
        (3, "a b"),
        (1, "a \t\x0b b"),
        (2, "a\nb"),
        (4, "a b "),
        (5, "a b"),
        (6, "A b"),
    ]
    result_df = index.add(make_documents_df(spark, rows))
    duplicate_rows = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    assert_same_rows(
        result_df.select(*DEDUP_COLUMNS),
        duplicate_rows + [(i, i, 1, True) for i in (4, 5, 6)],
    )
    assert (
        result_df.filter("doc_id = 1").first().text_sha256 == sha256(b"a b").hexdigest()
    )


def test_handles_edge_case_rows(spark, index):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    empty_rows = [(-5, -5, 3, True), (1, -5, 3, False), (None, -5, 3, False)]
    duplicate_rows = [(6, 6, 3, True), (6, 6, 3, True), (None, 6, 3, False)]
    unique_rows = [(i, i, 1, True) for i in (2, 3, 4, 5, 7, 7, None)]
    assert_same_rows(
        index.add(docs_df).select(*DEDUP_COLUMNS),
        empty_rows + duplicate_rows + unique_rows,
    )
    deduped_df = index.deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(i,) for i in (-5, 2, 3, 4, 5, 6, 7, 7, None)]
    )


def test_anti_join_does_not_shuffle_bucketed_index(spark, index, capsys):
    index.add(make_documents_df(spark, [(1, "old")]))
    index.unseen(
        spark.range(9).selectExpr("sha2(string(id), 256) AS text_sha256")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
