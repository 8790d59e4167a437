"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from linkmill.llm.queries import read_corpus_table
from linkmill.storage.workspace import materialize
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, sample_dir


def run_pipeline_stages(spark, docs_df) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialize(stage(spark, results[-1], sample_dir())))
    return results


def test_every_stage_transforms_sample_data(spark):
    results = run_pipeline_stages(
        spark, read_corpus_table(spark, sample_dir(), "documents")
    )
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(sorted_rows(df)) for df in results[:-1]
    )
    assert (
        raw > filtered > exact_deduped > near_deduped
        and near_deduped.keys() > mixed.keys()
    )
    assert len({row[1] for row in exact_deduped}) == exact_deduped.total() and max(
        mixed.values()
    ) in (2, 3)

    labels = read_corpus_table(spark, sample_dir(), "labels").collect()
    retained_ids = {row[0] for row in filtered}
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) >= 0.98 * len(labels)

    expected_hashes = [
        (row[0], sha256(row[1].encode()).hexdigest()) for row in mixed.elements()
    ]
    assert_same_rows(results[-1].select("doc_id", "decoded_sha256"), expected_hashes)
    assert_same_rows(corpus_pipeline.run(spark, sample_dir()), sorted_rows(results[-1]))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_all_stages_handle_edge_case_input(spark, rows):
    encoded_df = run_pipeline_stages(spark, make_documents_df(spark, rows))[-1]
    assert {6, 7, None} & {row[0] for row in rows} <= {
        row.doc_id for row in encoded_df.collect()
    }
