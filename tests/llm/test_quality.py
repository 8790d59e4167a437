"""Tests for the quality classifier: held-out accuracy, the solver and edge-case training sets."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkmill.llm import quality, queries
from linkmill.llm.hinge_loss import fit_hinge, compute_margins
from linkmill.llm.quality import (
    Training,
    filter_by_quality_score,
    score_documents,
    train_quality_model,
)
from tests.brute_force import area_under_roc
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    sample_dir,
)

LABELS_SCHEMA = "doc_id bigint, label int"

# Every third document is synthetic low-quality text.
LABELED_DOCUMENTS = [
    (i, random_text(i, 30) if i % 3 else random_text(i, 30).upper().replace(" ", "!! "))
    for i in range(20, 80)
]
LABEL_ROWS = [(i, int(i % 3 > 0)) for i, _ in LABELED_DOCUMENTS]


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    scored_rows = sorted_rows(queries.quality_scores(spark, sample_dir()))
    labels = pq.read_table(f"{sample_dir()}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    for doc_id, is_held_out, score, predicted in scored_rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    eval_pairs = [
        (score, label_by_id[i])
        for i, is_held_out, score, _ in scored_rows
        if is_held_out and i in label_by_id
    ]
    assert area_under_roc(eval_pairs) >= 0.98
    assert np.mean([(score >= 0.3) == label for score, label in eval_pairs]) >= 0.95

    is_held_out = F.col("doc_id").isin([row[0] for row in scored_rows if row[1]])
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    blank_metadata = {"lang": F.lit(""), "source": F.lit("")}
    for table_name, columns in ("labels", {"quality": flipped_label}), (
        "documents",
        blank_metadata,
    ):
        modified_df = queries.read_corpus_table(
            spark, sample_dir(), table_name
        ).withColumns(columns)
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored_rows)


def test_dual_coordinate_descent_finds_maximum_margin():
    feature_indices = [np.array([0]), np.array([1]), np.array([0, 2])]
    labels = np.array([1.0, -1.0, 1.0])
    scales = np.array([2.0, -3.0, 0.0])
    weights, bias = fit_hinge(feature_indices, labels, scales, cost=100.0, seed=0)
    assert [*weights, bias] == pytest.approx([1, 1, 0, 0], abs=0.06)
    assert compute_margins(feature_indices, scales, weights, bias) == pytest.approx(
        labels, abs=0.06
    )


def test_log_count_ratios_use_all_labeled_rows_regardless_of_sample_size(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", 0)
    docs_df = make_documents_df(
        spark, [(i, "good" if i % 4 else "BAD") for i in range(80)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(i, int(i % 4 > 0)) for i in range(80)])
    model = train_quality_model(docs_df, labels_df, Training(max_rows=30))
    # Each class has one word feature and one shape feature (60 positive, 20 negative documents).
    positive_ratio = np.log(61 / 124) - np.log(1 / 44)
    negative_ratio = np.log(1 / 124) - np.log(21 / 44)
    assert sorted(model.ratios) == pytest.approx(
        [negative_ratio, negative_ratio, positive_ratio, positive_ratio]
    )


def test_handles_edge_case_rows_and_labels(spark, tmp_path):
    docs_df = make_documents_df(spark, [*LABELED_DOCUMENTS, *EDGE_CASE_DOCUMENTS])
    edge_case_labels = [
        (-5, 1),
        (4, 1),
        (6, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (3, None),
        (2, 9),
        (None, 0),
    ]
    model = train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, LABEL_ROWS[:45] + edge_case_labels)
    )
    scores = sorted_rows(score_documents(docs_df, model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-5] == dict(scores)[1] == dict(scores)[2]
    model.save(spark, f"{tmp_path}/model")
    filtered_df = filter_by_quality_score(
        docs_df, quality.QualityModel.load(spark, f"{tmp_path}/model"), 0.3
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(i,) for i, score in scores if score >= 0.3]
    )
    assert [(i, round(dict(scores)[i])) for i, _ in LABEL_ROWS] == LABEL_ROWS


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(20, 1), (22, 1)], 0.75)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents_df(spark, LABELED_DOCUMENTS)
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(
        score_documents(docs_df, model), [(i, score) for i, _ in LABELED_DOCUMENTS]
    )
    assert sorted_rows(score_documents(make_documents_df(spark, []), model)) == []
