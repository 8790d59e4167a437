"""Tests for per-source targets and for balanced, unbiased sampling with the cube method."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from linkmill.llm import mixing, queries
from linkmill.llm.mixing import (
    run_flight_phase,
    mix_documents,
    plan_mix,
    repeating_weights,
    compute_source_targets,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sample_dir,
    split_words,
)


def assert_balanced(plan_df, in_documents_too: bool = True) -> dict:
    """Assert that each source meets its target within tolerance and return the targets."""
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target = rows[0].target
        sizes = [row.size for row in rows]
        assert {row.source_size for row in rows} == {sum(sizes)}
        sampling_rate = target / max(sum(sizes), 1)
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(sizes) / 2 + 1e-6
        )
        if in_documents_too:
            assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 2
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", zip([None, "b", "\U0001f642", "B", "\uffff"])
    )
    weights = dict(repeating_weights(5, 2, 1)(sources_df).collect())
    assert weights == {"B": 5, "b": 2, "\uffff": 1, "\U0001f642": 5, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, None: 100, "empty": 0, "large": 880, "unwanted": 10}
    weights = {"tiny": 5, None: 2, "empty": 1, "large": 2}
    sources_df = make_df(spark, "source string, source_size bigint", sizes.items())
    targets = dict(
        compute_source_targets(sources_df, weights, 1.0, 3)
        .drop("source_size")
        .collect()
    )
    assert targets == {"tiny": 30, None: 300, "empty": 0, "large": 670, "unwanted": 0}


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    sizes = [0, 3, 3, 3, 10, 40, 41, 500]
    initial_probs = np.array([0.2, 0.5, 0.9, 0.3, 1, 0.5, 0.7, 0.4])
    trial_probs = [initial_probs.tolist() for _ in range(4_000)]
    assert all(
        len(run_flight_phase(sizes, probs, Random(seed))) <= 2
        for seed, probs in enumerate(trial_probs)
    )
    assert np.allclose(np.sum(trial_probs, axis=1), initial_probs.sum())
    assert np.allclose(np.dot(trial_probs, sizes), initial_probs @ sizes)
    assert np.mean(trial_probs, axis=0) == pytest.approx(initial_probs, abs=0.03)


@pytest.mark.parametrize("chance", [0.1, 0.5, 0.9])
def test_sample_stays_balanced_with_a_dominant_document(chance):
    sizes = [*range(10, 110, 2), 2_000]
    for seed in range(20):
        sample_mask = mixing.cube_sample(
            sizes, [chance] * len(sizes), Random(seed), tolerance=10
        )
        assert (
            set(sample_mask) == {0, 1}
            and abs(np.dot(sample_mask, sizes) - chance * sum(sizes)) <= 10
        )


def test_edge_case_rows_match_planned_copy_counts(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    weights = repeating_weights(5, 2, 1)
    plan_df = plan_mix(docs_df, weights)
    assert assert_balanced(plan_df) == {"": 3, "web": 600, None: 120, "books": 59_524}
    sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(plan_df.select("doc_id", "size"), sizes)
    mixed_df = mix_documents(docs_df, weights)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)


def test_empty_table(spark):
    assert sorted_rows(mix_documents(make_documents_df(spark, []), {"a": 1})) == []


def test_query_meets_targets_on_sample_data(spark):
    plan_df = queries.source_mix(spark, sample_dir())
    # Skip the document count check: some of these small sources are dominated by one document.
    targets = assert_balanced(plan_df, in_documents_too=False)
    assert sum(targets.values()) == pytest.approx(
        plan_df.selectExpr("sum(size)").first()[0]
    )
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == pytest.approx(
        targets, rel=0.01
    )
