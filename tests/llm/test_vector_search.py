"""Test vector search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkmill.llm import queries, vector_search
from linkmill.llm.routing import (
    assign_balanced_partitions,
    rms_normalize,
    predict_top_partitions,
    train_router,
)
from linkmill.llm.vector_search import PartitionIndex
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import sample_dir, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(points: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        ranked_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        ]
    return results


def recall(actual, expected) -> float:
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected])


def make_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(24, 12))[rng.integers(24, size=n)] + 0.25 * rng.normal(
        size=(n, 12)
    )


def test_partitions_are_balanced_and_two_probes_give_high_recall():
    points = rms_normalize(make_clustered_vectors(1_600))
    rng = np.random.default_rng(0)
    neighbours = np.argsort(-points @ points.T, axis=1)[:, :11]
    partition_ids = assign_balanced_partitions(points, neighbours, 16, rng)
    assert all(90 <= size <= 111 for size in np.bincount(partition_ids))
    assert np.mean(partition_ids[neighbours] == partition_ids[:, None]) > 0.85
    top_partitions = predict_top_partitions(
        train_router(points, partition_ids[neighbours], 16, rng), points, 2
    )
    assert (top_partitions[neighbours, :1] == top_partitions[:, None]).any(
        axis=2
    ).mean() > 0.95


def test_search_handles_varying_norms_and_skew_across_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 64)
    points = make_clustered_vectors(900) * np.random.default_rng(1).lognormal(
        size=(900, 1)
    )
    points[::3] = points[0] * 5
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    PartitionIndex.build(vectors_df, max_sample=300).save(f"{tmp_path}/index")
    index = PartitionIndex.load(spark, f"{tmp_path}/index")
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert sum(index.sizes) == 900
    expected = brute_force(points, range(0, 900, 10), 5)
    assert_same_rows(index.exact_search(queries_df, 5), expected)
    assert recall(sorted_rows(index.search(queries_df, 5)), expected) >= 0.9


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark, monkeypatch):
    index_sizes = []
    original_rank = PartitionIndex._rank

    def rank_spy(index, *args):
        index_sizes.append(sum(index.sizes))
        return original_rank(index, *args)

    monkeypatch.setattr(PartitionIndex, "_rank", rank_spy)
    points = np.tile(make_clustered_vectors(2), (100, 1))
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    actual_df = PartitionIndex.build(vectors_df).search(vectors_df, 3, recall=1.0)
    assert_same_rows(actual_df, brute_force(points, range(200), 3))
    assert set(index_sizes) == {2 * 4}


def test_handles_duplicate_ids_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [9, 9]),
        (3, [2, -1]),
        (4, [-1e200, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [None, 1], [np.nan, 1], [np.inf, 1], [1, 1, 1]]
    rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 5)]
    vectors_df = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, rows))
    actual_df = PartitionIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert_same_rows(actual_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e200)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert sorted_rows(PartitionIndex.build(vectors_df).search(vectors_df, 3)) == []


def test_query_meets_recall_target_on_sample_data(spark):
    table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    expected = brute_force(points, range(0, len(points), 20), 20)
    actual = sorted_rows(queries.nearest_vectors(spark, sample_dir("sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(points[a] @ points[b]) for a, _, b, score in actual
    )
    assert recall(actual, expected) >= 0.9
