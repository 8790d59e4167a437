"""Tests for near-duplicate clustering against a brute-force pairwise comparison in Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkmill.llm import near_dedup, queries, tally
from linkmill.llm.classes import label_components
from linkmill.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from linkmill.llm.weighted_minhash import TERM, random_pools, sample
from linkmill.storage.workspace import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    sample_dir,
    split_words,
)


def brute_force_classes(rows) -> list[tuple]:
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text.lower())
        bags[doc_id] = Counter(
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)

    def sum_tf_idf(bag):
        return sum(
            tf * idf(len(bags), len(inverted_index[shingle]))
            for shingle, tf in bag.items()
        )

    doc_weights = {doc_id: sum_tf_idf(bag) for doc_id, bag in bags.items()}
    labels = {doc_id: doc_id for doc_id in bags}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        intersection = sum_tf_idf(
            {s: min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()}
        )
        if labels[a] != labels[b] and intersection >= 0.8 * (
            doc_weights[a] + doc_weights[b] - intersection
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, label, doc_id == label) for doc_id, label in labels.items()]


def idf(n_docs: int, doc_freq: int) -> float:
    smoothing = 1 + 0.01 * n_docs
    return 1 + math.log((n_docs + smoothing) / (doc_freq + smoothing))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [20, 6_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    pools = random_pools(1_000, seed=0)
    a = np.empty(size, TERM)
    a["shingle"], a["weight"] = rng.integers(
        2**64, size=size, dtype="u8"
    ), rng.uniform(1, 9, size)
    b = a.copy()
    b["weight"] *= rng.uniform(0.2, 2.5, size)
    weights = np.stack([a["weight"], b["weight"]])
    collision_rate = np.mean(sample(a, pools) == sample(b[::-1], pools))
    assert collision_rate == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.05
    )


def test_clusters_near_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tally, "MIN_BLOCK_BYTES", 1)
    monkeypatch.setattr(near_dedup, "CHUNK_BYTES", 8_000)
    rng, texts = random.Random(1), []
    for seed in range(4):
        variants = [random_text(seed, 160)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.choice([0, 1, 2, 3, 3, 4]), rng
                )
            )
        texts += variants
    rng.shuffle(texts)
    expected = brute_force_classes(enumerate(texts))
    assert 10 < sum(is_kept for _, _, is_kept in expected) < 100
    clusters_df = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(clusters_df.drop("content_hash"), expected)


def test_handles_edge_case_rows(spark):
    extra_rows = [(8, random_text(4, 59_000).upper()), (9, "a b"), (10, "a c")]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    blank_rows = [(-5, -5, True), (1, -5, False), (2, -5, False)]
    canonical_rows = [
        (i, i, True) for i in (3, 4, 5, 6, 6, 7, 7, 9, 10, None, None, None)
    ]
    clusters_df = cluster_near_duplicates(docs_df).drop("content_hash")
    assert_same_rows(clusters_df, [*blank_rows, *canonical_rows, (8, 4, False)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and deduped_df.count() == 12


def test_empty_table(spark):
    assert sorted_rows(cluster_near_duplicates(make_documents_df(spark, []))) == []


def test_randomly_ordered_chain_forms_one_component(spark):
    ids = random.Random(3).sample(range(1, 40), 39)
    edges_df = make_df(
        spark, "a bigint, b bigint", [*zip(ids, ids[1:]), (51, 50), (50, 51), (60, 60)]
    )
    assert_same_rows(
        label_components(edges_df, materialize),
        [*((i, 1) for i in range(2, 40)), (51, 50)],
    )


def test_query_matches_brute_force_on_sample_data(spark):
    table = pq.read_table(
        f"{sample_dir()}/documents.parquet", columns=["doc_id", "text"]
    )
    expected = brute_force_classes(zip(*table.to_pydict().values()))
    assert_same_rows(queries.near_duplicates(spark, sample_dir()), expected)
