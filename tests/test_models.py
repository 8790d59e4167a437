"""Test model quality, persistence and training edge cases on synthetic links with known patterns."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkmill.models import (
    neighbours,
    spam,
    suggestions,
    topics,
    url_paths,
    word_vectors,
)
from linkmill.models.clustering import spherical_kmeans
from linkmill.models.training import load_model, read_quality_report
from linkmill.sources.tables import SCHEMAS
from linkmill.storage.workspace import WorkTable
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows

TOPICS = ("food", "sport")
N_DOMAINS = 80


@pytest.fixture(scope="module")
def links(spark):
    """Build same-topic links. Domain ``i`` has topic ``i % 2``, and every fifth domain is spam."""
    rng, rows = random.Random(5), []
    for target in range(N_DOMAINS):
        for source in rng.sample(
            [i for i in range(target % 2, N_DOMAINS, 2) if i != target], 12
        ):
            is_spam = target % 5 == 0
            words = [
                f"{TOPICS[target % 2]}{rng.randrange(15)}"
                for _ in range(3 if is_spam else 1)
            ]
            anchor = rng.choice([" ".join(words)] * 6 + ["", None])
            release = rng.choice(["R1", "R1", "R1", "R2"])
            rows.append(
                (release, f"d{source}.test", f"d{target}.test", anchor, is_spam)
            )
    schema = (
        "release_id string, source_domain string, target_domain string, anchor string"
    )
    return make_df(spark, f"{schema}, nofollow boolean", rows)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (f"d{i}.test", i % 5 == 0, TOPICS[i % 2], False, i >= 50)
        for i in range(1, N_DOMAINS)
    ]
    unlabelled_row = ("d0.test", None, None, False, False)
    unmatched_row = ("gone.test", True, "x", False, False)
    return make_df(
        spark, SCHEMAS["domain_labels"], [*rows, unlabelled_row, unmatched_row]
    )


def get_domain_topic(domain: str) -> str:
    return TOPICS[int(domain.removeprefix("d").removesuffix(".test")) % 2]


def test_spam_model_generalises_and_ignores_holdout_labels(
    spark, tmp_path, links, labels
):
    scores = sorted_rows(spam.train_spam_model(links, labels, f"{tmp_path}/a"))
    assert read_quality_report(spark, f"{tmp_path}/a") == {
        "n_held_out": 30,
        "area_under_roc": 1.0,
    }
    rescored_df = spam.score_spam(
        load_model(f"{tmp_path}/a"), spam.domain_features(links)
    )
    assert_same_rows(rescored_df, scores)

    flipped_labels_df = labels.withColumn(
        "is_spam", F.col("is_spam") != F.col("is_holdout")
    )
    assert_same_rows(
        spam.train_spam_model(links, flipped_labels_df, f"{tmp_path}/b"), scores
    )


def test_spam_scores_are_constant_with_single_class_labels(tmp_path, links, labels):
    scores = dict(
        spam.train_spam_model(links, labels.filter("is_spam"), str(tmp_path)).collect()
    )
    assert len(scores) == N_DOMAINS and len(set(scores.values())) == 1


def test_topic_model_generalises_and_can_be_reloaded(spark, tmp_path, links, labels):
    expected = [(f"d{i}.test", TOPICS[i % 2]) for i in range(N_DOMAINS)]
    mislabelled_df = labels.withColumn(
        "topic", F.expr("if(is_holdout, 'other', topic)")
    )
    assert_same_rows(
        topics.train_topic_model(links, mislabelled_df, str(tmp_path)), expected
    )
    assert read_quality_report(spark, str(tmp_path)) == {
        "n_held_out": 30,
        "accuracy": 0.0,
    }
    loaded_model = topics.load_topic_model(spark, str(tmp_path))
    assert_same_rows(topics.predict_topics(loaded_model, links), expected)


def test_topics_are_null_without_training_rows(tmp_path, links, labels):
    predictions_df = topics.train_topic_model(
        links, labels.filter("is_holdout"), str(tmp_path)
    )
    assert_same_rows(predictions_df, [(f"d{i}.test", None) for i in range(N_DOMAINS)])


def test_clusters_recover_the_topics(spark, tmp_path, links):
    clusters = topics.cluster_domains(links, f"{tmp_path}/summary", k=2).collect()
    cluster_topics = {
        (cluster, get_domain_topic(domain)) for domain, cluster in clusters
    }
    summary = spark.read.parquet(f"{tmp_path}/summary").collect()
    assert cluster_topics == {
        (row.cluster_id, row.leading_words[0].rstrip("0123456789")) for row in summary
    }
    assert [row.size for row in summary] == [40, 40]


def test_url_model_outperforms_keyword_baseline_on_unseen_urls(spark, tmp_path):
    page_types = [
        ("partners", False, 9),
        ("links", True, 9),
        ("cufflinks", True, 0),
        ("news", False, 1),
    ]
    rows = [
        (
            f"{i}{word}",
            "R1" if i < 20 else "R2",
            f"http://h{i}.test/{word}/{i}",
            has_keyword,
            n_external,
        )
        for i in range(30)
        for word, has_keyword, n_external in page_types
    ]
    refetched_row = ("again", "R2", *rows[0][2:])
    schema = (
        "record_id string, release_id string, source_url string, has_keyword boolean"
    )
    counts_df = make_df(
        spark, f"{schema}, n_external int", [*rows, rows[-1], refetched_row]
    )
    scored_df = url_paths.train_url_model(counts_df, "R2", str(tmp_path))
    expected_metrics = {
        "n_pages": 40,
        "area_under_roc": 1.0,
        "keyword_area_under_roc": 0.5,
    }
    assert read_quality_report(spark, str(tmp_path)) == expected_metrics
    loaded_model = url_paths.load_url_model(spark, str(tmp_path))
    rescored_df = url_paths.score_urls(loaded_model, scored_df.drop("score"))
    assert_same_rows(rescored_df, sorted_rows(scored_df))


def test_suggestions_exclude_known_links_and_match_source_topic(spark, tmp_path, links):
    suggested_links = sorted_rows(
        suggestions.train_suggestion_model(links, "R2", str(tmp_path))
    )
    known_links_df = links.filter("release_id = 'R1'").select(
        "source_domain", "target_domain"
    )
    assert len(suggested_links) == 10 * N_DOMAINS
    assert not {(source, target) for source, _, target in suggested_links} & set(
        sorted_rows(known_links_df)
    )
    assert all(
        a != b and get_domain_topic(a) == get_domain_topic(b)
        for a, _, b in suggested_links
    )
    metrics = read_quality_report(spark, str(tmp_path))
    assert metrics["hits"] > metrics["most_linked_hits"]
    loaded_model = suggestions.load_suggestion_model(spark, str(tmp_path))
    assert_same_rows(suggestions.suggest(loaded_model, known_links_df), suggested_links)


def test_popularity_baseline_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_STRIDE", 2)
    edges = [
        *(("all", t) for t in "abcdef"),
        ("a", "c"),
        ("b", "c"),
        ("b", "e"),
        ("c", "e"),
    ]
    known_links_df = make_df(spark, "source_domain string, target_domain string", edges)
    suggestions_df = suggestions.suggest(
        suggestions.fit_suggestion_model(known_links_df, n_audiences=1),
        known_links_df,
        k=4,
    )
    expected = {"a": "ebdf", "b": "adf", "c": "abdf"}
    assert_same_rows(
        suggestions_df,
        [(s, rank, t) for s in expected for rank, t in enumerate(expected[s], 1)],
    )


def test_related_words_share_a_topic(tmp_path, links):
    related = word_vectors.related_words(links, f"{tmp_path}/vectors", k=3).collect()
    assert len(related) == 3 * 30
    assert sum(row.word[:4] == row.related_word[:4] for row in related) >= 0.95 * len(
        related
    )


def test_single_occurrence_word_has_neighbours(spark, tmp_path, links):
    single_link_df = spark.sql("SELECT 'R1', 'a.test', 'b.test', 'lone', false")
    related_df = word_vectors.related_words(
        links.union(single_link_df), f"{tmp_path}/vectors", k=3
    )
    assert related_df.filter("word = 'lone'").count() == 3


def make_unit_vectors(spark, n: int):
    points = np.random.default_rng(2).normal(size=(n, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    return points, make_df(spark, "name string, vector array<double>", rows)


def test_nearest_neighbours_recall_against_brute_force(spark):
    points, vectors_df = make_unit_vectors(spark, 4_096)
    similarities = points @ points.T
    exact_pairs = {
        (i, j) for i, row in enumerate(np.argsort(-similarities)[:, 1:4]) for j in row
    }
    neighbour_rows = sorted_rows(neighbours.nearest_neighbours(vectors_df, 3))
    pairs = [(int(name), int(neighbour)) for name, _, neighbour, _ in neighbour_rows]
    assert len(pairs) == len(exact_pairs) and len(
        exact_pairs.intersection(pairs)
    ) >= 0.95 * len(exact_pairs)
    assert np.allclose(
        [row[3] for row in neighbour_rows], [similarities[pair] for pair in pairs]
    )


def compute_recall(neighbours_df, points, n_queries: int, k: int) -> float:
    """Return recall@k against the exact neighbours of the first ``n_queries`` points."""
    exact_pairs = {
        (i, j)
        for i in range(n_queries)
        for j in np.argsort(-(points @ points[i]))[1 : k + 1]
    }
    retrieved_df = neighbours_df.filter(f"int(name) < {n_queries}").selectExpr(
        "int(name)", "int(neighbour)"
    )
    return len(exact_pairs.intersection(map(tuple, retrieved_df.collect()))) / len(
        exact_pairs
    )


def test_recall_meets_threshold_on_large_vocabulary(spark, record_property):
    points, vectors_df = make_unit_vectors(spark, 100_000)
    recall = compute_recall(
        neighbours.nearest_neighbours(vectors_df, 10), points, 500, 10
    )
    record_property("recall", recall)
    assert recall >= 0.95


@pytest.mark.parametrize("min_recall", [0.9999, 1])
def test_falls_back_to_exact_search_when_recall_is_too_low(
    spark, monkeypatch, min_recall
):
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", 32)
    points, vectors_df = make_unit_vectors(spark, 250)
    assert (
        compute_recall(
            neighbours.nearest_neighbours(vectors_df, 10, min_recall), points, 250, 10
        )
        == 1
    )


def test_candidate_pairs_scale_near_linearly_with_duplicate_vectors(spark):
    def count_candidate_pairs(n: int) -> int:
        skewed_vector = F.expr("if(int(name) % 3 = 0, array_repeat(0.25D, 16), vector)")
        vectors_df = make_unit_vectors(spark, n)[1].withColumn("vector", skewed_vector)
        block_sizes_df = (
            neighbours.comparison_blocks(vectors_df, 64)
            .groupBy("order_no", "block")
            .count()
        )
        return sum(row["count"] ** 2 for row in block_sizes_df.collect())

    assert count_candidate_pairs(8_192) < 11 * count_candidate_pairs(1_024)


def test_search_avoids_per_candidate_shuffle_rows_and_stores_each_vector_once(
    spark, monkeypatch
):
    row_counts = Counter()
    original_best_in_blocks = neighbours._best_in_blocks
    original_store = WorkTable.store

    def count_candidates(*args):
        candidates_df = original_best_in_blocks(*args)
        row_counts["candidates"] += candidates_df.count()
        return candidates_df

    def count_vectors(*args):
        stored_df = original_store(*args)
        row_counts["vectors"] += (
            stored_df.count() if "vector" in stored_df.columns else 0
        )
        return stored_df

    monkeypatch.setattr(neighbours, "_best_in_blocks", count_candidates)
    monkeypatch.setattr(WorkTable, "store", count_vectors)
    assert (
        neighbours.nearest_neighbours(make_unit_vectors(spark, 1_000)[1], 10).count()
        == 10_000
    )
    assert row_counts == {"candidates": 1_000 * (1_000).bit_length(), "vectors": 1_000}


@pytest.mark.parametrize("names", ["", "a", "éaZb"])
def test_nearest_neighbours_breaks_ties_by_name_on_small_inputs(spark, names):
    vectors_df = make_df(
        spark, "name string, vector array<double>", [(n, [0.0, 1.0]) for n in names]
    )
    expected = [
        (a, rank, b, 1.0)
        for a in names
        for rank, b in enumerate(sorted(set(names) - {a}), 1)
    ]
    assert_same_rows(neighbours.nearest_neighbours(vectors_df, 10), expected)


def test_kmeans_avoids_feature_collisions_in_high_dimensions(spark):
    # Eight topics with 40,000 words each. Each word appears on two of its topic's ten sites.
    features_df = spark.range(640_000).selectExpr(
        "id DIV 80000 * 10 + id * 9 DIV 8 % 10 AS site",
        "id DIV 2 AS word",
        "1D AS weight",
    )
    cluster_by_site = dict(spherical_kmeans(features_df, "site", "word", 8).collect())
    sites = np.arange(640_000) // 80_000 * 10 + np.arange(640_000) * 9 // 8 % 10
    dot_products = np.diag(np.bincount(sites)).astype(float)
    np.add.at(dot_products, (sites, sites.reshape(-1, 2)[:, ::-1].ravel()), 1)
    similarities = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    membership = np.eye(8)[[cluster_by_site[site] for site in range(80)]]
    centroid_similarities = (
        similarities
        @ membership
        / np.sqrt((membership.T @ similarities @ membership).diagonal())
    )
    assert (
        np.mean(
            centroid_similarities.max(axis=1)
            - (centroid_similarities * membership).sum(axis=1)
            <= 0.01
        )
        >= 0.95
    )


@pytest.mark.parametrize(("k", "n_used"), [(3, 3), (6, 4)])
def test_empty_clusters_are_reseeded_while_distinct_vectors_remain(spark, k, n_used):
    rows = [
        (i, word, weight)
        for i in range(8)
        for word, weight in [(-1, 9.0), (i // 2, 4.0)]
    ]
    features_df = make_df(spark, "site int, word int, weight double", rows)
    cluster_by_site = dict(spherical_kmeans(features_df, "site", "word", k).collect())
    assert len({cluster_by_site[site] for site in range(0, 8, 2)}) == n_used
