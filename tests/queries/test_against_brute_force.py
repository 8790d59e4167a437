"""Check catalog queries with no SQL equivalent against plain Python on the sample warehouse."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import islice
from statistics import mean

import pytest

from linkmill.models.training import read_quality_report
from linkmill.queries.definitions import inline_dependencies
from tests import brute_force
from tests.compare import assert_same_rows, duckdb_table, sorted_rows


@pytest.fixture(scope="module")
def sql(data_dir):
    return cache(
        lambda statement: sorted_rows(
            duckdb_table(data_dir, inline_dependencies(statement))
        )
    )


@pytest.fixture(scope="module")
def edges(sql):
    return sql("SELECT source_domain, target_domain FROM domain_link_graph")


@pytest.fixture(scope="module")
def trusted(sql, edges):
    trusted_domains = {
        domain
        for (domain,) in sql("SELECT domain_name FROM domain_labels WHERE is_trusted")
    }
    return trusted_domains & set(brute_force.vertices(edges))


def test_wat_file_audit(result, sql):
    expected = []
    for path, content in sql("SELECT file_path, file_bytes FROM wat_files"):
        status, records = brute_force.read_wat_file(path, content)
        expected.append((path, status, len(content), len(records)))
    assert_same_rows(result, expected)


def test_host_link_graph(spark, result, output, sql):
    host_exprs = ", ".join(
        rf"regexp_replace(lower({side}_host), '\.$', '')"
        for side in ("source", "target")
    )
    expected = sql(f"SELECT {host_exprs}, count(*) FROM outbound_links GROUP BY ALL")
    ids = {
        host: vertex_id
        for vertex_id, host in spark.read.parquet(f"{output}/vertices").collect()
    }
    assert sorted(ids.values()) == list(
        range(len({host for row in expected for host in row[:2]}))
    )
    assert_same_rows(
        result, [(src, dst, ids[src], ids[dst], n) for src, dst, n in expected]
    )
    stored_edges_df = spark.read.parquet(f"{output}/edges")
    assert_same_rows(
        stored_edges_df, [(ids[src], ids[dst], n) for src, dst, n in expected]
    )


def test_domain_pagerank(result, edges):
    domains = set(brute_force.vertices(edges))
    expected = brute_force.pagerank(domains, edges, domains)
    assert_same_rows(result, expected)


def test_domain_trustrank(result, sql, edges, trusted):
    follow_edges = set(
        sql(
            "SELECT source_domain, target_domain FROM outbound_links WHERE NOT nofollow"
        )
    )
    expected = brute_force.pagerank(brute_force.vertices(edges), follow_edges, trusted)
    assert_same_rows(result, expected)


def test_trusted_link_distance(result, edges, trusted):
    expected = brute_force.nearest_origins(edges, trusted)
    assert_same_rows(result, expected)


def test_link_page_hits(result, sql):
    hub_edges = sql("SELECT DISTINCT source_url, target_domain FROM link_page_links")
    assert_same_rows(result, brute_force.hits(hub_edges))


@pytest.mark.parametrize(
    ("name", "algorithm"),
    [
        ("domain_components", brute_force.components),
        ("domain_strong_components", brute_force.strong_components),
        ("domain_core_numbers", brute_force.core_numbers),
    ],
)
def test_graph_structure(result, edges, name, algorithm):
    assert_same_rows(result, algorithm(edges))


def test_domain_communities(result, edges):
    reciprocal_edges = set(edges) & set(brute_force.reverse_edges(edges))
    assert_same_rows(result, brute_force.communities(reciprocal_edges))


def test_approx_harmonic_centrality(result, edges):
    actual = dict(result.collect())
    expected = brute_force.harmonic_centralities(edges)
    assert actual.keys() == expected.keys()
    assert all(
        actual[domain] > 0 if value else actual[domain] == 0
        for domain, value in expected.items()
    )
    within_tolerance = [
        abs(actual[domain] - v) <= max(1, 0.15 * v)
        for domain, v in expected.items()
        if v
    ]
    assert mean(within_tolerance) >= 0.95


def test_approx_hosts_per_anchor(result, sql):
    actual = dict(result.collect())
    expected = dict(
        sql("SELECT anchor, count(*) FROM host_anchor_totals GROUP BY anchor")
    )
    assert actual.keys() == expected.keys() and min(actual.values()) >= 1
    assert all(
        abs(actual[anchor] - n) <= max(1, 0.05 * n) for anchor, n in expected.items()
    )


def test_approx_release_distincts(result, sql):
    actual = sorted_rows(result.drop("grain"))
    expected = sql(
        """SELECT coalesce(release_id, '*'), coalesce(segment_id, '*'), count(DISTINCT target_url),
                  count(DISTINCT target_domain), count(DISTINCT anchor)
           FROM outbound_links GROUP BY ROLLUP (release_id, segment_id)"""
    )
    for estimated, exact in zip(actual, expected, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_frequent_anchors(result, sql):
    actual = dict(result.collect())
    expected = dict(
        sql("SELECT anchor, sum(n)::BIGINT FROM extract_anchor_counts GROUP BY anchor")
    )
    error_bound = sum(expected.values()) / 2000
    assert actual.keys() >= {
        anchor for anchor, n in expected.items() if n >= 2 * error_bound
    }
    assert all(
        expected[anchor] >= error_bound >= abs(n - expected[anchor])
        for anchor, n in actual.items()
    )


def test_approx_outlink_quantiles(result, sql):
    groups = sql(
        """SELECT release_id, has_keyword, list(n_external) FROM page_link_counts
           JOIN (SELECT DISTINCT record_id, release_id FROM wat_records) USING (record_id)
           GROUP BY ALL"""
    )
    counts_by_group = {
        (release, has_keyword): counts for release, has_keyword, counts in groups
    }
    actual = result.collect()
    assert len(actual) == 5 * len(counts_by_group)
    for release, has_keyword, pct, estimate in actual:
        group = counts_by_group[release, has_keyword]
        assert estimate in group
        assert sum(n < estimate for n in group) <= (pct + 0.5) / 100 * len(group) + 1
        assert sum(n <= estimate for n in group) >= (pct - 0.5) / 100 * len(group) - 1


def test_approx_unseen_link_pages(result, sql):
    actual = sorted_rows(result)
    unseen = sql(
        "SELECT url FROM extract_link_pages EXCEPT SELECT line FROM link_page_lines"
    )
    assert set(actual) <= set(unseen)
    assert 0 <= len(unseen) - len(actual) <= max(3, 0.02 * len(unseen))


def test_spam_domain_model(spark, result, output, sql, edges):
    scores = dict(result.collect())
    assert sorted(scores) == brute_force.vertices(edges)
    assert all(0 <= score <= 1 for score in scores.values())
    labels = sql("SELECT domain_name, is_spam FROM domain_labels WHERE is_holdout")
    holdout = [
        (scores[domain], is_spam)
        for domain, is_spam in labels
        if domain in scores and is_spam is not None
    ]
    auc = brute_force.area_under_roc(holdout)
    assert read_quality_report(spark, output)["area_under_roc"] == pytest.approx(auc)
    assert auc >= 0.75


def test_domain_topic_model(result, sql):
    predicted = dict(result.collect())
    assert predicted.keys() == {
        row[0] for row in sql("SELECT * FROM anchor_term_weights")
    }
    labels = sql("SELECT domain_name, topic FROM domain_labels WHERE is_holdout")
    holdout = {
        domain: topic for domain, topic in labels if domain in predicted and topic
    }
    n_correct = sum(predicted[domain] == topic for domain, topic in holdout.items())
    assert n_correct >= max(Counter(holdout.values()).values()) + 0.3 * len(holdout)


def l2_normalize(vector: dict) -> dict:
    norm = math.hypot(*vector.values())
    return {word: weight / norm for word, weight in vector.items()}


def cosine(a: dict, b: dict) -> float:
    return sum(weight * b.get(word, 0) for word, weight in a.items())


def test_domain_anchor_clusters(result, sql):
    weights = defaultdict(dict)
    for domain, word, _, doc_freq, weight in sql("SELECT * FROM anchor_term_weights"):
        if doc_freq >= 2 and weight > 0:
            weights[domain][word] = weight
    vectors = {domain: l2_normalize(vector) for domain, vector in weights.items()}
    assignments = dict(result.collect())
    assert assignments.keys() == vectors.keys() and set(assignments.values()) == set(
        range(8)
    )

    sums = defaultdict(Counter)
    for domain, vector in vectors.items():
        sums[assignments[domain]].update(vector)
        sums["all"].update(vector)
    centroids = {cluster: l2_normalize(total) for cluster, total in sums.items()}
    assigned_similarities = [
        cosine(vector, centroids[assignments[domain]])
        for domain, vector in vectors.items()
    ]
    max_similarities = [
        max(cosine(vector, centroids[i]) for i in range(8))
        for vector in vectors.values()
    ]
    assert (
        mean(
            b - a <= 0.01
            for a, b in zip(assigned_similarities, max_similarities, strict=True)
        )
        >= 0.95
    )
    assert mean(assigned_similarities) >= 1.3 * mean(
        cosine(vector, centroids["all"]) for vector in vectors.values()
    )


LAST_RELEASE = "(SELECT max(release_id) FROM wat_records)"


def test_link_page_url_model(result, sql):
    expected = sql(
        f"""SELECT DISTINCT record_id, source_url, has_keyword, n_external >= 5
            FROM page_link_counts WHERE source_url NOT IN (
                SELECT source_url FROM fetched_pages WHERE release_id < {LAST_RELEASE})"""
    )
    assert_same_rows(result.drop("score"), expected)
    model_auc = brute_force.area_under_roc(
        sorted_rows(result.select("score", "has_many_links"))
    )
    keyword_auc = brute_force.area_under_roc(
        sorted_rows(result.select("has_keyword", "has_many_links"))
    )
    assert model_auc > keyword_auc


def test_link_suggestions(spark, result, output, sql):
    edges_sql = "SELECT DISTINCT source_domain, target_domain FROM outbound_links WHERE release_id"
    train_edges = set(sql(f"{edges_sql} < {LAST_RELEASE}"))
    holdout_edges = set(sql(f"{edges_sql} = {LAST_RELEASE}"))
    actual = sorted_rows(result)
    sources = sorted({source for source, _ in train_edges})
    assert [row[:2] for row in actual] == [
        (source, i) for source in sources for i in range(1, 11)
    ]
    suggested = {
        (source, target) for source, _, target in actual if source != target
    } - train_edges
    assert len(suggested) == len(actual)
    popularity = Counter(target for _, target in train_edges)
    ranking = sorted(
        popularity, key=lambda target: (-popularity[target], target.encode())
    )
    baseline = {
        pair
        for src in sources
        for pair in islice(
            (
                (src, dst)
                for dst in ranking
                if src != dst and (src, dst) not in train_edges
            ),
            10,
        )
    }
    hits = len(suggested & holdout_edges)
    most_linked_hits = len(baseline & holdout_edges)
    assert read_quality_report(spark, output) == {
        "hits": hits,
        "most_linked_hits": most_linked_hits,
    }
    assert hits >= 0.9 * most_linked_hits


def test_related_anchor_words(result, sql):
    topic_by_word = dict(
        sql(
            """SELECT word, topic FROM anchor_term_weights
               JOIN domain_labels ON domain_name = target_domain WHERE topic IS NOT NULL
               GROUP BY word, topic
               QUALIFY count(*) >= greatest(3, 0.7 * sum(count(*)) OVER (PARTITION BY word))"""
        )
    )
    related = result.select("word", "related_word").collect()
    vocabulary = sql("SELECT DISTINCT word FROM anchor_term_weights")
    assert Counter(word for word, _ in related) == {word: 10 for (word,) in vocabulary}
    same_topic = [
        topic_by_word[a] == topic_by_word[b]
        for a, b in related
        if a in topic_by_word and b in topic_by_word
    ]
    assert mean(same_topic) >= 0.8


def test_internal_link_audit(result, sql):
    live_pages = sql(
        """SELECT page.source_url, list(url) FILTER (path = 'A@/href' AND url IS NOT NULL)
           FROM latest_fetches AS page LEFT JOIN link_elements USING (row_no)
           WHERE page.http_status = 200 GROUP BY ALL"""
    )
    assert_same_rows(result, brute_force.site_audit(live_pages))
