"""Test sketch error bounds on inputs large enough to produce approximate results."""

import pytest
from pyspark.sql import functions as F

from linkmill.sketches import distinct, frequency, membership
from linkmill.storage.workspace import write_table


def test_hosts_per_anchor_estimates_are_within_error_bound(spark):
    key_expr = (
        "concat(id % 100000, '\t', if(id % 100000 < 90000, '', string(id % 10))) AS key"
    )
    counts_df = (
        spark.range(200_000).selectExpr(key_expr).union(spark.sql("SELECT 'no host'"))
    )
    estimates = dict(distinct.estimate_hosts_per_anchor(counts_df).collect())
    expected = {"": 90_000, "no host": 1} | {str(i): 1000 for i in range(10)}
    assert estimates.keys() == expected.keys()
    assert all(abs(estimates[anchor] - n) <= 0.03 * n for anchor, n in expected.items())


def test_merging_stored_sketches_counts_overlapping_values_once(spark, tmp_path):
    links_df = spark.range(90_000).selectExpr(
        "'R1' AS release_id",
        "string(id div 45000) AS segment_id",
        "string(id % 60000) AS target_url",
        "'x.test' AS target_domain",
        "if(id < 45000, '', NULL) AS anchor",
    )
    sketches_df = write_table(
        distinct.segment_sketches(links_df), f"{tmp_path}/sketches"
    )
    with_empty_partitions_df = sketches_df.repartition(6)
    estimates = {
        row[:3]: row[3:]
        for row in distinct.estimate_distincts(with_empty_partitions_df).collect()
    }
    expected = {
        ("segment", "R1", "0"): (45_000, 1, 1),
        ("segment", "R1", "1"): (45_000, 1, 0),
        ("release", "R1", "*"): (60_000, 1, 1),
        ("all", "*", "*"): (60_000, 1, 1),
    }
    assert estimates.keys() == expected.keys()
    for group, (n_urls, *other_counts) in expected.items():
        assert (
            abs(estimates[group][0] - n_urls) <= 0.03 * n_urls
            and list(estimates[group][1:]) == other_counts
        )


def test_frequent_anchors_finds_heavy_hitters_in_long_tailed_data(spark):
    anchor_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 999 = 1 THEN 'just frequent'
        WHEN id % 2100 = 2 THEN 'too rare' ELSE string(id) END AS anchor"""
    links_df = spark.range(300_000, numPartitions=6).selectExpr(anchor_expr)
    null_anchors_df = spark.range(300_000).selectExpr("string(NULL) AS anchor")
    estimates = dict(
        frequency.frequent_anchors(links_df.union(null_anchors_df)).collect()
    )
    assert estimates.keys() == {"", "just frequent"}
    assert (
        0 <= estimates[""] - 100_000 < 150
        and 0 <= estimates["just frequent"] - 301 < 150
    )


def test_quantiles_are_within_rank_error_bound(spark):
    counts_df = spark.range(100_000).selectExpr(
        "'R1' AS release_id", "true AS has_keyword", "id * 7919 % 100000 AS n_external"
    )
    rows = frequency.outlink_quantiles(counts_df).collect()
    assert [row.pct for row in rows] == [25, 50, 75, 90, 99]
    assert all(abs(row.est_external - 1000 * row.pct) <= 100 for row in rows)


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    urls_df = spark.range(100_000).select("id", F.expr("'http://a.test/' || id AS url"))
    bloom_filter_df = membership.build_bloom_filter(urls_df.filter("id < 50000"), "url")
    unseen_df = membership.unseen_values(
        urls_df, "url", write_table(bloom_filter_df, f"{tmp_path}/filter")
    )
    n_unseen, min_unseen_id = (
        unseen_df.join(urls_df, "url").agg(F.count("*"), F.min("id")).first()
    )
    assert min_unseen_id >= 50_000 and n_unseen >= 49_800
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("filter/part-*")) < 5 * 50_000
    )
