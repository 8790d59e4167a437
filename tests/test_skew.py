"""Test that operators that split skewed groups return the same rows as their naive equivalents."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkmill.operators.frames import with_position
from linkmill.operators.skew import salted_lookup_join, pairs_in_groups
from linkmill.reports.history import follow_chains
from tests.builders import make_df
from tests.compare import assert_same_rows


def make_sets_df(spark, sets: dict):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return make_df(spark, "owner string, item string", rows)


def compute_pairwise_overlaps(sets: dict) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


@pytest.fixture(scope="module")
def sets() -> dict:
    """Build random sets with a frequent item, one very large set, and exact and near duplicates."""
    rng = random.Random(7)
    items = [f"item{i}" for i in range(60)]
    items_by_owner = {
        f"set{i}": {"item0", *rng.sample(items, rng.randint(1, 12))} for i in range(30)
    }
    items_by_owner |= {f"copy{i}": items_by_owner["set3"] for i in range(14)}
    items_by_owner |= {
        f"near{i}": items_by_owner[f"set{i}"] | {rng.choice(items)} for i in range(10)
    }
    return items_by_owner | {
        "giant": set(items),
        "four": set("abcd"),
        "five": set("abcde"),
    }


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(300).selectExpr("id", "'hot' AS key")
    joined_df = salted_lookup_join(
        skewed_df, make_df(spark, "key string", [("hot",)]), "key"
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id >= 100 AS is_hot")
    numbered_df = with_position(df, [F.desc("is_hot"), F.desc("id")], "position")
    assert_same_rows(
        numbered_df.select("id", "position"), [(i, 499 - i) for i in range(500)]
    )


def test_pairs_in_groups_emits_each_pair_once(spark):
    groups = {"large": range(23), "pair": range(2), "single": range(1)}
    members_df = make_df(
        spark, "g string, m int", [(g, m) for g in groups for m in groups[g]]
    )
    expected = [(g, *pair) for g in groups for pair in combinations(groups[g], 2)]
    assert_same_rows(pairs_in_groups(members_df, "g", "m"), expected)


def test_follow_chains_resolves_redirects_and_detects_cycles(spark):
    redirects = [(f"c{i}", f"c{i + 1}") for i in range(20)] + [
        (f"h{i}", "c18") for i in range(20)
    ]
    cyclic_redirects = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("tail", "x"),
    ]
    assert_same_rows(
        follow_chains(
            make_df(spark, "url string, location string", redirects + cyclic_redirects)
        ),
        [(f"c{i}", "c20", 20 - i, False) for i in range(20)]
        + [(f"h{i}", "c20", 3, False) for i in range(20)]
        + [(url, None, None, True) for url, _ in cyclic_redirects],
    )
