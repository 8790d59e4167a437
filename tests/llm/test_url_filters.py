"""Test URL blocklists and allowlists that change over time. All hosts and entries are synthetic."""

from datetime import UTC, date, datetime

from linkmill.llm.url_filters import (
    drop_blocked_captures,
    classify_captures,
    validity_intervals,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import with_clashing_columns


def entries(spark, *rows):
    schema = "list_name string, pattern string, listed_on date, action string"
    dated_rows = [
        (name, pattern, day and date(2022, 1, day), action)
        for name, pattern, day, action in rows
    ]
    return make_df(spark, schema, dated_rows).selectExpr(
        "*", "1 AS valid_from", "1 AS strength"
    )


def make_captures_df(spark, rows):
    schema = "page_id bigint, url string, fetched_at timestamp"
    return with_clashing_columns(make_df(spark, schema, rows))


def at(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2022, 1, day, hour, minute, tzinfo=UTC)


def assert_verdicts(spark, entries_df, cases):
    classified_df = classify_captures(
        make_captures_df(spark, [(None, *case[:2]) for case in cases]), entries_df
    )
    assert_same_rows(
        classified_df.select("url", "fetched_at", "verdict", "list_name"), cases
    )


def test_merges_entries_into_maximal_validity_intervals(spark):
    history = [
        (1, "remove"),
        (2, "block"),
        (2, "block"),
        (3, "BLOCK"),
        (5, "remove"),
        (7, "allow"),
    ]
    history += [
        (9, "remove"),
        (9, "allow"),
        (9, "block"),
        (None, "remove"),
        (11, None),
        (12, "?"),
    ]
    rows = [("x", " https://A.test./ ", day, action) for day, action in history]
    entries_df = entries(spark, *rows, ("x", None, 1, "block"), ("x", "", 1, "block"))
    assert_same_rows(
        validity_intervals(entries_df),
        [
            ("x", "a.test", True, date(2022, 1, 2), date(2022, 1, 5)),
            ("x", "a.test", False, date(2022, 1, 7), date(2022, 1, 9)),
            ("x", "a.test", True, date(2022, 1, 9), None),
        ],
    )


def test_most_specific_entry_takes_precedence(spark):
    entries_df = entries(
        spark,
        ("sites", "a.test", 1, "block"),
        ("rescued", "a.test/docs", 1, "allow"),
        (None, "a.test/docs/ads/", 1, "block"),
        ("hosts", "good.a.test", 1, "allow"),
        ("first", "b.test", 1, "allow"),
        ("second", "b.test", 1, "block"),
        ("third", "b.test", 1, "block"),
    )
    cases = [
        ("https://user@WWW.A.test.:8080?x", "blocked", "sites"),
        ("http://nota.test/", "unlisted", None),
        ("http://m.a.test/docs?page=2#top", "allowed", "rescued"),
        ("http://a.test/docs2", "blocked", "sites"),
        ("http://a.test/docs/ads" + "/x" * 20_000, "blocked", None),
        ("http://good.a.test/docs/ads", "allowed", "hosts"),
        ("http://b.test/", "blocked", "second"),
    ]
    assert_verdicts(
        spark, entries_df, [(url, at(3), *expected) for url, *expected in cases]
    )


def test_only_blocked_captures_are_dropped(spark):
    unblocked_rows = [
        (1, "http://a.test/", at(1)),
        (1, "http://a.test/", at(1)),
        (None, None, None),
    ]
    captures_df = make_captures_df(
        spark, [*unblocked_rows, (1, "http://a.test/", at(2))]
    )
    actual_df = drop_blocked_captures(
        captures_df, entries(spark, ("x", "a.test", 2, "block"))
    )
    assert_same_rows(actual_df, sorted_rows(make_captures_df(spark, unblocked_rows)))


def test_handles_invalid_captures_and_empty_tables(spark):
    invalid_rows = [
        (None, at(1)),
        ("", at(1)),
        ("no url", at(1)),
        ("http://a.test/", None),
    ]
    cases = [(*row, "invalid", None) for row in invalid_rows]
    assert_verdicts(
        spark, entries(spark), [*cases, ("http://a.test", at(1), "unlisted", None)]
    )
    entries_df = entries(spark, ("x", "a.test", 1, "block"))
    assert sorted_rows(classify_captures(make_captures_df(spark, []), entries_df)) == []
