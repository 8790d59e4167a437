"""Tests for the column functions, using synthetic edge cases."""

import pytest
from pyspark.sql import functions as F

from linkmill.errors import TooManyRowsError
from linkmill.functions import paths, text, urls
from linkmill.functions.domains import SuffixRules
from linkmill.functions.literals import sql_in
from linkmill.operators.links import with_registered_domain
from linkmill.sources import suffixes
from tests.builders import make_df, write_file


def apply(spark, column_fn, values) -> dict:
    df = make_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def domains(spark, rules, hosts) -> dict:
    hosts_df = make_df(spark, "host string", [(host,) for host in hosts])
    return dict(with_registered_domain(hosts_df, "host", "domain", rules).collect())


def test_valid_urls_split_into_host_and_path(spark):
    expected = {
        "http://x.test": ("x.test", ""),
        "http://x.test?links": ("x.test", "?links"),
        "http://x.test#/links": ("x.test", ""),
        "http://user:word@H.test:80/x?q=a@b#f": ("H.test", "/x?q=a@b"),
        "http://foo_bar.test/a b|c": ("foo_bar.test", "/a b|c"),
        "HTTPS://[::1]:8/": ("[::1]", "/"),
        "ftp://bücher.test.:/%C3": ("bücher.test.", "/%C3"),
        " \thttp://x.test \n": ("x.test", ""),
        "http://x.test/a\nb\u00a0": ("x.test", "/a\nb\u00a0"),
    }
    hosts = apply(spark, urls.url_host, expected)
    path_queries = apply(spark, urls.url_path_query, expected)
    assert {url: (hosts[url], path_queries[url]) for url in expected} == expected
    assert all(apply(spark, urls.is_valid_url, expected).values())


def test_invalid_urls_have_no_host(spark):
    invalid_urls = [
        *(
            "",
            "/relative",
            "//x.test",
            "mailto:a@x.test",
            "dns:x.test",
            "httpx://x.test",
        ),
        *("http:x", "https:///path", "http://:80", "http://user@", "http://a@b@x.test"),
        *(
            "http://x.test:80a/",
            "http://x.test:80\u2028",
            "http://[zz]/",
            "http://[::1]x/",
        ),
    ]
    assert not any(apply(spark, urls.is_valid_url, invalid_urls).values())
    assert set(apply(spark, urls.url_host, invalid_urls).values()) == {""}


def test_page_key_normalizes_equivalent_urls(spark):
    equivalent_urls = [
        "http://WWW.x.test/A/",
        "https://u@x.test:443/A#top",
        " http://x.test/A// ",
    ]
    assert set(apply(spark, urls.page_key, equivalent_urls).values()) == {"x.test/A"}


def test_only_ipv4_addresses_have_a_subnet(spark):
    expected = {
        "10.1.2.3": "10.1.2",
        "::ffff:10.1.2.3": None,
        "10.1.2": None,
        None: None,
    }
    assert apply(spark, urls.ipv4_subnet, expected) == expected


def test_normalize_anchor_lowercases_trims_and_collapses_whitespace(spark):
    expected = {
        " Hello\tWORLD  5 ": "hello world 5",
        "a \r\n\x0b\x0c b": "a b",
        "\x00\x01 x\x01y\x1f": "x\x01y",
        "\u00a0a\u0085b\u2028c\u3000": "\u00a0a\u0085b\u2028c\u3000",
        "İ ΟΔΟΣ &AMP;": "i\u0307 οδος &amp;",
        " \t": "",
        None: None,
    }
    assert apply(spark, text.normalize_anchor, expected) == expected
    renormalized = apply(spark, text.normalize_anchor, expected.values())
    assert all(before == after for before, after in renormalized.items())


def test_has_token_matches_whole_words_only(spark):
    expected = {
        "NoFollow": True,
        "external\tnofollow": True,
        "nofollowed": False,
        None: False,
    }
    assert (
        apply(spark, lambda rel: text.has_token(rel, "nofollow"), expected) == expected
    )


def test_registered_domains(spark):
    lines = [
        "// note",
        "",
        "test",
        "CO.test // remark",
        "*.zone.test",
        "!city.zone.test",
    ]
    rules = SuffixRules.parse(
        [*lines, "pod.*.cloud.test", "süd.test", " indented.test"]
    )
    expected = {
        "WWW.Shop.CO.test": "shop.co.test",
        "www.shop.test.": "shop.test",
        "co.test": "co.test",
        "zone.test": "zone.test",
        "a.zone.test": "a.zone.test",
        "c.b.a.zone.test": "b.a.zone.test",
        "www.city.zone.test": "city.zone.test",
        "x.app.pod.east.cloud.test": "app.pod.east.cloud.test",
        "x.app.east.cloud.test": "cloud.test",
        "www.laden.SÜD.test": "laden.süd.test",
        "a.indented.test": "indented.test",
        "a.b.unlisted": "b.unlisted",
        "localhost": "localhost",
        "10.0.0.1": "10.0.0.1",
        "1.2.3.4.5": "4.5",
        "[::FFFF:1.2.3.4]": "[::ffff:1.2.3.4]",
        "": None,
        None: None,
    }
    assert domains(spark, rules, expected) == expected


def test_wildcard_requires_a_label_to_match(spark):
    rules = SuffixRules.parse(["*.nodes.host.test"])
    assert domains(spark, rules, ["nodes.host.test"]) == {
        "nodes.host.test": "host.test"
    }


@pytest.mark.parametrize("rule", ["*.test", "b.*", "*.*"])
def test_wildcards_in_the_last_two_labels(spark, rule):
    assert domains(spark, SuffixRules.parse([rule]), ["x.a.b.test"]) == {
        "x.a.b.test": "a.b.test"
    }


def test_read_suffix_list_with_and_without_private_domains(spark, tmp_path):
    path = str(
        write_file(
            tmp_path / "list.dat",
            "test\r\n// ===BEGIN PRIVATE DOMAINS===\npages.test\n",
        )
    )
    assert suffixes.read_suffix_list(spark, path).rules == {"test", "pages.test"}
    assert suffixes.read_suffix_list(spark, path, include_private=False).rules == {
        "test"
    }


def test_oversized_suffix_list_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffixes, "MAX_SUFFIX_LINES", 2)
    with pytest.raises(TooManyRowsError):
        suffixes.read_suffix_list(
            spark, str(write_file(tmp_path / "list.dat", "a\nb\nc\n"))
        )


def test_sql_in_escapes_special_characters(spark):
    literals = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "100%_",
        "\t\n\0",
        "-- /*",
        "🔗",
    ]
    actual = apply(
        spark, lambda _: F.expr(sql_in("value", literals)), [*literals, "other"]
    )
    assert actual == {**dict.fromkeys(literals, True), "other": False}


def test_segment_ids_are_parsed_as_strings(spark):
    expected = {
        "s3://b/segments/1.40/": "1.40",
        "s3://b/segments/1.4/wat/x": "1.4/wat",
        "s3://b/segments/1.4": None,
        "s3://b/segments//": None,
    }
    assert apply(spark, paths.segment_of_uri, expected) == expected
