"""Tests for record parsing and external link extraction. The malformed documents are synthetic."""

import json

from pyspark.sql import functions as F

from linkmill.operators import links
from linkmill.operators.records import pages, parse_records
from tests.builders import (
    RULES,
    document,
    link,
    links_to,
    page,
    record,
    make_records_df,
)
from tests.compare import assert_same_rows, sorted_rows

VALID_DOCUMENT = document("http://a.test/")


def make_header_only_document(**fields) -> str:
    header = {name.replace("_", "-"): value for name, value in fields.items()}
    return json.dumps({"Envelope": {"WARC-Header-Metadata": header}})


def test_records_are_classified_as_page_invalid_or_skipped(spark):
    expected = {
        VALID_DOCUMENT: "page",
        f" \n{VALID_DOCUMENT}\r\n": "page",
        VALID_DOCUMENT.replace("response", "RESPONS\\u0045").replace(
            "/", "\\/"
        ): "page",
        **{
            VALID_DOCUMENT.replace("response", "Respon" + suffix): "page"
            for suffix in ("SE", "Se", "sE")
        },
        '{"x": 1, "x": 2, ' + VALID_DOCUMENT[1:]: "page",
        make_header_only_document(
            WARC_Type="response", WARC_Target_URI="ftp://a.test"
        ): "page",
        document("http://a.test/", links="no array"): "page",
        **dict.fromkeys(
            [None, "", " ", "null", "7", '"text"', f"[{VALID_DOCUMENT}]"], "bad_json"
        ),
        **dict.fromkeys(
            [
                VALID_DOCUMENT[:-1],
                VALID_DOCUMENT[:90],
                VALID_DOCUMENT + "}",
                VALID_DOCUMENT + " x",
                VALID_DOCUMENT + VALID_DOCUMENT,
            ],
            "bad_json",
        ),
        **dict.fromkeys(
            [
                f"{VALID_DOCUMENT},{VALID_DOCUMENT}",
                VALID_DOCUMENT + "]}",
                VALID_DOCUMENT + ',"x":1',
            ],
            "bad_json",
        ),
        **dict.fromkeys(
            [VALID_DOCUMENT.replace('"', "'"), '{"x": NaN, ' + VALID_DOCUMENT[1:]],
            "bad_json",
        ),
        **dict.fromkeys(
            [VALID_DOCUMENT + '],"closed":true} junk', VALID_DOCUMENT + '],"x":[1'],
            "bad_json",
        ),
        json.dumps(
            {"Envelope": json.dumps(json.loads(VALID_DOCUMENT)["Envelope"])}
        ): "no_header",
        **dict.fromkeys(["{}", '{"Envelope": 3}', '{"Envelope": {}}'], "no_header"),
        '{"Envelope": {"WARC-Header-Metadata": []}}': "no_header",
        make_header_only_document(WARC_Target_URI="http://a.test/"): "no_type",
        document("dns:a.test"): "bad_url",
        document("dns:a.test", kind="request"): None,
        **dict.fromkeys(
            [make_header_only_document(), document(None), document(" \t")], None
        ),
    }
    records_df = make_records_df(spark, map(record, expected))
    parsed_df = parse_records(records_df)
    outcomes_df = parsed_df.selectExpr(
        "body", "coalesce(reason, if(is_page, 'page', NULL))"
    )
    assert dict(outcomes_df.collect()) == expected
    assert pages(records_df).count() == list(expected.values()).count("page")


def test_only_metadata_records_are_parsed(spark):
    non_metadata_records = [
        record(VALID_DOCUMENT, record_type="Metadata"),
        record("plain", record_type="warcinfo"),
    ]
    parsed_df = parse_records(make_records_df(spark, non_metadata_records))
    assert sorted_rows(parsed_df.select("is_page", "reason")) == [(False, None)] * 2


def test_http_status_requires_three_digits(spark):
    statuses = {"a": "404", "b": 301, "c": "20", "d": "2000", "e": "OK", "f": None}
    records = [
        page(f"http://{host}", status=status) for host, status in statuses.items()
    ]
    pages_df = pages(make_records_df(spark, records))
    expected = {**dict.fromkeys(statuses), "a": 404, "b": 301}
    assert dict(pages_df.select("source_host", "http_status").collect()) == expected


def test_malformed_links_are_skipped_without_dropping_valid_links(spark):
    elements = [
        None,
        "text",
        7,
        [link("/nested")],
        {"path": "A@/href"},
        link("/a", 12),
        link("/b"),
    ]
    links_df = links.hyperlinks(
        pages(make_records_df(spark, [page("http://a.test/", elements)]))
    )
    assert_same_rows(
        links_df.select("link_pos", "url", "link_text"),
        [(5, "/a", "12"), (6, "/b", "text")],
    )


def test_page_parsing_tolerates_duplicate_keys_and_malformed_links(spark):
    elements = [
        json.dumps(link("/in-a-string")),
        link("/a", '~"é"\\'),
        link("/b", ["~x"]),
    ]
    body = document("http://a.test/", elements).replace(
        '"Location"', '"C": 1, "C": 2, "Location"'
    )
    links_df = links.hyperlinks(pages(make_records_df(spark, [record(body)])))
    assert_same_rows(
        links_df.select("link_pos", "link_text"), [(1, '~"é"\\'), (2, '["~x"]')]
    )


def test_type_mismatch_drops_only_the_affected_value(spark):
    serialized_link = json.dumps(link("/in-a-string"))
    anchor_texts = [serialized_link, '"Links": 1, "Head": [,"{']
    body = document(
        "http://a.test/",
        [serialized_link, *(link("/a", text) for text in anchor_texts)],
    )
    bodies = [
        variant.replace('"Links":', f'"{key}" : {value}, "Links":')
        for variant in (body, body.replace('["{', '["\\u007B'))
        for key in ("Head", "H\\u0065ad", "Lin\\u006Bs")
        for value in ('""', '"text"', "7", "true", '[{"Title": "x"}, [1]]')
    ]
    malformed_bodies = [
        body.replace('"Links":', f'"Head": {value}, "Links":')
        for value in ("", "[1", "x")
    ]
    links_df = links.hyperlinks(
        pages(make_records_df(spark, map(record, bodies + malformed_bodies)))
    )
    assert_same_rows(
        links_df.select("link_pos", "link_text"),
        [*enumerate(anchor_texts, 1)] * len(bodies),
    )


def test_numeric_link_text_preserves_original_format(spark):
    numbers = ["1.50", "1e3", "12345678.5", "-0", "-7", "1E+400"]
    bodies = [
        document(
            "http://a.test/",
            [*malformed_links, link("/a", "?"), link("/b", ": 1.50, ")],
        ).replace('"text": "?"', f'"{key}" : {number}')
        for number in [*numbers, "01.5"]
        for key, malformed_links in [("text", []), ("text", [7]), ("te\\u0078t", [])]
    ]
    links_df = links.hyperlinks(pages(make_records_df(spark, map(record, bodies))))
    assert_same_rows(links_df.select("link_text"), zip(numbers * 3 + [": 1.50, "] * 18))


MIXED_LINKS = [
    (None, "not_hyperlink"),
    ({"path": "IMG@/src", "url": "http://b.test/i.png"}, "not_hyperlink"),
    (link(None), "no_url"),
    (link("//b.test/"), "not_absolute"),
    (link("HTTP://b.test/"), "not_absolute"),
    (link(" http://b.test/"), "not_absolute"),
    (link("http:b"), "bad_url"),
    (link("http://b.test:x/"), "bad_url"),
    (link("http://BLOG.a.co.test./"), "internal"),
    (link("http://b.co.test/", None), "no_text"),
    (link("https://B.test/x \n", " Two  Words ", rel="NOFOLLOW"), "counted"),
    (link("http://b.test/", ""), "counted"),
]


def make_mixed_links_page_df(spark):
    elements = [element for element, _ in MIXED_LINKS]
    return pages(make_records_df(spark, [page("http://www.a.co.test/", elements)]))


def test_each_link_has_one_outcome(spark):
    outcomes_df = links.link_outcomes(make_mixed_links_page_df(spark), RULES).select(
        "link_pos", "outcome"
    )
    assert_same_rows(outcomes_df, enumerate(outcome for _, outcome in MIXED_LINKS))


def test_external_links_match_in_exploded_and_array_form(spark):
    links_df = links.external_links(make_mixed_links_page_df(spark), RULES)
    assert_same_rows(
        links_df.select(
            "source_domain", "target_host", "target_domain", "anchor", "nofollow"
        ),
        [
            ("a.co.test", "b.co.test", "b.co.test", None, False),
            ("a.co.test", "B.test", "b.test", "two words", True),
            ("a.co.test", "b.test", "b.test", "", False),
        ],
    )
    inlined_df = links.with_external_links(
        make_mixed_links_page_df(spark), RULES
    ).select(F.inline("external"))
    assert_same_rows(
        inlined_df.drop("text"),
        sorted_rows(links_df.select("target_url", "target_domain")),
    )


def test_link_pages_require_keyword_and_five_external_links_per_fetch(spark):
    five_links = links_to(*"bbbcd", text=None)
    duplicate_record = page("http://a.test/Useful-LINKS", five_links, status="404")
    records = [
        duplicate_record,
        duplicate_record,
        page("http://a.test?show=resources", five_links),
        page("http://links.test/#links", five_links),
        page("http://a.test/links", five_links[:4] + links_to("a")),
        page("http://a.test/links", five_links[:4]),
    ]
    pages_df = pages(make_records_df(spark, records))
    assert_same_rows(
        links.link_pages(pages_df, RULES).select("source_url"),
        [("http://a.test/Useful-LINKS",)] * 2 + [("http://a.test?show=resources",)],
    )
    assert (
        links.link_pages(pages_df, RULES, links.LinkPageRule(("/Links",), 4)).count()
        == 2
    )
