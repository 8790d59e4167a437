"""Test lenient JSON parsing against Python's parser, using synthetic malformed documents."""

import json
import random

from linkmill.operators.links import hyperlinks
from linkmill.operators.records import parse_records
from tests.builders import document, link, record, make_records_df
from tests.compare import assert_same_rows

MISTYPED_VALUES = [
    None,
    7,
    True,
    "",
    "{",
    '"Links": [',
    json.dumps(link("/hidden")),
    [],
    [["{}"]],
    {},
]


def inject_type_mismatches(value, rng: random.Random):
    """Return ``value`` with some objects and arrays randomly replaced by values of any type."""
    if isinstance(value, dict | list) and rng.random() < 0.08:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(value, dict):
        return {key: inject_type_mismatches(child, rng) for key, child in value.items()}
    return (
        [inject_type_mismatches(child, rng) for child in value]
        if isinstance(value, list)
        else value
    )


def inject_typo(text: str, rng: random.Random) -> str:
    offset = rng.choice([0, *(i for i, char in enumerate(text) if char in '{}[],:"')])
    return (
        text[:offset]
        + rng.choice(["", *'{}[],:"\\'])
        + text[offset + rng.randrange(2) :]
    )


def generate_malformed_bodies() -> set[str]:
    rng = random.Random(0)
    links = [link("/a", 'x,"{'), link("/b", "["), link("/c", '"Head": 1')]
    valid_document = json.loads(document("http://a.test/", links))
    bodies = [
        json.dumps(inject_type_mismatches(valid_document, rng)) for _ in range(1_500)
    ]
    return {*bodies, *(inject_typo(body, rng) for body in bodies)}


def get_nested_value(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def loaded(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def test_malformed_document_parsing_matches_python_json(spark):
    bodies = sorted(generate_malformed_bodies())
    expected_errors = []
    expected_links = []
    for body, value in zip(bodies, map(loaded, bodies)):
        header = get_nested_value(value, "Envelope", "WARC-Header-Metadata")
        response = get_nested_value(
            value, "Envelope", "Payload-Metadata", "HTTP-Response-Metadata"
        )
        elements = get_nested_value(response, "HTML-Metadata", "Links")
        warc_type = get_nested_value(header, "WARC-Type")
        url = get_nested_value(header, "WARC-Target-URI") or ""
        if not isinstance(header, dict):
            expected_errors.append(
                (body, "no_header" if isinstance(value, dict) else "bad_json")
            )
        elif (
            warc_type == "response"
            and url.startswith("http://")
            and isinstance(elements, list)
        ):
            expected_links += [
                (body, link_pos, element["url"], element.get("text"))
                for link_pos, element in enumerate(elements)
                if get_nested_value(element, "path") == "A@/href"
                and get_nested_value(element, "url")
            ]
    parsed_df = parse_records(make_records_df(spark, map(record, bodies)))
    invalid_df = parsed_df.filter("reason IN ('bad_json', 'no_header')")
    assert_same_rows(invalid_df.select("body", "reason"), expected_errors)
    assert_same_rows(
        hyperlinks(parsed_df).select("body", "link_pos", "url", "link_text"),
        expected_links,
    )
