"""Parse WARC records with JSON bodies into fetched pages and identify invalid records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkmill.functions.json_text import (
    may_be_reformatted_number,
    reparse_with_coercion,
    get_object_array,
    parse_with_sentinel,
    validate_sentinel,
)
from linkmill.functions.urls import url_host
from linkmill.operators.frames import evaluate_once

# The subset of the WAT schema that is read; the parser skips all other fields.
_LINK_SCHEMA = "struct<path: string, url: string, text: string, rel: string>"
_DOCUMENT_SCHEMA = f"""struct<Envelope: struct<
    `WARC-Header-Metadata`: struct<
        `WARC-Type`: string, `WARC-Target-URI`: string, `WARC-IP-Address`: string>,
    `Payload-Metadata`: struct<`HTTP-Response-Metadata`: struct<
        `Response-Message`: struct<Status: string>,
        Headers: struct<Location: string>,
        `HTML-Metadata`: struct<
            Head: struct<Title: string>,
            Links: array<{_LINK_SCHEMA}>>>>>>"""
_HEADER = "document.Envelope.`WARC-Header-Metadata`"
_RESPONSE = "document.Envelope.`Payload-Metadata`.`HTTP-Response-Metadata`"

_IS_METADATA = "record_type = 'metadata'"

# A page's body contains "response", whose ending matches one of these in any casing or escaping.
# Prefiltering on them avoids parsing most non-page records, of which each fetch produces two.
_RESPONSE_ENDINGS = ('se"', 'SE"', 'Se"', 'sE"', r"\u00")
_MAY_BE_PAGE = " OR ".join(
    f"contains(body, r'{ending}')" for ending in _RESPONSE_ENDINGS
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's body once, without dropping any rows.

    ``records`` must have ``record_type`` and ``body``; other columns pass through. Adds:

    - ``is_page``: whether this is a metadata record describing a response from a valid URL;
    - ``source_url``, ``source_host``, ``ip_address``, ``http_status``, ``location``, ``title`` and
      the ``links`` array, all null unless the record is a page;
    - ``reason``: why a metadata record is invalid (``bad_json``, ``no_header``, ``no_type`` or
      ``bad_url``), otherwise null. A record without a target URI is neither a page nor invalid.
    """
    exprs = _parse_expressions()
    parsed = records.withColumn("document", exprs["sealed"]).withColumn(
        "document", exprs["mended"]
    )
    parsed = parsed.withColumn("document", exprs["document"]).withColumn(
        "links", exprs["links"]
    )
    parsed = evaluate_once(parsed, "source_host", exprs["host"])
    return parsed.withColumns(_record_columns()).drop("document")


def pages(records: DataFrame) -> DataFrame:
    """Return the records of fetched pages, regardless of HTTP status; see ``parse_records``."""
    candidates = records.filter(f"{_IS_METADATA} AND ({_MAY_BE_PAGE})")
    return parse_records(candidates).filter("is_page").drop("body", "reason")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the metadata records that extraction rejects, with their reason and raw body."""
    rejects = parse_records(records.filter(_IS_METADATA)).filter("reason IS NOT NULL")
    return rejects.select("record_id", "segment_id", "file_path", "reason", "body")


def _html_metadata(document: Column) -> Column:
    return document["Envelope"]["Payload-Metadata"]["HTTP-Response-Metadata"][
        "HTML-Metadata"
    ]


def _may_have_numeric_text(document: Column) -> Column:
    return F.exists(
        _html_metadata(document)["Links"],
        lambda link: may_be_reformatted_number(link["text"]),
    )


@cache
def _parse_expressions() -> dict[str, Column]:
    schema = StructType.fromDDL(_DOCUMENT_SCHEMA)
    body = F.when(F.expr(_IS_METADATA), F.col("body"))
    return {
        "sealed": parse_with_sentinel(body, schema),
        "mended": reparse_with_coercion(
            F.col("document"), body, schema, _may_have_numeric_text
        ),
        "document": validate_sentinel(F.col("document")),
        "links": get_object_array(
            _html_metadata(F.col("document")), "Links", _LINK_SCHEMA
        ),
        "host": F.when(
            F.lower(f"{_HEADER}.`WARC-Type`") == "response",
            url_host(f"{_HEADER}.`WARC-Target-URI`"),
        ),
    }


@cache
def _record_columns() -> dict[str, Column]:
    uri = F.col(f"{_HEADER}.`WARC-Target-URI`")
    status = F.col(f"{_RESPONSE}.`Response-Message`.Status")
    host = F.col("source_host")
    is_page = host.isNotNull() & (host != "")
    page_fields = {
        "source_url": uri,
        "source_host": host,
        "ip_address": F.col(f"{_HEADER}.`WARC-IP-Address`"),
        "http_status": F.when(status.rlike(r"^[0-9]{3}\z"), status.try_cast("int")),
        "location": F.col(f"{_RESPONSE}.Headers.Location"),
        "title": F.col(f"{_RESPONSE}.`HTML-Metadata`.Head.Title"),
        "links": F.col("links"),
    }
    reason = (
        F.when(F.col("document").isNull(), "bad_json")
        .when(F.col(_HEADER).isNull(), "no_header")
        .when(is_page | uri.isNull() | ~uri.rlike(r"\P{javaWhitespace}"), None)
        .when(F.col(f"{_HEADER}.`WARC-Type`").isNull(), "no_type")
        .when(host == "", "bad_url")
    )
    return {
        "is_page": is_page,
        **{name: F.when(is_page, field) for name, field in page_fields.items()},
        "reason": F.when(F.expr(_IS_METADATA), reason),
    }
