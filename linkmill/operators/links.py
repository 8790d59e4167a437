"""Extract hyperlinks from pages and identify those that point to another registered domain.

These transformations use no shuffles or joins, so they support both streaming and batch input.
"""

import operator
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.functions.domains import SuffixRules
from linkmill.functions.text import has_token, normalize_anchor
from linkmill.functions.urls import canonical_host, url_host, url_path_query
from linkmill.operators.frames import evaluate_once

# The WAT path for the href of an <a> element, and the prefix of an absolute URL.
HYPERLINK_PATH = "A@/href"
ABSOLUTE_PREFIX = "http"


@dataclass(frozen=True)
class LinkPageRule:
    """Link page criteria: a keyword in the URL path or query, and a minimum external link count."""

    keywords: tuple[str, ...] = ("resources", "links")
    min_external: int = 5

    def __post_init__(self):
        if self.min_external < 1:
            raise ValueError("a link page needs at least one external link")

    def has_keyword(self, url: Column | str) -> Column:
        """Return whether the path or query contains a keyword as a case-insensitive substring."""
        path_query = F.lower(url_path_query(url))
        matches = (path_query.contains(keyword.lower()) for keyword in self.keywords)
        return reduce(operator.or_, matches, F.lit(False))


DEFAULT_LINK_PAGE_RULE = LinkPageRule()


def is_hyperlink(link: Column) -> Column:
    return (link["path"] == HYPERLINK_PATH) & link["url"].isNotNull()


def _is_absolute_hyperlink(link: Column) -> Column:
    return (link["path"] == HYPERLINK_PATH) & link["url"].startswith(ABSOLUTE_PREFIX)


def _host_lookup_key(host: Column) -> Column:
    return F.when(host != "", canonical_host(host))


def with_registered_domain(
    df: DataFrame, host: str, domain_col: str, rules: SuffixRules
) -> DataFrame:
    """Add the registered domain of column ``host`` as ``domain_col``; null if there is no host."""
    normalized = df.withColumn(domain_col, _host_lookup_key(F.col(host)))
    return evaluate_once(normalized, domain_col, rules.domain_of(domain_col))


def _with_source_domain(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    if "source_domain" in pages.columns:
        return pages
    return with_registered_domain(pages, "source_host", "source_domain", rules)


def _explode_links(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("*", "posexplode(links) AS (link_pos, link)").drop("links")


def hyperlinks(pages: DataFrame) -> DataFrame:
    """Explode hyperlinks, including relative ones, into ``link_pos``, ``url`` and ``link_text``."""
    links = _explode_links(pages).filter(is_hyperlink(F.col("link")))
    return links.withColumns(
        {
            "link_pos": F.col("link_pos").cast("bigint"),
            "url": F.col("link.url"),
            "link_text": F.col("link.text"),
        }
    ).drop("link")


def external_links(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return one row per valid absolute hyperlink that points outside its page's registered domain.

    Each row has the page columns plus ``source_domain``, ``link_pos``, ``target_url``,
    ``target_host``, ``target_domain``, ``nofollow`` and ``anchor`` (null if the link has no text).
    """
    return _filter_external_links(
        _explode_links(_with_source_domain(pages, rules)), rules, F.lit(False)
    )


def records_and_links(records: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return the ``external_links`` rows, plus one row per record with a null ``link_pos``.

    This allows records and links to be counted in a single pass.
    """
    exploded = _with_source_domain(records, rules).selectExpr(
        "*",
        "posexplode(concat(array(NULL), coalesce(links, array()))) AS (link_pos, link)",
    )
    exploded = exploded.withColumn("link_pos", F.expr("nullif(link_pos, 0) - 1")).drop(
        "links"
    )
    return _filter_external_links(exploded, rules, F.isnull("link_pos"))


def _filter_external_links(
    exploded: DataFrame, rules: SuffixRules, always_keep: Column
) -> DataFrame:
    links = exploded.filter(always_keep | _is_absolute_hyperlink(F.col("link")))
    links = links.withColumns(_link_columns()).drop("link")
    links = with_registered_domain(links, "target_host", "target_domain", rules)
    return links.filter(always_keep | F.expr("target_domain != source_domain"))


@cache
def _link_columns() -> dict[str, Column]:
    return {
        "link_pos": F.col("link_pos").cast("bigint"),
        "target_url": F.col("link.url"),
        "target_host": url_host("link.url"),
        "anchor": normalize_anchor("link.text"),
        "nofollow": has_token("link.rel", "nofollow"),
    }


def filter_non_null_anchors(links: DataFrame) -> DataFrame:
    """Keep links with a non-null anchor, including empty strings."""
    return evaluate_once(links, "anchor", F.col("anchor")).filter("anchor IS NOT NULL")


def filter_non_empty_anchors(links: DataFrame) -> DataFrame:
    """Keep links whose anchor is neither null nor empty."""
    return filter_non_null_anchors(links).filter("anchor != ''")


def with_external_links(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Add each row's ``external_links`` as an array column for page-level analysis.

    Adds ``source_domain`` and ``external``, an array of (``url``, ``text``, ``domain``) that is
    empty for pages without external links and for non-page records.
    """
    exprs = _link_array_expressions()
    df = _with_source_domain(pages, rules)
    df = df.withColumn("external", exprs["absolute"]).withColumn(
        "domains", exprs["names"]
    )
    df = df.withColumn("domains", rules.domains_of("domains"))
    return evaluate_once(df, "external", exprs["external"]).drop("domains")


@cache
def _link_array_expressions() -> dict[str, Column]:
    def build_target(link: Column, domain: Column) -> Column:
        return F.struct(
            link["url"].alias("url"), link["text"].alias("text"), domain.alias("domain")
        )

    hosts = F.transform("external", lambda link: url_host(link["url"]))
    targets = F.zip_with("external", "domains", build_target)
    return {
        "absolute": F.filter(F.coalesce("links", F.array()), _is_absolute_hyperlink),
        "names": F.transform(hosts, _host_lookup_key),
        "external": F.filter(
            targets, lambda link: link["domain"] != F.col("source_domain")
        ),
    }


def page_link_counts(
    pages: DataFrame,
    rules: SuffixRules,
    page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
) -> DataFrame:
    """Add ``n_hyperlinks``, ``n_external``, ``n_domains`` and ``has_keyword`` to each page."""
    all_links = F.filter(F.coalesce("links", F.array()), is_hyperlink)
    return with_external_links(pages, rules).withColumns(
        {
            "n_hyperlinks": F.size(all_links).cast("bigint"),
            "n_external": F.size("external").cast("bigint"),
            "n_domains": F.size(F.array_distinct("external.domain")).cast("bigint"),
            "has_keyword": page_rule.has_keyword("source_url"),
        }
    )


def link_pages(
    pages: DataFrame,
    rules: SuffixRules,
    page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
) -> DataFrame:
    """Return the fetches that qualify as link pages, with the ``with_external_links`` columns.

    Rows are evaluated independently: links are never combined across duplicates or refetches.
    """
    candidates = with_external_links(
        pages.filter(page_rule.has_keyword("source_url")), rules
    )
    return candidates.filter(F.size("external") >= page_rule.min_external)


def mark_link_pages(
    records: DataFrame,
    rules: SuffixRules,
    page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
) -> DataFrame:
    """Add an ``is_link_page`` flag to parsed records without dropping any rows.

    Links are only evaluated for pages that match a keyword; ``external`` is empty for the rest.
    """
    candidates = records.withColumns(
        {
            "all_links": F.col("links"),
            "links": F.when(page_rule.has_keyword("source_url"), F.col("links")),
        }
    )
    flagged = with_external_links(candidates, rules).withColumns(
        {
            "links": F.col("all_links"),
            "is_link_page": F.size("external") >= page_rule.min_external,
        }
    )
    return flagged.drop("all_links")


def link_outcomes(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Explode each page's links and label each with its anchor-counting ``outcome``."""
    link = F.col("link")
    links = _explode_links(_with_source_domain(pages, rules))
    links = links.withColumn(
        "host", F.when(_is_absolute_hyperlink(link), url_host(link["url"]))
    )
    links = with_registered_domain(links, "host", "target_domain", rules)
    outcome = (
        F.when(~link["path"].eqNullSafe(HYPERLINK_PATH), "not_hyperlink")
        .when(link["url"].isNull(), "no_url")
        .when(F.col("host").isNull(), "not_absolute")
        .when(F.col("target_domain").isNull(), "bad_url")
        .when(F.col("target_domain") == F.col("source_domain"), "internal")
        .when(link["text"].isNull(), "no_text")
        .otherwise("counted")
    )
    return links.withColumn("outcome", outcome).drop("link", "host")
