"""Queries on pages, their links, and the link extraction rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.functions import text, urls
from linkmill.operators import links
from linkmill.operators.frames import evaluate_once
from linkmill.operators.records import parse_records
from linkmill.queries.warehouse import Warehouse
from linkmill.reports import history


def wat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of fetched pages, with URL, host, HTTP status and link count."""
    return (
        Warehouse(spark, data_dir)
        .pages()
        .selectExpr(
            "record_id",
            "segment_id",
            "warc_date",
            "source_url",
            "source_host",
            "http_status",
            "coalesce(array_size(links), 0L) AS n_links",
        )
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hyperlink on every page, including relative links, with its raw text."""
    hyperlinks = links.hyperlinks(Warehouse(spark, data_dir).pages())
    return hyperlinks.select("record_id", "source_url", "link_pos", "url", "link_text")


def external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absolute links to other registered domains, the input to all link analysis."""
    return (
        Warehouse(spark, data_dir)
        .links()
        .select(
            "record_id",
            "segment_id",
            "link_pos",
            "source_url",
            "source_host",
            "source_domain",
            "target_url",
            "target_host",
            "target_domain",
            "anchor",
            "nofollow",
        )
    )


def _all_urls(records: DataFrame) -> DataFrame:
    """Extract the ``url`` of every record and every hyperlink in a single pass."""
    link_urls = F.filter(F.coalesce("links", F.array()), links.is_hyperlink)["url"]
    url_col = F.explode(F.array_append(link_urls, F.col("target_uri"))).alias("url")
    return parse_records(records).select(url_col).filter("url IS NOT NULL")


def split_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct URL in the crawl and split it into host and path with query."""
    distinct_urls = _all_urls(Warehouse(spark, data_dir).records()).distinct()
    is_valid = F.col("host") != ""
    return distinct_urls.withColumn("host", urls.url_host("url")).select(
        "url",
        is_valid.alias("is_valid"),
        F.when(is_valid, F.col("host")).alias("host"),
        F.when(is_valid, urls.url_path_query("url")).alias("path_query"),
    )


def registered_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct host to its registered domain using the ``suffix_rules`` table."""
    warehouse = Warehouse(spark, data_dir)
    hosts = evaluate_once(_all_urls(warehouse.records()), "host", urls.url_host("url"))
    distinct_hosts = hosts.select("host").filter("host != ''").distinct()
    return links.with_registered_domain(
        distinct_hosts, "host", "domain_name", warehouse.rules()
    )


def normalize_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct link text with its normalized anchor and occurrence count."""
    text_links = links.hyperlinks(Warehouse(spark, data_dir).pages()).filter(
        "link_text IS NOT NULL"
    )
    return text_links.groupBy("link_text").agg(
        text.normalize_anchor("link_text").alias("anchor"), F.count("*").alias("n")
    )


def page_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hyperlinks and external links per page, for tuning the link page rule."""
    return (
        Warehouse(spark, data_dir)
        .page_counts()
        .select(
            "record_id",
            "source_url",
            "n_hyperlinks",
            "n_external",
            "n_domains",
            "has_keyword",
        )
    )


def link_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links dropped by each extraction rule, and those retained, per segment."""
    warehouse = Warehouse(spark, data_dir)
    outcomes = links.link_outcomes(warehouse.pages(), warehouse.rules())
    return outcomes.groupBy("segment_id", "outcome").agg(F.count("*").alias("n"))


def link_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external links that pages gained or lost between consecutive fetches."""
    warehouse = Warehouse(spark, data_dir)
    return history.link_churn(warehouse.pages(), warehouse.rules())


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain so that links can be attributed to the final URL."""
    warehouse = Warehouse(spark, data_dir)
    return history.resolve_redirects(warehouse.pages(), warehouse.rules())


def inherited_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchors that each URL inherits from the URLs that redirect to it."""
    warehouse = Warehouse(spark, data_dir)
    return history.inherited_anchors(warehouse.pages(), warehouse.rules())
