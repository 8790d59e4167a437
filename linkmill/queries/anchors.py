"""Reports on anchor text."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.operators.releases import release_ids
from linkmill.queries.warehouse import THRESHOLD, Warehouse, output_folder
from linkmill.reports import anchors
from linkmill.storage.workspace import write_table


def crawl_anchor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, hosts and domains per anchor across the crawl, directly from the records."""
    return anchors.anchor_usage(Warehouse(spark, data_dir).links(), THRESHOLD)


def top_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most widely used anchors in each release."""
    return anchors.top_anchors(Warehouse(spark, data_dir).links())


def anchor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each anchor's gain or loss in hosts between consecutive releases."""
    warehouse = Warehouse(spark, data_dir)
    return anchors.anchor_trends(warehouse.links(), release_ids(warehouse.records()))


def target_anchor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target domain's top ten anchors by number of referring domains."""
    return anchors.target_anchor_profile(Warehouse(spark, data_dir).links())


def url_anchor_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each target URL with its top anchors, for search indexing."""
    index = anchors.url_anchor_index(Warehouse(spark, data_dir).links())
    return write_table(index, output_folder(spark, output, "url-anchor-index"))


def anchor_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each domain's inbound anchors."""
    return anchors.term_weights(Warehouse(spark, data_dir).links())


def anchor_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's mix of empty, URL, brand and keyword anchors, to detect paid links."""
    return anchors.anchor_type_mix(Warehouse(spark, data_dir).links())


def anchor_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each anchor is specific to one target site or spread across many."""
    return anchors.anchor_ambiguity(Warehouse(spark, data_dir).links(), THRESHOLD)


def sitewide_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the footer and template links that hosts repeat across their pages."""
    warehouse = Warehouse(spark, data_dir)
    return anchors.sitewide_anchors(warehouse.pages(), warehouse.rules())


def anchor_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word n-grams in stored anchors, weighted by anchor frequency, for keyword research."""
    counts = Warehouse(spark, data_dir).counts("anchor_lines")
    return anchors.phrase_counts(counts, threshold=THRESHOLD)


def anchor_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much stored anchor data each threshold retains, to pick one before aggregating."""
    return anchors.threshold_sweep(
        Warehouse(spark, data_dir).counts("host_anchor_lines")
    )
