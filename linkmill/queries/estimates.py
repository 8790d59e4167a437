"""Low-cost approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.queries.warehouse import Warehouse, output_folder
from linkmill.sketches import distinct, frequency, membership
from linkmill.storage.workspace import write_table


def approx_hosts_per_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts for each stored anchor."""
    counts = Warehouse(spark, data_dir).counts("host_anchor_lines")
    return distinct.estimate_hosts_per_anchor(counts)


def approx_release_distincts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-segment sketches and estimate distinct targets and anchors from those alone."""
    sketches = distinct.segment_sketches(Warehouse(spark, data_dir).links())
    stored_sketches = write_table(
        sketches, output_folder(spark, output, "segment-sketches")
    )
    return distinct.estimate_distincts(stored_sketches)


def approx_frequent_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchors used on at least 0.1% of external links, without counting rare anchors."""
    return frequency.frequent_anchors(Warehouse(spark, data_dir).links())


def approx_outlink_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of external links per page, to choose the link page threshold."""
    return frequency.outlink_quantiles(Warehouse(spark, data_dir).page_counts())


def approx_unseen_link_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of known link pages and return crawled ones that are definitely new."""
    warehouse = Warehouse(spark, data_dir)
    bloom_filter = membership.build_bloom_filter(
        warehouse.table("link_page_lines"), "line"
    )
    stored_filter = write_table(
        bloom_filter, output_folder(spark, output, "link-page-filter")
    )
    candidate_urls = warehouse.link_pages().selectExpr("source_url AS url")
    return membership.unseen_values(candidate_urls, "url", stored_filter)
