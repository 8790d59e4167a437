"""Completeness checks and summary statistics for the crawl and its processing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.functions.domains import SuffixRules
from linkmill.functions.paths import segment_of_warc_path, warc_to_wat_path
from linkmill.operators.links import (
    DEFAULT_LINK_PAGE_RULE,
    LinkPageRule,
    mark_link_pages,
    records_and_links,
)
from linkmill.operators.records import parse_records
from linkmill.operators.releases import aggregate_all_grains
from linkmill.operators.segments import in_segments, segment_ids
from linkmill.storage.workspace import materialize

SEGMENTS_PER_RELEASE = 100


def release_completeness(
    manifest_lines: DataFrame, n_segments: int = SEGMENTS_PER_RELEASE
) -> DataFrame:
    """Check each release manifest for ``n_segments`` segments and duplicate or invalid lines."""
    line_counts = manifest_lines.groupBy("release_id", "line").count()
    return (
        line_counts.withColumn("segment_id", segment_of_warc_path("line"))
        .groupBy("release_id")
        .agg(
            F.expr("count(DISTINCT segment_id) AS n_segments"),
            F.expr("count(segment_id) AS n_files"),
            F.expr("sum(if(segment_id IS NULL, 0, count - 1)) AS n_repeats"),
            F.expr("sum(if(segment_id IS NULL, count, 0)) AS n_stray"),
        )
        .withColumn("is_complete", F.col("n_segments") == n_segments)
    )


def manifest_reconciliation(manifest_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Label loaded segments' files as ``loaded``, ``missing`` or ``unlisted``, with row counts."""
    loaded_files = records.groupBy("file_path").agg(
        F.count_distinct("record_id").alias("n_records"), F.count("*").alias("n_rows")
    )
    expected_files = (
        manifest_lines.withColumn("segment_id", segment_of_warc_path("line"))
        .filter(in_segments(segment_ids(records)))
        .select(
            warc_to_wat_path("line").alias("file_path"), F.lit(True).alias("is_listed")
        )
        .distinct()
    )
    status = (
        F.when(F.isnull("n_rows"), "missing")
        .when(F.isnull("is_listed"), "unlisted")
        .otherwise("loaded")
    )
    return loaded_files.join(expected_files, "file_path", "full").select(
        "file_path",
        status.alias("status"),
        F.expr("coalesce(n_records, 0) AS n_records"),
        F.expr("coalesce(n_rows - n_records, 0) AS n_copies"),
    )


def ledger_output_audit(
    ledger: DataFrame, outputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the ledger against each run mode's output lines, per segment.

    The ``verdict`` is ``ok``, ``no_output`` (marked done, no output), ``leftover`` (has output,
    never marked done), ``failed`` (neither) or ``unlogged`` (has output, not in the ledger).
    """
    join_keys = ["segment_id", "run_mode"]
    ledger_status = ledger.groupBy(*join_keys).agg(
        F.bool_or(F.col("status") == "done").alias("is_done")
    )
    per_mode = (df.select("segment_id", F.lit(mode)) for mode, df in outputs.items())
    lines = reduce(DataFrame.union, per_mode).toDF(*join_keys)
    has_output = F.isnotnull("count")
    verdict = (
        F.when(F.isnull("is_done"), "unlogged")
        .when(F.col("is_done"), F.when(has_output, "ok").otherwise("no_output"))
        .otherwise(F.when(has_output, "leftover").otherwise("failed"))
    )
    return ledger_status.join(
        lines.groupBy(*join_keys).count(), join_keys, "full"
    ).select(
        *join_keys, F.expr("coalesce(count, 0) AS n_lines"), verdict.alias("verdict")
    )


def crawl_rollup(
    records: DataFrame,
    rules: SuffixRules,
    link_page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
) -> DataFrame:
    """Count records, pages, links, and distinct hosts and anchors by segment, release and total."""
    rows = records_and_links(
        mark_link_pages(parse_records(records), rules, link_page_rule), rules
    )
    count_conditions = {
        "n_records": "link_pos IS NULL",
        "n_pages": "link_pos IS NULL AND is_page",
        "n_external": "link_pos IS NOT NULL",
        "n_link_pages": "link_pos IS NULL AND is_link_page",
    }
    # Pre-aggregate records by host and links by anchor, leaving one row per distinct value.
    host = F.expr("if(link_pos IS NULL, source_host, NULL) AS host")
    partial_counts = rows.groupBy("release_id", "segment_id", host, "anchor").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        )
    )
    return aggregate_all_grains(
        materialize(partial_counts),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_conditions),
        F.count_distinct("host").alias("n_hosts"),
        F.count_distinct("anchor").alias("n_anchors"),
    )
