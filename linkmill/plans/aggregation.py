"""Merge the per-segment text outputs into a single result."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.errors import BadInputError
from linkmill.operators.counts import (
    NO_THRESHOLD,
    bad_count_lines,
    deduplicate_host_anchors,
    parse_valid_counts,
    hosts_per_anchor,
    total_counts,
)
from linkmill.session import run_concurrently
from linkmill.sinks.lines import format_count_line, write_sorted_files
from linkmill.sinks.publish import IfExists, new_output
from linkmill.sinks.quarantine import default_quarantine_path
from linkmill.sources.lines import read_lines
from linkmill.storage.files import Files, sibling

HostHandling = Literal["keep", "collapse", "count"]


def aggregate_counts(
    spark: SparkSession,
    input_pattern: str,
    output_path: str,
    *,
    num_files: int = 1,
    threshold: int = NO_THRESHOLD,
    hosts: HostHandling = "keep",
    wide_counts: bool = False,
    strict: bool = False,
    if_exists: IfExists = "error",
) -> None:
    """Merge count files into ``num_files`` sorted, uncompressed files in a new output folder.

    ``hosts`` controls how the hosts in ``host TAB anchor`` keys are handled:

    - ``keep`` sums the counts per full key, with or without a host;
    - ``collapse`` writes ``anchor TAB 1`` once per distinct key and ignores the threshold, so that
      a later run with ``keep`` yields hosts per anchor;
    - ``count`` writes ``anchor TAB number of hosts`` directly, without intermediate files.

    Only totals strictly above ``threshold`` are written. Malformed lines are written to the
    output's quarantine, or fail the run if ``strict`` is set. Counts that exceed 32 bits are
    rejected unless ``wide_counts`` is set, which is needed to merge previously aggregated totals.
    """
    lines = read_lines(spark, input_pattern)
    counts = parse_valid_counts(lines, wide_counts)
    rejects = bad_count_lines(lines, wide_counts)
    if hosts == "keep":
        df = total_counts(counts, threshold)
        line = format_count_line("key", "n")
        key_cols = ["key"]
    elif hosts == "collapse":
        # Partition by host as well, to distribute a frequent anchor across all files.
        df = deduplicate_host_anchors(counts)
        line = format_count_line("anchor", "n")
        key_cols = ["anchor", "host"]
    elif hosts == "count":
        df = hosts_per_anchor(counts, threshold)
        key_cols = ["anchor"]
        line = format_count_line("anchor", "n_hosts")
    else:
        raise ValueError(f"hosts must be keep, collapse or count, not {hosts!r}")

    with new_output(spark, output_path, if_exists) as staging_path:
        if strict and (bad_row := rejects.first()):
            source_file = f"{bad_row.segment_id}/{bad_row.file_name}"
            raise BadInputError(f"{bad_row.reason}: {bad_row.line!r} in {source_file}")
        write_totals = partial(
            write_sorted_files, df, line, key_cols, staging_path, num_files
        )
        if strict:
            write_totals()
        else:
            rejects_path = sibling(staging_path, "bad-lines")
            write_rejects = partial(
                rejects.hint("rebalance").write.parquet, rejects_path
            )
            run_concurrently(spark, [write_totals, write_rejects])
            Files(spark, staging_path).move(
                rejects_path, default_quarantine_path(staging_path)
            )


def aggregate_link_pages(
    spark: SparkSession,
    input_pattern: str,
    output_path: str,
    *,
    num_files: int = 1,
    if_exists: IfExists = "error",
) -> None:
    """Merge URL files, compressed or not, into ``num_files`` sorted, uncompressed files.

    Lines are deduplicated by exact match, without any URL normalisation.
    """
    urls = read_lines(spark, input_pattern).select("line").distinct()
    with new_output(spark, output_path, if_exists) as staging_path:
        write_sorted_files(urls, F.col("line"), ["line"], staging_path, num_files)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``aggregate_counts`` as ``key`` and ``n`` columns."""
    return parse_valid_counts(read_lines(spark, path), wide=True).select("key", "n")


def read_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``aggregate_link_pages`` as a ``url`` column."""
    return read_lines(spark, path).selectExpr("line AS url")
