"""A restartable end-to-end pipeline from path manifests and WAT files to the aggregated result."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.errors import UnfinishedSegmentsError
from linkmill.functions.domains import SuffixRules
from linkmill.operators.counts import NO_THRESHOLD
from linkmill.operators.links import DEFAULT_LINK_PAGE_RULE, LinkPageRule
from linkmill.plans.aggregation import (
    aggregate_counts,
    aggregate_link_pages,
    read_counts,
    read_urls,
)
from linkmill.plans.file_backlog import FileBacklog, SegmentFiles
from linkmill.plans.ledger import Ledger
from linkmill.plans.segment_list import build_segment_list
from linkmill.sources.lines import read_list
from linkmill.storage.files import join, literal


def run_workflow(
    spark: SparkSession,
    manifest_pattern: str,
    crawl_root: str,
    rules: SuffixRules,
    output_dir: str,
    mode: str = "anchor",
    *,
    num_files: int = 1,
    threshold: int = NO_THRESHOLD,
    link_page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
    segments_per_wave: int = 100,
) -> DataFrame | None:
    """List the manifests' segments, extract the pending ones and aggregate all of them.

    ``crawl_root`` is the bucket or folder containing ``crawl-data``. Writes ``segments.txt``,
    ``ledger``, ``<mode>/segments`` and ``<mode>/result`` under ``output_dir``. A rerun with the
    same ``output_dir`` skips completed segments. It processes segments from new manifests, segments
    with late-arriving files, and segments that previously hit an error.

    Partial results are never published: if a segment cannot be read or written, the others are
    still extracted, and then ``UnfinishedSegmentsError`` is raised listing the failed segments.

    Returns ``anchor`` and ``n_hosts`` in anchor mode and ``url`` in link mode, or None if the stop
    marker ``<mode>/segments/_STOP`` ended the run.
    """
    list_path = join(output_dir, "segments.txt")
    build_segment_list(spark, manifest_pattern, list_path, prefix=join(crawl_root, ""))

    segments_dir = join(output_dir, mode, "segments")
    result_dir = join(output_dir, mode, "result")
    source = SegmentFiles.by_id(
        spark, join(literal(crawl_root), "crawl-data/*/segments/*")
    )
    ledger = Ledger(spark, join(output_dir, "ledger"))
    backlog = FileBacklog(
        source, rules, ledger, segments_dir, mode, link_page_rule, segments_per_wave
    )
    attempts = backlog.catch_up() + backlog.run(read_list(spark, list_path))
    if unfinished := [
        f"{a.segment_uri}: {a.error:.300}" for a in attempts if a.was_interrupted
    ]:
        raise UnfinishedSegmentsError("run again to finish\n" + "\n".join(unfinished))
    if backlog.is_stopped():
        return None

    input_glob = literal(segments_dir)
    if mode == "link":
        aggregate_link_pages(
            spark, input_glob, result_dir, num_files=num_files, if_exists="replace"
        )
        return read_urls(spark, result_dir)
    aggregate_counts(
        spark,
        input_glob,
        result_dir,
        num_files=num_files,
        threshold=threshold,
        hosts="count",
        if_exists="replace",
    )
    return read_counts(spark, result_dir).toDF("anchor", "n_hosts")
