"""Per-segment extraction of anchor counts and link pages.

Reading and parsing the crawl dominates the cost, so each run scans it exactly once, regardless of
the number of segments and outputs. That pass materializes only aggregated counts (the digest) in a
work table. Outputs, quarantined records and statistics are all derived from the digest.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.errors import BadInputError
from linkmill.functions.domains import SuffixRules
from linkmill.functions.urls import encode_line_breaks
from linkmill.operators.counts import (
    NO_THRESHOLD,
    filter_above_threshold,
    parse_valid_counts,
    host_anchor_key,
    split_key,
)
from linkmill.operators.digest import (
    SegmentStats,
    digest_records,
    explode_by_count,
    extract_rejects,
    collect_segment_stats,
)
from linkmill.operators.links import DEFAULT_LINK_PAGE_RULE, LinkPageRule
from linkmill.session import run_concurrently
from linkmill.sinks.lines import format_count_line, write_segment_lines
from linkmill.sinks.publish import IfExists, fail_if_segments_exist, write_by_segment
from linkmill.sinks.quarantine import (
    quarantine_batch,
    default_quarantine_path,
    quarantine_segments,
)
from linkmill.sources.lines import read_lines
from linkmill.sources.wat import read_wat_files, unpack_records
from linkmill.sources.wat_listing import require_segments
from linkmill.storage.files import Files, base_name, literal
from linkmill.storage.workspace import WorkTable


@dataclass(frozen=True)
class AnchorOutput:
    """Sorted, uncompressed ``[host TAB] anchor TAB n`` lines in ``<root>/<segment id>``."""

    root: str
    by_host: bool = False
    threshold: int = NO_THRESHOLD

    @property
    def key(self) -> Column:
        """The grouping key for counting external links."""
        return (
            host_anchor_key("source_host", "anchor")
            if self.by_host
            else F.col("anchor")
        )

    def write(self, digest: DataFrame, **write_options) -> None:
        counts = digest.filter("key IS NOT NULL").select("segment_id", "key", "n")
        lines = filter_above_threshold(counts, "n", self.threshold)
        write_segment_lines(
            lines, self.root, format_count_line("key", "n"), "key", **write_options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output as ``segment_id``, ``host`` (if ``by_host``), ``anchor`` and ``n``."""
        lines = read_lines(spark, literal(self.root))
        counts = parse_valid_counts(lines, wide=True).select("segment_id", "key", "n")
        return (
            split_key(counts)
            if self.by_host
            else counts.withColumnRenamed("key", "anchor")
        )

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return ``n_lines`` and ``n_links`` for each segment with non-empty output."""
        per_segment = self.read(spark).groupBy("segment_id")
        return per_segment.agg(
            F.count("*").alias("n_lines"), F.sum("n").alias("n_links")
        )


@dataclass(frozen=True)
class LinkPageOutput:
    """Compressed lines in ``<root>/<segment id>``, one URL for each fetch of a link page."""

    root: str
    rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE

    def write(self, digest: DataFrame, **write_options) -> None:
        counts = digest.filter("link_page IS NOT NULL").select(
            "segment_id", "link_page", "n"
        )
        link_pages = explode_by_count(counts)
        line = encode_line_breaks("link_page")
        write_by_segment(
            link_pages,
            self.root,
            [line],
            format="text",
            compression="deflate",
            **write_options,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output as ``segment_id`` and ``url``."""
        lines = read_lines(spark, literal(self.root))
        return lines.selectExpr("segment_id", "line AS url")

    def sizes(self, spark: SparkSession) -> DataFrame:
        """Return ``n_lines`` and ``n_urls`` for each segment with non-empty output."""
        per_segment = self.read(spark).groupBy("segment_id")
        return per_segment.agg(
            F.count("*").alias("n_lines"), F.count_distinct("url").alias("n_urls")
        )


Output = AnchorOutput | LinkPageOutput


def extract_segments(
    spark: SparkSession,
    segment_paths: str | Sequence[str],
    rules: SuffixRules,
    outputs: Sequence[Output],
    *,
    quarantine: str | None = None,
    strict: bool = False,
    missing_ok: bool = False,
) -> dict[str, SegmentStats]:
    """Run ``extract`` on the WAT files in segment folders, given as paths or glob patterns.

    Fails before reading any data if a segment already has output, or if a path matches no segment
    folders and ``missing_ok`` is false.
    """
    folders = require_segments(spark, segment_paths, missing_ok)
    for output in outputs:
        fail_if_segments_exist(
            spark, output.root, [base_name(folder) for folder in folders]
        )
    records = unpack_records(read_wat_files(spark, folders))
    return extract(records, rules, outputs, quarantine=quarantine, strict=strict)


def extract(
    records: DataFrame,
    rules: SuffixRules,
    outputs: Sequence[Output],
    *,
    quarantine: str | None = None,
    strict: bool = False,
    if_exists: IfExists = "error",
    batch_id: int | None = None,
    even_if_empty: Collection[str] = (),
) -> dict[str, SegmentStats]:
    """Write each output for the segments that have records or are listed in ``even_if_empty``.

    ``records`` is a ``wat_records`` table or the result of ``sources.wat.unpack_records``. At most
    one output of each type is allowed. Bad records and corrupt files are written to ``quarantine``,
    which defaults to the first output's quarantine path. With ``strict``, they fail the run before
    any output is written. Returns statistics keyed by segment id.
    """
    outputs_by_type = {type(output): output for output in outputs}
    if len(outputs_by_type) != len(outputs):
        raise ValueError("a run writes at most one output of each kind")
    rule = (
        outputs_by_type[LinkPageOutput].rule
        if LinkPageOutput in outputs_by_type
        else None
    )
    key = outputs_by_type[AnchorOutput].key if AnchorOutput in outputs_by_type else None
    spark = records.sparkSession
    quarantine = quarantine or default_quarantine_path(outputs[0].root)
    with WorkTable(spark) as work_table:
        digest = work_table.store(digest_records(records, rules, key, rule))
        stats = collect_segment_stats(digest)
        rejects = extract_rejects(digest)
        has_rejects = any(s.n_bad_records or s.n_damaged_files for s in stats.values())
        if strict and has_rejects:
            example = rejects.drop("body").first()
            raise BadInputError(
                f"{example.reason}: {example.file_path} {example.record_id or ''}"
            )

        segments = {segment_id for segment_id, s in stats.items() if s.n_records} | set(
            even_if_empty
        )
        weights = {
            segment_id: s.n_records + s.n_damaged_files
            for segment_id, s in stats.items()
        }
        if if_exists == "error":
            for output in outputs:
                fail_if_segments_exist(spark, output.root, segments)
        write_options = {
            "segments": segments,
            "if_exists": if_exists,
            "batch_id": batch_id,
        }
        writes = [
            partial(output.write, digest, weights=weights, **write_options)
            for output in outputs
        ]
        if batch_id is not None:
            writes.append(partial(quarantine_batch, rejects, quarantine, batch_id))
        elif has_rejects or Files(spark, quarantine).exists(quarantine):
            writes.append(
                partial(quarantine_segments, rejects, quarantine, segments, weights)
            )
        run_concurrently(spark, writes)
    return stats
