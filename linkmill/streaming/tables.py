"""Streaming tables. Each provides ``start`` to launch its query and ``read`` to get its rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkmill.functions.domains import SuffixRules
from linkmill.operators.counts import (
    NO_THRESHOLD,
    filter_above_threshold,
    bad_count_lines,
    parse_valid_counts,
)
from linkmill.operators.links import (
    DEFAULT_LINK_PAGE_RULE,
    LinkPageRule,
    external_links,
    link_pages,
    with_external_links,
    filter_non_null_anchors,
)
from linkmill.operators.records import pages, parse_records
from linkmill.sinks.merge_table import MergeTable
from linkmill.sinks.quarantine import quarantine_batch, default_quarantine_path
from linkmill.streaming.batches import deduplicate_stream, merge_batch, start


def _sum_by_key(key: str, *columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def _start_merge_stream(
    table: MergeTable, updates_df: DataFrame, interval: str | None
) -> StreamingQuery:
    return start(updates_df, table.path, partial(merge_batch, table), interval)


class AnchorTotalsStream:
    """Maintain the total count per anchor from a stream of count lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, path, "anchor string, n bigint", _sum_by_key("anchor", "n")
        )
        self.quarantine = default_quarantine_path(path)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            quarantine_batch(bad_count_lines(batch_df), self.quarantine, batch_id)
            merge_batch(
                self.table,
                parse_valid_counts(batch_df).withColumnRenamed("key", "anchor"),
                batch_id,
            )

        return start(lines_df, self.table.path, process_batch, interval)

    def read(self, threshold: int = NO_THRESHOLD) -> DataFrame:
        """Return totals above ``threshold``. The rest stay in the table because they may grow."""
        return filter_above_threshold(self.table.read(), "n", threshold)


class HostsPerAnchorStream:
    """Maintain the exact count of distinct source hosts per anchor from a stream of records."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "anchor string, n_hosts bigint"
        self.table = MergeTable(spark, path, schema, _sum_by_key("anchor", "n_hosts"))

    def start(
        self, records_df: DataFrame, rules: SuffixRules, interval: str | None = None
    ) -> StreamingQuery:
        # Key state by (anchor, host) rather than by anchor to avoid skew on popular anchors.
        links_df = filter_non_null_anchors(external_links(pages(records_df), rules))
        new_pairs_df = deduplicate_stream(links_df, ["anchor", "source_host"])
        return _start_merge_stream(
            self.table, new_pairs_df.selectExpr("anchor", "1 AS n_hosts"), interval
        )

    def read(self, threshold: int = NO_THRESHOLD) -> DataFrame:
        return filter_above_threshold(self.table.read(), "n_hosts", threshold)


class LinkPagesStream:
    """Maintain one row per link page ``url``, with the ``record_id`` of a qualifying fetch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
    ):
        self.table = MergeTable(spark, path, "url string, record_id string")
        self.rule = rule

    def start(
        self, records_df: DataFrame, rules: SuffixRules, interval: str | None = None
    ) -> StreamingQuery:
        link_pages_df = link_pages(
            pages(records_df), rules, self.rule
        ).withColumnRenamed("source_url", "url")
        new_urls_df = deduplicate_stream(
            link_pages_df, ["url"], F.min("record_id").alias("record_id")
        )
        return _start_merge_stream(self.table, new_urls_df, interval)

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyYieldStream:
    """Count records, pages, link pages, bad records and external links per UTC fetch hour.

    Duplicate records are counted once. Late records always count toward their event-time hour.
    """

    _COUNTS = ("n_records", "n_pages", "n_link_pages", "n_bad", "n_external")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
    ):
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self._COUNTS)]
        )
        self.table = MergeTable(
            spark, path, schema, _sum_by_key("hour_start", *self._COUNTS)
        )
        self.rule = rule

    def start(
        self, records_df: DataFrame, rules: SuffixRules, interval: str | None = None
    ) -> StreamingQuery:
        # Truncate epoch seconds so hours align to UTC regardless of the session time zone.
        epoch_seconds = F.unix_seconds("warc_date")
        has_enough_links = F.size("external") >= self.rule.min_external
        is_link_page = has_enough_links & self.rule.has_keyword("source_url")
        metrics_df = with_external_links(parse_records(records_df), rules).select(
            "record_id",
            F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, 3600)).alias(
                "hour_start"
            ),
            F.lit(1).alias("n_records"),
            F.col("is_page").cast("int").alias("n_pages"),
            is_link_page.cast("int").alias("n_link_pages"),
            F.isnotnull("reason").cast("int").alias("n_bad"),
            F.size("external").alias("n_external"),
        )
        # Rows with the same record_id are identical, so the dedup key can include the metrics.
        return _start_merge_stream(
            self.table, deduplicate_stream(metrics_df, metrics_df.columns), interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class FirstBacklinksStream:
    """Maintain the earliest link for each (source domain, target domain) pair."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "target_domain string, source_domain string, first_seen timestamp, record_id string,"
            " link_pos bigint, source_url string, anchor string"
        )
        self.table = MergeTable(spark, path, schema, self._earliest)

    @staticmethod
    def _earliest(links_df: DataFrame) -> DataFrame:
        link = F.struct("first_seen", "record_id", "link_pos", "source_url", "anchor")
        earliest_df = links_df.groupBy("target_domain", "source_domain").agg(
            F.min(link).alias("link")
        )
        return earliest_df.select("target_domain", "source_domain", "link.*")

    def start(
        self, records_df: DataFrame, rules: SuffixRules, interval: str | None = None
    ) -> StreamingQuery:
        links_df = external_links(pages(records_df), rules).selectExpr(
            "target_domain",
            "source_domain",
            "warc_date AS first_seen",
            "record_id",
            "link_pos",
            "source_url",
            "anchor",
        )
        return _start_merge_stream(self.table, links_df, interval)

    def read(self) -> DataFrame:
        return self.table.read().drop("record_id", "link_pos")
