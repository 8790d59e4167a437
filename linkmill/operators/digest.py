"""Aggregate crawl records in a single pass into the compact digest used by extraction."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.functions.domains import SuffixRules
from linkmill.operators.frames import collect_bounded
from linkmill.operators.links import LinkPageRule, mark_link_pages, records_and_links
from linkmill.operators.records import parse_records
from linkmill.operators.segments import MAX_SEGMENTS

_REJECT_STRUCT_SQL = """if(coalesce(damage, reason) IS NULL, NULL,
    struct(record_id, segment_id, file_path, coalesce(damage, reason) AS reason, body))"""


class SegmentStats(NamedTuple):
    n_records: int
    n_bad_records: int
    n_damaged_files: int


def digest_records(
    records: DataFrame,
    rules: SuffixRules,
    link_key: Column | None,
    link_page_rule: LinkPageRule | None = None,
) -> DataFrame:
    """Compute counts ``n`` by ``segment_id`` from ``wat_records`` or ``sources.wat.unpack_records``.

    Records and damaged files are grouped by ``is_record``, by the ``bad`` struct if they are
    invalid, and by URL (as ``link_page``) if they match ``link_page_rule``. If ``link_key`` is
    given, external links are grouped by its value (as ``key``). Counts are aggregated map-side
    during parsing, so individual links and ordinary records are never shuffled or stored.
    """
    if "damage" not in records.columns:
        records = records.withColumn("damage", F.lit(None).cast("string"))
    # Prune the bodies of valid records early so that downstream steps do not copy them.
    df = parse_records(records).withColumn("bad", F.expr(_REJECT_STRUCT_SQL))
    group_cols = {"is_record": F.isnull("damage"), "bad": F.col("bad")}
    if link_page_rule:
        df = mark_link_pages(df, rules, link_page_rule)
        group_cols["link_page"] = F.expr("if(is_link_page, source_url, NULL)")
    if link_key is not None:
        df = records_and_links(df, rules)
        is_link = F.isnotnull("link_pos")
        group_cols = {
            name: F.when(~is_link, value) for name, value in group_cols.items()
        }
        group_cols["key"] = F.when(is_link, link_key)
    return (
        df.withColumns(group_cols)
        .groupBy("segment_id", *group_cols)
        .agg(F.count("*").alias("n"))
    )


def explode_by_count(digest: DataFrame) -> DataFrame:
    """Repeat each digest row ``n`` times."""
    return digest.selectExpr("*", "explode(sequence(1, n)) AS copy_no")


def extract_rejects(digest: DataFrame) -> DataFrame:
    """Return the bad records and damaged files in the quarantine schema."""
    return explode_by_count(digest.filter("bad.reason IS NOT NULL")).select("bad.*")


def collect_segment_stats(digest: DataFrame) -> dict[str, SegmentStats]:
    predicates = "is_record", "is_record AND bad.reason IS NOT NULL", "NOT is_record"
    counts = (
        digest.filter("is_record IS NOT NULL")
        .groupBy("segment_id")
        .agg(*(F.expr(f"sum(if({predicate}, n, 0))") for predicate in predicates))
    )
    rows = collect_bounded(counts, MAX_SEGMENTS, "segments")
    return {segment_id: SegmentStats(*metrics) for segment_id, *metrics in rows}
