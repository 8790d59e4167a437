"""Parse and aggregate count lines (``key TAB count``).

A key is an anchor, or ``host TAB anchor`` when hosts are tracked. Anchors never contain tabs, so
both forms are unambiguous without quoting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.functions.urls import encode_line_breaks
from linkmill.operators.frames import evaluate_once

# Sentinel value that disables threshold filtering.
NO_THRESHOLD = -1


def parse_count_lines(lines: DataFrame, wide: bool = False) -> DataFrame:
    """Split each ``line`` at its last tab into ``key`` and ``n``.

    ``n`` is null if the line has no tab or its count is not a plain 32-bit integer. Larger counts
    in a segment file indicate corruption; set ``wide`` to parse 64-bit totals.
    """
    key_length = F.length("line") - F.length(F.substring_index("line", "\t", -1)) - 1
    return evaluate_once(lines, "n", _parse_count(wide)).withColumn(
        "key", F.left("line", key_length)
    )


def _parse_count(wide: bool) -> Column:
    count_text = F.substring_index("line", "\t", -1)
    is_well_formed = F.col("line").contains("\t") & count_text.rlike(r"^[+-]?[0-9]+\z")
    return F.when(
        is_well_formed, count_text.try_cast("bigint" if wide else "int").cast("bigint")
    )


def parse_valid_counts(lines: DataFrame, wide: bool = False) -> DataFrame:
    """Return the valid lines, with ``line`` replaced by ``key`` and ``n``."""
    return parse_count_lines(lines, wide).filter("n IS NOT NULL").drop("line")


def bad_count_lines(lines: DataFrame, wide: bool = False) -> DataFrame:
    """Return the malformed lines with a ``reason`` of ``no_tab`` or ``bad_count``."""
    reason = F.when(F.col("line").contains("\t"), "bad_count").otherwise("no_tab")
    return lines.filter(_parse_count(wide).isNull()).withColumn("reason", reason)


def filter_above_threshold(df: DataFrame, column: str, threshold: int) -> DataFrame:
    """Keep rows whose ``column`` is strictly greater than the threshold, if one is set."""
    return df if threshold == NO_THRESHOLD else df.filter(F.col(column) > threshold)


def total_counts(counts: DataFrame, threshold: int = NO_THRESHOLD) -> DataFrame:
    """Sum ``n`` per ``key`` as a bigint. The threshold applies to totals, never partial sums."""
    return filter_above_threshold(
        counts.groupBy("key").agg(F.sum("n").alias("n")), "n", threshold
    )


def host_anchor_key(host: Column | str, anchor: Column | str) -> Column:
    """Build a ``host TAB anchor`` key, percent-encoding tabs and line breaks in the host."""
    encoded_host = F.replace(encode_line_breaks(host), F.lit("\t"), F.lit("%09"))
    return F.concat(encoded_host, F.lit("\t"), anchor)


def host_of_key(key: Column | str) -> Column:
    """Return the text before the first tab, or null if the key has no host."""
    return F.when(F.instr(key, "\t") > 0, F.substring_index(key, "\t", 1))


def anchor_of_key(key: Column | str) -> Column:
    """Return the text after the first tab, or the whole key if it has no host."""
    return F.substr(key, F.instr(key, "\t") + 1)


def split_key(df: DataFrame) -> DataFrame:
    """Replace the ``key`` column with ``host`` and ``anchor``, preserving column order."""
    columns: list[Column | str] = list(df.columns)
    i = df.columns.index("key")
    columns[i : i + 1] = [
        host_of_key("key").alias("host"),
        anchor_of_key("key").alias("anchor"),
    ]
    return df.select(*columns)


def deduplicate_host_anchors(counts: DataFrame) -> DataFrame:
    """Return ``host``, ``anchor`` and ``n`` = 1 for each distinct key, ignoring input counts."""
    return split_key(counts.select("key").distinct()).withColumn(
        "n", F.lit(1).cast("bigint")
    )


def hosts_per_anchor(counts: DataFrame, threshold: int = NO_THRESHOLD) -> DataFrame:
    """Count distinct hosts per anchor, so duplicates from one site cannot inflate the count."""
    hosts = (
        deduplicate_host_anchors(counts)
        .groupBy("anchor")
        .agg(F.count("*").alias("n_hosts"))
    )
    return filter_above_threshold(hosts, "n_hosts", threshold)
