"""Readers for the public suffix list."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.functions.domains import SuffixRules
from linkmill.operators.frames import collect_bounded
from linkmill.sources.lines import read_list

# The rules are serialized with every task. Their size is independent of the crawl, and the public
# list has about 15,000 lines, so exceeding this limit means the wrong file was supplied.
MAX_SUFFIX_LINES = 200_000


def suffix_rules(lines: DataFrame, include_private: bool = True) -> SuffixRules:
    """Parse suffix rules from a DataFrame with ``line_no`` and ``line`` columns."""
    rows = collect_bounded(
        lines.select("line_no", "line"), MAX_SUFFIX_LINES, "suffix list lines"
    )
    return SuffixRules.parse((row.line for row in sorted(rows)), include_private)


def read_suffix_list(
    spark: SparkSession, path: str, include_private: bool = True
) -> SuffixRules:
    """Read suffix rules from a text file in the public suffix list format."""
    return suffix_rules(read_list(spark, path), include_private)
