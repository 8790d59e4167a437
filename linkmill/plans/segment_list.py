"""Build the list of segments to process from the path manifests of crawl releases."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.operators.segments import list_segments
from linkmill.sinks.lines import write_list
from linkmill.sources.lines import read_lines


def build_segment_list(
    spark: SparkSession, manifest_pattern: str, list_path: str, prefix: str
) -> DataFrame:
    """Write the sorted segment URIs to the file ``list_path``, overwriting any existing list.

    ``manifest_pattern`` matches the (gzip) manifests, whose paths are relative to the bucket
    ``prefix``. Returns ``segment_uri``, ``segment_id`` and ``list_pos``.
    """
    segments = list_segments(read_lines(spark, manifest_pattern), prefix)
    write_list(segments, "segment_uri", "list_pos", list_path)
    return segments
