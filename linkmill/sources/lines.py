"""Readers for plain or compressed text: job outputs, path manifests and hand-maintained lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.sources.watching import FILES_PER_BATCH, file_stream_reader
from linkmill.storage.files import Files, literal


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively read files under ``pattern`` as ``segment_id``, ``file_name`` and ``line``.

    Skips hidden files and directories, such as a quarantine next to the segment directories.
    """
    paths = Files(spark, pattern).glob(pattern)
    if not paths:
        raise FileNotFoundError(f"nothing matches {pattern}")
    return _with_file_metadata(
        spark.read.text(list(map(literal, paths)), recursiveFileLookup=True)
    )


def read_lines_stream(
    spark: SparkSession, pattern: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream files as they arrive under ``pattern``, with the same schema as ``read_lines``."""
    return _with_file_metadata(file_stream_reader(spark, files_per_batch).text(pattern))


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a small, order-sensitive file, such as the segment list, as ``line_no`` and ``line``."""
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    numbered_df = spark.read.text(path, wholetext=True).select(F.posexplode(lines))
    return numbered_df.selectExpr("pos + 1L AS line_no", "col AS line")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # These expressions run on every row, so the common case avoids regexes and URL decoding.
    parent = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    grandparent = "substring_index(substring_index(path, '/', -3), '/', 1)"
    # Streaming jobs write to a batch subdirectory of the segment directory.
    is_batch_dir = "startswith(folder, 'batch-') AND folder RLIKE '^batch-[0-9]+$'"
    # The segment ID is percent-encoded twice: in the directory name and again in the file URI.
    decoded_id = "coalesce(try_url_decode(try_url_decode(folder)), folder)"
    return (
        text_df.selectExpr(
            "value AS line", "_metadata.file_path AS path", f"{parent} AS folder"
        )
        .withColumn("folder", F.expr(f"if({is_batch_dir}, {grandparent}, folder)"))
        .selectExpr(
            f"if(contains(folder, '%'), {decoded_id}, folder) AS segment_id",
            "substring_index(path, '/', -1) AS file_name",
            "line",
        )
    )
