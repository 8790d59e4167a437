"""Warehouse tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.sources.watching import FILES_PER_BATCH, file_stream_reader
from linkmill.storage.files import join

_OUTPUT_LINES_SCHEMA = "segment_id string, file_name string, line string"
_NUMBERED_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "wat_records": (
        "record_id string, release_id string, segment_id string, file_path string,"
        " record_type string, warc_date timestamp, landed_at timestamp, target_uri string,"
        " body string"
    ),
    "wat_files": "file_path string, landed_at timestamp, file_bytes binary",
    "manifest_lines": "release_id string, line string",
    "anchor_lines": _OUTPUT_LINES_SCHEMA,
    "host_anchor_lines": _OUTPUT_LINES_SCHEMA,
    "link_page_lines": _OUTPUT_LINES_SCHEMA,
    "domain_labels": (
        "domain_name string, is_spam boolean, topic string, is_trusted boolean, is_holdout boolean"
    ),
    "suffix_rules": _NUMBERED_LINES_SCHEMA,
    "segment_list": _NUMBERED_LINES_SCHEMA,
    "segment_status": (
        "segment_id string, run_mode string, status string, exit_code int, logged_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(join(data_dir, f"{name}.parquet"))


def read_records_stream(
    spark: SparkSession, pattern: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``wat_records`` rows from Parquet files as they arrive under ``pattern``."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["wat_records"])
        .parquet(pattern)
    )
