"""Ingestion of WAT files into a ``wat_records`` table, the input to reports, graphs and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.errors import BadInputError
from linkmill.sinks.publish import new_output
from linkmill.sinks.quarantine import default_quarantine_path
from linkmill.sources.tables import SCHEMAS
from linkmill.sources.wat import read_wat_files, unpack_records
from linkmill.sources.wat_listing import require_segments
from linkmill.storage.files import Files, join, sibling

_CORRUPT_FILES_REPORT = "damaged-files"


def ingest_records(
    spark: SparkSession,
    segment_paths: str | Sequence[str],
    table_path: str,
    *,
    relative_to: str | None = None,
    strict: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Load all valid WAT files in the segment folders into a new table and return it.

    Corrupt files are listed in the table's quarantine (see ``read_corrupt_files``), or fail the run
    if ``strict`` is set. File paths are stored relative to the ``relative_to`` folder, if given. A
    path that matches no segment folders is an error unless ``missing_ok`` is set.
    """
    files = Files(spark, table_path)
    wat_files = read_wat_files(
        spark, require_segments(spark, segment_paths, missing_ok)
    )
    if relative_to:
        root = join(Files(spark, relative_to).qualified(relative_to), "")
        path = F.col("file_path")
        relative_path = F.substr(path, F.lit(len(root) + 1))
        wat_files = wat_files.withColumn(
            "file_path", F.when(path.startswith(root), relative_path).otherwise(path)
        )
    with new_output(spark, table_path) as staging:
        # Partition by validity to write records and corrupt-file rows in a single pass, then move
        # each partition into place.
        unpacked_dir = sibling(staging, "unpacked")
        records = unpack_records(wat_files).withColumn("sound", F.isnull("damage"))
        records.write.partitionBy("sound").parquet(unpacked_dir)
        valid_dir = join(unpacked_dir, "sound=true")
        corrupt_dir = join(unpacked_dir, "sound=false")
        files.make_folder(valid_dir)
        files.make_folder(corrupt_dir)
        files.move(valid_dir, staging)
        files.make_folder(default_quarantine_path(staging))
        files.move(
            corrupt_dir, join(default_quarantine_path(staging), _CORRUPT_FILES_REPORT)
        )
        if strict and (example := read_corrupt_files(spark, staging).first()):
            raise BadInputError(f"{example.damage}: {example.file_path}")
    return spark.read.schema(SCHEMAS["wat_records"]).parquet(table_path)


def read_corrupt_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the corrupt files that ``ingest_records`` skipped, with the reason in ``damage``."""
    reader = spark.read.schema("file_path string, segment_id string, damage string")
    return reader.parquet(
        join(default_quarantine_path(table_path), _CORRUPT_FILES_REPORT)
    )
