"""Quarantine for invalid input, stored as Parquet files for later inspection."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkmill.sinks.publish import new_output, write_by_segment
from linkmill.storage.files import Files, join, literal

# Covers bad records and corrupt files; rows for corrupt files have no record ID or body.
BAD_RECORDS_SCHEMA = (
    "record_id string, segment_id string, file_path string, reason string, body string"
)
BAD_LINES_SCHEMA = "segment_id string, file_name string, line string, reason string"


def default_quarantine_path(output_dir: str) -> str:
    """Return a job's default quarantine path, a hidden folder inside ``output_dir``."""
    return join(output_dir, "_quarantine")


def quarantine_segments(
    bad: DataFrame,
    folder: str,
    segments: Collection[str] = (),
    weights: Mapping[str, int] | None = None,
) -> None:
    """Write ``bad`` to one folder per segment, replacing that segment's existing entries.

    Existing entries for ``segments`` are replaced even if they have no bad rows in this run.
    """
    write_options = {"segments": segments, "weights": weights, "if_exists": "replace"}
    write_by_segment(bad, folder, bad.columns, format="parquet", **write_options)


def quarantine_batch(bad: DataFrame, folder: str, batch_id: int) -> None:
    """Write the bad rows of one streaming or merge batch; rerunning the batch replaces them."""
    with new_output(
        bad.sparkSession, join(folder, f"batch-{batch_id}"), "replace"
    ) as staged_path:
        bad.hint("rebalance").write.parquet(staged_path)


def read_quarantine(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = BAD_RECORDS_SCHEMA,
    exclude_batch_id: int | None = None,
) -> DataFrame:
    """Read quarantined rows, returning an empty DataFrame if nothing has been quarantined."""
    names = set(Files(spark, folder).names_in(folder)) - {f"batch-{exclude_batch_id}"}
    return spark.read.schema(schema).parquet(
        *(literal(join(folder, name)) for name in names)
    )
