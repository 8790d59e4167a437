"""Streaming extraction that processes WAT files on arrival, without a segment list or ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkmill.functions.domains import SuffixRules
from linkmill.operators.counts import NO_THRESHOLD
from linkmill.plans.extraction import AnchorOutput, Output, extract
from linkmill.sinks.publish import new_output
from linkmill.sources.wat import (
    read_skipped_wat_files,
    unpack_records,
    read_wat_files_stream,
)
from linkmill.sources.wat_listing import find_segments
from linkmill.sources.watching import FILES_PER_BATCH
from linkmill.storage.files import Files, join, literal
from linkmill.streaming.batches import start


def start_intake(
    spark: SparkSession,
    segment_pattern: str,
    rules: SuffixRules,
    outputs: Sequence[Output],
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch segment directories matching ``segment_pattern`` and extract each new file once.

    Each micro-batch writes ``<root>/<segment id>/batch-<n>`` for every segment it touches, in the
    batch extraction format. The checkpoint and quarantine are stored with the first output. Files
    must appear atomically, e.g. through a rename or an object store upload.
    """
    if any(
        isinstance(output, AnchorOutput) and output.threshold != NO_THRESHOLD
        for output in outputs
    ):
        raise ValueError(
            "a batch holds only part of a count; apply the threshold when aggregating"
        )
    claims_dir = join(outputs[0].root, "_claims")

    def handle_batch(files: DataFrame, batch_id: int) -> None:
        skipped_df = _claim_skipped_files(
            files.sparkSession, segment_pattern, claims_dir, batch_id
        )
        records = unpack_records(files.unionByName(skipped_df))
        extract(records, rules, outputs, if_exists="keep", batch_id=batch_id)

    file_stream = read_wat_files_stream(spark, segment_pattern, files_per_batch)
    return start(file_stream, outputs[0].root, handle_batch, interval)


def read_intake_counts(spark: SparkSession, output: AnchorOutput) -> DataFrame:
    """Return each segment's anchor counts, summed over all micro-batches written so far."""
    counts = output.read(spark)
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))


def _claim_skipped_files(
    spark: SparkSession, segment_pattern: str, claims_dir: str, batch_id: int
) -> DataFrame:
    """Claim and return files that the streaming source skips and no other batch has claimed.

    The files are listed on executors. The claim is persisted before they are read, so a replayed
    batch processes the same files.
    """
    fs = Files(spark, claims_dir)
    claim_path = join(claims_dir, f"batch-{batch_id}")
    skipped_df = read_skipped_wat_files(spark, find_segments(spark, segment_pattern))
    reader = spark.read.schema(skipped_df.schema).option("recursiveFileLookup", True)
    if not fs.exists(claim_path):
        fs.make_folder(claims_dir)
        unclaimed_df = skipped_df.join(
            reader.parquet(literal(claims_dir)), "file_path", "left_anti"
        )
        with new_output(spark, claim_path) as staging_path:
            unclaimed_df.write.parquet(staging_path)
    return reader.parquet(literal(claim_path))
