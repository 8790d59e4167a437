"""Shared configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 10_000


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of modification time.

    By default Spark skips files more than a week older than the newest one, and crawl files are
    often copied in with their original timestamps.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
