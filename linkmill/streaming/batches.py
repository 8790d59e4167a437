"""Shared helpers for starting streaming queries and deduplicating and writing micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkmill.sinks.merge_table import MergeTable
from linkmill.storage.files import join


def start(
    stream: DataFrame,
    output_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``output_dir``.

    With a trigger ``interval`` such as ``"10 minutes"``, the query runs until stopped. Otherwise
    it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", join(output_dir, "_progress"))
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def merge_batch(table: MergeTable, changes: DataFrame, batch_id: int) -> None:
    """Idempotently merge a micro-batch into ``table``, skipping replays of committed batches."""
    if batch_id > table.progress.get("batch_id", -1):
        table.merge(changes, batch_id=batch_id)
    else:
        # Spark only commits a batch's state once the batch has been fully consumed.
        changes.write.format("noop").mode("append").save()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first occurs, with ``aggregates`` over that batch.

    ``dropDuplicates`` would send every duplicate of a hot key to one task. Partial aggregation
    combines duplicates before the shuffle. A key is new if its first and last batch are the same.
    """
    aggregated_df = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates)
    )
    return aggregated_df.filter("is_new").drop("is_new")
