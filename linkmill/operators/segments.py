"""List crawl segments and find those that are pending or have failed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmill.functions.literals import sql_in
from linkmill.functions.paths import extract_segment_folder, segment_of_uri
from linkmill.operators.frames import collect_bounded, with_position

MODES = ("anchor", "link")

# Jobs keep one entry per segment in memory. A release has 100 segments, regardless of its size.
MAX_SEGMENTS = 100_000


def segment_ids(df: DataFrame) -> list[str]:
    """Return the distinct ``segment_id`` values in sorted order."""
    ids_df = df.select("segment_id").distinct()
    return sorted(
        row.segment_id for row in collect_bounded(ids_df, MAX_SEGMENTS, "segments")
    )


def in_segments(ids: Iterable[str]) -> Column:
    """Build a ``segment_id`` predicate that Spark can push down to the scan."""
    return F.expr(sql_in("segment_id", ids))


def list_segments(manifest_lines: DataFrame, prefix: str) -> DataFrame:
    """Return the distinct segment folders in the manifests, numbered from 1 in byte order."""
    folders = manifest_lines.select(
        extract_segment_folder("line").alias("folder")
    ).distinct()
    uris = folders.select(F.concat(F.lit(prefix), "folder").alias("segment_uri"))
    return with_position(uris, ["segment_uri"], "position").select(
        "segment_uri",
        segment_of_uri("segment_uri").alias("segment_id"),
        (F.col("position") + 1).alias("list_pos"),
    )


def pending_segments(
    segment_list: DataFrame, ledger: DataFrame, modes: Sequence[str] = MODES
) -> DataFrame:
    """Return, per mode, the listed segments with no successful or failed attempt in the ledger.

    ``segment_list`` must have ``line_no`` and ``line``. Segments are processed in reverse list
    order, as given by ``run_order``.
    """
    listed = (
        segment_list.filter("line != ''")
        .groupBy(F.col("line").alias("segment_uri"))
        .agg(F.max("line_no").alias("line_no"))
        .withColumn("segment_id", segment_of_uri("segment_uri"))
        .withColumn("run_mode", F.explode(F.lit(list(modes))))
    )
    pending = listed.join(ledger, ["segment_id", "run_mode"], "left_anti")
    # With one row per segment, the window stays small regardless of crawl size.
    run_order = F.row_number().over(
        Window.partitionBy("run_mode").orderBy(F.desc("line_no"))
    )
    return pending.select(
        "run_mode",
        "segment_uri",
        "segment_id",
        run_order.cast("bigint").alias("run_order"),
    )


def failed_segments(ledger: DataFrame) -> DataFrame:
    """Return the (segment, mode) pairs that failed and never succeeded, with ``n_failures``."""
    failed_at = F.when(F.col("status") == "failed", F.col("logged_at"))
    attempts = (
        ledger.filter("segment_id IS NOT NULL")
        .groupBy("segment_id", "run_mode")
        .agg(
            F.max("segment_uri").alias("segment_uri"),
            F.count_distinct(failed_at).alias("n_failures"),
            F.bool_or(F.col("status") == "done").alias("is_done"),
        )
    )
    return attempts.filter("n_failures > 0 AND NOT is_done").drop("is_done")
