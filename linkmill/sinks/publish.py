"""Atomic publishing of job output.

Jobs write to a hidden staging folder and then rename it, so a folder at its final path is always
complete. Replaced output is archived in a hidden sibling ``_replaced`` folder, where it stays
until it is removed manually.
"""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import Literal
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmill.operators.frames import collect_bounded
from linkmill.operators.segments import MAX_SEGMENTS
from linkmill.session import shuffle_partitions
from linkmill.storage.files import Files, base_name, join, sibling
from linkmill.storage.workspace import estimated_bytes, unique_name

# How to handle existing output. Use ``keep`` for idempotent reruns of the same work.
IfExists = Literal["error", "replace", "keep"]

_BYTES_PER_WRITER = 16 << 20

# Object stores implement rename as a copy, which is too slow to run one segment at a time.
_MAX_CONCURRENT_RENAMES = 8


def folder_name(segment_id: str) -> str:
    """Percent-encode a segment ID as needed to form a single, non-hidden folder name."""
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(segment_id, safe="")
    )


def fail_if_segments_exist(
    spark: SparkSession, root: str, segments: Collection[str]
) -> None:
    existing = set(Files(spark, root).names_in(root)) & {
        folder_name(segment_id) for segment_id in segments
    }
    if existing:
        raise FileExistsError(f"{join(root, min(existing))} already exists")


@contextmanager
def staging_folder(files: Files, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path in ``parent``, and delete anything left in it on exit."""
    path = join(parent, unique_name("_staging"))
    try:
        yield path
    finally:
        files.discard(path)


def publish(
    files: Files, staged_path: str, target: str, if_exists: IfExists = "error"
) -> None:
    """Move a staged file or folder to ``target``."""
    if if_exists != "error" and files.exists(target):
        if if_exists == "keep":
            return
        archive_output(files, target)
    files.move(staged_path, target)


def archive_output(files: Files, path: str) -> None:
    """Move existing output to the hidden ``_replaced`` folder instead of deleting it."""
    archive_dir = sibling(path, "_replaced")
    files.make_folder(archive_dir)
    files.move(path, join(archive_dir, unique_name("_" + base_name(path))))


@contextmanager
def new_output(
    spark: SparkSession, target: str, if_exists: IfExists = "error"
) -> Iterator[str]:
    """Yield a staging path to write to, and publish it to ``target`` if the block succeeds."""
    files = Files(spark, target)
    if if_exists == "error" and files.exists(target):
        raise FileExistsError(f"{target} already exists")
    with staging_folder(files, sibling(files.qualified(target), "")) as staging_dir:
        staged_path = join(staging_dir, "output")
        yield staged_path
        publish(files, staged_path, target, if_exists)


def write_by_segment(
    rows: DataFrame,
    root: str,
    columns: Sequence[Column | str],
    *,
    segments: Collection[str] = (),
    weights: Mapping[str, int] | None = None,
    sort_by: Sequence[str] = (),
    batch_id: int | None = None,
    if_exists: IfExists = "error",
    **writer_options: str,
) -> None:
    """Write ``columns`` to one folder per ``segment_id``, each file sorted by ``sort_by``.

    Every segment in ``segments`` gets a folder, even if it has no rows. If ``batch_id`` is set,
    files are written to ``<segment>/batch-<id>`` so that a stream can append to a segment.

    Small segments produce one or two files; large ones are split across many tasks. ``weights``
    gives the relative segment sizes; if omitted, an extra pass counts the rows. With ``sort_by``,
    ``columns`` can reference ``starts_file``, which flags the first row of each file.
    """
    files = Files(rows.sparkSession, root)
    if weights is None:
        weights = dict(
            collect_bounded(
                rows.groupBy("segment_id").count(), MAX_SEGMENTS, "segments"
            )
        )
    output_df = _repartition_for_write(rows, weights).withColumn(
        "segment", F.col("segment_id")
    )
    if sort_by:
        file_window = Window.partitionBy("segment", "writer").orderBy(*sort_by)
        output_df = output_df.withColumn(
            "starts_file", F.row_number().over(file_window) == 1
        )
    output_df = output_df.sortWithinPartitions("segment", *sort_by).select(
        "segment", *columns
    )
    with staging_folder(files, root) as staging_dir:
        # A second hidden level hides these files from readers that watch ``<root>/*``.
        segments_dir = join(staging_dir, "_segments")
        output_df.write.partitionBy("segment").save(segments_dir, **writer_options)
        staged_paths = {
            unquote(name.removeprefix("segment=")): join(segments_dir, name)
            for name in files.names_in(segments_dir)
        }
        for segment_id in set(segments) - set(staged_paths):
            staged_paths[segment_id] = join(segments_dir, folder_name(segment_id))
            files.make_folder(staged_paths[segment_id])
        if if_exists == "error" and batch_id is None:
            fail_if_segments_exist(rows.sparkSession, root, staged_paths)

        def publish_segment(segment_id: str) -> None:
            target = join(root, folder_name(segment_id))
            if batch_id is not None:
                files.make_folder(target)
                target = join(target, f"batch-{batch_id}")
            publish(files, staged_paths[segment_id], target, if_exists)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(publish_segment, staged_paths))


def _repartition_for_write(rows: DataFrame, weights: Mapping[str, int]) -> DataFrame:
    """Hash each segment's rows across a contiguous partition range proportional to its weight."""
    n_writers = _num_writer_tasks(rows)
    total_weight = sum(weights.values())
    range_widths = [n_writers * weight / total_weight for weight in weights.values()]
    partition_ranges = {
        "segment_id": pa.array(list(weights), pa.string()),
        "stretch_end": pa.array(accumulate(range_widths), pa.float64()),
        "stretch_width": pa.array(range_widths, pa.float64()),
    }
    # Safe to broadcast: one row per segment, so at most MAX_SEGMENTS rows.
    ranges_df = F.broadcast(
        rows.sparkSession.createDataFrame(pa.table(partition_ranges)).coalesce(1)
    )
    hash_fraction = (F.pmod(F.hash(*rows.columns), F.lit(1 << 20)) + 0.5) / (1 << 20)
    partition_id = (F.col("stretch_end") - hash_fraction * F.col("stretch_width")).cast(
        "int"
    )
    assigned_df = rows.join(ranges_df, "segment_id", "left").select(
        *rows.columns, partition_id.alias("writer")
    )
    return assigned_df.repartitionById(n_writers, "writer")


def _num_writer_tasks(rows: DataFrame) -> int:
    """Choose the write task count, aiming for at least one per core to spread per-file overhead."""
    spark = rows.sparkSession
    desired_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(rows) // _BYTES_PER_WRITER,
    )
    return min(desired_tasks, shuffle_partitions(spark))
