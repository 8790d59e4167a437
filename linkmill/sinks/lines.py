"""Text output: one unquoted line per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.operators.frames import is_first_in_partition
from linkmill.sinks.publish import publish, staging_folder, write_by_segment
from linkmill.storage.files import Files, join, sibling

_BYTE_ORDER_MARK = "\ufeff"


def format_count_line(key: Column | str, count: Column | str) -> Column:
    """Format ``key`` and ``count`` as a tab-separated line."""
    return F.concat_ws("\t", key, count)


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Prepend a byte order mark (BOM) if ``line`` is first in its file and starts with one.

    Readers strip U+FEFF at the start of a file, so the extra BOM preserves the original one.
    """
    needs_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def write_segment_lines(
    rows: DataFrame,
    root: str,
    line: Column,
    key: str,
    compression: str = "none",
    **write_options
) -> None:
    """Write text files sorted by ``key`` to one folder per segment; see ``write_by_segment``."""
    columns = [escape_leading_bom(line, F.col("starts_file"))]
    write_by_segment(
        rows,
        root,
        columns,
        sort_by=[key],
        format="text",
        compression=compression,
        **write_options
    )


def write_sorted_files(
    rows: DataFrame, line: Column, key: Sequence[str], folder: str, num_files: int
) -> None:
    """Write up to ``num_files`` uncompressed files, hash-partitioned and each sorted by ``key``."""
    sorted_rows = rows.repartition(num_files, *key).sortWithinPartitions(*key)
    sorted_rows.select(escape_leading_bom(line, is_first_in_partition())).write.text(
        folder, compression="none"
    )


def write_list(rows: DataFrame, line: str, sort_by: str, path: str) -> None:
    """Write a small DataFrame as a single text file at ``path``, replacing any existing file."""
    files = Files(rows.sparkSession, path)
    with staging_folder(files, sibling(files.qualified(path), "")) as staging_dir:
        sorted_rows = rows.repartition(1).sortWithinPartitions(sort_by)
        sorted_rows.select(line).write.text(staging_dir, compression="none")
        (part_file,) = files.names_in(staging_dir)
        publish(files, join(staging_dir, part_file), path, "replace")
