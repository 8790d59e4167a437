"""Discovery of segment directories and their WAT files."""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from linkmill.functions.paths import WAT_FILES, WAT_FOLDER
from linkmill.operators.frames import create_string_dataframe
from linkmill.storage.direct import arrow_location, can_read_directly, storage_settings
from linkmill.storage.files import Files, join, literal, sibling

# Spark's file sources skip files whose names start with an underscore or a dot.
HAS_HIDDEN_NAME = "file_path RLIKE '/[_.][^/]*$'"

_FOLDERS_PER_TASK = 16


def find_segments(spark: SparkSession, pattern: str) -> list[str]:
    """Return matching ``segments/<id>`` paths, fully qualified, that have a ``wat`` directory."""
    wat_folders = Files(spark, pattern).glob(join(pattern, WAT_FOLDER))
    folders = (folder.rpartition("/")[0] for folder in wat_folders)
    return [folder for folder in folders if sibling(folder, "").endswith("segments/")]


def require_segments(
    spark: SparkSession, patterns: str | Sequence[str], missing_ok: bool = False
) -> list[str]:
    """Like ``find_segments``, but raise if a pattern matches no segments, unless ``missing_ok``."""
    segment_folders = set()
    for pattern in [patterns] if isinstance(patterns, str) else patterns:
        folders = find_segments(spark, pattern)
        if not folders and not missing_ok:
            raise FileNotFoundError(
                f"{pattern} matches no folder segments/<id> with WAT files"
            )
        segment_folders.update(folders)
    return sorted(segment_folders)


def list_wat_files(spark: SparkSession, segment_folders: Sequence[str]) -> DataFrame:
    """List ``wat/*.wat.gz`` files as ``folder``, ``file_path``, ``landed_at`` and ``size_bytes``.

    Paths must be fully qualified. The listing runs on executors when direct reads are available.
    """
    if not can_read_directly(spark, *segment_folders):
        return _list_through_hadoop(spark, segment_folders)
    settings = storage_settings(spark)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            file_system, path = arrow_location(join(folder, WAT_FOLDER), settings)
            entries = file_system.get_file_info(
                FileSelector(path, allow_not_found=True)
            )
            wat_files = [
                f for f in entries if f.is_file and fnmatchcase(f.base_name, WAT_FILES)
            ]
            if wat_files:
                yield pa.record_batch(
                    {
                        "folder": [folder] * len(wat_files),
                        "file_path": [
                            join(folder, WAT_FOLDER, f.base_name) for f in wat_files
                        ],
                        "landed_at": pa.array(
                            (f.mtime for f in wat_files), pa.timestamp("us", "UTC")
                        ),
                        "size_bytes": [f.size for f in wat_files],
                    }
                )

    folders_df = create_string_dataframe(spark, folder=segment_folders)
    return folders_df.coalesce(
        len(segment_folders) // _FOLDERS_PER_TASK + 1
    ).mapInArrow(
        list_folders,
        "folder string, file_path string, landed_at timestamp, size_bytes bigint",
    )


def read_binary_wat_files(
    spark: SparkSession, segment_folders: Sequence[str]
) -> DataFrame:
    """Read the segments' WAT files with Spark's ``binaryFile`` source."""
    wat_folders = [join(literal(folder), WAT_FOLDER) for folder in segment_folders]
    return spark.read.format("binaryFile").load(wat_folders, pathGlobFilter=WAT_FILES)


def _list_through_hadoop(
    spark: SparkSession, segment_folders: Sequence[str]
) -> DataFrame:
    """List WAT files with the Hadoop FileSystem API.

    Non-hidden files missing from the ``binaryFile`` source are empty. Hidden files get a null size.
    """
    folder_by_path = {
        path: folder
        for folder in segment_folders
        for path in Files(spark, folder).glob(
            join(literal(folder), WAT_FOLDER, WAT_FILES), True
        )
    }
    paths_df = create_string_dataframe(
        spark, file_path=list(folder_by_path), folder=list(folder_by_path.values())
    )
    binary_df = read_binary_wat_files(spark, segment_folders).withColumnRenamed(
        "path", "file_path"
    )
    return paths_df.join(binary_df, "file_path", "left").selectExpr(
        "folder",
        "file_path",
        "modificationTime AS landed_at",
        f"if({HAS_HIDDEN_NAME}, NULL, nvl(length, 0)) AS size_bytes",
    )
