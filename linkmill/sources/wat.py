"""Readers for WAT files: gzipped WARC files whose records contain one JSON document per fetch.

Spark lists the files and distributes them across tasks. It has no gunzip function, so a small Arrow
helper decompresses each file and splits it into records; headers and JSON are parsed in the JVM.

A files DataFrame has ``file_path``, ``landed_at`` and ``file_bytes``, like the ``wat_files``
table. When ``file_bytes`` is null, the ``stored_at`` column gives the path for a task to read.

Ingestion is all-or-nothing per file. A corrupt file produces a single row with the reason in
``damage`` and no record data, so one pass yields both the records and the error report.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.functions.paths import (
    WAT_FILES,
    WAT_FOLDER,
    release_of_wat_path,
    segment_of_wat_path,
)
from linkmill.sources.warc import CorruptFileError, iter_record_blocks
from linkmill.sources.wat_listing import (
    HAS_HIDDEN_NAME,
    read_binary_wat_files,
    list_wat_files,
)
from linkmill.sources.watching import FILES_PER_BATCH, file_stream_reader
from linkmill.storage.direct import arrow_location, can_read_directly, storage_settings
from linkmill.storage.files import Files, join
from linkmill.storage.workspace import materialize

# Limit on the compressed bytes a task buffers for one file while validating the rest of it.
MAX_HELD_BYTES = 128 << 20

_BYTES_PER_TASK = 128 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_FILE_SCHEMA = (
    "file_path string, release_id string, segment_id string, landed_at timestamp"
)
_RECORD_SCHEMA = "damage string, header binary, body binary"
_BLOCK_SCHEMA = pa.schema({"header": pa.binary(), "body": pa.binary()})


def read_wat_files(spark: SparkSession, segment_folders: Sequence[str]) -> DataFrame:
    """Read all WAT files, even hidden ones, in directories from ``wat_listing.find_segments``."""
    if can_read_directly(spark, *segment_folders):
        # Materialize the listing so that a retried task gets the same files even if more arrive.
        listing_df = materialize(list_wat_files(spark, segment_folders))
        n_files, total_bytes = listing_df.selectExpr(
            "count(*)", "nvl(sum(size_bytes), 0)"
        ).first()
        n_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        return _from_listing(
            listing_df.repartition(min(n_partitions, n_files) or 1), direct=True
        )
    files = _as_wat_files(read_binary_wat_files(spark, segment_folders), direct=False)
    return files.unionByName(read_skipped_wat_files(spark, segment_folders))


def read_skipped_wat_files(
    spark: SparkSession, segment_folders: Sequence[str]
) -> DataFrame:
    """Read the empty and hidden WAT files that Spark's built-in sources skip.

    Without direct reads, hidden files cannot be opened and are reported as ``unreadable``.
    """
    skipped_df = list_wat_files(spark, segment_folders).filter(
        f"size_bytes = 0 OR {HAS_HIDDEN_NAME}"
    )
    return _from_listing(skipped_df, can_read_directly(spark, *segment_folders))


def read_wat_files_stream(
    spark: SparkSession, segment_pattern: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream WAT files as they arrive in segment directories.

    Excludes the files returned by ``read_skipped_wat_files``.
    """
    reader = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    binary_df = reader.load(join(segment_pattern, WAT_FOLDER), pathGlobFilter=WAT_FILES)
    direct = can_read_directly(
        spark, Files(spark, segment_pattern).qualified(segment_pattern)
    )
    return _as_wat_files(binary_df, direct)


def unpack_records(files: DataFrame) -> DataFrame:
    """Return one row per record in each valid WAT file, and one row per corrupt file.

    The schema is that of the ``wat_records`` table plus ``damage``, which is null for records.
    Only ``.wat.gz`` files in a segment's ``wat`` directory are read; all others are ignored.
    """
    segment_files = files.select(
        "file_path",
        release_of_wat_path("file_path").alias("release_id"),
        segment_of_wat_path("file_path").alias("segment_id"),
        "landed_at",
        _storage_path(files),
        "file_bytes",
    ).filter("segment_id IS NOT NULL")
    unpack_partition = partial(_unpack_batches, storage_settings(files.sparkSession))
    return segment_files.mapInArrow(
        unpack_partition, f"{_FILE_SCHEMA}, {_RECORD_SCHEMA}"
    ).select(
        _header_value("WARC-Record-ID").alias("record_id"),
        "release_id",
        "segment_id",
        "file_path",
        _header_value("WARC-Type").alias("record_type"),
        _parse_utc_timestamp(_header_value("WARC-Date")).alias("warc_date"),
        "landed_at",
        _header_value("WARC-Target-URI").alias("target_uri"),
        F.make_valid_utf8(F.col("body").cast("string")).alias("body"),
        "damage",
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return ``status``, ``size_bytes`` and ``n_records`` per file, without emitting any records.

    The status is ``ok``, ``ignored`` for paths that ``unpack_records`` skips, or the error reason.
    """
    is_wat_path = segment_of_wat_path("file_path").isNotNull().alias("is_read")
    return files.select(
        "file_path", is_wat_path, _storage_path(files), "file_bytes"
    ).mapInArrow(
        partial(_audit_batches, storage_settings(files.sparkSession)),
        "file_path string, status string, size_bytes bigint, n_records bigint",
    )


def _from_listing(listing_df: DataFrame, direct: bool) -> DataFrame:
    stored_at = "file_path" if direct else "string(NULL)"
    return listing_df.selectExpr(
        "file_path",
        "landed_at",
        f"{stored_at} AS stored_at",
        "if(size_bytes = 0, X'', NULL) AS file_bytes",
    )


def _as_wat_files(binary_df: DataFrame, direct: bool) -> DataFrame:
    stored_at, content = (
        ("path", "binary(NULL)") if direct else ("string(NULL)", "content")
    )
    return binary_df.selectExpr(
        "path AS file_path",
        "modificationTime AS landed_at",
        f"{stored_at} AS stored_at",
        f"{content} AS file_bytes",
    )


def _storage_path(files: DataFrame) -> Column:
    return F.expr(
        "stored_at" if "stored_at" in files.columns else "string(NULL) AS stored_at"
    )


def _header_value(name: str) -> Column:
    pattern = rf"\n(?i:{name}):[ \t]*+((?:[^\r]*[^\r \t])?)"
    return F.get(
        F.regexp_extract_all(F.col("header").cast("string"), F.lit(pattern), 1), 0
    )


def _parse_utc_timestamp(text: Column) -> Column:
    iso_pattern = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
    return F.regexp_extract(text, iso_pattern, 0).try_cast("timestamp")


def _iter_open_files(
    batch: pa.RecordBatch, settings: Mapping[str, str]
) -> Iterator[pa.NativeFile | None]:
    """Yield a stream per file, or None if unreadable. Each stays open until the next iteration."""
    for path, content in zip(batch["stored_at"], batch["file_bytes"], strict=True):
        if content.is_valid:
            yield pa.BufferReader(content.as_buffer())
        elif path.is_valid:
            file_system, fs_path = arrow_location(path.as_py(), settings)
            with file_system.open_input_file(fs_path) as stream:
                yield stream
        else:
            yield None


def _iter_record_batches(stream: pa.NativeFile | None) -> Iterator[pa.RecordBatch]:
    if stream is None:
        raise CorruptFileError("unreadable")
    return (
        pa.record_batch(list(block), _BLOCK_SCHEMA)
        for block in iter_record_blocks(stream)
    )


def _unpack_batches(
    settings: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_batch = batch.drop_columns(["stored_at", "file_bytes"])
        column_names = [*metadata_batch.schema.names, "damage", "header", "body"]
        for index, stream in enumerate(_iter_open_files(batch, settings)):
            try:
                error_reason, blocks = None, _read_validated_batches(stream)
            except CorruptFileError as error:
                error_reason, blocks = str(error), [
                    pa.record_batch([[None], [None]], _BLOCK_SCHEMA)
                ]
            file_metadata = [column[index] for column in metadata_batch.columns]
            file_metadata.append(pa.scalar(error_reason, pa.string()))
            for block in blocks:
                metadata_columns = [
                    pa.repeat(value, block.num_rows) for value in file_metadata
                ]
                yield pa.record_batch(metadata_columns + block.columns, column_names)


def _read_validated_batches(stream: pa.NativeFile | None) -> Iterable[pa.RecordBatch]:
    """Validate the entire file before returning any of its records.

    Records are buffered as zstd-compressed batches, which decompress much faster than gzip. If
    the buffer exceeds ``MAX_HELD_BYTES``, the file is read a second time instead.
    """
    buffer = pa.BufferOutputStream()
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, _BLOCK_SCHEMA, options=write_options) as writer:
        for block in _iter_record_batches(stream):
            if buffer.tell() <= MAX_HELD_BYTES:
                writer.write_batch(block)
    if buffer.tell() > MAX_HELD_BYTES:
        return _iter_record_batches(stream)
    return pa.ipc.open_stream(
        buffer.getvalue(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def _audit_batches(
    settings: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(
            batch["file_path"],
            batch["is_read"],
            _iter_open_files(batch, settings),
            strict=True,
        )
        yield pa.RecordBatch.from_pylist(
            [
                _audit_file(path.as_py(), is_wat_path.as_py(), stream)
                for path, is_wat_path, stream in files
            ]
        )


def _audit_file(path: str, is_wat_path: bool, stream: pa.NativeFile | None) -> dict:
    status = "ignored"
    n_records = 0
    size = 0 if stream is None else stream.size()
    if is_wat_path:
        try:
            status, n_records = "ok", sum(map(len, _iter_record_batches(stream)))
        except CorruptFileError as error:
            status = str(error)
    return {
        "file_path": path,
        "status": status,
        "size_bytes": size,
        "n_records": n_records,
    }
