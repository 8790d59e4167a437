"""An append-only ledger of extraction attempts, stored as Parquet."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.sinks.publish import staging_folder
from linkmill.sources.tables import SCHEMAS
from linkmill.storage.files import Files, join

_SCHEMA = (
    f"{SCHEMAS['segment_status']}, segment_uri string, error string,"
    " n_files bigint, n_damaged bigint"
)

# Reasons an entry can fail without a processing error.
ERROR_NO_SEGMENT_ID = "the entry has no segment id"
ERROR_NO_RECORDS = "no records found"
ERROR_ALREADY_DONE = "the segment is already done under another URI"


class Attempt(NamedTuple):
    """A completed attempt to process one segment list entry. ``error`` is None on success."""

    segment_id: str | None
    segment_uri: str | None
    error: str | None
    n_files: int | None = None
    n_damaged: int | None = None

    @property
    def was_interrupted(self) -> bool:
        """Whether a read or write failed, possibly leaving the segment's data incomplete."""
        return self.error not in (
            None,
            ERROR_NO_SEGMENT_ID,
            ERROR_NO_RECORDS,
            ERROR_ALREADY_DONE,
        )


class Ledger:
    """An attempt log with the ``segment_status`` columns plus the URI, file counts and error."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return bool(Files(self.spark, self.path).names_in(self.path))

    def read(self) -> DataFrame:
        """Return all logged attempts, or an empty DataFrame if there are none yet."""
        paths = [self.path] if self.exists() else []
        return self.spark.read.schema(_SCHEMA).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        """Append rows, for example to seed a new ledger with the ``segment_status`` history."""
        # Spark's append mode shares one temporary folder, so concurrent runs would conflict.
        files = Files(self.spark, self.path)
        with staging_folder(files, self.path) as staging:
            df.hint("rebalance").write.parquet(staging)
            for name in files.names_in(staging):
                files.move(join(staging, name), join(self.path, name))

    def log(self, mode: str, attempts: Sequence[Attempt]) -> None:
        self.append(
            attempts_to_df(self.spark, mode, attempts).withColumns(
                {
                    "exit_code": F.isnotnull("error").cast("int"),
                    "logged_at": F.current_timestamp(),
                }
            )
        )


def attempts_to_df(
    spark: SparkSession, mode: str, attempts: Sequence[Attempt]
) -> DataFrame:
    """Convert attempts to a DataFrame with ``run_mode`` and ``status`` (``done`` or ``failed``)."""
    field_types = [pa.string()] * 3 + [pa.int64()] * 2
    schema = pa.schema(zip(Attempt._fields, field_types, strict=True))
    table = pa.Table.from_pylist([attempt._asdict() for attempt in attempts], schema)
    status = F.expr("if(error IS NULL, 'done', 'failed')")
    return spark.createDataFrame(table).withColumns(
        {"run_mode": F.lit(mode), "status": status}
    )
