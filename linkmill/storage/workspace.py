"""Work tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Jobs cut their lineage by writing Parquet there. Such a table survives the loss of any executor,
is read column by column, and shows the optimiser its true size, so that Spark broadcasts it only
when it really is small.
"""

import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from linkmill.session import is_local
from linkmill.storage.buckets import Buckets
from linkmill.storage.files import Files, join

_scratch_folders: dict[tuple[SparkContext, str], tuple[Files, str]] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkmill-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique file name starting with ``prefix``."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that outlives the application."""
    return join(shared_root(spark), "linkmill", unique_name(prefix))


def _scratch(spark: SparkSession) -> tuple[Files, str]:
    """Get or create the application's scratch directory, which is deleted on exit."""
    cache_key = spark.sparkContext, shared_root(spark)
    if cache_key not in _scratch_folders:
        scratch_dir = new_output_path(spark, "scratch")
        fs = Files(spark, scratch_dir)
        fs.make_folder(scratch_dir)
        fs.discard_at_exit(scratch_dir)
        _scratch_folders[cache_key] = fs, scratch_dir
    return _scratch_folders[cache_key]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class WorkTable:
    """An intermediate table that can be overwritten, such as the state of an iterative job.

    Each write deletes the previous version, so DataFrames that read from it must no longer be
    used. When used as a context manager, the table deletes its latest version on exit.
    """

    def __init__(self, spark: SparkSession):
        self._files, self._scratch = _scratch(spark)
        self._path: str | None = None

    def store(self, rows: DataFrame, buckets: Buckets | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame that reads them back.

        To write a bucketed table, pass the ``buckets`` that ``rows`` is already partitioned by.
        """
        path = join(self._scratch, unique_name("table"))
        stored_df = buckets.append(rows, path) if buckets else write_table(rows, path)
        self.free()
        self._path = path
        return stored_df

    def free(self) -> None:
        if self._path:
            self._files.discard(self._path)
            self._path = None

    def __enter__(self) -> "WorkTable":
        return self

    def __exit__(self, *exc_info) -> None:
        self.free()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate table to avoid recomputation when a plan reuses them."""
    return WorkTable(rows.sparkSession).store(rows)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job.

    The estimate is reasonably accurate for a table scan, but far too high after a join.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
