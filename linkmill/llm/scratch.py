"""Release an operator's temporary disk space as soon as it is no longer needed."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkmill.session import temporary_setting
from linkmill.storage.workspace import WorkTable

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in the shared folder until the context exits.

    Inside the context, shuffle files are deleted as soon as each step finishes rather than at a
    later garbage collection. This is safe because every step reads from materialized tables.
    """
    with temporary_setting(spark, _SHUFFLE_CLEANUP, "true"), ExitStack() as stack:
        yield lambda df: stack.enter_context(WorkTable(spark)).store(df)
