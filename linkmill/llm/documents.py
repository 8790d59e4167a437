"""Shared helpers for identifying documents and selecting them by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.storage.workspace import estimated_bytes

DOC_ID = "CAST(doc_id AS bigint) AS doc_id"

# Invalid UTF-8 sequences are replaced with U+FFFD.
TEXT = "make_valid_utf8(CAST(text AS string)) AS text"

_MEGABYTES_PER_CORE = 4


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small to have a row group for each core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_mb = estimated_bytes(df) >> 20
    is_small = 1 < size_mb < n_cores * _MEGABYTES_PER_CORE
    return df.repartition(min(n_cores, size_mb)) if is_small else df


def content_hash(content_cols: Sequence[str] = ("text",)) -> str:
    """Return SQL for the hash column that distinguishes rows with duplicate or null ``doc_id``."""
    return f"xxhash64({', '.join(f'CAST({name} AS string)' for name in content_cols)}) AS content_hash"


def select_documents(
    docs: DataFrame, selection: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the rows of ``docs`` that match ``selection``, with all their columns.

    ``selection`` has ``doc_id``, ``content_hash`` and an optional ``copies`` count; without it,
    each document is returned once. Rows with the same ``doc_id`` and ``content_cols`` values are
    treated as duplicates. Selections are computed on narrow rows, so this is the only step that
    shuffles full rows.
    """
    copies = F.sum("copies") if "copies" in selection.columns else F.lit(1)
    copy_counts = selection.groupBy(
        F.struct("doc_id", "content_hash").alias("key")
    ).agg(copies.alias("copies"))
    keyed_docs = docs.selectExpr(
        f"struct({DOC_ID}, {content_hash(content_cols)}) AS key", "struct(*) AS doc"
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(copy_counts.filter("copies > 0"), "key")
        .selectExpr("doc", "explode(sequence(1, copies))")
        .select("doc.*")
    )
