"""Incremental exact deduplication against a persistent index of previously seen texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.llm.documents import DOC_ID, TEXT, content_hash, select_documents
from linkmill.llm.words import SPACE
from linkmill.operators.skew import salted_lookup_join
from linkmill.session import shuffle_partitions
from linkmill.storage.buckets import Buckets
from linkmill.storage.files import literal
from linkmill.storage.workspace import materialize

# Matches whitespace other than a single space. Skipping single spaces avoids most replacements.
_IRREGULAR_SPACE = rf"[{SPACE}]{{2,}}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of ``text`` with whitespace collapsed, treating null as empty."""
    return F.sha2(
        F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_SPACE, " "), 256
    )


class DigestIndex:
    """Persistent index at ``location`` with one ``text_sha256`` and ``keep_id`` per distinct text.

    The table is append-only, and bucketed and sorted by digest so that a batch can be joined
    without shuffling the index. ``n_buckets`` applies only when the index is created; later
    sessions can open it by location alone. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, n_buckets: int | None = None
    ):
        self._spark, self._location = spark, location
        n_buckets = n_buckets or shuffle_partitions(spark)
        self._buckets = Buckets.of_store(spark, location, "text_sha256", n_buckets)

    def entries(self) -> DataFrame:
        schema = "text_sha256 string, keep_id bigint"
        return self._buckets.read(self._spark, literal(self._location), schema)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose ``text_sha256`` is not indexed, via a bucketed sort-merge anti-join."""
        indexed = self.entries().hint("merge")
        return self._buckets.deal(digests).join(indexed, "text_sha256", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch of (``doc_id``, ``text``) rows to the index and flag which rows to keep.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (number of batch rows with this text),
        ``kept``, ``text_sha256`` and ``content_hash``. Among duplicate texts, the smallest
        ``doc_id`` from the earliest batch is kept. This is idempotent: retrying a batch, for
        example after a crash, returns the same rows.

        Null text is treated as empty. A null ``doc_id`` is kept only if no duplicate has an id.
        Identical rows are all counted and get the same result. Empty input returns no rows.
        """
        digests = materialize(
            docs.selectExpr(DOC_ID, TEXT, content_hash()).select(
                "doc_id",
                "content_hash",
                text_digest(F.col("text")).alias("text_sha256"),
            )
        )
        # Materialize the groups so Spark cannot push the anti-join below the aggregation, which
        # would shuffle all duplicates of a text to a single task.
        agg_exprs = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        groups = materialize(digests.groupBy("text_sha256").agg(*agg_exprs))
        entries = self._buckets.append(
            self.unseen(groups.drop("group_size")), self._location
        )
        indexed_groups = groups.drop("keep_id").join(
            entries.hint("merge"), "text_sha256"
        )
        return salted_lookup_join(
            digests, materialize(indexed_groups), "text_sha256"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
            "content_hash",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch with ``add`` and return each kept document once, with all its columns."""
        return select_documents(docs, self.add(docs).filter("kept"))
