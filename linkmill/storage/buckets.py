"""Parquet datasets bucketed and sorted by a key, so they can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalog. A directory is registered as an external table
just for the duration of a read or write call, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkmill.storage.files import Files, join, literal


@dataclass(frozen=True)
class Buckets:
    key: str
    n_buckets: int

    @classmethod
    def of_store(
        cls, spark: SparkSession, folder: str, key: str, default_n_buckets: int
    ) -> "Buckets":
        """Load a persistent store's bucket spec, saving the count in ``folder`` on first use."""
        fs = Files(spark, folder)
        metadata_path = join(folder, "_buckets")
        if not fs.exists(metadata_path):
            fs.write_text(metadata_path, str(default_n_buckets))
        return cls(key, int(fs.read_text(metadata_path)))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so joins and writes need no further shuffle."""
        return df.repartition(self.n_buckets, self.key)

    def append(self, df: DataFrame, folder: str) -> DataFrame:
        """Append ``df``, partitioned by ``deal``, to ``folder`` and return the full table."""
        spark = df.sparkSession
        Files(spark, folder).make_folder(folder)
        with self._table(
            spark, literal(folder), df.schema.toNullable().toDDL()
        ) as table_name:
            df.write.insertInto(table_name)
            return spark.table(table_name)

    def read(self, spark: SparkSession, pattern: str, schema: str) -> DataFrame:
        """Read the files currently in directories matching ``pattern`` as a bucketed table."""
        with self._table(spark, pattern, schema) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _table(self, spark: SparkSession, pattern: str, schema: str) -> Iterator[str]:
        table_name = f"linkmill_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({self.key})"
            f" SORTED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION {{location}}",
            location=Files(spark, pattern).qualified(pattern),
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")
