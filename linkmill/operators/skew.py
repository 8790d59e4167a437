"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.functions.literals import sql_in
from linkmill.session import shuffle_partitions
from linkmill.storage.workspace import estimated_bytes, materialize

# A key is hot if its row count exceeds both MIN_HOT_ROWS and 1 / MAX_HOT_KEYS of all rows.
# Tables below MIN_SKEWED_BYTES skip skew detection because they fit in a single task.
MIN_HOT_ROWS = 200_000
MAX_HOT_KEYS = 1_000
MIN_SKEWED_BYTES = 4 << 20
_PROBES_PER_HOT_KEY = 1_000

# Approximate number of rows per chunk when splitting a key for a fan-out join.
TILE_SIZE = 512


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the ``key`` values with too many rows for one task. ``df`` should be materialized.

    Counts are estimated by sampling, which is safe: they affect partitioning, never join results.
    """
    if estimated_bytes(df) < MIN_SKEWED_BYTES:
        return []
    threshold = max(MIN_HOT_ROWS, df.count() // MAX_HOT_KEYS)
    fraction = min(1.0, _PROBES_PER_HOT_KEY / threshold)
    sample_counts = (
        df.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    )
    return [
        row[0]
        for row in sample_counts.filter(F.col("count") > threshold * fraction).collect()
    ]


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, using an inner or any left join.

    Hot keys are salted across all tasks, and their lookup rows are replicated for each salt.
    Unless ``hot`` is given, hot keys are detected in an extra pass over ``df``.
    Adaptive query execution alone is not enough: it does not split a skewed join if the lookup
    table comes directly from an aggregation on the join key.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup, key, how)
    n_salts = F.when(
        F.expr(sql_in(key, hot)), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted = df.withColumn("salt", F.pmod(F.hash(*df.columns), n_salts))
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join to a materialized ``right`` table that may have very many distinct rows per key.

    Such a key can produce huge output from a small input, so each key's rows in ``right`` are
    split into chunks that are processed by different tasks.
    """
    n_chunks = _chunks_per_key(right, key).drop("count")
    chunked = salted_lookup_join(right, n_chunks, key).withColumn(
        "chunk", F.pmod(F.hash(*right.columns), F.col("n_chunks"))
    )
    replicated = salted_lookup_join(materialize(left), n_chunks, key).selectExpr(
        "*", "explode(sequence(0, n_chunks - 1)) AS chunk"
    )
    shuffled = replicated.repartition(
        shuffle_partitions(left.sparkSession), key, "n_chunks", "chunk"
    )
    return shuffled.join(chunked, [key, "n_chunks", "chunk"]).drop("n_chunks", "chunk")


def pairs_in_groups(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return ``group_col``, ``a`` and ``b`` for each member pair ``a < b`` within a group.

    Intended for pairs that are needed as output or have passed an exact filter. ``df`` should be
    materialized and deduplicated. Each group is split into bounded chunks and each pair of chunks
    forms a separate tile, so pair generation for a large group is spread across many tasks.
    """
    group_sizes = _chunks_per_key(df, group_col).filter("count > 1")
    chunks = (
        salted_lookup_join(df.select(group_col, member_col), group_sizes, group_col)
        .groupBy(
            group_col,
            "n_chunks",
            F.pmod(F.hash(member_col), F.col("n_chunks")).alias("chunk"),
        )
        .agg(F.collect_list(member_col).alias("members"))
    )

    def get_members(side: str) -> Column:
        return F.first(
            F.when(F.col("chunk") == F.col(side), F.col("members")), ignorenulls=True
        )

    tiles = (
        chunks.selectExpr("*", "explode(sequence(0, n_chunks - 1)) AS other")
        .selectExpr("*", "least(chunk, other) AS low", "greatest(chunk, other) AS high")
        .repartition(shuffle_partitions(df.sparkSession), group_col, "low", "high")
        .groupBy(group_col, "low", "high")
        .agg(get_members("low").alias("lows"), get_members("high").alias("highs"))
    )
    return (
        tiles.selectExpr(
            group_col, "low = high AS is_diagonal", "explode(lows) AS x", "highs"
        )
        .selectExpr(group_col, "is_diagonal", "x", "explode(highs) AS y")
        .filter("x < y OR NOT is_diagonal")
        .selectExpr(group_col, "least(x, y) AS a", "greatest(x, y) AS b")
    )


def _chunks_per_key(df: DataFrame, key: str) -> DataFrame:
    n_chunks = F.ceil(F.col("count") / TILE_SIZE).cast("int")
    return df.groupBy(key).count().withColumn("n_chunks", n_chunks)
