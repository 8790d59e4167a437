"""A blocked Bloom filter stored as a table, so it can exceed the memory of a single machine.

Each value sets a few bits within one 64-bit word. The filter is built by aggregating on the word
index and probed by joining on it; nothing is collected or broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These settings give a false positive rate of about 1 in 800.
BITS_PER_VALUE = 24
_NUM_HASHES = 7


def build_bloom_filter(
    df: DataFrame, column: str, bits_per_value: int = BITS_PER_VALUE
) -> DataFrame:
    """Build a Bloom filter over ``column``, as a table of ``word_no``, ``bits`` and ``n_words``."""
    n_values = df.agg(F.approx_count_distinct(column)).first()[0]
    n_words = n_values * bits_per_value // 64 + 1
    return (
        df.groupBy(_word_index(column, n_words).alias("word_no"))
        .agg(F.bit_or(_mask(column)).alias("bits"))
        .withColumn("n_words", F.lit(n_words).cast("bigint"))
        .sortWithinPartitions("word_no")
    )


def unseen_values(df: DataFrame, column: str, bloom_filter: DataFrame) -> DataFrame:
    """Return the distinct values of ``column`` that are definitely not in the stored filter."""
    distinct_df = df.select(column).distinct()
    metadata = bloom_filter.select("n_words").first()
    if metadata is None:
        return distinct_df
    hashed_df = distinct_df.select(
        column,
        _word_index(column, metadata.n_words).alias("word_no"),
        _mask(column).alias("mask"),
    )
    joined_df = hashed_df.join(bloom_filter, "word_no", "left")
    return joined_df.filter("(mask & ~coalesce(bits, 0)) != 0").select(column)


def _word_index(column: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(column), n_words)


def _mask(column: str) -> Column:
    # Each 6-bit slice of a second hash selects one bit position in the word.
    positions = (
        f"int(shiftright(xxhash64(1, `{column}`), {6 * i}) & 63)"
        for i in range(_NUM_HASHES)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
