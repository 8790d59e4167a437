"""General-purpose DataFrame helpers that tolerate data skew."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from linkmill.errors import TooManyRowsError
from linkmill.storage.workspace import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown through a projection inlines the column's expression into the filter. A
    generator blocks that pushdown, and exploding a single element has negligible overhead.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``TooManyRowsError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"more than {limit:,} {description}")
    return rows


def create_string_dataframe(
    spark: SparkSession, **columns: Sequence[str | None]
) -> DataFrame:
    """Create a DataFrame of strings from small local lists, such as segment ids or file names."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies the limit map-side (for ``k`` up to 1,000), so each task shuffles at most
    ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= k)


def collect_in_rank_order(value_col: str) -> Column:
    """Aggregate ``value_col`` from ``top_per_group`` output into an array ordered by rank."""
    return F.sort_array(F.collect_list(F.struct("rank_no", value_col)))[value_col]


def is_first_in_partition() -> Column:
    """Return whether a row is the first in its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS) == 0


def with_sort_key(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a unique, non-consecutive id that increases with ``order_by``.

    ``order_by`` must have no ties, so that task retries produce the same ids. Materialize the
    result before reusing it: recomputation may choose different range partition boundaries.
    """
    return df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive 0-based row index sorted by ``order_by``, which must have no ties.

    Unlike a window, the underlying range sort distributes rows with equal leading keys across
    many tasks. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(with_sort_key(df, order_by, name))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})")[partition_id]
    return sorted_df.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` with the highest ``count_col``, taking the smallest on ties."""
    return F.min(F.struct((-F.col(count_col)).alias("rarity"), value_col))[value_col]
