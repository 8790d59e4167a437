"""Approximate heavy hitters and quantiles with bounded memory usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.operators.links import filter_non_null_anchors

PERCENTILES = (25, 50, 75, 90, 99)

# Pre-merge the per-task sketches in this many groups so that no single task merges all of them.
_MERGE_GROUPS = 256


def frequent_anchors(links: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``anchor`` and ``est_links`` for anchors with a frequency of at least ``1 / one_in``.

    Each task keeps a Misra-Gries sketch with ``10 * one_in`` counters. For ``N`` links, counts
    are never underestimated and are overestimated by less than ``N / (2 * one_in)``.
    """
    n_counters = 10 * one_in
    partial_sketches = (
        filter_non_null_anchors(links)
        .select("anchor", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(anchor, {n_counters}) AS summary"),
            F.count("*").alias("n_links"),
        )
    )
    # Group by a constant so that empty partitions emit no sketch; Spark cannot merge an empty one.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {n_counters}) AS summary"),
        F.sum("n_links").alias("n_links"),
    )
    return (
        merged_sketch.selectExpr(
            "n_links", f"inline(approx_top_k_estimate(summary, {2 * one_in}))"
        )
        .filter(F.col("count") * one_in >= F.col("n_links"))
        .selectExpr("item AS anchor", "count AS est_links")
    )


def outlink_quantiles(
    page_counts: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of ``n_external`` by release and ``has_keyword``.

    The relative rank error is ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "n_external", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        page_counts.groupBy("release_id", "has_keyword")
        .agg(F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"))
        .selectExpr(
            "release_id", "has_keyword", "explode(quantiles) AS (pct, est_external)"
        )
    )
