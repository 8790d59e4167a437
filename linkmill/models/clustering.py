"""Spherical k-means on sparse vectors. Centroids are also a table, so no dimension is bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linkmill.operators.skew import find_hot_keys, salted_lookup_join
from linkmill.storage.workspace import WorkTable, materialize

# Converged when at most this fraction of vectors is closer to another centroid by more than MARGIN.
MAX_MISASSIGNED_FRACTION = 0.03
MARGIN = 0.01

_ROUNDING_TOLERANCE = 1e-9


def spherical_kmeans(
    df: DataFrame, key_col: str, feature_col: str, k: int
) -> DataFrame:
    """Cluster sparse vectors and return ``key_col`` and ``cluster_id``.

    ``df`` must be materialized, with a key, a feature and a positive ``weight`` in each row.

    All ``k`` clusters are used if there are at least ``k`` distinct directions. Every iteration
    increases the total similarity to the centroids, so no iteration limit is needed.
    """
    if k == 1:
        return materialize(
            df.select(key_col).distinct().withColumn("cluster_id", F.lit(0))
        )
    spark, entries = df.sparkSession, df.select(key_col, feature_col, "weight")
    with WorkTable(spark) as unit_table, WorkTable(spark) as sums_table, WorkTable(
        spark
    ) as scores_table:
        entries = unit_table.store(
            _unit_vectors(entries.toDF("key", "feature", "weight"))
        )
        hot_keys = {name: find_hot_keys(entries, name) for name in ("key", "feature")}
        # Seed with the vectors that have the most features, since they give the widest coverage.
        sizes = (
            entries.groupBy("key")
            .count()
            .withColumn("cluster_id", F.lit(None).cast("int"))
        )
        assignments = _seed_clusters(
            sizes, sizes.orderBy(F.desc("count"), "key").take(k), range(k)
        )
        while assignments is not None:
            assigned = salted_lookup_join(
                entries, assignments, "key", hot=hot_keys["key"]
            )
            centroids = _unit_centroids(sums_table.store(_cluster_sums(assigned, k)), k)
            scores = scores_table.store(
                _score_assignments(
                    salted_lookup_join(
                        assigned, centroids, "feature", hot=hot_keys["feature"]
                    ),
                    k,
                )
            )
            assignments = _update_assignments(scores, k)
        return materialize(scores.select(F.col("key").alias(key_col), "cluster_id"))


def _unit_vectors(entries: DataFrame) -> DataFrame:
    norms = entries.groupBy("key").agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    return salted_lookup_join(entries, norms, "key").selectExpr(
        "key", "feature", "weight / length AS weight"
    )


def _cluster_sums(assigned: DataFrame, k: int) -> DataFrame:
    sum_exprs = (
        F.expr(f"sum(if(cluster_id = {i}, weight, 0)) AS c{i}") for i in range(k)
    )
    return assigned.groupBy("feature").agg(*sum_exprs)


def _unit_centroids(sums: DataFrame, k: int) -> DataFrame:
    norms = sums.selectExpr(*(f"sqrt(sum(c{i} * c{i}))" for i in range(k))).first()
    normalized_exprs = (
        f"c{i} / {norm or 1.0!r}D AS c{i}" for i, norm in enumerate(norms)
    )
    return sums.selectExpr("feature", *normalized_exprs)


def _score_assignments(entries: DataFrame, k: int) -> DataFrame:
    """Compute each vector's cosine to its ``own`` centroid and its ``gain`` at the ``nearest``."""
    cosines_expr = f"array({', '.join(f'round(sum(weight * c{i}), 12)' for i in range(k))}) AS cosines"
    return (
        entries.groupBy("key", "cluster_id")
        .agg(F.expr(cosines_expr))
        .selectExpr(
            "key",
            "cluster_id",
            "cosines[cluster_id] AS own",
            "array_max(cosines) - nvl(cosines[cluster_id], 0) AS gain",
            "int(array_position(cosines, nullif(array_max(cosines), 0)) - 1) AS nearest",
        )
    )


def _update_assignments(scores: DataFrame, k: int) -> DataFrame | None:
    """Return updated cluster assignments, or None on convergence.

    While clusters are growing, a vector is unassigned until it shares a feature with a centroid.
    """
    move_count = F.count_if(F.expr(f"gain > if(cluster_id IS NULL, 0, {MARGIN})"))
    stats = scores.groupBy("cluster_id").agg(F.count("*"), move_count).collect()
    sizes = {cluster_id: size for cluster_id, size, _ in stats}
    n_unassigned = sizes.pop(None, 0)
    if sum(n_moves for _, _, n_moves in stats) > MAX_MISASSIGNED_FRACTION * sum(
        sizes.values()
    ):
        return scores.selectExpr("key", "nearest AS cluster_id")
    if n_unassigned:
        return scores.selectExpr(
            "key", f"nvl(nearest, pmod(hash(key), {k})) AS cluster_id"
        )
    # Reseed empty clusters with the vectors least similar to their assigned centroids.
    empty_ids = sorted(range(k) - sizes.keys())
    outliers = (
        scores.filter(F.col("own") < 1 - _ROUNDING_TOLERANCE)
        .orderBy("own", "key")
        .take(len(empty_ids))
    )
    return _seed_clusters(scores, outliers, empty_ids) if outliers else None


def _seed_clusters(
    assignments: DataFrame, seeds: Sequence[Row], cluster_ids: Sequence[int]
) -> DataFrame:
    cluster_expr = F.col("cluster_id")
    for seed, cluster_id in zip(seeds, cluster_ids):
        cluster_expr = F.when(F.col("key") == seed.key, cluster_id).otherwise(
            cluster_expr
        )
    return assignments.select("key", cluster_expr.alias("cluster_id"))
