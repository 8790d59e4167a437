"""Connected components of linked documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.llm.scratch import Store
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import WorkTable


def label_components(links: DataFrame, store: Store) -> DataFrame:
    """Return ``id`` and ``label`` for each vertex in ``links`` that is connected to a smaller id.

    The label is the minimum id in the connected component. Edges are rewired by alternating
    large-star and small-star steps (Kiveris et al., 2014), which never increase the edge count.
    Duplicate clusters are already nearly stars and converge in one or two iterations; a chain takes
    O(log n).
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = store(pairs.selectExpr("greatest(a, b) AS id", "least(a, b) AS label"))
    with WorkTable(links.sparkSession) as table:
        while not _is_star_forest(edges):
            parent_labels = _min_label_per_id(edges).withColumnRenamed("id", "label")
            large_star = salted_lookup_join(edges, parent_labels, "label", "left")
            large_star = table.store(
                large_star.selectExpr("id", "coalesce(least, label) AS label")
            )
            small_star = salted_lookup_join(
                large_star, _min_label_per_id(large_star), "id"
            ).selectExpr("if(label = least, id, label) AS id", "least AS label")
            edges = store(small_star.distinct())
    return edges


def _min_label_per_id(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("label").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id has exactly one label and is not itself used as a label."""
    endpoints = edges.selectExpr(
        "stack(2, id, true, label, false) AS (node, is_member)"
    )
    has_conflict = F.expr("bool_or(is_member) AND count(*) > 1 AS is_tangled")
    return not endpoints.groupBy("node").agg(has_conflict).filter("is_tangled").count()
