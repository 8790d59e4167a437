"""Triangle counting for link farm detection. Edges are treated as undirected.

Each edge is oriented towards its higher-degree endpoint, so with ``m`` edges no vertex has more
than sqrt(2m) out-neighbours, and hubs have very few. Each triangle is then found exactly once, at
its lowest-ranked vertex. Vertices are hashed to a small number of colours, and triangles are
partitioned into *tiles* by the colour pair of their middle and top vertices. A vertex's adjacency
lists for those colours are sent once per tile rather than once per edge, so shuffle size is
O(m * sqrt(number of tiles)).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.graph.graph import Graph
from linkmill.session import shuffle_partitions, temporary_setting
from linkmill.storage.workspace import materialize

# Approximate upper bound on a tile's middle-to-top edges, which one task holds in memory.
EDGES_PER_TILE = 2_000_000


def triangles(graph: Graph) -> DataFrame:
    """Return ``name``, ``n_neighbours``, ``n_triangles`` and local clustering ``coefficient``."""
    graph, spark = graph.undirected(), graph.edges.sparkSession
    degrees = materialize(graph.out_degrees())
    degree_sum, max_degree = degrees.selectExpr(
        "nvl(sum(out_degree), 0)", "nvl(max(out_degree), 0)"
    ).first()
    n_tiles = max(degree_sum // 2 // EDGES_PER_TILE, shuffle_partitions(spark))
    # All edges into a hub share the same top colour, so they are spread over fewer tiles.
    n_colours = 1 + max(math.isqrt(n_tiles), max_degree // EDGES_PER_TILE)
    edges = graph.edges.filter("src < dst")
    for endpoint in "src", "dst":
        edges = graph.attach(edges, degrees.toDF("id", f"{endpoint}_degree"), endpoint)
    oriented_edges = edges.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS id",
        "if(src_degree <= dst_degree, dst, src) AS up",
    )
    # Let the join on tile and vertex reuse the partitioning by tile, avoiding another shuffle.
    with temporary_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        triangle_counts = materialize(
            _count_vertex_triangles(oriented_edges, n_colours)
        )
    vertex_stats = degrees.join(triangle_counts, "id", "left").selectExpr(
        "id",
        "out_degree AS n_neighbours",
        "coalesce(count, 0) AS n_triangles",
        "coalesce(try_divide(2 * count, out_degree * (out_degree - 1)), 0D) AS coefficient",
    )
    return graph.named(vertex_stats)


def _count_vertex_triangles(oriented_edges: DataFrame, n_colours: int) -> DataFrame:
    adjacency_lists = materialize(
        oriented_edges.groupBy(
            "id", F.expr(f"pmod(hash(up), {n_colours}) AS colour")
        ).agg(F.collect_list("up").alias("higher"))
    )
    bottom_lists = (
        adjacency_lists.groupBy("id")
        .agg(F.collect_list(F.struct("colour", "higher")).alias("lists"))
        .selectExpr("*", "explode(lists) AS a")
        .selectExpr("id", "a", "explode(lists) AS b")
        .filter("a.colour != b.colour OR size(a.higher) > 1")
        .selectExpr(
            "id", f"a.colour * {n_colours} + b.colour AS tile", "a.higher", "b.higher"
        )
        .toDF("id", "tile", "middles", "tops")
    )
    middle_lists = adjacency_lists.selectExpr(
        "id AS middle",
        f"pmod(hash(id), {n_colours}) * {n_colours} + colour AS tile",
        "higher",
    )
    bottom_lists, middle_lists = (
        df.repartitionById(n_colours**2, "tile") for df in (bottom_lists, middle_lists)
    )
    closed_triplets = (
        bottom_lists.selectExpr("id", "tile", "tops", "explode(middles) AS middle")
        .join(middle_lists.hint("shuffle_hash"), ["tile", "middle"])
        .selectExpr("id", "middle", "explode(array_intersect(tops, higher)) AS top")
    )
    return (
        closed_triplets.selectExpr("explode(array(id, middle, top)) AS id")
        .groupBy("id")
        .count()
    )
