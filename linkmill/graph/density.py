"""K-core decomposition and community detection, to find the dense subgraphs typical of link farms.

Both algorithms ignore edge direction.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmill.graph.graph import Graph
from linkmill.graph.iteration import run_iterations
from linkmill.operators.frames import most_frequent
from linkmill.storage.workspace import WorkTable, materialize

# A level with more vertices and intra-level edges than this is split into blocks for peeling.
MAX_BLOCK_ROWS = 2_000_000


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``name``, ``n_neighbours`` and ``core_number`` (the highest k-core) per vertex.

    Each vertex's estimate, or level, starts at its degree and is repeatedly set to the largest
    ``k`` such that ``k`` of its neighbours have a level of at least ``k``. Estimates only decrease
    and are exact at convergence (Montresor, De Pellegrini and Miorandi, 2013). One decrease can
    trigger a long cascade within a level, so each pass also peels the levels until their cascades
    end. A level is final once no vertex drops below it in a pass, and later passes skip its
    vertices and their edges.
    """
    spark = graph.edges.sparkSession
    state_table = WorkTable(spark)
    with WorkTable(spark) as edge_table:
        pairs = graph.edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges = edge_table.store(pairs.distinct())
        endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
        degrees = materialize(
            endpoints.groupBy("id").agg(F.count("*").alias("n_neighbours"))
        )
        state, converged_level = degrees.toDF("id", "level"), 1
        while True:
            active = state.where(f"level > {converged_level}").select("id", "level")
            edges = edges.select("src", "dst")
            for endpoint in "src", "dst":
                edges = graph.attach(
                    edges, active.toDF("id", f"{endpoint}_level"), endpoint
                )
            edges = edge_table.store(edges)
            converged = state.where(f"level <= {converged_level}").select(
                "id", "level", F.lit(False)
            )
            state = state_table.store(
                _update_core_estimates(graph, active, edges, converged_level).union(
                    converged
                )
            )
            lowest_changed = state.where("changed").orderBy("level").first()
            if lowest_changed is None:
                break
            converged_level = lowest_changed.level
    return graph.named(
        degrees.join(state.selectExpr("id", "int(level) AS core_number"), "id")
    )


def _update_core_estimates(
    graph: Graph, vertices: DataFrame, edges: DataFrame, converged_level: int
) -> DataFrame:
    """Run one update pass over ``vertices``, whose core numbers are >= ``converged_level``."""
    messages = edges.selectExpr(
        "stack(2, src, src_level, dst, dst_level) AS (id, level)",
        "least(src_level, dst_level) AS at",
    )
    # Add a placeholder row so that vertices whose neighbours have all converged are not dropped.
    counts = _count_messages(graph, messages.union(vertices.withColumn("at", F.lit(0))))
    desc_window = Window.partitionBy("id").orderBy(F.desc("at"))
    running_count = F.sum("count").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds = (
        counts.withColumn("reached", running_count)
        .groupBy("id", "level")
        .agg(
            F.expr(f"greatest(max(least(at, reached)), {converged_level}) AS bound"),
            F.expr("sum(if(at = level, count, 0)) - level AS spare"),
        )
    )

    level_edges = edges.where("src_level = dst_level").selectExpr(
        "src", "dst", "src_level AS level"
    )
    n_blocks = _blocks_per_level(
        vertices.select("level").union(level_edges.select("level"))
    )

    def get_block(vertex_col: str) -> Column:
        return F.pmod(F.xxhash64(vertex_col), n_blocks)

    def peel_block(vertices_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        """Lower the level of vertices with too few neighbours left at that level, and cascade."""
        endpoints = pd.Index(vertices_pdf["id"]).get_indexer(
            np.concatenate([edges_pdf["src"], edges_pdf["dst"]])
        )
        order = np.argsort(endpoints)
        neighbours = np.roll(endpoints, len(edges_pdf))[order]
        offsets = np.searchsorted(endpoints[order], np.arange(len(vertices_pdf) + 1))
        slack = vertices_pdf["spare"].tolist()
        to_peel = np.flatnonzero(vertices_pdf["spare"] < 0).tolist()
        while to_peel:
            vertex = to_peel.pop()
            for neighbour in neighbours[offsets[vertex] : offsets[vertex + 1]].tolist():
                slack[neighbour] -= 1
                if slack[neighbour] == -1:
                    to_peel.append(neighbour)
        changed = np.array(slack) < 0
        level = np.minimum(vertices_pdf["bound"], vertices_pdf["level"] - changed)
        return pd.DataFrame(
            {"id": vertices_pdf["id"], "level": level, "changed": changed}
        )

    vertex_groups = bounds.withColumn("block", get_block("id")).groupBy(
        "level", "block"
    )
    block_edges = level_edges.where(get_block("src") == get_block("dst")).withColumn(
        "block", get_block("src")
    )
    blocks = vertex_groups.cogroup(block_edges.groupBy("level", "block"))
    return blocks.applyInPandas(peel_block, "id bigint, level bigint, changed boolean")


def _blocks_per_level(df: DataFrame) -> Column:
    """Return the number of blocks for a row's ``level``. Only oversized levels are collected."""
    oversized = (
        df.groupBy("level").count().where(F.col("count") > MAX_BLOCK_ROWS).collect()
    )
    cases = (
        F.when(F.col("level") == level, n // MAX_BLOCK_ROWS + 1)
        for level, n in oversized
    )
    return F.coalesce(*cases, F.lit(1))


def communities(graph: Graph, iterations: int = 10) -> DataFrame:
    """Return ``name``, ``community`` and ``community_size`` using synchronous label propagation.

    Each vertex starts with its own label, then adopts the most frequent label among itself and its
    neighbours. Ties go to the smallest label.
    """
    voting_graph = graph.undirected().with_loops()
    top_label = most_frequent("community", "count").alias("community")

    def update_labels(labels: DataFrame) -> DataFrame:
        return (
            _count_messages(voting_graph, voting_graph.send(labels, "community"))
            .groupBy("id")
            .agg(top_label)
        )

    labels = run_iterations(
        graph.vertices.selectExpr("id", "id AS community"), update_labels, iterations
    )
    return graph.describe_groups(labels, "community")


def _count_messages(graph: Graph, messages: DataFrame) -> DataFrame:
    """Return the ``count`` of each distinct message per receiving vertex ``id``."""
    # Without hubs, one shuffle serves this step and the next. Hubs need partial aggregation first.
    partitioned = messages if graph.hubs else messages.repartition("id")
    return partitioned.groupBy(*messages.columns).count()
