"""Connected and strongly connected components."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.graph.frontier import least_labels
from linkmill.graph.graph import Graph
from linkmill.graph.iteration import chain_steps, min_label_step, run_until_converged
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import WorkTable, materialize

_MIN_LABEL = -(2**63)


def connected_components(graph: Graph) -> DataFrame:
    """Return ``name``, ``component`` and ``component_size`` per vertex, ignoring edge direction.

    A component is named after its smallest member. Labels propagate along edges. Between rounds,
    as in the Shiloach-Vishkin algorithm, each vertex also sends its new label to its previous
    parent (hooking) and adopts its current parent's label (pointer jumping), so long chains
    converge in few iterations.
    """
    propagate_labels = chain_steps(
        min_label_step(graph.undirected().with_loops(), kept=["former"])
    )

    def run_round(state: DataFrame) -> DataFrame:
        hook_updates = state.filter("label < former").selectExpr(
            "former AS id", "label"
        )
        parents = state.filter("label < id").selectExpr(
            "id AS label", "label AS leaders_label"
        )
        jump_updates = salted_lookup_join(state, parents, "label").select(
            "id", "leaders_label"
        )
        current_labels = state.selectExpr("id", "label", "label AS former", "changed")
        return propagate_labels(
            current_labels.unionByName(
                hook_updates.union(jump_updates), allowMissingColumns=True
            )
            .groupBy("id")
            .agg(
                F.expr("min(label) AS label"),
                F.expr("min(former) AS former"),
                F.expr("bool_or(changed) OR min(label) < min(former) AS changed"),
            )
        )

    labels = run_until_converged(
        graph.vertices.selectExpr("id", "id AS label", "id AS former"), run_round
    )
    return graph.describe_groups(
        labels.selectExpr("id", "label AS component"), "component"
    )


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return ``name``, ``component``, ``component_size`` and ``bow_tie`` region per vertex.

    The largest component is the ``core``. Other vertices can reach it (``in``), are reachable from
    it (``out``) or neither (``other``).
    """
    # The highest-degree vertex is almost always in the core. Giving it the minimum label resolves
    # the core in the first pass, which then also yields the bow-tie regions.
    pivot = graph.vertices.agg(F.expr("coalesce(max_by(id, degree), 0)")).first()[0]
    label_expr = f"if(id = {pivot}, {_MIN_LABEL}L, xxhash64(id)) AS label"
    reachability = _propagate_min_labels_bidirectional(
        graph, graph.vertices.selectExpr("id", label_expr)
    )
    components = _refine_strong_components(graph, reachability)

    sizes = components.groupBy("component").agg(
        F.count("*").alias("size"), F.bool_or(F.col("id") == pivot).alias("has_pivot")
    )
    core = sizes.orderBy(F.desc("size"), "component").first()
    if core and not core.has_pivot:
        seed = graph.vertices.filter(F.col("id") == core.component)
        reachability = _propagate_min_labels_bidirectional(
            graph, seed.selectExpr("id", f"{_MIN_LABEL}L AS label")
        )
    from_core = F.col("ancestor") == _MIN_LABEL
    to_core = F.col("descendant") == _MIN_LABEL
    region = (
        F.when(from_core & to_core, "core").when(to_core, "in").when(from_core, "out")
    )
    classified = components.join(reachability, "id", "left").select(
        "id", "component", region.otherwise("other").alias("bow_tie")
    )
    result = graph.describe_groups(classified, "component")
    return result.select("name", "component", "component_size", "bow_tie")


def _propagate_min_labels_bidirectional(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return the minimum upstream (``ancestor``) and downstream (``descendant``) label per id."""
    # Add a reversed copy of the graph with bitwise-complemented ids to run both directions at once.
    combined_graph = replace(
        graph,
        edges=graph.edges.selectExpr("stack(2, src, dst, ~dst, ~src) AS (src, dst)"),
        hubs=[*graph.hubs, *(~hub for hub in graph.hubs)],
    )
    combined_seeds = seeds.selectExpr("explode(array(id, ~id)) AS id", "label")
    return (
        least_labels(combined_graph, combined_seeds)
        .selectExpr("greatest(id, ~id) AS vertex", "id >= 0 AS is_forward", "label")
        .groupBy(F.col("vertex").alias("id"))
        .agg(
            F.expr("min(label) FILTER (WHERE is_forward) AS ancestor"),
            F.expr("min(label) FILTER (WHERE NOT is_forward) AS descendant"),
        )
    )


def _refine_strong_components(graph: Graph, reachability: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for every vertex, starting from the first-pass labels.

    A vertex whose two labels match is strongly connected to that label's source vertex. An edge
    whose endpoints differ in either label is not on any cycle. The remaining subgraph is relabeled;
    because labels are randomly ordered, a chain of components resolves in O(log n) passes.
    """
    resolved_dfs = []
    with WorkTable(reachability.sparkSession) as edge_table:
        subgraph = graph
        while True:
            resolved_dfs.append(
                reachability.filter("ancestor = descendant").select("id", "ancestor")
            )
            unresolved = reachability.filter("ancestor != descendant")
            edges = subgraph.edges
            for endpoint in "src", "dst":
                labels = unresolved.selectExpr(
                    "id", f"struct(ancestor, descendant) AS at_{endpoint}"
                )
                edges = graph.attach(edges, labels, endpoint)
            edges = edges.filter("at_src = at_dst").select("src", "dst")
            subgraph = graph.with_edges(edge_table.store(edges))
            if subgraph.edges.isEmpty():
                break
            # xxhash64 of a single 64-bit value is a bijection, so labels cannot collide.
            seeds = subgraph.edges.selectExpr(
                "src AS id", "xxhash64(src) AS label"
            ).distinct()
            reachability = _propagate_min_labels_bidirectional(subgraph, seeds)

    members = materialize(reduce(DataFrame.union, resolved_dfs))
    component_ids = members.groupBy("ancestor").agg(F.min("id").alias("component"))
    assignments = salted_lookup_join(members, component_ids, "ancestor")
    all_vertices = graph.vertices.join(assignments, "id", "left")
    return materialize(
        all_vertices.selectExpr("id", "coalesce(component, id) AS component")
    )
