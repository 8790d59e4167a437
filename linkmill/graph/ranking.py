"""Link analysis algorithms: PageRank, TrustRank and HITS."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.graph.graph import Graph
from linkmill.graph.iteration import run_iterations
from linkmill.operators import skew
from linkmill.storage.workspace import WorkTable, materialize

# Virtual vertex whose score is the probability mass that teleports in the next iteration.
_RESTART_VERTEX_ID = -1

# Unnormalized HITS scores grow by at most a factor of the edge count per iteration, so a few
# iterations cannot overflow.
_HITS_ITERATIONS_PER_JOB = 3


def pagerank(graph: Graph, damping: float = 0.85, iterations: int = 20) -> DataFrame:
    """Return each vertex's ``name`` and PageRank ``score``. Scores are positive and sum to 1."""
    return _personalized_pagerank(
        graph, graph.vertices.select("id"), damping, iterations
    )


def trustrank(
    graph: Graph, trusted: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute personalized PageRank with the ``trusted`` vertex names as the seed set.

    Vertices unreachable from the seed set score 0. If the seed set is empty, all scores are 0.
    """
    return _personalized_pagerank(
        graph, materialize(graph.ids_of(trusted)), damping, iterations
    )


def _personalized_pagerank(
    graph: Graph, seeds: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Run power iteration, distributing teleport and dangling mass uniformly over ``seeds``.

    Summing the scores of dangling vertices would cost one Spark job per iteration. Instead, any
    mass sent to a dangling vertex is also sent to the restart vertex, so that the sum is already
    available when it is needed.
    """
    spark = seeds.sparkSession
    degrees = materialize(graph.out_degrees())
    seed_degrees = seeds.join(degrees, "id", "left")
    n_seeds, n_non_dangling = seed_degrees.selectExpr(
        "count(*)", "count(out_degree)"
    ).first()
    if not n_seeds:
        return graph.vertices.selectExpr("name", "0D AS score")

    links = graph.attach(graph.edges, degrees, "src")
    links = links.selectExpr("src", "dst", f"{damping!r}D / out_degree AS weight")
    transitions = materialize(
        links.union(seeds.selectExpr(f"{_RESTART_VERTEX_ID}L", "id", f"1D / {n_seeds}"))
    )
    restart_edges = (
        graph.attach(transitions, degrees, "dst", "left_anti")
        .union(spark.sql(f"SELECT {_RESTART_VERTEX_ID}L, {_RESTART_VERTEX_ID}L, 0D"))
        .groupBy("src")
        .agg(
            F.expr(f"{_RESTART_VERTEX_ID}L AS dst"),
            F.expr(f"{damping!r}D * sum(weight) AS weight"),
        )
    )
    hubs = (
        [*graph.hubs, _RESTART_VERTEX_ID] if n_seeds > skew.MIN_HOT_ROWS else graph.hubs
    )
    transition_graph = replace(
        graph, edges=transitions.union(materialize(restart_edges)), hubs=hubs
    )
    score = F.expr(
        f"sum(share) + if(id = {_RESTART_VERTEX_ID}, {1 - damping!r}D, 0D) AS score"
    )

    def step(scores: DataFrame) -> DataFrame:
        return (
            transition_graph.send(scores, "score * weight AS share")
            .groupBy("id")
            .agg(score)
        )

    restart_mass = 1 - damping * n_non_dangling / n_seeds
    initial_scores = seeds.selectExpr("id", f"1D / {n_seeds} AS score").union(
        spark.sql(f"SELECT {_RESTART_VERTEX_ID}L, {restart_mass!r}D")
    )
    return graph.named(run_iterations(initial_scores, step, iterations)).fillna(0.0)


def hubs_and_authorities(listings: DataFrame, iterations: int = 10) -> DataFrame:
    """Run HITS on the bipartite graph given by distinct (``owner``, ``item``) rows.

    Returns ``kind`` (``hub`` or ``authority``), ``node`` and ``score``. Scores sum to 1 per kind.
    """
    graph = Graph.from_edges(
        listings.selectExpr(
            "'hub:' || owner AS source", "'authority:' || item AS target"
        )
    )
    score_sum = F.expr("sum(score) AS score")

    def propagate(link_graph: Graph, scores: DataFrame) -> DataFrame:
        return link_graph.send(scores, "score").groupBy("id").agg(score_sum)

    def normalize(scores: DataFrame) -> DataFrame:
        return scores.withColumn(
            "score", F.col("score") / (scores.agg(score_sum).first().score or 1.0)
        )

    # Scaling commutes with summation, so only materialized results need to be normalized.
    table = WorkTable(listings.sparkSession)
    reversed_graph = graph.reversed()
    hubs = graph.vertices.selectExpr("id", "1D AS score")
    for remaining in reversed(range(iterations)):
        authorities = propagate(graph, hubs)
        if remaining % _HITS_ITERATIONS_PER_JOB == 0:
            authorities = normalize(table.store(authorities))
        hubs = propagate(reversed_graph, authorities)
    return graph.named(normalize(materialize(hubs)).union(authorities)).selectExpr(
        "substring_index(name, ':', 1) AS kind",
        "substr(name, instr(name, ':') + 1) AS node",
        "score",
    )
