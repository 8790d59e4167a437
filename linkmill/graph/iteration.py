"""Helpers for running iterative algorithms for a fixed number of iterations or to convergence."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.graph.graph import Graph
from linkmill.storage.workspace import WorkTable

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_JOB = 5


def chain_steps(step: Step, n_steps: int = STEPS_PER_JOB) -> Step:
    """Chain ``step`` ``n_steps`` times in one query plan. It must read its input only once."""

    def chained_step(state: DataFrame) -> DataFrame:
        for _ in range(n_steps):
            state = step(state)
        return state

    return chained_step


def run_iterations(state: DataFrame, step: Step, n_steps: int) -> DataFrame:
    """Apply ``step`` exactly ``n_steps`` times and return the materialized state."""
    table = WorkTable(state.sparkSession)
    for remaining in range(n_steps, 0, -STEPS_PER_JOB):
        state = table.store(chain_steps(step, min(remaining, STEPS_PER_JOB))(state))
    return state


def run_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply and materialize ``step`` until no row is flagged ``changed``, with no iteration cap."""
    table = WorkTable(state.sparkSession)
    state = state.withColumn("changed", F.lit(True))
    while True:
        state = table.store(step(state))
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def min_label_step(graph: Graph, kept: Sequence[str] = ()) -> Step:
    """Build a step that sets each vertex's ``label`` to the minimum of its own and incoming labels.

    ``graph`` must have the self-loops added by ``Graph.with_loops``. ``kept`` lists additional
    state columns to preserve. Only vertices flagged ``changed`` propagate their label. These steps
    can be chained, but each scans all edges; prefer the ``graph.frontier`` module for algorithms
    that may need many iterations.
    """
    message = ["label", "if(src = dst, label, NULL) AS own"]
    message += [f"if(src = dst, {name}, NULL) AS {name}" for name in kept]
    agg_exprs = [F.expr(f"min({name}) AS {name}") for name in ("label", *kept)]
    agg_exprs.append(F.expr("min(label) IS DISTINCT FROM min(own) AS changed"))

    def step(state: DataFrame) -> DataFrame:
        return (
            graph.send(state, *message, when="changed OR src = dst")
            .groupBy("id")
            .agg(*agg_exprs)
        )

    return step
