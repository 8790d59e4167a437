"""Test graph algorithms against brute-force results on a small graph whose hub triggers salting."""

import random
import re
from itertools import combinations, pairwise

import pytest

from linkmill.graph import components, density, ranking, triangles
from linkmill.graph.graph import Graph
from linkmill.queries.warehouse import Warehouse
from linkmill.storage.workspace import WorkTable
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_same_rows


def make_edges() -> list[tuple[str, str]]:
    """Build random edges with a hub and sinks, a clique, linked cycles and a disconnected pair."""
    rng = random.Random(3)
    names = [f"v{i:02d}" for i in range(30)]
    edges = {tuple(rng.sample(names, 2)) for _ in range(50)}
    edges |= {(name, "hub") for name in names[:20]} | {
        ("hub", name) for name in names[15:24]
    }
    edges |= set(combinations(["k1", "k2", "k3", "k4", "v01"], 2))
    edges |= set(pairwise(["v02", "a1", "a2", "a1", "b1", "b2", "b3", "b1", "end"]))
    return sorted(edges | {("Ü", "island")})


EDGES = make_edges()
NAMES = brute_force.vertices(EDGES)


def make_graph(spark, edges) -> Graph:
    return Graph.from_edges(make_df(spark, "source string, target string", edges))


def make_names_df(spark, *names):
    return make_df(spark, "name string", [(name,) for name in names])


@pytest.fixture(scope="module")
def built() -> dict:
    return {}


@pytest.fixture
def stored_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every work table stored during the test."""
    plans, original_store = [], WorkTable.store

    def explain_and_store(table, df, *buckets):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_store(table, df, *buckets)

    monkeypatch.setattr(WorkTable, "store", explain_and_store)
    return plans


def test_materialized_graph_loads_without_reading_crawl(spark, tmp_path):
    edges_df = make_df(
        spark, "source_domain string, target_domain string", [("a", "b")]
    )
    edges_df.write.parquet(f"{tmp_path}/domain_link_graph.parquet")
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).graph().vertices.select("name"), zip("ab")
    )


def test_hits_distinguishes_hubs_and_authorities_with_same_name(spark):
    scores_df = ranking.hubs_and_authorities(
        make_df(spark, "owner string, item string", EDGES), 4
    )
    assert_same_rows(scores_df, brute_force.hits(EDGES, iterations=4))


def test_long_path_is_a_single_connected_component(spark):
    path_edges = list(pairwise(map(str, random.Random(1).sample(range(300), 300))))
    components_df = components.connected_components(make_graph(spark, path_edges))
    assert_same_rows(components_df, brute_force.components(path_edges))


def test_largest_scc_can_exclude_highest_degree_vertex(spark):
    edges = [
        *pairwise("ixyxo"),
        *pairwise("zwz"),
        *((name, "sink") for name in "pqrsti"),
    ]
    components_df = components.strongly_connected_components(make_graph(spark, edges))
    assert_same_rows(components_df, brute_force.strong_components(edges))


def test_core_numbers_iteration_count_is_independent_of_path_length(
    spark, stored_plans
):
    def count_stored_tables(path_length: int) -> int:
        edges = [
            *combinations("abcd", 2),
            *pairwise(["a", *map(str, range(path_length))]),
        ]
        stored_plans.clear()
        core_numbers_df = density.core_numbers(make_graph(spark, edges))
        assert_same_rows(core_numbers_df, brute_force.core_numbers(edges))
        return len(stored_plans)

    assert count_stored_tables(20) == count_stored_tables(4)


@pytest.mark.parametrize(
    "edges", [[], [("a", "b"), ("b", "a")], [("hub", "a"), ("hub", "b")]]
)
def test_core_numbers_without_undirected_cycles(spark, edges):
    assert_same_rows(
        density.core_numbers(make_graph(spark, edges)), brute_force.core_numbers(edges)
    )
