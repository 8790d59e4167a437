"""A materialized graph with integer vertex ids."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from linkmill.functions.literals import sql_in
from linkmill.operators.frames import with_sort_key
from linkmill.operators.skew import find_hot_keys, salted_lookup_join
from linkmill.session import shuffle_partitions
from linkmill.storage.workspace import WorkTable, materialize

# Maximum number of vertices per task whose state a shuffle hash join may hold in memory.
MAX_HASHED_VERTICES = 2_000_000


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` (``id``, ``name``, ``degree``) and ``edges`` (``src``, ``dst``, ...).

    Ids are non-negative and ordered by name, so the smallest id corresponds to the smallest name.
    ``hubs`` are the few high-degree vertices whose edges are salted across all tasks in joins.
    """

    vertices: DataFrame
    edges: DataFrame
    hubs: Sequence[int]
    n_vertices: int

    @classmethod
    def from_edges(cls, named_edges: DataFrame) -> "Graph":
        """Build a graph from ``source`` and ``target`` columns, plus any edge attributes.

        Input edges must be distinct and contain no self-loops.
        """
        with WorkTable(named_edges.sparkSession) as work_table:
            edges = work_table.store(named_edges)
            endpoints = edges.selectExpr("explode(array(source, target)) AS name")
            degrees = endpoints.groupBy("name").agg(F.count("*").alias("degree"))
            vertices = materialize(with_sort_key(degrees, ["name"], "id"))
            hub_names = find_hot_keys(endpoints, "name")
            hubs = (
                vertices.filter(sql_in("name", hub_names)).collect()
                if hub_names
                else []
            )
            for name_col, id_col in ("source", "src"), ("target", "dst"):
                id_lookup = vertices.selectExpr(
                    f"name AS {name_col}", f"id AS {id_col}"
                )
                edges = salted_lookup_join(
                    edges, id_lookup, name_col, hot=hub_names
                ).drop(name_col)
            return cls(
                vertices, materialize(edges), [hub.id for hub in hubs], vertices.count()
            )

    def with_edges(self, edges: DataFrame) -> "Graph":
        return replace(self, edges=edges)

    def reversed(self) -> "Graph":
        return self.with_edges(self.edges.selectExpr("dst AS src", "src AS dst"))

    def undirected(self) -> "Graph":
        """Return the graph with exactly one edge in each direction between any two neighbours."""
        symmetric_edges = self.edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        return self.with_edges(materialize(symmetric_edges.distinct()))

    def with_loops(self) -> "Graph":
        """Return the graph with self-loops added, so each vertex also receives its own state."""
        self_loops = self.vertices.selectExpr("id AS src", "id AS dst")
        return self.with_edges(self.edges.select("src", "dst").union(self_loops))

    def out_degrees(self) -> DataFrame:
        """Return ``id`` and ``out_degree`` for vertices that have outgoing edges."""
        return self.edges.groupBy("src").count().toDF("id", "out_degree")

    def attach(
        self, df: DataFrame, state: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join vertex ``state`` to ``df`` on the vertex id in column ``join_key``."""
        vertex_state = state.withColumnRenamed("id", join_key)
        vertices_per_task = self.n_vertices / shuffle_partitions(state.sparkSession)
        is_narrow = all(
            isinstance(f.dataType, NumericType | BooleanType) for f in state.schema
        )
        # A shuffle hash join avoids sorting the edges, but its hash table cannot spill to disk.
        if is_narrow and vertices_per_task <= MAX_HASHED_VERTICES:
            vertex_state = vertex_state.hint("shuffle_hash")
        return salted_lookup_join(df, vertex_state, join_key, how, hot=self.hubs)

    def send(
        self, state: DataFrame, *message_exprs: str, when: str = "true"
    ) -> DataFrame:
        """Emit one message per edge whose source has ``state``, with the destination as ``id``.

        ``message_exprs`` and the ``when`` filter are SQL expressions over state and edge columns.
        """
        return (
            self.attach(self.edges, state, "src")
            .filter(when)
            .selectExpr("dst AS id", *message_exprs)
        )

    def ids_of(self, names: DataFrame) -> DataFrame:
        """Look up vertex ids for a single-column DataFrame of names, ignoring unknown names."""
        return self.vertices.join(names.toDF("name"), "name", "left_semi").select("id")

    def named(self, state: DataFrame) -> DataFrame:
        """Return every vertex's ``name`` and its ``state`` columns, which are null if missing."""
        return self.vertices.select("id", "name").join(state, "id", "left").drop("id")

    def describe_groups(self, state: DataFrame, label: str) -> DataFrame:
        """Resolve the vertex ids in ``id`` and column ``label`` to names; add ``<label>_size``."""
        sizes = (
            state.groupBy(F.col(label).alias("id")).count().join(self.vertices, "id")
        )
        groups = sizes.selectExpr(
            f"id AS {label}", "name AS group_name", f"count AS {label}_size"
        )
        enriched = salted_lookup_join(state, groups, label).drop(label)
        return self.named(enriched.withColumnRenamed("group_name", label))


def domain_graph(links: DataFrame) -> Graph:
    """Build the registered-domain graph. Edges are ``followed`` unless all links are nofollow."""
    domain_links = links.selectExpr(
        "source_domain AS source", "target_domain AS target", "nofollow"
    )
    followed = F.expr("bool_or(NOT nofollow) AS followed")
    return Graph.from_edges(domain_links.groupBy("source", "target").agg(followed))
