"""The domain link graph and the per-domain metrics derived from it."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.graph import components, density, distance, ranking, triangles
from linkmill.graph.graph import Graph, domain_graph
from linkmill.queries.warehouse import Warehouse, output_folder
from linkmill.reports import backlinks
from linkmill.storage.files import join
from linkmill.storage.workspace import write_table


def _with_domain_name(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("name", "domain_name")


def domain_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges between registered domains to a table."""
    edges = backlinks.domain_edges(Warehouse(spark, data_dir).links())
    return write_table(edges, output_folder(spark, output, "domain-graph"))


def host_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the host graph as ``vertices`` and ``edges`` tables for use with graph tools."""
    graph = backlinks.host_graph(Warehouse(spark, data_dir).links())
    folder = output_folder(spark, output, "host-graph")
    graph.vertices.write.parquet(join(folder, "vertices"))
    graph.edges.select("source_id", "target_id", "n_links").write.parquet(
        join(folder, "edges")
    )
    return graph.edges


def domain_backlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each domain's backlinks by referring pages, hosts, domains and network blocks."""
    return backlinks.domain_backlinks(Warehouse(spark, data_dir).links())


def backlink_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's new referring domains per release."""
    return backlinks.backlink_growth(Warehouse(spark, data_dir).links())


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of domains that link to each other, a sign of link exchanges."""
    return backlinks.reciprocal_links(Warehouse(spark, data_dir).links())


def domain_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's link authority with PageRank."""
    return _with_domain_name(ranking.pagerank(Warehouse(spark, data_dir).graph()))


def domain_trustrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TrustRank by propagating trust from curated seed domains along followed links."""
    warehouse = Warehouse(spark, data_dir)
    graph = domain_graph(warehouse.links())
    followed = graph.with_edges(graph.edges.filter("followed"))
    return ranking.trustrank(followed, warehouse.trusted_domains()).toDF(
        "domain_name", "trust"
    )


def trusted_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's distance in hops from the nearest trusted domain."""
    warehouse = Warehouse(spark, data_dir)
    distances = distance.distance_from(warehouse.graph(), warehouse.trusted_domains())
    return distances.toDF("domain_name", "hops", "nearest_trusted")


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's harmonic centrality, which is more robust to link farms than counts."""
    estimates = distance.harmonic_centrality(Warehouse(spark, data_dir).graph())
    return estimates.toDF("domain_name", "est_centrality")


def domain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, which reveal domain networks isolated from the rest of the web."""
    return _with_domain_name(
        components.connected_components(Warehouse(spark, data_dir).graph())
    )


def domain_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and each domain's region in the web's bow-tie model."""
    return _with_domain_name(
        components.strongly_connected_components(Warehouse(spark, data_dir).graph())
    )


def domain_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles to measure local clustering around each domain."""
    return _with_domain_name(triangles.triangles(Warehouse(spark, data_dir).graph()))


def domain_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's k-core number."""
    return _with_domain_name(density.core_numbers(Warehouse(spark, data_dir).graph()))


def domain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of reciprocally linked domains to find link rings and link farms."""
    domain_pairs = reciprocal_links(spark, data_dir)
    graph = Graph.from_edges(
        domain_pairs.selectExpr("domain_a AS source", "domain_b AS target")
    )
    return _with_domain_name(density.communities(graph))
