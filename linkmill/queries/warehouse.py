"""Input tables and derived DataFrames shared by most queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkmill.functions.domains import SuffixRules
from linkmill.graph.graph import Graph, domain_graph
from linkmill.operators.counts import parse_valid_counts
from linkmill.operators.links import (
    external_links,
    link_pages,
    page_link_counts,
    records_and_links,
)
from linkmill.operators.records import pages
from linkmill.sources.suffixes import suffix_rules
from linkmill.sources.tables import read_table
from linkmill.storage.files import Files, join
from linkmill.storage.workspace import new_output_path

# Built-in queries that apply a threshold keep counts strictly greater than this value.
THRESHOLD = 5


@dataclass(frozen=True)
class Warehouse:
    """Accessor for the tables in ``data_dir``; see ``sources.tables`` for their schemas."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def rules(self) -> SuffixRules:
        return suffix_rules(self.table("suffix_rules"))

    def records(self) -> DataFrame:
        return self.table("wat_records")

    def pages(self) -> DataFrame:
        return pages(self.records())

    def links(self) -> DataFrame:
        return external_links(self.pages(), self.rules())

    def pages_and_links(self) -> DataFrame:
        return records_and_links(self.pages(), self.rules())

    def link_pages(self) -> DataFrame:
        return link_pages(self.pages(), self.rules())

    def page_counts(self) -> DataFrame:
        return page_link_counts(self.pages(), self.rules())

    def counts(self, table_name: str) -> DataFrame:
        return parse_valid_counts(self.table(table_name))

    def graph(self) -> Graph:
        """Load the domain graph from ``domain_link_graph`` if present, else build it from links."""
        graph_path = join(self.data_dir, "domain_link_graph.parquet")
        if Files(self.spark, graph_path).exists(graph_path):
            edges = self.spark.read.parquet(graph_path).select(
                "source_domain", "target_domain"
            )
            return Graph.from_edges(edges.toDF("source", "target"))
        return domain_graph(self.links())

    def trusted_domains(self) -> DataFrame:
        return self.table("domain_labels").filter("is_trusted").select("domain_name")


def output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if set, otherwise a new path on the cluster's shared storage."""
    return output or new_output_path(spark, label)
