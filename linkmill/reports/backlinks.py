"""Backlink and link graph reports. ``links`` are rows of ``operators.links.external_links``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmill.functions.urls import canonical_host, ipv4_subnet
from linkmill.operators.frames import with_position
from linkmill.operators.skew import find_hot_keys, salted_lookup_join
from linkmill.storage.workspace import materialize


def domain_edges(links: DataFrame) -> DataFrame:
    """Return link count, source URL count and first/last seen per source and target domain."""
    return links.groupBy("source_domain", "target_domain").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("source_url").alias("n_urls"),
        F.min("warc_date").alias("first_seen"),
        F.max("warc_date").alias("last_seen"),
    )


def reciprocal_links(links: DataFrame) -> DataFrame:
    """Find domain pairs that link to each other, and when each pair became reciprocal."""
    # Order each pair so that both directions share a grouping key, which avoids a self-join.
    directed_links = links.selectExpr(
        "least(source_domain, target_domain) AS domain_a",
        "greatest(source_domain, target_domain) AS domain_b",
        "source_domain < target_domain AS is_forward",
        "warc_date",
    )
    pairs = directed_links.groupBy("domain_a", "domain_b").agg(
        F.expr("count_if(is_forward) AS links_ab"),
        F.expr("count_if(NOT is_forward) AS links_ba"),
        F.greatest(
            F.expr("min(warc_date) FILTER (WHERE is_forward)"),
            F.expr("min(warc_date) FILTER (WHERE NOT is_forward)"),
        ).alias("mutual_since"),
    )
    return pairs.filter("links_ab > 0 AND links_ba > 0")


def domain_backlinks(links: DataFrame) -> DataFrame:
    """Count backlinks and distinct referring URLs, hosts, domains and IPv4 subnets per domain."""
    referrers = materialize(
        links.groupBy(
            "target_domain", "source_domain", "source_host", "source_url", "ip_address"
        )
        .agg(F.count("*").alias("n_links"), F.count_if("nofollow").alias("n_nofollow"))
        .withColumn("ip_address", ipv4_subnet("ip_address"))
    )
    subnet_counts = referrers.groupBy("target_domain").agg(
        F.count_distinct("ip_address").alias("n_subnets")
    )
    # Each URL has one host and each host one domain, so distinct counts can be rolled up in stages.
    per_host = referrers.groupBy("target_domain", "source_domain", "source_host").agg(
        F.sum("n_links").alias("n_links"),
        F.sum("n_nofollow").alias("n_nofollow"),
        F.count_distinct("source_url").alias("n_urls"),
    )
    per_target = per_host.groupBy("target_domain").agg(
        *(F.sum(name).alias(name) for name in ("n_links", "n_nofollow", "n_urls")),
        F.count("*").alias("n_hosts"),
        F.count_distinct("source_domain").alias("n_domains"),
    )
    return per_target.join(subnet_counts, "target_domain")


def backlink_growth(links: DataFrame) -> DataFrame:
    """Count new and cumulative referring domains per target domain and release.

    A spike in ``n_new`` is typical of a link buying campaign.
    """
    first_seen = links.groupBy("target_domain", "source_domain").agg(
        F.min("release_id").alias("release_id")
    )
    new_counts = first_seen.groupBy("target_domain", "release_id").agg(
        F.count("*").alias("n_new")
    )
    # Each window partition has at most one row per release, so popular domains cause no skew.
    cumulative_window = Window.partitionBy("target_domain").orderBy("release_id")
    return new_counts.withColumn("n_so_far", F.sum("n_new").over(cumulative_window))


class HostGraph(NamedTuple):
    vertices: DataFrame  # id, host
    edges: DataFrame  # source_host, target_host, source_id, target_id, n_links


def host_graph(links: DataFrame) -> HostGraph:
    """Build the graph of canonical hosts, with consecutive zero-based IDs in host name order."""
    host_cols = [
        canonical_host(F.col(name)).alias(name)
        for name in ("source_host", "target_host")
    ]
    host_edges = materialize(
        links.groupBy(*host_cols).agg(F.count("*").alias("n_links"))
    )
    hosts = host_edges.selectExpr(
        "explode(array(source_host, target_host)) AS host"
    ).distinct()
    vertices = with_position(hosts, ["host"], "id").select("id", "host")
    edges = host_edges
    for endpoint in "source", "target":
        join_key = f"{endpoint}_host"
        edges = salted_lookup_join(
            edges,
            vertices.toDF(f"{endpoint}_id", join_key),
            join_key,
            hot=find_hot_keys(host_edges, join_key),
        )
    edges = edges.select(
        "source_host", "target_host", "source_id", "target_id", "n_links"
    )
    return HostGraph(vertices, materialize(edges))
