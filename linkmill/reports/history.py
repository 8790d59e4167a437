"""Reports on fetch history: link churn, broken links and redirect resolution.

``pages`` are rows of ``operators.records.pages``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.functions.domains import SuffixRules
from linkmill.functions.text import normalize_anchor
from linkmill.functions.urls import is_valid_url
from linkmill.operators.fetches import FETCH_ORDER, latest_fetch
from linkmill.operators.frames import with_position
from linkmill.operators.links import (
    DEFAULT_LINK_PAGE_RULE,
    LinkPageRule,
    mark_link_pages,
    with_external_links,
)
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import WorkTable, materialize


def link_churn(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return the external links gained or lost between consecutive successful fetches of a URL."""
    fetches = (
        with_external_links(pages.filter("http_status = 200"), rules)
        .select(
            "source_url",
            *FETCH_ORDER,
            F.array_distinct("external.url").alias("targets"),
        )
        .distinct()
    )
    # Emulate ``lag`` with a global row number and a self-join on adjacent rows, to avoid
    # shuffling all fetches of a hot URL to a single task.
    numbered = with_position(fetches, ["source_url", *FETCH_ORDER], "position")
    previous = numbered.selectExpr(
        "source_url", "position + 1 AS position", "targets AS before"
    )
    changes = numbered.join(previous, ["source_url", "position"]).selectExpr(
        "*",
        "stack(2, 'gained', array_except(targets, before), 'lost', array_except(before, targets))"
        " AS (change_kind, changed)",
    )
    return changes.selectExpr(
        "record_id",
        "explode(changed) AS target_url",
        "source_url",
        "warc_date",
        "change_kind",
    )


def broken_links(
    pages: DataFrame,
    rules: SuffixRules,
    link_page_rule: LinkPageRule = DEFAULT_LINK_PAGE_RULE,
) -> DataFrame:
    """Find links on current link pages whose target's latest fetch has an HTTP status >= 400."""
    fetches = mark_link_pages(pages, rules, link_page_rule).withColumn(
        "targets", F.when(F.col("is_link_page"), F.array_distinct("external.url"))
    )
    latest_fetches = materialize(
        latest_fetch(fetches, ["http_status", "targets"]).filter(
            "http_status >= 400 OR targets IS NOT NULL"
        )
    )
    outlinks = latest_fetches.selectExpr("source_url", "explode(targets) AS target_url")
    broken_targets = latest_fetches.filter("http_status >= 400").selectExpr(
        "source_url AS target_url", "http_status", "warc_date AS checked_at"
    )
    return salted_lookup_join(outlinks, broken_targets, "target_url").select(
        "source_url", "target_url", "http_status", "checked_at"
    )


def resolve_redirects(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return the final URL and inbound link count of each URL whose latest fetch is a redirect."""
    fetches = _fetches_with(pages, rules, F.col("external.url").alias("targets"))
    link_counts = fetches.selectExpr("explode(targets) AS url").groupBy("url").count()
    chains_with_counts = _redirect_chains(fetches).join(
        link_counts.toDF("url", "n_links"), "url", "left"
    )
    return chains_with_counts.fillna(0, ["n_links"])


def inherited_anchors(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Count links and hosts for each anchor that a ``final_url`` inherits through redirects."""
    fetches = _fetches_with(pages, rules, F.col("source_host"), F.col("external"))
    final_urls = (
        _redirect_chains(fetches).filter("NOT is_loop").select("url", "final_url")
    )
    anchor_counts = materialize(
        fetches.select("source_host", F.inline("external"))
        .filter("text IS NOT NULL")
        .groupBy("url", "source_host", normalize_anchor("text").alias("anchor"))
        .count()
    )
    return (
        salted_lookup_join(anchor_counts, final_urls, "url")
        .groupBy("final_url", "anchor")
        .agg(
            F.sum("count").alias("n_links"),
            F.count_distinct("source_host").alias("n_hosts"),
        )
    )


def _fetches_with(pages: DataFrame, rules: SuffixRules, *columns: Column) -> DataFrame:
    """Materialize each fetch with ``columns`` and its redirect ``location``, if any."""
    is_redirect = F.col("http_status").between(300, 399) & is_valid_url("location")
    location = F.when(is_redirect, F.col("location")).alias("location")
    fetches = with_external_links(pages, rules)
    return materialize(fetches.select("source_url", *FETCH_ORDER, location, *columns))


def _redirect_chains(fetches: DataFrame) -> DataFrame:
    redirects = latest_fetch(fetches, ["location"]).filter("location IS NOT NULL")
    return follow_chains(redirects.selectExpr("source_url AS url", "location"))


def follow_chains(redirects: DataFrame) -> DataFrame:
    """Resolve redirects (one ``location`` per ``url``) to ``final_url``, ``hops`` and ``is_loop``.

    Uses pointer jumping: each iteration doubles the hops covered by a row, so the iteration count
    is logarithmic in the chain length. While an acyclic chain is unresolved, each iteration
    resolves at least one row. Once an iteration resolves none, all remaining rows lead to a cycle.
    """
    work_table = WorkTable(redirects.sparkSession)
    chains = work_table.store(
        redirects.selectExpr("url", "location", "1L AS hops", "true AS is_open")
    )
    prev_n_unresolved = None
    while (n_unresolved := chains.filter("is_open").count()) not in (
        0,
        prev_n_unresolved,
    ):
        prev_n_unresolved = n_unresolved
        next_hops = chains.selectExpr(
            "url AS location", "struct(location, hops, is_open) AS onward"
        )
        updated_chains = salted_lookup_join(
            chains.filter("is_open"), next_hops, "location", "left"
        ).selectExpr(
            "url",
            "coalesce(onward.location, location) AS location",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.is_open, false) AS is_open",
        )
        chains = work_table.store(
            updated_chains.unionByName(chains.filter("NOT is_open"))
        )
    return chains.selectExpr(
        "url",
        "if(is_open, NULL, location) AS final_url",
        "int(if(is_open, NULL, hops)) AS hops",
        "is_open AS is_loop",
    )
