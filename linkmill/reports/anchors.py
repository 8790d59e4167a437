"""Reports on anchor text usage across sources and targets.

``links`` are rows of ``operators.links.external_links``; ``counts`` are rows of
``operators.counts.parse_valid_counts``.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmill.functions.domains import SuffixRules
from linkmill.functions.text import ANCHOR_KINDS, anchor_kind, words
from linkmill.functions.urls import strip_fragment
from linkmill.operators.counts import (
    NO_THRESHOLD,
    filter_above_threshold,
    anchor_of_key,
    total_counts,
)
from linkmill.operators.frames import (
    collect_in_rank_order,
    most_frequent,
    top_per_group,
)
from linkmill.operators.links import (
    records_and_links,
    filter_non_null_anchors,
    filter_non_empty_anchors,
)
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import materialize

SWEEP_THRESHOLDS = (0, 1, 2, 5, 10, 100, 1000)


def anchor_usage(links: DataFrame, threshold: int = NO_THRESHOLD) -> DataFrame:
    """Count links, source hosts and source domains per anchor with over ``threshold`` links."""
    # Each host belongs to one domain, so the per-host rows give both distinct counts.
    per_host = (
        filter_non_null_anchors(links)
        .groupBy("anchor", "source_domain", "source_host")
        .count()
    )
    usage = per_host.groupBy("anchor").agg(
        F.sum("count").alias("n_links"),
        F.count("*").alias("n_hosts"),
        F.count_distinct("source_domain").alias("n_domains"),
    )
    return filter_above_threshold(usage, "n_links", threshold)


def _usage_per_release(links: DataFrame) -> DataFrame:
    return (
        filter_non_empty_anchors(links)
        .groupBy("release_id", "anchor")
        .agg(
            F.count_distinct("source_host").alias("n_hosts"),
            F.count("*").alias("n_links"),
        )
    )


def top_anchors(links: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` non-empty anchors per release, by host count and then link count."""
    order_by = [F.desc("n_hosts"), F.desc("n_links"), "anchor"]
    top_k = top_per_group(_usage_per_release(links), ["release_id"], order_by, k)
    return top_k.select("release_id", "rank_no", "anchor", "n_hosts", "n_links")


def anchor_trends(
    links: DataFrame, releases: Sequence[str], min_hosts: int = 2
) -> DataFrame:
    """Compare each anchor's host count between consecutive entries of ``releases``.

    An anchor is included if it has at least ``min_hosts`` hosts in either release.
    """
    release_map = F.create_map(*map(F.lit, chain.from_iterable(pairwise(releases))))
    next_release = F.try_element_at(
        release_map.cast("map<string,string>"), "release_id"
    )
    # Emit each count for both its own release and the next one to avoid a self-join.
    stacked_counts = (
        _usage_per_release(links)
        .withColumn("next_release", next_release)
        .selectExpr(
            "anchor",
            "stack(2, release_id, 0L, n_hosts, next_release, n_hosts, 0L)"
            " AS (release_id, hosts_before, hosts_now)",
        )
        .filter(F.col("release_id").isin(list(releases[1:])))
    )
    return (
        stacked_counts.groupBy("release_id", "anchor")
        .agg(
            F.sum("hosts_before").alias("hosts_before"),
            F.sum("hosts_now").alias("hosts_now"),
        )
        .filter(F.greatest("hosts_before", "hosts_now") >= min_hosts)
        .withColumn("growth", F.try_divide("hosts_now", "hosts_before"))
    )


def target_anchor_profile(links: DataFrame, k: int = 10) -> DataFrame:
    """Return each target's top ``k`` anchors by referring domain count, with their link share."""
    usage = materialize(
        filter_non_null_anchors(links)
        .groupBy("target_domain", "anchor")
        .agg(
            F.count_distinct("source_domain").alias("n_domains"),
            F.count("*").alias("n_links"),
        )
    )
    totals = usage.groupBy("target_domain").agg(F.sum("n_links").alias("all_links"))
    order_by = [F.desc("n_domains"), F.desc("n_links"), "anchor"]
    return (
        top_per_group(usage, ["target_domain"], order_by, k)
        .join(totals, "target_domain")
        .withColumn("link_share", F.expr("n_links / all_links"))
        .select(
            "target_domain", "rank_no", "anchor", "n_domains", "n_links", "link_share"
        )
    )


def url_anchor_index(links: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` anchors by host count for each target URL, ignoring fragments."""
    url = strip_fragment("target_url").alias("url")
    usage = materialize(
        filter_non_empty_anchors(links).select(url, "anchor", "source_host").distinct()
    )
    url_stats = usage.groupBy("url").agg(
        F.count_distinct("source_host").alias("n_hosts"),
        F.count_distinct("anchor").alias("n_anchors"),
    )
    host_counts = usage.groupBy("url", "anchor").count()
    ranked_anchors = (
        top_per_group(host_counts, ["url"], [F.desc("count"), "anchor"], k)
        .groupBy("url")
        .agg(collect_in_rank_order("anchor").alias("anchors"))
    )
    return url_stats.join(ranked_anchors, "url")


def anchor_words(links: DataFrame) -> DataFrame:
    """Compute ``tf``, the number of source domains using each anchor ``word`` per target domain."""
    tokens = links.select(
        "target_domain", "source_domain", F.explode(words("anchor")).alias("word")
    )
    return tokens.groupBy("target_domain", "word").agg(
        F.count_distinct("source_domain").alias("tf")
    )


def term_weights(links: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` of each word in each domain's inbound anchors."""
    term_freqs = materialize(anchor_words(links))
    n_targets = term_freqs.select("target_domain").distinct().count()
    doc_freqs = term_freqs.groupBy("word").agg(F.count("*").alias("df"))
    weight = F.col("tf") * F.log(n_targets / F.col("df"))
    return salted_lookup_join(term_freqs, doc_freqs, "word").select(
        "target_domain", "word", "tf", "df", weight.alias("weight")
    )


def anchor_type_mix(links: DataFrame) -> DataFrame:
    """Count each domain's inbound anchors by type: empty, URL, brand or keyword."""
    return (
        filter_non_null_anchors(links)
        .withColumn("kind", anchor_kind(F.col("anchor"), F.col("target_domain")))
        .groupBy("target_domain")
        .agg(
            *(F.expr(f"count_if(kind = '{kind}') AS n_{kind}") for kind in ANCHOR_KINDS)
        )
        .withColumn(
            "keyword_share",
            F.expr("n_keyword / (n_empty + n_url + n_brand + n_keyword)"),
        )
    )


def anchor_ambiguity(links: DataFrame, threshold: int = NO_THRESHOLD) -> DataFrame:
    """Measure each anchor's distribution over targets, with one vote per source/target domain pair.

    An anchor with a single target has an ``entropy`` of 0 bits; a generic one has high entropy.
    """
    votes = (
        filter_non_empty_anchors(links)
        .groupBy("anchor", "target_domain")
        .agg(F.count_distinct("source_domain").alias("votes"))
    )
    anchor_stats = votes.groupBy("anchor").agg(
        F.expr("sum(votes) AS n_votes"),
        F.expr("count(*) AS n_targets"),
        most_frequent("target_domain", "votes").alias("top_domain"),
        F.expr("max(votes) / sum(votes) AS top_share"),
        # This form of the entropy formula avoids a second pass to normalize the votes.
        F.expr("log2(sum(votes)) - sum(votes * log2(votes)) / sum(votes) AS entropy"),
    )
    corrected_stats = anchor_stats.withColumn(
        "entropy", F.expr("if(n_targets = 1, 0D, entropy)")
    )
    return filter_above_threshold(corrected_stats, "n_votes", threshold)


def sitewide_anchors(
    pages: DataFrame, rules: SuffixRules, min_host_urls: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Find (target domain, anchor) pairs that appear on at least ``min_share`` of a host's URLs."""
    # Each page also emits a row without a link, so the null-target group counts all of a host's URLs.
    url_counts = materialize(
        records_and_links(pages, rules)
        .groupBy("source_host", "target_domain", "anchor")
        .agg(F.count_distinct("source_url").alias("n_urls"))
        .filter(F.col("n_urls") >= min_host_urls * min_share)
    )
    host_totals = url_counts.filter(
        F.isnull("target_domain") & (F.col("n_urls") >= min_host_urls)
    )
    candidates = salted_lookup_join(
        url_counts.filter("anchor IS NOT NULL"),
        host_totals.selectExpr("source_host", "n_urls AS host_urls"),
        "source_host",
    )
    return candidates.filter(F.col("n_urls") >= F.col("host_urls") * min_share)


def phrase_counts(
    counts: DataFrame, max_words: int = 3, threshold: int = NO_THRESHOLD
) -> DataFrame:
    """Count n-grams of up to ``max_words`` words in anchors, weighted by anchor count."""
    word_windows = (
        total_counts(counts)
        .select("n", words("key").alias("words"))
        .selectExpr("n", "words", "posexplode(words)")
        .select("n", F.slice("words", F.col("pos") + 1, max_words).alias("longest"))
    )
    ngrams = word_windows.selectExpr(
        "*", "explode(sequence(1, size(longest))) AS n_words"
    ).selectExpr(
        "array_join(slice(longest, 1, n_words), ' ') AS phrase", "n_words", "n"
    )
    return filter_above_threshold(
        ngrams.groupBy("phrase", "n_words").agg(F.sum("n").alias("n")), "n", threshold
    )


def threshold_sweep(
    counts: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Report the anchor count and weight retained at each threshold, by links and by hosts."""
    weights = (
        total_counts(counts)
        .groupBy(anchor_of_key("key"))
        .agg(F.sum("n").alias("links"), F.count("*").alias("hosts"))
    )

    def build_metrics(basis: str, threshold: int) -> Column:
        retained_weight_sql = (
            f"coalesce(sum({basis}) FILTER (WHERE {basis} > {threshold:d}), 0)"
        )
        return F.expr(f"""struct(
                '{basis}' AS basis,
                bigint({threshold:d}) AS threshold,
                count_if({basis} > {threshold:d}) AS n_anchors,
                {retained_weight_sql} AS kept_weight,
                try_divide({retained_weight_sql}, sum({basis})) AS kept_share)""")

    metrics = [
        build_metrics(basis, threshold)
        for basis in ("links", "hosts")
        for threshold in thresholds
    ]
    return weights.agg(F.array(*metrics).alias("outcomes")).select(F.inline("outcomes"))
