"""Link prediction: suggest the domains that a site is likely to link to next.

Sites are clustered into audiences by their outbound links. Each audience ranks all targets by how
many of its sites link to them, smoothed towards global popularity. A site's suggestions are its
audience's top-ranked targets that it does not link to yet.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.models.clustering import spherical_kmeans
from linkmill.models.training import load_tables, save_tables, write_quality_report
from linkmill.operators.frames import top_per_group, with_position
from linkmill.operators.skew import salted_lookup_join
from linkmill.session import run_concurrently
from linkmill.storage.workspace import materialize

_EDGE_KEY = ["source_domain", "target_domain"]

# Added to a target's score for every inbound edge. An edge from within the audience adds 1 more.
_SMOOTHING = 0.1

# Maximum ranking positions exploded from one row; a site with many links is split across rows.
_STRIDE = 4096


class SuggestionModel(NamedTuple):
    audiences: DataFrame  # source_domain, audience
    rankings: (
        DataFrame  # place, target_domain; contiguous positions per audience, best first
    )


def fit_suggestion_model(edges: DataFrame, n_audiences: int = 8) -> SuggestionModel:
    """Fit on a materialized table of distinct edges. One audience gives the popularity baseline."""
    audiences = spherical_kmeans(
        edges.withColumn("weight", F.lit(1.0)), *_EDGE_KEY, n_audiences
    )
    audiences = audiences.toDF("source_domain", "audience")
    score_exprs = (
        f"count_if(audience = {i}) + {_SMOOTHING} * count(*)"
        for i in range(n_audiences)
    )
    scored = (
        salted_lookup_join(edges, audiences, "source_domain")
        .groupBy("target_domain")
        .agg(F.expr(f"array({', '.join(score_exprs)}) AS scores"))
        .selectExpr("target_domain", "posexplode(scores) AS (audience, score)")
    )
    rankings = with_position(
        scored, ["audience", F.desc("score"), "target_domain"], "place"
    )
    return SuggestionModel(audiences, rankings)


def suggest(model: SuggestionModel, edges: DataFrame, k: int = 10) -> DataFrame:
    """Return each site's top ``k`` new targets: ``source_domain``, ``rank_no``, ``target_domain``.

    A site with ``d`` edges excludes ``d`` targets and itself, so its top ``k`` are always within
    the first ``k + d + 1`` of its ranking. Cost therefore scales with edges rather than all pairs.
    """
    n_targets = model.rankings.filter("audience = 0").count()
    scan_ranges = (
        edges.groupBy("source_domain")
        .count()
        .join(model.audiences, "source_domain")
        .selectExpr("source_domain", "count", f"audience * {n_targets}L AS first")
        .selectExpr("*", f"first + least(count + {k}, {n_targets - 1}) AS last")
        .selectExpr(
            "source_domain",
            "last",
            f"explode(sequence(first, last, {_STRIDE})) AS start",
        )
        .repartition("source_domain", "start")
    )
    range_expr = f"sequence(start, least(start + {_STRIDE - 1}, last))"
    positions = materialize(
        scan_ranges.selectExpr("source_domain", f"explode({range_expr}) AS place")
    )
    candidates = (
        salted_lookup_join(positions, model.rankings, "place")
        .filter("source_domain != target_domain")
        .join(edges, _EDGE_KEY, "left_anti")
    )
    top_k = top_per_group(candidates, ["source_domain"], ["place"], k)
    return top_k.select("source_domain", "rank_no", "target_domain")


def load_suggestion_model(spark: SparkSession, folder: str) -> SuggestionModel:
    """Load the model that ``train_suggestion_model`` saved in ``folder``."""
    return load_tables(SuggestionModel, spark, folder)


def train_suggestion_model(
    links: DataFrame, test_release: str | None, folder: str
) -> DataFrame:
    """Train on all releases except ``test_release``, save the model and return its suggestions.

    The quality report records how many suggested links appear in ``test_release``, both for the
    model and for a baseline that suggests the most-linked domains to every site.
    """
    is_test = (F.col("release_id") == F.lit(test_release)).alias("is_test")
    edges = materialize(links.select(*_EDGE_KEY, is_test).distinct())
    train_edges = edges.filter("NOT is_test").drop("is_test")
    test_edges = edges.filter("is_test")

    def evaluate_model(model: SuggestionModel) -> tuple[DataFrame, int]:
        suggestions = materialize(suggest(model, train_edges))
        return suggestions, suggestions.join(test_edges, _EDGE_KEY).count()

    (suggestions, hits), (_, most_linked_hits) = run_concurrently(
        links.sparkSession,
        [
            lambda: evaluate_model(
                save_tables(fit_suggestion_model(train_edges), folder)
            ),
            lambda: evaluate_model(fit_suggestion_model(train_edges, n_audiences=1)),
        ],
    )
    write_quality_report(
        links.sparkSession, folder, hits=hits, most_linked_hits=most_linked_hits
    )
    return suggestions
