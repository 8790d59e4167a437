"""Predict whether a page has many external links from its URL alone."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.functions.urls import url_path_query
from linkmill.models.training import (
    area_under_roc,
    load_tables,
    save_tables,
    write_quality_report,
)
from linkmill.operators.links import DEFAULT_LINK_PAGE_RULE
from linkmill.operators.skew import salted_lookup_join
from linkmill.storage.workspace import materialize

# Pseudocount, in pages, that smooths each token's positive rate towards the overall rate.
_PRIOR_PAGES = 30


class UrlModel(NamedTuple):
    prior: DataFrame  # log_odds; one row
    tokens: DataFrame  # token, weight; the change in log odds


def path_tokens(url_col: str) -> Column:
    """Tokenize a URL's path and query into words, an outline pattern and a link page keyword flag.

    The outline of ``/blog/post-12.html`` is ``/a/a-0.a``.
    """
    path = F.lower(url_path_query(url_col))
    outline = F.regexp_replace(F.regexp_replace(path, r"\p{L}+", "a"), "[0-9]+", "0")
    derived_tokens = F.array(
        F.concat(F.lit("outline:"), outline),
        F.concat(
            F.lit("keyword:"),
            DEFAULT_LINK_PAGE_RULE.has_keyword(url_col).cast("string"),
        ),
    )
    return F.array_union(
        F.regexp_extract_all(path, F.lit(r"\p{L}+"), 0), derived_tokens
    )


def fit_url_model(examples: DataFrame) -> UrlModel:
    """Fit naive Bayes on materialized rows of ``source_url`` and ``has_many_links``."""
    prior = examples.selectExpr(
        "(count_if(has_many_links) + 1) / (count(*) + 2) AS share"
    )
    positive_rate = prior.first().share
    positive = F.count_if("has_many_links") / positive_rate + _PRIOR_PAGES
    negative = F.count_if(~F.col("has_many_links")) / (1 - positive_rate) + _PRIOR_PAGES
    # Decimal sums are order-independent, so identical paths always get identical scores.
    weight = F.log(positive / negative).cast("decimal(12, 8)").alias("weight")
    tokens = examples.withColumn("token", F.explode(path_tokens("source_url")))
    log_odds = prior.selectExpr("ln(share / (1 - share)) AS log_odds")
    return UrlModel(log_odds, tokens.groupBy("token").agg(weight))


def load_url_model(spark: SparkSession, folder: str) -> UrlModel:
    """Load the model that ``train_url_model`` saved in ``folder``."""
    return load_tables(UrlModel, spark, folder)


def score_urls(
    model: UrlModel, df: DataFrame, url_col: str = "source_url"
) -> DataFrame:
    """Add ``score``, the estimated probability that each URL's page has many external links."""
    # Paths repeat across sites, so score each distinct token set once. Tokens never contain "#".
    tokenized = materialize(
        df.withColumn("tokens", F.concat_ws("#", path_tokens(url_col)))
    )
    tokens = (
        tokenized.select("tokens")
        .distinct()
        .selectExpr("*", "explode(split(tokens, '#'))")
    )
    log_odds = F.expr("double(nvl(sum(weight), 0))") + model.prior.first().log_odds
    scores = (
        salted_lookup_join(
            materialize(tokens.toDF("tokens", "token")), model.tokens, "token", "left"
        )
        .groupBy("tokens")
        .agg((1 / (1 + F.exp(-log_odds))).alias("score"))
    )
    return salted_lookup_join(tokenized, scores, "tokens").select(*df.columns, "score")


def train_url_model(
    page_counts: DataFrame,
    test_release: str | None,
    folder: str,
    min_external: int = DEFAULT_LINK_PAGE_RULE.min_external,
) -> DataFrame:
    """Train on all releases except ``test_release``, save the model and score unseen test URLs.

    ``page_counts`` is the output of ``operators.links.page_link_counts``. The quality report records
    the area under the ROC curve on the scored pages, for both the model and the keyword rule.
    """
    fetches = materialize(
        page_counts.select(
            "record_id",
            "source_url",
            "has_keyword",
            (F.col("n_external") >= min_external).alias("has_many_links"),
            (F.col("release_id") == F.lit(test_release)).alias("is_test"),
        ).distinct()
    )
    train_pages = fetches.filter("NOT is_test")
    model = save_tables(fit_url_model(train_pages), folder)

    train_urls = train_pages.select("source_url").distinct()
    unseen_pages = salted_lookup_join(
        fetches.filter("is_test"), train_urls, "source_url", "left_anti"
    )
    columns = ["record_id", "source_url", "has_keyword", "has_many_links"]
    scored = materialize(score_urls(model, unseen_pages.select(*columns)))
    write_quality_report(
        page_counts.sparkSession,
        folder,
        n_pages=scored.count(),
        area_under_roc=area_under_roc(scored, "score", "has_many_links"),
        keyword_area_under_roc=area_under_roc(scored, "has_keyword", "has_many_links"),
    )
    return scored
