"""Topic classification and clustering of domains from inbound anchor text."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.models.clustering import spherical_kmeans
from linkmill.models.training import load_tables, save_tables, write_quality_report
from linkmill.operators.frames import (
    collect_bounded,
    collect_in_rank_order,
    create_string_dataframe,
    top_per_group,
)
from linkmill.operators.skew import salted_lookup_join
from linkmill.reports.anchors import anchor_words, term_weights
from linkmill.storage.workspace import materialize

MAX_TOPICS = 1_000


class TopicModel(NamedTuple):
    topics: DataFrame  # topic
    words: DataFrame  # word, evidence; an array with one weight per topic, in sorted topic order


def fit_topic_model(examples: DataFrame) -> TopicModel:
    """Fit complement naive Bayes on materialized rows of ``topic``, ``word`` and ``weight``.

    A word is evidence for a topic when it is rare in all other topics. Unlike standard naive Bayes,
    this is not biased towards the topics with the most training examples.
    """
    totals = collect_bounded(
        examples.groupBy("topic").agg(F.sum("weight")), MAX_TOPICS, "topics"
    )
    smoothed_total = examples.select("word").distinct().count() + sum(
        row[1] for row in totals
    )
    evidence = []
    for topic, total in sorted(totals):
        complement_weight = F.sum(
            F.when(F.col("topic") != topic, F.col("weight")).otherwise(0)
        )
        evidence.append(F.log((smoothed_total - total) / (complement_weight + 1)))
    words = examples.groupBy("word").agg(
        F.array(*evidence).cast("array<double>").alias("evidence")
    )
    return TopicModel(
        create_string_dataframe(
            examples.sparkSession, topic=[row[0] for row in totals]
        ),
        words,
    )


def load_topic_model(spark: SparkSession, folder: str) -> TopicModel:
    """Load the model that ``train_topic_model`` saved in ``folder``."""
    return load_tables(TopicModel, spark, folder)


def predict_topics(model: TopicModel, links: DataFrame) -> DataFrame:
    """Return ``target_domain`` and ``predicted_topic`` for domains with inbound anchor words."""
    return _predict(model, _weighted_words(links))


def train_topic_model(links: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Train on labelled domains outside the holdout set, save the model and classify all domains.

    The quality report records accuracy on the holdout set. If the training set is empty, all
    predictions are null.
    """
    terms = _weighted_words(links)
    labelled = labels.filter("topic IS NOT NULL").withColumnRenamed(
        "domain_name", "target_domain"
    )
    examples = salted_lookup_join(
        terms, labelled.filter("NOT is_holdout"), "target_domain"
    )
    model = save_tables(
        fit_topic_model(materialize(examples.select("topic", "word", "weight"))), folder
    )
    predictions = materialize(_predict(model, terms))
    metrics = predictions.join(
        labelled.filter("is_holdout"), "target_domain"
    ).selectExpr(
        "count(*) AS n_held_out", "avg(int(predicted_topic <=> topic)) AS accuracy"
    )
    write_quality_report(links.sparkSession, folder, **metrics.first().asDict())
    return predictions


def _weighted_words(links: DataFrame) -> DataFrame:
    # Log-scale term frequencies so that the most-linked domains do not dominate their topic.
    return materialize(anchor_words(links).withColumn("weight", F.log1p("tf")))


def _predict(model: TopicModel, terms: DataFrame) -> DataFrame:
    topics = sorted(
        row.topic for row in collect_bounded(model.topics, MAX_TOPICS, "topics")
    )
    scores = [
        F.struct(
            F.expr(f"round(sum(weight * evidence[{i}]), 9)"),
            F.lit(topic).alias("topic"),
        )
        for i, topic in enumerate(topics)
    ]
    best_topic = (
        F.array_max(F.array(*scores))["topic"] if topics else F.lit(None).cast("string")
    )
    by_domain = salted_lookup_join(terms, model.words, "word", "left").groupBy(
        "target_domain"
    )
    return by_domain.agg(best_topic.alias("predicted_topic"))


def cluster_domains(links: DataFrame, summary_path: str, k: int = 8) -> DataFrame:
    """Group domains into ``k`` clusters by the TF-IDF of their inbound anchor text.

    Returns ``target_domain`` and ``cluster_id``, and writes each cluster's ``size`` and
    ``leading_words`` to ``summary_path``. Words unique to one domain cannot relate two domains and
    are ignored; domains with no other words are dropped.
    """
    weights = materialize(term_weights(links).filter("df >= 2 AND weight > 0"))
    clusters = spherical_kmeans(weights, "target_domain", "word", k)
    _summarize_clusters(weights, clusters).write.parquet(summary_path)
    return clusters


def _summarize_clusters(
    weights: DataFrame, clusters: DataFrame, n_words: int = 10
) -> DataFrame:
    norms = weights.groupBy("target_domain").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    centroids = (
        salted_lookup_join(
            weights, clusters.join(norms, "target_domain"), "target_domain"
        )
        .groupBy("cluster_id", "word")
        .agg(F.expr("sum(weight / length) AS weight"))
    )
    top_words = top_per_group(
        centroids, ["cluster_id"], [F.desc("weight"), "word"], n_words
    )
    words = top_words.groupBy("cluster_id").agg(
        collect_in_rank_order("word").alias("leading_words")
    )
    return (
        clusters.groupBy("cluster_id")
        .agg(F.count("*").alias("size"))
        .join(words, "cluster_id")
    )
