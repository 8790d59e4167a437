"""Training jobs. Each saves its model or summary in ``output`` and returns its predictions."""

from pyspark.sql import DataFrame, SparkSession

from linkmill.models import spam, suggestions, topics, url_paths, word_vectors
from linkmill.operators.releases import latest_release_id
from linkmill.queries.warehouse import Warehouse, output_folder


def spam_domain_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a spam model on the link patterns of labelled domains and score every domain."""
    warehouse = Warehouse(spark, data_dir)
    folder = output_folder(spark, output, "spam-model")
    return spam.train_spam_model(
        warehouse.links(), warehouse.table("domain_labels"), folder
    )


def domain_topic_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each domain's topic from its inbound anchor text."""
    warehouse = Warehouse(spark, data_dir)
    folder = output_folder(spark, output, "topic-model")
    return topics.train_topic_model(
        warehouse.links(), warehouse.table("domain_labels"), folder
    )


def domain_anchor_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster domains into eight topics by their inbound anchor words (unsupervised)."""
    summary_table = output_folder(spark, output, "cluster-summary")
    return topics.cluster_domains(Warehouse(spark, data_dir).links(), summary_table)


def link_page_url_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each new URL in the latest release has many external links.

    The model is trained on the earlier releases.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = output_folder(spark, output, "url-model")
    test_release = latest_release_id(warehouse.records())
    return url_paths.train_url_model(warehouse.page_counts(), test_release, folder)


def link_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten domains for each site to link to, training on all but the latest release."""
    warehouse = Warehouse(spark, data_dir)
    folder = output_folder(spark, output, "suggestions")
    test_release = latest_release_id(warehouse.records())
    return suggestions.train_suggestion_model(warehouse.links(), test_release, folder)


def related_anchor_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the ten most similar words for each anchor word, based on their link targets."""
    vector_table = output_folder(spark, output, "word-vectors")
    return word_vectors.related_words(Warehouse(spark, data_dir).links(), vector_table)
