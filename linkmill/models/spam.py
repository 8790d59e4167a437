"""Spam classification of domains from link graph and anchor text features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmill.functions.text import ANCHOR_KINDS, anchor_kind, words
from linkmill.models.training import (
    area_under_roc,
    fit_binary_classifier,
    repartition_deterministically,
    positive_probability,
    save_model,
    write_quality_report,
)
from linkmill.storage.workspace import materialize

# Per-link features. They are averaged per edge first, so that every neighbour has equal weight.
_LINK_FEATURES = {
    **{kind: f"int(kind <=> '{kind}')" for kind in ANCHOR_KINDS},
    "nofollow": "int(nofollow)",
    "words": "n_words",
}
_EDGE_FEATURES = (*_LINK_FEATURES, "links")

# Per-domain aggregates over one row per neighbour, holding the inbound and outbound edges.
_FEATURES = {
    "n_in": "count(inward)",
    "n_out": "count(outward)",
    "n_mutual": "count_if(inward IS NOT NULL AND outward IS NOT NULL)",
    "mutual_share": "avg(int(inward IS NOT NULL AND outward IS NOT NULL))",
    **{f"in_{feature}": f"avg(inward.{feature})" for feature in _EDGE_FEATURES},
    **{f"out_{feature}": f"avg(outward.{feature})" for feature in _EDGE_FEATURES},
}


def domain_features(links: DataFrame) -> DataFrame:
    """Compute one row of numeric features per source or target domain of an external link."""
    link_features = links.withColumns(
        {
            "kind": anchor_kind(F.col("anchor"), F.col("target_domain")),
            "n_words": F.array_size(words("anchor")),
        }
    )
    edge_features = F.struct(
        *(F.expr(f"avg({sql}) AS {name}") for name, sql in _LINK_FEATURES.items()),
        F.expr("ln(count(*)) AS links"),
    )
    edges = link_features.groupBy("source_domain", "target_domain").agg(
        edge_features.alias("edge")
    )
    neighbours = (
        edges.selectExpr(
            "stack(2, target_domain, source_domain, edge, NULL,"
            " source_domain, target_domain, NULL, edge)"
            " AS (domain_name, neighbour, inward, outward)"
        )
        .groupBy("domain_name", "neighbour")
        .agg(F.max("inward").alias("inward"), F.max("outward").alias("outward"))
    )
    # Casting to float hides rounding differences from summation order, keeping trees reproducible.
    return neighbours.groupBy("domain_name").agg(
        *(
            F.expr(f"float(coalesce({sql}, -1)) AS {name}")
            for name, sql in _FEATURES.items()
        )
    )


def score_spam(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return ``domain_name`` and a ``spam_score`` in [0, 1] for each ``domain_features`` row."""
    return model.transform(features).select(
        "domain_name", positive_probability().alias("spam_score")
    )


def train_spam_model(links: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Train on labelled domains outside the holdout set, save the model and score every domain.

    The quality report records the area under the ROC curve on the holdout set.
    """
    features = materialize(domain_features(links))
    labelled = labels.filter("is_spam IS NOT NULL")
    train_labels = labelled.filter("NOT is_holdout").selectExpr(
        "domain_name", "double(is_spam) AS label"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            RandomForestClassifier(
                numTrees=60, maxDepth=6, minInstancesPerNode=3, seed=1
            ),
        ]
    )
    examples = repartition_deterministically(
        materialize(features.join(train_labels, "domain_name")), "domain_name"
    )
    model = fit_binary_classifier(
        pipeline, examples, blank=dict.fromkeys(_FEATURES, F.lit(0.0))
    )
    save_model(model, folder)

    scores = materialize(score_spam(model, features))
    holdout = scores.join(labelled.filter("is_holdout"), "domain_name")
    write_quality_report(
        links.sparkSession,
        folder,
        n_held_out=holdout.count(),
        area_under_roc=area_under_roc(holdout, "spam_score", "is_spam"),
    )
    return scores
