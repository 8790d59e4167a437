"""Shared utilities for reproducible model training, evaluation and persistence."""

import json
from typing import TypeVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmill.storage.files import Files, join
from linkmill.storage.workspace import write_table

Tables = TypeVar("Tables", bound=tuple)

_EXAMPLES_PER_TASK = 200_000


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Partition and sort a materialized DataFrame by key, so seeded training is reproducible."""
    n_partitions = df.count() // _EXAMPLES_PER_TASK + 2
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def fit_binary_classifier(
    pipeline: Pipeline, examples: DataFrame, blank: dict[str, Column]
) -> PipelineModel:
    """Fit ``pipeline`` on ``examples`` with a ``label`` of 0 or 1.

    If either class is missing, fit on one placeholder example per class instead, using the feature
    values in ``blank``, so that the model gives every row the same score.
    """
    if examples.select("label").distinct().count() < 2:
        classes = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label"
        )
        examples = classes.withColumns(blank)
    return pipeline.fit(examples)


def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing."""
    score_counts = df.groupBy(
        F.col(score_col).cast("double").alias("score"),
        F.col(label_col).cast("double").alias("label"),
    ).count()
    if df.select(label_col).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    return evaluator.evaluate(score_counts)


def save_model(model: PipelineModel, folder: str) -> None:
    model.save(join(folder, "model"))


def load_model(folder: str) -> PipelineModel:
    """Load the model that a training job saved in ``folder``."""
    return PipelineModel.load(join(folder, "model"))


def save_tables(model: Tables, folder: str) -> Tables:
    """Save a model that is a named tuple of DataFrames and return it backed by the saved tables."""
    tables = model._asdict().items()
    return type(model)(
        *(write_table(df, join(folder, "model", name)) for name, df in tables)
    )


def load_tables(model_cls: type[Tables], spark: SparkSession, folder: str) -> Tables:
    return model_cls(
        *(spark.read.parquet(join(folder, "model", name)) for name in model_cls._fields)
    )


def write_quality_report(spark: SparkSession, folder: str, **metrics) -> None:
    Files(spark, folder).write_text(
        join(folder, "quality.json"), json.dumps(metrics, indent=2)
    )


def read_quality_report(spark: SparkSession, folder: str) -> dict:
    return json.loads(Files(spark, folder).read_text(join(folder, "quality.json")))
