"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, regardless of name. See each stage's operator for how it handles null and empty texts,
null and duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from linkmill.llm.byte_bpe import encode_and_decode
from linkmill.llm.exact_dedup import DigestIndex
from linkmill.llm.mixing import mix_documents
from linkmill.llm.near_dedup import drop_near_duplicates
from linkmill.llm.quality import filter_by_quality_score
from linkmill.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    default_vocabulary,
    quality_model,
    read_corpus_table,
)
from linkmill.llm.scratch import scratch_space
from linkmill.storage.workspace import WorkTable, new_output_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``."""
    return filter_by_quality_score(docs, quality_model(docs, sf_dir), MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest ``doc_id``."""
    return DigestIndex(spark, new_output_path(spark, "digests")).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts match the source weights."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a hash of the decoded text per row."""
    return encode_and_decode(docs, default_vocabulary()).selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_table = WorkTable(spark)
    with scratch_space(spark):
        for _, stage in STAGES:
            docs = work_table.store(stage(spark, docs, sf_dir))
    return docs
