"""Predefined queries over the ``documents``, ``labels`` and ``embeddings`` tables in a folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from linkmill.llm.byte_bpe import Vocabulary, encode_and_decode
from linkmill.llm.exact_dedup import DigestIndex
from linkmill.llm.mixing import plan_mix, repeating_weights
from linkmill.llm.near_dedup import cluster_near_duplicates
from linkmill.llm.quality import QualityModel, score_documents, train_quality_model
from linkmill.llm.substring_dedup import remove_repeated_passages
from linkmill.llm.token_counts import count_tokens, read_pieces
from linkmill.llm.vector_search import PartitionIndex
from linkmill.storage.files import join
from linkmill.storage.workspace import new_output_path

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = repeating_weights(5, 2, 1)

# Hold out 20% of the documents from training so their labels can be used for evaluation.
_IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"

# DuckDB SQL reference implementations of two of the queries.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""
REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS all_words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on ``docs`` and the ``labels`` table, excluding held-out rows."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    train_labels = labels.selectExpr("doc_id", "quality AS label").filter(
        f"NOT ({_IS_HELD_OUT})"
    )
    return train_quality_model(docs, train_labels)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbors by inner product for every 20th ``vec_id``.

    Self-matches are excluded.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PartitionIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document.

    Returns each document's total and removed word counts, and a hash of its remaining text.
    """
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs, default_vocabulary(tokenizer_dir)).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count and token count under a 32,000-piece unigram model."""
    pieces = read_pieces(_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), pieces)


def exact_copies(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates.

    Uses the digest index at ``index``, or creates a new one if no path is given.
    """
    digest_index = DigestIndex(spark, index or new_output_path(spark, "digests"))
    return digest_index.add(read_corpus_table(spark, data_dir, "documents")).drop(
        "content_hash"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs).drop("content_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, quality_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words ``taken`` per document in a corpus-sized mix with source weights 5, 2, 1."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
