"""Document quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of word and word-shape n-grams. Each binary feature is scaled
by its log-count ratio between the two classes, computed in Spark over all labelled texts. A linear
hinge-loss model is then fitted on a bounded sample of those texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmill.llm.arrays import (
    factorize,
    row_offsets,
    element_row_indices,
    pack_binary,
    splitmix64_hash,
    iter_row_slices,
    unpack_binary,
)
from linkmill.llm.documents import DOC_ID, TEXT, repartition_if_small
from linkmill.llm.hinge_loss import fit_hinge, fit_sigmoid, compute_margins, sigmoid
from linkmill.llm.scratch import Store, scratch_space
from linkmill.llm.words import BASE, Words
from linkmill.sinks.publish import new_output
from linkmill.storage.files import Files, join

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 3)

SLICE_BYTES = 1 << 20
MAX_BROADCAST_LABELS = 1_000_000

_CALIBRATION_FOLDS = 3


def _byte_class(byte: int) -> int:
    char = chr(byte) if byte < 0x80 else "a"
    if char.isalpha():
        return ord("A" if char.isupper() else "a")
    return ord("0") if char.isdigit() else byte


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class Training:
    """Training configuration. Sampling stops at ``max_rows`` or after ``max_bytes`` of text.

    These limits also bound the model size, since only n-grams in the sample can get a weight.
    """

    max_rows: int = 20_000
    max_bytes: int = 32 << 20
    min_documents: int = 2
    smoothing: float = 1.0
    cost: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained model: hashed ``ngrams``, their log-count ``ratios`` and calibrated ``weights``."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        columns = (
            column.to_numpy() for column in spark.read.parquet(folder).toArrow().columns
        )
        return cls(
            *columns, float(Files(spark, folder).read_text(join(folder, "_bias")))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so it can score documents later without retraining."""
        table = pa.table(
            {"ngram": self.ngrams, "ratio": self.ratios, "weight": self.weights}
        )
        with new_output(spark, folder) as staging_dir:
            spark.createDataFrame(table).write.parquet(staging_dir)
            Files(spark, staging_dir).write_text(
                join(staging_dir, "_bias"), repr(self.bias)
            )

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text has label 1.

        Null and empty texts are scored using only the bias.
        """
        params = self.ngrams, self.ratios**2, self.ratios * self.weights, self.bias
        broadcast_params = spark.sparkContext.broadcast(params)

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ngrams, squared_ratios, scaled_weights, bias = broadcast_params.value
            vocab = pd.Index(ngrams)
            for texts in batches:
                for row_slice in iter_row_slices(texts, SLICE_BYTES):
                    features, sizes = _extract_features(texts[row_slice], vocab)
                    dots, sq_norms = (
                        np.bincount(
                            element_row_indices(sizes), values[features], len(sizes)
                        )
                        for values in (scaled_weights, squared_ratios)
                    )
                    yield pa.array(
                        sigmoid(
                            dots / np.sqrt(np.where(sq_norms, sq_norms, 1.0)) + bias
                        )
                    )

        return quality(F.make_valid_utf8(text.cast("string")))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> QualityModel:
    """Train a model on the ``text`` of the ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Null IDs, other label values and IDs with conflicting labels are ignored. Duplicate labels count
    once, while duplicate documents count every time. Unless both classes are present, every text
    gets the same score: the smoothed fraction of label 1, which is 0.5 for empty input.
    """
    with scratch_space(docs.sparkSession) as store:
        labelled = store(_labelled_texts(docs, labels, config.seed))
        sample = _sample_training_rows(labelled, config, store)
        ngrams = _frequent_ngrams(sample, config.min_documents)
        counts = _class_counts(labelled, ngrams)
        table = _with_features(sample, ngrams).toArrow().sort_by("draw")
    features, sizes = unpack_binary(table["features"], np.int32)
    rows = np.split(features, row_offsets(sizes)[1:])[:-1]
    classes = table["label"].to_numpy()
    if len(set(classes)) < 2:
        odds = (classes.sum() + 1) / (len(classes) - classes.sum() + 1)
        return QualityModel(ngrams[:0], np.zeros(0), np.zeros(0), float(np.log(odds)))
    return QualityModel(
        ngrams, *_fit_calibrated_classifier(rows, classes, counts, config)
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Null and duplicate IDs pass through."""
    texts = repartition_if_small(docs.selectExpr(DOC_ID, TEXT))
    return texts.select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the full rows whose ``text`` scores at least ``min_score``, including duplicates."""
    return docs.where(model.score(docs.sparkSession, F.col("text")) >= min_score)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every n-gram occurrence.

    A word's shape encodes the classes of its first and last characters, and whether it repeats the
    previous word. Shapes generalize to words and languages not covered by the labelled data.
    """
    words = Words(texts)
    doc_indices = element_row_indices(words.counts)
    shapes = _BYTE_CLASSES[words.data[words.starts]] << 8
    shapes = (shapes | _BYTE_CLASSES[words.data[words.stops - 1]]) << 1
    shapes[1:] |= (words.hashes[1:] == words.hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    occurrences = []
    for tokens, orders in (words.hashes, WORD_ORDERS), (
        splitmix64_hash(shapes),
        SHAPE_ORDERS,
    ):
        hashes = tokens
        for order in range(1, max(orders) + 1):
            if order in orders:
                same_doc = doc_indices[: len(hashes)] == doc_indices[order - 1 :]
                occurrences.append(
                    (
                        doc_indices[order - 1 :][same_doc],
                        hashes[same_doc].view(np.int64),
                    )
                )
            hashes = hashes[:-1] * BASE + tokens[order:]
    return tuple(map(np.concatenate, zip(*occurrences, strict=True)))


def _distinct_doc_feature_pairs(
    doc_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.sort(doc_indices << 32 | features)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _extract_features(
    texts: pa.Array, vocab: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocab`` indices of each text's distinct n-grams, and their count per text."""
    doc_indices, hashes = _hash_ngrams(texts)
    codes = vocab.get_indexer(hashes)
    doc_indices, features = _distinct_doc_feature_pairs(
        doc_indices[codes >= 0], codes[codes >= 0]
    )
    return features, np.bincount(doc_indices, minlength=len(texts))


def _labelled_texts(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    valid_labels = labels.selectExpr(DOC_ID, "try_cast(label AS int) AS label").where(
        "label IN (0, 1)"
    )
    consistent_label = F.expr("if(min(label) = max(label), min(label), NULL) AS label")
    doc_labels = valid_labels.groupBy("doc_id").agg(consistent_label).dropna()
    if valid_labels.count() <= MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    labelled = docs.selectExpr(DOC_ID, TEXT).join(doc_labels, "doc_id")
    return labelled.selectExpr(
        f"xxhash64(doc_id, text, {seed:d}) AS draw", "label", "text"
    )


def _sample_training_rows(
    labelled: DataFrame, config: Training, store: Store
) -> DataFrame:
    """Sample the rows with the smallest ``draw`` hashes, up to the row and byte limits."""
    sizes = labelled.selectExpr("draw", "nvl(octet_length(text), 0) AS size").distinct()
    bytes_before = F.sum("size").over(Window.orderBy("draw")) - F.col("size")
    candidates = (
        sizes.orderBy("draw").limit(config.max_rows).withColumn("before", bytes_before)
    )
    cutoff = (
        candidates.where(F.col("before") < config.max_bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    return store(
        labelled.where(F.col("draw") <= F.lit(cutoff)).dropDuplicates(["draw"])
    )


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], SLICE_BYTES)
    )


def _frequent_ngrams(sample: DataFrame, min_documents: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_slices(batches):
            doc_indices, hashes = _hash_ngrams(batch["text"])
            codes, first_indices = factorize(hashes)
            counts = np.bincount(_distinct_doc_feature_pairs(doc_indices, codes)[1])
            yield pa.record_batch({"ngram": hashes[first_indices], "n": counts})

    counts = sample.mapInArrow(count_ngrams, "ngram bigint, n bigint").groupBy("ngram")
    frequent = counts.agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
    return np.sort(frequent.select("ngram").toArrow()["ngram"].to_numpy())


def _class_counts(labelled: DataFrame, ngrams: np.ndarray) -> np.ndarray:
    """Compute the document frequency of each n-gram per class."""
    broadcast_ngrams = labelled.sparkSession.sparkContext.broadcast(ngrams)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pd.Index(broadcast_ngrams.value)
        freqs = np.zeros(2 * len(vocab), np.int64)
        for batch in _text_slices(batches):
            features, sizes = _extract_features(batch["text"], vocab)
            np.add.at(
                freqs,
                np.repeat(batch["label"].to_numpy(), sizes) * len(vocab) + features,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(freqs), "n": freqs[freqs > 0]})

    totals = (
        labelled.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((2, len(ngrams)))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _with_features(sample: DataFrame, ngrams: np.ndarray) -> DataFrame:
    broadcast_ngrams = sample.sparkSession.sparkContext.broadcast(ngrams)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pd.Index(broadcast_ngrams.value)
        for batch in _text_slices(batches):
            features, sizes = _extract_features(batch["text"], vocab)
            packed = pack_binary(features.astype(np.int32), sizes)
            yield batch.select(["draw", "label"]).append_column("features", packed)

    return sample.mapInArrow(featurize, "draw bigint, label int, features binary")


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative frequency in class 1 to class 0."""
    negative, positive = counts + smoothing
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum())


def _fit_calibrated_classifier(
    rows: list[np.ndarray], classes: np.ndarray, counts: np.ndarray, config: Training
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the log-count ratios, weights and bias, calibrating on out-of-fold margins."""
    signed_labels = 2.0 * classes - 1
    out_of_fold_margins = np.zeros(len(rows))
    folds = np.argsort(np.argsort(classes, kind="stable")) % _CALIBRATION_FOLDS

    def fit_excluding(held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        train_counts = counts.copy()
        for i in held_out:
            train_counts[classes[i], rows[i]] -= 1
        ratios = log_count_ratios(train_counts, config.smoothing)
        train_indices = np.delete(np.arange(len(rows)), held_out)
        train_rows = [rows[i] for i in train_indices]
        return ratios, *fit_hinge(
            train_rows, signed_labels[train_indices], ratios, config.cost, config.seed
        )

    for fold in range(_CALIBRATION_FOLDS):
        fold_indices = np.flatnonzero(folds == fold)
        out_of_fold_margins[fold_indices] = compute_margins(
            [rows[i] for i in fold_indices], *fit_excluding(fold_indices)
        )
    slope, intercept = fit_sigmoid(out_of_fold_margins, signed_labels)
    ratios, weights, bias = fit_excluding(np.arange(0))
    return ratios, slope * weights, slope * bias + intercept
