"""TF-IDF vectors of word shingles and their LSH bands, using weighted MinHash (ICWS)."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkmill.llm.arrays import (
    factorize,
    element_row_indices,
    concat_ranges,
    splitmix64_hash,
)
from linkmill.llm.tally import Corpus
from linkmill.llm.words import RollingHash, Words

# One entry of a serialized sparse vector. Entries are sorted by shingle.
TERM = np.dtype([("shingle", "<u8"), ("weight", "<f4")])

# Floating-point tolerance when comparing a similarity with the threshold.
TOLERANCE = 1e-7

_SKETCH_SCHEMA = (
    "weight double, own_weight double, digest string, terms binary, bands array<bigint>"
)

# About one shingle in a million collides with another when counted, slightly lowering its weight.
_COUNTED_BYTES = 5
_POOL_BITS = 12
_TERMS_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents with similarity ``s`` share no band with probability
    ``(1 - s ** band_size) ** n_bands``: by default 5e-5 at the threshold and 2e-10 at 0.9.

    Shingles that occur in a fraction of documents well below ``smoothing`` get about the same IDF.
    Without smoothing, heavily duplicated text would be down-weighted relative to each copy's edits.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    smoothing: float = 0.01
    seed: int = 0


def sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a weighted MinHash sketch of each document's ``text``.

    Shingles are weighted by ``tf * (1 + ln((rows + s) / (df + s)))``, where ``df`` is the document
    frequency over all rows and ``s`` is ``1 + smoothing * rows``.

    Returns ``doc_id``, ``content_hash``, the total ``weight``, the ``own_weight`` of shingles
    unique to the row, the shared ``terms``, the ``bands`` and a ``digest`` of the words. The last
    three are null when ``own_weight`` alone rules out any match, which is the common case.
    """
    n_samples = similarity.n_bands * similarity.band_size
    pools = docs.sparkSession.sparkContext.broadcast(
        random_pools(n_samples, similarity.seed)
    )
    corpus = Corpus.of(docs, block_scale=0.7)
    n_rows = corpus.n_rows

    def create_block(block: pa.Table) -> _ShingleBlock:
        return _ShingleBlock(block, similarity, n_rows, pools.value)

    return corpus.tally(create_block, np.add, _SKETCH_SCHEMA, _COUNTED_BYTES)


def random_pools(n_samples: int, seed: int) -> np.ndarray:
    """Generate the r, ln c and beta lookup tables for ``sample``, indexed by shingle hash."""
    rng = np.random.default_rng(seed)
    shape = (1 << _POOL_BITS, n_samples)
    pools = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.random(shape),
    )
    return np.array(pools, np.float32)


def sample(terms: np.ndarray, pools: np.ndarray) -> np.ndarray:
    """Draw improved consistent weighted samples (Ioffe, 2010) of a vector, each hashed to 64 bits.

    The probability that two vectors agree on a sample equals their weighted Jaccard similarity.
    """
    columns = np.arange(pools.shape[2])
    min_log_a = np.full(len(columns), np.inf)
    samples = np.zeros(len(columns), np.uint64)
    for start in range(0, len(terms), _TERMS_PER_STEP):
        batch = terms[start : start + _TERMS_PER_STEP]
        r, log_c, beta = (
            pool[(batch["shingle"] >> i * _POOL_BITS) % len(pool)]
            for i, pool in enumerate(pools)
        )
        level = np.floor(np.log(batch["weight"])[:, None] / r + beta)
        log_a = log_c - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=0)
        candidates = batch["shingle"][min_idx] + level[min_idx, columns].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(log_a[min_idx, columns] < min_log_a, candidates, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_idx, columns])
    return splitmix64_hash(splitmix64_hash(samples) + columns.view(np.uint64))


class _ShingleBlock:
    """The distinct shingles in a block of documents, with their local document frequencies."""

    def __init__(
        self,
        docs: pa.Table,
        similarity: SimilarityConfig,
        n_rows: int,
        pools: np.ndarray,
    ):
        self._similarity = similarity
        self._n_rows = n_rows
        self._pools = pools
        self._has_id = docs["doc_id"].is_valid().to_numpy()
        self._words = words = Words(pc.utf8_lower(docs["text"]))
        lengths = np.minimum(words.counts, similarity.shingle_words)
        shingle_counts = words.counts - lengths + 1
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        hashes = RollingHash(words.hashes).of(
            starts, np.repeat(lengths, shingle_counts)
        )
        codes, first_idx = factorize(hashes)
        pair_keys, self._frequencies = np.unique(
            element_row_indices(shingle_counts) << 32 | codes, return_counts=True
        )
        self._docs = pair_keys >> 32
        self._codes = pair_keys & 0xFFFFFFFF
        self.fingerprints = hashes[first_idx]
        self.routes = splitmix64_hash(self.fingerprints)
        row_counts = docs["count"].to_numpy()
        self.values = np.bincount(self._codes, row_counts[self._docs]).astype(np.int64)

    def finish(self, doc_freqs: np.ndarray) -> dict[str, pa.Array]:
        pseudocount = 1 + self._similarity.smoothing * self._n_rows
        idf = 1 + np.log((self._n_rows + pseudocount) / (doc_freqs + pseudocount))
        terms = np.empty(len(self._codes), TERM)
        terms["shingle"] = self.fingerprints[self._codes]
        terms["weight"] = self._frequencies * idf[self._codes]
        is_shared = doc_freqs[self._codes] > 1
        weights = np.bincount(self._docs, terms["weight"])
        own_weights = np.bincount(self._docs, terms["weight"] * ~is_shared)
        is_candidate = (
            1 - own_weights / weights >= self._similarity.threshold - TOLERANCE
        )

        words = self._words
        offsets = np.searchsorted(self._docs, np.arange(len(weights) + 1))
        digests, vectors, bands = ([None] * len(weights) for _ in range(3))
        for doc_idx in np.flatnonzero(is_candidate & self._has_id):
            doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
            shared_terms = terms[doc_slice][is_shared[doc_slice]]
            vectors[doc_idx] = shared_terms[
                np.argsort(shared_terms["shingle"])
            ].tobytes()
            samples = sample(terms[doc_slice], self._pools).reshape(
                self._similarity.n_bands, -1
            )
            bands[doc_idx] = samples.sum(axis=1).view(np.int64)
            word_hashes = words.hashes[
                words.bounds[doc_idx] : words.bounds[doc_idx + 1]
            ]
            digests[doc_idx] = blake2b(word_hashes, digest_size=16).hexdigest()
        return {
            "weight": pa.array(weights),
            "own_weight": pa.array(own_weights),
            "digest": pa.array(digests, pa.string()),
            "terms": pa.array(vectors, pa.binary()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }
