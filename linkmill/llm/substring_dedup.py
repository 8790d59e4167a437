"""Substring deduplication: remove passages that already appear in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkmill.llm.arrays import (
    factorize,
    row_offsets,
    element_row_indices,
    concat_ranges,
)
from linkmill.llm.tally import Corpus
from linkmill.llm.words import SECOND_BASE, RollingHash, Words

WINDOW_WORDS = 13

_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>,"
    " kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_size`` words that also appears under a smaller ``doc_id``.

    Reads ``doc_id`` and ``text``. For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the
    merged ``removed`` intervals (zero-based word offsets, ``stop`` exclusive) and ``kept_text``,
    the remaining words joined by single spaces. Windows are matched against the original text,
    before any removal.

    Every window is hashed and aggregated across the corpus. The probability of a window matching
    another through a hash collision is below 1e-12, regardless of corpus size.

    Null text has no words, and nothing is removed from text shorter than one window. Rows with the
    same ``doc_id`` are not deduplicated against each other, so duplicate rows get identical
    results. A null ``doc_id`` sorts last. Empty input returns no rows.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    result = Corpus.of(docs).tally(
        partial(_WindowBlock, length=window_size), np.minimum, _RESULT_SCHEMA
    )
    return result.drop("content_hash")


class _WindowBlock:
    """The distinct windows in a block, each with the minimum ``doc_id`` that contains it."""

    def __init__(self, docs: pa.Table, length: int):
        self._length = length
        self._words = Words(docs["text"])
        self._starts, windows_per_doc = self._words.windows(length)
        self._docs = element_row_indices(windows_per_doc)
        self._ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        hashes = RollingHash(self._words.hashes).of(self._starts, length)
        self._codes, first_indices = factorize(hashes)
        self.fingerprints = hashes[first_indices]
        self.routes = RollingHash(self._words.hashes, SECOND_BASE).of(
            self._starts[first_indices], length
        )
        self.values = self._ids[self._docs[first_indices]]

    def finish(self, aggregates: np.ndarray) -> dict[str, pa.Array]:
        words = self._words
        duplicates = np.flatnonzero(aggregates[self._codes] < self._ids[self._docs])
        doc_indices, starts, stops = _merge(
            self._docs[duplicates], self._starts[duplicates], self._length
        )
        keep_mask = np.ones(len(words.hashes), bool)
        keep_mask[concat_ranges(starts, stops - starts)] = False
        interval_offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))
        intervals = pa.StructArray.from_arrays(
            [starts - words.bounds[doc_indices], stops - words.bounds[doc_indices]],
            ["start", "stop"],
        )
        return {
            "n_words": pa.array(words.counts),
            "n_removed": pa.array(
                np.diff(row_offsets(stops - starts)[interval_offsets])
            ),
            "removed": pa.ListArray.from_arrays(
                pa.array(interval_offsets, pa.int32()), intervals
            ),
            "kept_text": words.joined(keep_mask),
        }


def _merge(
    doc_indices: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted windows that overlap or are adjacent; return document indices, starts, stops."""
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = (np.diff(starts) > length) | (np.diff(doc_indices) != 0)
    return (
        doc_indices[is_new_interval],
        starts[is_new_interval],
        starts[np.roll(is_new_interval, -1)] + length,
    )
