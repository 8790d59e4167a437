"""Vectorized whitespace tokenization and Rabin-Karp hashing of word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkmill.llm.arrays import (
    row_offsets,
    pack_binary,
    concat_ranges,
    splitmix64_hash,
    unpack_binary,
)

# Word delimiters: space, tab, line feed, VT, FF and CR.
SPACE = r"\x20\x09-\x0D"

# Odd multipliers for two independent polynomial hashes modulo 2 ** 64.
BASE = 0xD1342543DE82EF95
SECOND_BASE = 0xAF251AF3B0F025B5

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A tokenized text column, with words indexed consecutively across rows. Nulls have no words.

    Word ``i`` is ``data[starts[i]:stops[i]]`` and has the 64-bit hash ``hashes[i]``. Text ``t`` has
    ``counts[t]`` words, starting at index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        # Padding separates the texts and makes an 8-byte read safe at any offset in a word.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), " " * 8, ""
        )
        self.data, sizes = unpack_binary(padded, np.uint8)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.stops = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, row_offsets(sizes)) // 2
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``length``-word windows, and the count per text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
        words_and_gaps = pack_binary(self.data, np.diff(self._edges, prepend=0)).view(
            pa.string()
        )
        word_idx = np.flatnonzero(keep_mask)
        offsets = pa.array(np.searchsorted(word_idx, self.bounds), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, words_and_gaps.take(2 * word_idx + 1)),
            " ",
        )

    def _hash(self) -> np.ndarray:
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining, 8)]
            return splitmix64_hash(splitmix64_hash(chunks) + remaining.view(np.uint64))

        sizes = self.stops - self.starts
        hashes = hash_chunks(self.starts, sizes)
        long_word_idx = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, sizes[word_idx] - offsets),
        )
        return hashes


class RollingHash:
    """Rabin-Karp rolling hash over ``tokens``. Hashing a span of any length takes constant time."""

    def __init__(self, tokens: np.ndarray, base: int = BASE):
        powers = np.cumprod(np.full(len(tokens), base, np.uint64))
        self._prefixes = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )
        self._unshift = np.cumprod(
            np.full(len(tokens) + 1, pow(base, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        shifted = self._prefixes[starts + lengths] - self._prefixes[starts]
        return splitmix64_hash(shifted * self._unshift[starts])
