"""Pre-tokenize texts, running the split pattern only on distinct words."""

from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkmill.llm.arrays import row_offsets, pack_binary, concat_ranges, unpack_binary

# The symbol SentencePiece uses to represent a space.
SPACE_SIGN = "\N{LOWER ONE EIGHTH BLOCK}"

# Whether a byte can end a UTF-8 whitespace character. There is no whitespace above U+3000.
_ENDS_SPACE = np.isin(
    np.arange(256),
    [
        char.encode()[-1]
        for char in map(chr, range(0x3001))
        if char.isspace() or char == SPACE_SIGN
    ],
)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``t`` consists of the ``distinct`` strings at indices ``codes[bounds[t]:bounds[t + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct pre-token, over each text's pre-tokens."""
        return np.diff(row_offsets(values[self.codes])[self.bounds])


def pre_tokenize(texts: pa.Array, split: Callable[[str], list[str]]) -> PreTokens:
    """Apply ``split`` to every text. Null texts have no pre-tokens.

    Like standard pre-tokenizer patterns, ``split`` must preserve every character and restart at
    any space that follows a non-whitespace character. Texts are first segmented at those spaces,
    and each distinct segment is split only once.
    """
    data, sizes = unpack_binary(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & ~_ENDS_SPACE[data[:-1]]
    is_boundary[row_offsets(sizes)] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = (
        pack_binary(data, np.diff(boundaries)).view(pa.string()).dictionary_encode()
    )

    segment_tokens = map(split, segments.dictionary.to_numpy(zero_copy_only=False))
    tokens = pa.array(list(chain.from_iterable(segment_tokens)), pa.string())
    token_offsets = np.searchsorted(_starts(tokens), _starts(segments.dictionary))
    segment_codes = segments.indices.to_numpy()
    tokens = tokens.dictionary_encode()
    n_tokens = np.diff(token_offsets)[segment_codes]
    return PreTokens(
        tokens.dictionary,
        tokens.indices.to_numpy()[
            concat_ranges(token_offsets[segment_codes], n_tokens)
        ],
        row_offsets(n_tokens)[np.searchsorted(boundaries, row_offsets(sizes))],
    )


def _starts(strings: pa.Array) -> np.ndarray:
    return row_offsets(pc.utf8_length(strings).to_numpy())
