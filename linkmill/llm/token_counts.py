"""Count tokens under a unigram model without materializing the tokens.

The forward score of a prefix is the score of its best segmentation, regardless of what follows.
Each task therefore builds a trie of its distinct pre-tokens, scores every node once from its
ancestors, and reads the count at each pre-token's terminal node. A document's count is the sum of
its pre-token counts, so no shuffle is needed.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkmill.llm.arrays import iter_row_slices
from linkmill.llm.documents import DOC_ID, TEXT, repartition_if_small
from linkmill.llm.pre_tokens import SPACE_SIGN, pre_tokenize

# Per-task limits: bytes processed at a time, and total pre-token characters in the count cache.
SLICE_BYTES = 4 << 20
REMEMBERED_CHARACTERS = 6_000_000

# As in SentencePiece, an out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

_PRE_TOKEN = re.compile(f"{SPACE_SIGN}+[^{SPACE_SIGN}]*")

# The trie is built and scored one branch at a time, each limited to this many sorted pre-tokens
# and this depth. This bounds memory usage even for text with no spaces.
_BRANCH_SIZE = 500
_BRANCH_DEPTH = 256

# A cost packs the negated score (in millionths) into the high bits of an integer and the token
# count into this many low bits. This keeps sums exact and breaks ties in favour of fewer tokens.
_COUNT_BITS = 32
_TERMINAL = ""


def read_pieces(path: str) -> dict[str, float]:
    """Read the pieces of a SentencePiece model and their log probabilities.

    BPE models store ranks instead. These are converted to probabilities using Zipf's law, so the
    resulting token counts are close to the true BPE counts but not identical.
    """
    model = SentencePieceProcessor(model_file=path)
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each (``doc_id``, ``text``) row.

    Counts the most likely segmentation into ``pieces``, breaking ties by fewest tokens. As in
    SentencePiece, a space is prepended to the text, each run of spaces starts a pre-token, and
    out-of-vocabulary characters fall back to one token per byte.

    Null and empty texts have 0 tokens, and long texts are not truncated. Rows are processed
    independently, so null and duplicate ids pass through. Empty input returns no rows.
    """
    df = repartition_if_small(docs.selectExpr(DOC_ID, TEXT))
    return df.select("doc_id", *_size_columns(docs.sparkSession, pieces))


def token_totals(
    docs: DataFrame, pieces: Mapping[str, float], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_documents``, ``n_bytes`` and ``n_tokens`` per group, including null keys."""
    df = docs.select(F.struct(*group_cols).alias("group"), F.expr(TEXT))
    sums = (F.sum(name).alias(name) for name in ("n_bytes", "n_tokens"))
    grouped = df.select("group", *_size_columns(docs.sparkSession, pieces)).groupBy(
        "group"
    )
    return grouped.agg(F.count("*").alias("n_documents"), *sums).select(
        "group.*", "n_documents", "n_bytes", "n_tokens"
    )


def _size_columns(
    spark: SparkSession, pieces: Mapping[str, float]
) -> tuple[Column, Column]:
    broadcast_pieces = spark.sparkContext.broadcast(dict(pieces))

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(broadcast_pieces.value)
        for texts in batches:
            for row_slice in iter_row_slices(texts, SLICE_BYTES):
                yield pa.array(counter.count(texts[row_slice]))

    n_bytes = F.expr("bigint(nvl(octet_length(text), 0)) AS n_bytes")
    return n_bytes, count_tokens_udf("text").alias("n_tokens")


class TokenCounter:
    """Per-task token counter with a vocabulary trie and a cache of pre-token counts."""

    def __init__(self, pieces: Mapping[str, float]):
        self._pieces: dict = {}
        for piece, score in pieces.items():
            _insert_trie_path(self._pieces, piece)[_TERMINAL] = (
                _score_to_cost(score) + 1
            )
        self._unknown = _score_to_cost(
            min(pieces.values(), default=0) - UNKNOWN_PENALTY
        )
        self._counts: dict[str, int] = {}
        self._n_remembered = 0

    def count(self, texts: pa.Array) -> np.ndarray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        words = pre_tokenize(
            prefixed, lambda text: _PRE_TOKEN.findall(text.replace(" ", SPACE_SIGN))
        )
        if self._n_remembered > REMEMBERED_CHARACTERS:
            self._counts, self._n_remembered = {}, 0
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        uncached = sorted(set(distinct).difference(self._counts))
        self._n_remembered += sum(map(len, uncached))
        for start in range(0, len(uncached), _BRANCH_SIZE):
            self._counts.update(
                self._forward(
                    _build_trie_branch(uncached[start : start + _BRANCH_SIZE], 0)
                )
            )
        return words.sum_per_text(
            np.fromiter(map(self._counts.get, distinct), np.int64)
        )

    def _forward(self, pre_token_trie: dict) -> Iterator[tuple[str, int]]:
        """Run the Viterbi forward pass over a trie, yielding each pre-token and its token count.

        Each node passes its partial piece matches to its children. A partial match consists of a
        node in the vocabulary trie and the forward cost at the start of the match.
        """
        vocab_trie = self._pieces
        unknown_cost = self._unknown
        stack = [(pre_token_trie, 0, [(vocab_trie, 0)])]
        while stack:
            node, cost, partial_matches = stack.pop()
            for character, child in node.items():
                if character == _TERMINAL:
                    for word, depth in child:
                        if depth < len(word):
                            stack.append(
                                (
                                    _build_trie_branch([word], depth),
                                    cost,
                                    partial_matches,
                                )
                            )
                        else:
                            yield word, cost % (1 << _COUNT_BITS)
                    continue
                best_cost = cost + unknown_cost + len(character.encode())
                next_matches = []
                for vocab_node, start_cost in partial_matches:
                    if next_node := vocab_node.get(character):
                        next_matches.append((next_node, start_cost))
                        if (
                            _TERMINAL in next_node
                            and start_cost + next_node[_TERMINAL] < best_cost
                        ):
                            best_cost = start_cost + next_node[_TERMINAL]
                next_matches.append((vocab_trie, best_cost))
                stack.append((child, best_cost, next_matches))


def _score_to_cost(score: float) -> int:
    return round(-score * 1e6) << _COUNT_BITS


def _build_trie_branch(words: Iterable[str], depth: int) -> dict:
    """Build a depth-limited trie from offset ``depth``; terminal nodes list ``(word, stop)``."""
    root, stop = {}, depth + _BRANCH_DEPTH
    for word in words:
        _insert_trie_path(root, word[depth:stop]).setdefault(_TERMINAL, []).append(
            (word, stop)
        )
    return root


def _insert_trie_path(node: dict, key: str) -> dict:
    """Insert ``key`` into a character trie of nested dictionaries and return its last node."""
    for character in key:
        node = node.get(character) or node.setdefault(character, {})
    return node
