"""Byte-level BPE encoding and decoding, run as SQL on an in-process DuckDB in each task.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per document,
which is the layout that training jobs memory-map. Encoding and decoding require no shuffle.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from linkmill.llm.arrays import (
    row_offsets,
    element_row_indices,
    pack_binary,
    iter_row_slices,
    unpack_binary,
)
from linkmill.llm.documents import DOC_ID, TEXT, repartition_if_small
from linkmill.llm.pre_tokens import pre_tokenize

# GPT-2 pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID = np.dtype("<u4")

# Per-task size limits for input slices and for the cache of words and their token ids.
SLICE_BYTES = 3 << 20
DECODED_SLICE_BYTES = 1 << 19
REMEMBERED_BYTES = 16 << 20

# Word size thresholds for switching to faster merge strategies that produce the same tokens.
LONG_WORD_BYTES = 96
HUGE_WORD_BYTES = 2_048
_PIECE_BYTES = 16

_ENCODED_SCHEMA = "n_tokens bigint, token_ids binary"
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Each iteration merges the leftmost lowest-rank pair in every word. It drops the pair's left row,
# extends the right row to cover the whole span, and updates next_token on the preceding row.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM letters
    UNION ALL (
        WITH least AS (
            SELECT word, min(rank::BIGINT << 32 | start) AS choice,
                   arg_min(stop, rank::BIGINT << 32 | start) AS seam
            FROM tokens JOIN merges USING (token, next_token)
            GROUP BY word
        ), best AS (
            SELECT word, (choice >> 32)::INT AS rank, (choice & 2147483647)::INT AS pair_start, seam
            FROM least
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, rank, token),
               if(stop = pair_start, rank, next_token), rank IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT is_final AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY start
"""

# Merging one pair per iteration is quadratic in word length. A merge never creates a pair of lower
# rank than its own, so all lowest-rank merges are consecutive and can run in a single iteration.
# Where these pairs overlap, as in a run of one character, alternate pairs merge from the left.
MERGE_EQUAL_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, token, is_final) AS (
    SELECT word, start, token, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, token, lead(token) OVER along AS next_token,
                   row_number() OVER along AS place
            FROM tokens WHERE NOT is_final
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), ranked AS (
            SELECT word, place, rank FROM pairs JOIN merges USING (token, next_token)
        ), least AS (
            SELECT word, min(rank) AS rank FROM ranked GROUP BY word
        ), runs AS (
            SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run
            FROM ranked JOIN least USING (word, rank)
        ), chosen AS (
            SELECT word, place, rank FROM runs
            QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0
        )
        SELECT word, start, coalesce(rank, token), word NOT IN (SELECT word FROM least)
        FROM pairs
        LEFT JOIN chosen USING (word, place)
        ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) USING (word, place)
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY start
"""

DECODE_SQL = """
SELECT doc, if(count(spelling) = count(*), unhex(string_agg(spelling, '' ORDER BY place)), NULL)
FROM ids LEFT JOIN spellings USING (token)
GROUP BY doc
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: ``tokens`` maps ids to bytes, ``merges`` maps token pairs to merged ids."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one Base64 token and its rank (token id and merge order) per line.

        The file is read on the driver, and the vocabulary is broadcast from there.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some byte")
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        return cls(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
            ),
            pa.table(columns, names=["token", "next_token", "rank"]),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows into ``doc_id``, ``n_tokens`` and ``token_ids``.

    Each match of the split pattern is encoded separately, and special tokens are not recognized.
    Null and empty texts produce no tokens, and long texts are not truncated. Rows are independent,
    so null and duplicate ids pass through. Empty input returns no rows.
    """
    return _map_with_codec(
        docs.selectExpr(DOC_ID, TEXT), vocabulary, _encode_batch, _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (``doc_id``, ``token_ids``) rows into ``doc_id`` and ``decoded`` bytes.

    Null ``token_ids`` are treated as empty. ``decoded`` is null if any id is out of vocabulary.
    """

    def decode_batch(codec: BpeCodec, token_ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": codec.decode(token_ids)}

    return _map_with_codec(
        encoded.selectExpr(DOC_ID, "token_ids"),
        vocabulary,
        decode_batch,
        "decoded binary",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the output of ``encode`` plus the round-tripped ``decoded`` bytes, in one pass."""

    def round_trip_batch(codec: BpeCodec, texts: pa.Array) -> dict[str, pa.Array]:
        columns = _encode_batch(codec, texts)
        return columns | {"decoded": codec.decode(columns["token_ids"])}

    return _map_with_codec(
        docs.selectExpr(DOC_ID, TEXT),
        vocabulary,
        round_trip_batch,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


class BpeCodec:
    """BPE encoder and decoder backed by a task-local DuckDB database."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, tokens: pa.Table, merges: pa.Table
    ):
        self._database = database
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        database.register("token_rows", tokens)
        database.register("merge_rows", merges)
        database.execute("CREATE TABLE merges AS FROM merge_rows")
        database.execute(
            "CREATE TABLE spellings AS SELECT token, hex(bytes) AS spelling FROM token_rows"
        )
        byte_tokens_sql = (
            "SELECT token FROM token_rows WHERE octet_length(bytes) = 1 ORDER BY bytes"
        )
        self._byte_tokens = (
            database.sql(byte_tokens_sql).to_arrow_table()["token"].to_numpy()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pre_tokenize(texts, self._split)
        distinct_words = words.distinct.view(pa.binary())
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        uncached = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, self._known["word"]))
        )
        self._known = pa.concat_tables(
            [
                self._known,
                pa.table([uncached, self._merge(uncached)], _WORD_CACHE_SCHEMA),
            ]
        )
        ids_per_word = self._known["ids"].take(
            pc.index_in(distinct_words, self._known["word"])
        )
        ids, _ = unpack_binary(ids_per_word.take(words.codes), TOKEN_ID)
        return pack_binary(
            ids, words.sum_per_text(unpack_binary(ids_per_word, TOKEN_ID)[1])
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        texts = []
        for row_slice in iter_row_slices(token_ids, DECODED_SLICE_BYTES):
            ids, sizes = unpack_binary(token_ids[row_slice], np.int32)
            positions = np.arange(len(ids), dtype=np.int32)
            rows = pa.table(
                {
                    "doc": element_row_indices(sizes).astype(np.int32),
                    "place": positions,
                    "token": ids,
                }
            )
            self._database.register("ids", rows)
            decoded = dict(self._database.sql(DECODE_SQL).fetchall())
            texts += [decoded.get(doc, b"") for doc in range(len(sizes))]
        return pa.array(texts, pa.binary())

    def _merge(
        self, words: pa.Array, split_threshold: float = HUGE_WORD_BYTES
    ) -> pa.Array:
        strategies = (
            partial(self._run, MERGE_LEFTMOST_PAIR_SQL),
            partial(self._run, MERGE_EQUAL_PAIRS_SQL),
            lambda huge_words: pa.array(
                map(self._merge_in_pieces, huge_words.to_pylist()), pa.binary()
            ),
        )
        size_bins = np.digitize(
            unpack_binary(words, np.uint8)[1], [LONG_WORD_BYTES, split_threshold]
        )
        ids = pa.nulls(len(words), pa.binary())
        for size_bin in np.unique(size_bins):
            mask = pa.array(size_bins == size_bin)
            ids = pc.replace_with_mask(
                ids, mask, strategies[size_bin](words.filter(mask))
            )
        return ids

    def _merge_in_pieces(self, word: bytes) -> bytes:
        """Encode a very long word by splitting it into pieces that are encoded independently.

        A token sequence is the correct encoding of a word if every adjacent pair re-encodes to
        itself. Piece boundaries that fail this check are removed until all remaining ones pass. In
        a periodic word one invalid boundary invalidates the next, so the window of boundaries
        removed at each failure grows fourfold with every pass.
        """
        boundaries, piece_cache, window_size = (
            np.arange(_PIECE_BYTES, len(word), _PIECE_BYTES),
            {},
            1,
        )

        def encode_pieces(pieces: list[bytes]) -> list[bytes]:
            uncached = list(set(pieces).difference(piece_cache))
            piece_cache.update(
                zip(
                    uncached,
                    self._merge(pa.array(uncached, pa.binary()), np.inf).to_pylist(),
                )
            )
            return [piece_cache[piece] for piece in pieces]

        while True:
            piece_ids = encode_pieces(
                [word[a:b] for a, b in pairwise([0, *boundaries, len(word)])]
            )
            boundary_pairs = [
                a[-TOKEN_ID.itemsize :] + b[: TOKEN_ID.itemsize]
                for a, b in pairwise(piece_ids)
            ]
            reencoded = encode_pieces(
                self.decode(pa.array(boundary_pairs, pa.binary())).to_pylist()
            )
            if reencoded == boundary_pairs:
                return b"".join(piece_ids)
            n_invalid = row_offsets(list(map(bytes.__ne__, reencoded, boundary_pairs)))
            positions = np.arange(len(boundaries)) + 1
            boundaries, window_size = (
                boundaries[
                    n_invalid[positions]
                    == n_invalid[np.maximum(positions - window_size, 0)]
                ],
                4 * window_size,
            )

    def _run(self, query: str, words: pa.Array) -> pa.Array:
        """Run a BPE merge query over one row per byte and return the token ids of each word."""
        data, sizes = unpack_binary(words, np.uint8)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[row_offsets(sizes)[1:] - 1] = -1
        byte_columns = {
            "word": element_row_indices(sizes).astype(np.int32),
            "start": np.arange(len(data), dtype=np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("letters", pa.table(byte_columns))
        merged = self._database.sql(query).to_arrow_table()
        counts = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        return pack_binary(merged["token"].to_numpy().astype(TOKEN_ID), counts)


def _encode_batch(codec: BpeCodec, texts: pa.Array) -> dict[str, pa.Array]:
    ids = codec.encode(texts)
    return {"n_tokens": pa.array(unpack_binary(ids, TOKEN_ID)[1]), "token_ids": ids}


def _map_with_codec(
    rows: DataFrame,
    vocabulary: Vocabulary,
    transform: Callable[[BpeCodec, pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to the column after ``doc_id``, replacing it with the output columns."""
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        (vocabulary.tokens, vocabulary.merges)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            codec = BpeCodec(database, *broadcast_vocab.value)
            for doc_ids, values in (batch.columns for batch in batches):
                for row_slice in iter_row_slices(values, SLICE_BYTES):
                    yield pa.record_batch(
                        {"doc_id": doc_ids[row_slice]}
                        | transform(codec, values[row_slice])
                    )

    return repartition_if_small(rows).mapInArrow(
        process_partition, f"doc_id bigint, {schema}"
    )
