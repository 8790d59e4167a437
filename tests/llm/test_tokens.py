"""Test BPE encoding against tiktoken and unigram counts against reference implementations."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from linkmill.llm import byte_bpe, queries, token_counts
from linkmill.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from linkmill.llm.pre_tokens import SPACE_SIGN, pre_tokenize
from linkmill.llm.token_counts import (
    TokenCounter,
    count_tokens,
    read_pieces,
    token_totals,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sample_dir,
    tokenizer_file,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t 　\u0085\x1caaé漢🙂17½!=.'",
    "'s",
    "'ll",
    SPACE_SIGN,
    "<|endoftext|>",
]


def edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(60)))
        for _ in range(300)
    ]
    alphabets = "ab", "=====-", "01", " \n", "thein", "漢字の"
    texts += [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in (300, 3_000)
    ]
    return [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 100)]


def sample_rows() -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir('sf0.001')}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def tiktoken_rows(name: str, rows) -> list[tuple]:
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = ((row[0], reference.encode_ordinary(row[1] or "")) for row in rows)
    return [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes()) for doc_id, ids in encoded
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_pre_tokenize_matches_regex_split_of_full_text(texts):
    split = regex.compile(SPLIT_PATTERN).findall
    distinct, codes, offsets = pre_tokenize(pa.array(texts, pa.string()), split)
    actual = [
        distinct.take(codes[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [split(text or "") for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 4_000)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 20_000)
    rows = edge_case_rows()
    vocabulary = Vocabulary.from_rank_file(tokenizer_file(name))
    encoded_df = spark.createDataFrame(
        encode(make_documents_df(spark, rows), vocabulary).toArrow()
    )
    assert_same_rows(encoded_df, tiktoken_rows(name, rows))
    assert_same_rows(
        decode(encoded_df, vocabulary), [(r[0], (r[1] or "").encode()) for r in rows]
    )


def test_handles_unknown_ids_null_ids_and_empty_tables(spark):
    vocabulary = queries.default_vocabulary()
    rows = [
        (1, None),
        (2, np.array([64, 4_000_000_000], "<u4").tobytes()),
        (3, b"@\0\0\0"),
    ]
    encoded_df = make_df(spark, "doc_id bigint, token_ids binary", rows)
    assert_same_rows(decode(encoded_df, vocabulary), [(1, b""), (2, None), (3, b"a")])
    assert sorted_rows(encode(make_documents_df(spark, []), vocabulary)) == []
    assert sorted_rows(count_tokens(make_documents_df(spark, []), {"a": -1.0})) == []


def test_round_trip_query_on_sample_data(spark):
    rows = sample_rows()
    expected = [
        (doc_id, n, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for (doc_id, n, ids), (_, text) in zip(
            tiktoken_rows("byte_bpe_50k.tiktoken", rows), rows
        )
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir("sf0.001")), expected)


def viterbi_count(text: str | None, pieces: dict[str, float]) -> int:
    """Count tokens with naive Viterbi over the full text, using pieces of up to four characters."""
    normalized = (" " + text).replace(" ", SPACE_SIGN) if text else ""
    best = [(0.0, 0)]
    unknown_cost = 10 - min(pieces.values())
    for end, character in enumerate(normalized, 1):
        candidates = [
            (best[-1][0] + unknown_cost, best[-1][1] + len(character.encode()))
        ]
        for start in range(max(end - 4, 0), end):
            if normalized[start:end] in pieces:
                candidates.append(
                    (best[start][0] - pieces[normalized[start:end]], best[start][1] + 1)
                )
        best.append(min(candidates))
    return best[-1][1]


def test_counts_match_naive_viterbi_with_ties_and_unknown_characters(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "SLICE_BYTES", 4_000)
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARACTERS", 2_000)
    rng, rows = random.Random(1), edge_case_rows()
    stems = ["".join(rng.choices("axkloé1!'", k=rng.randint(1, 3))) for _ in range(300)]
    vocabulary = [
        SPACE_SIGN,
        SPACE_SIGN * 2,
        *stems,
        *(SPACE_SIGN + stem for stem in stems[::3]),
    ]
    pieces = {piece: -float(rng.randint(1, 4)) for piece in vocabulary}
    expected = [
        (r[0], len((r[1] or "").encode()), viterbi_count(r[1], pieces)) for r in rows
    ]
    assert_same_rows(count_tokens(make_documents_df(spark, rows), pieces), expected)


def test_prefers_most_likely_segmentation_over_shortest():
    counter = TokenCounter({SPACE_SIGN: -1, "a": -1, "b": -1, "ab": -5, "ba": -2})
    assert counter.count(pa.array(["ab", "ba"])).tolist() == [3, 2]


def test_totals_by_source(spark):
    docs_df = make_documents_df(
        spark, [(1, "a a", "web"), (2, None, "web"), (3, "é", None)]
    )
    totals_df = token_totals(
        docs_df, {SPACE_SIGN: -1.0, SPACE_SIGN + "a": -1.0}, ["source"]
    )
    assert_same_rows(totals_df, [("web", 2, 3, 2), (None, 1, 2, 3)])


def test_count_query_matches_reference_unigram_tokenizer_and_approximates_bpe(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = sample_rows()
    byte_fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference = Unigram(
        [("<unk>", 0.0), *byte_fallback, *read_pieces(path).items()], 0, True
    )
    normalized = (
        (doc_id, f" {text}".replace(" ", SPACE_SIGN)) for doc_id, text in rows
    )
    expected = {doc_id: len(reference.tokenize(text)) for doc_id, text in normalized}
    actual_df = queries.unigram_token_counts(spark, sample_dir("sf0.001"))
    assert_same_rows(actual_df.drop("n_bytes"), expected.items())
    bpe_ids = SentencePieceProcessor(model_file=path).encode([text for _, text in rows])
    assert sum(expected.values()) == pytest.approx(sum(map(len, bpe_ids)), rel=0.03)
