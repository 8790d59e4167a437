"""Tests for repeated passage removal against a brute-force index of all word n-grams."""

import math
import random
from itertools import groupby

import pytest

from linkmill.llm import queries, tally
from linkmill.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    sample_dir,
    split_words,
)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(tally, "MIN_BLOCK_BYTES", 1)


def brute_force(rows, length):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[i:] for i in range(length))))

    docs = [
        (row[0], math.inf if row[0] is None else row[0], split_words(row[1]))
        for row in rows
    ]
    first_seen = {}
    for _, sort_key, words in docs:
        for _, ngram in enumerate_ngrams(words):
            first_seen[ngram] = min(first_seen.get(ngram, sort_key), sort_key)
    for doc_id, sort_key, words in docs:
        removed = {
            i + j
            for i, ngram in enumerate_ngrams(words)
            if first_seen[ngram] < sort_key
            for j in range(length)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        starts = tuple(span[0] for span in spans)
        stops = tuple(span[-1] + 1 for span in spans)
        yield doc_id, len(words), len(removed), starts, stops, kept_text


def assert_equals_brute_force(spark, rows, length):
    actual_df = remove_repeated_passages(make_documents_df(spark, rows), length)
    columns = (
        "doc_id",
        "n_words",
        "n_removed",
        "removed.start",
        "removed.stop",
        "kept_text",
    )
    assert_same_rows(actual_df.select(*columns), brute_force(rows, length))


@pytest.mark.parametrize("length", [1, 6])
def test_dense_overlaps_merge_into_maximal_intervals(spark, length):
    rng = random.Random(length)
    words = ["a", "b", "long-word-number-1", "long-word-number-2"]
    rows = [(i, "\n".join(rng.choices(words, k=rng.randrange(40)))) for i in range(150)]
    assert_equals_brute_force(spark, rows, length)


def test_handles_edge_case_rows(spark):
    quoting_doc = (9, f"own {random_text(6, 40)} words {random_text(4, 20)}")
    self_repeating_doc = (10, f"{random_text(10, 20)} " * 3)
    assert_equals_brute_force(
        spark, [*EDGE_CASE_DOCUMENTS, quoting_doc, self_repeating_doc], 13
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_ngrams(spark, rows):
    assert_equals_brute_force(spark, rows, 13)


def test_plan_reuses_text_shuffle(spark, capsys):
    result_df = queries.repeated_passages(spark, sample_dir("sf0.001"))
    result_df.collect()
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
