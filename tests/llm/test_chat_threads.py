"""Tests for reconstructing conversations from quoted replies. All messages are synthetic."""

from itertools import groupby
from random import Random

from linkmill.llm.chat_threads import build_conversations
from tests.builders import make_df
from tests.llm.corpora import random_text, with_clashing_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def build(spark, rows, **options) -> list:
    result_df = build_conversations(
        with_clashing_columns(make_df(spark, MESSAGES_SCHEMA, rows)), **options
    )
    return sorted(result_df.collect(), key=lambda row: (row.branch, row.part))


def collect_conversations(parts, *fields: str) -> set[tuple]:
    """Return each conversation as a tuple of its messages, projected to ``fields``."""
    conversations = set()
    for _, rows in groupby(parts, lambda row: row.branch):
        messages = [message for row in rows for message in row.messages]
        assert [message.position for message in messages] == list(range(len(messages)))
        conversations.add(
            tuple(tuple(message[field] for field in fields) for message in messages)
        )
    return conversations


def make_thread(*texts: str, conv_id: int = 1) -> list[tuple]:
    return [
        (conv_id, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)
    ]


def test_removes_quotes_and_attribution_lines(spark):
    reply = "On Monday, Kim wrote:\r\n\r\n> Is it safe?\r\nYes, 2 > 1.\n\n > Is it fast?\n  very\n"
    (row,) = build(spark, make_thread("Is it safe? Is it fast?", reply))
    assert row.chat == (
        "<|im_start|>user\nIs it safe? Is it fast?<|im_end|>\n"
        "<|im_start|>assistant\nYes, 2 > 1.\n\n  very<|im_end|>\n"
    )


def test_links_replies_to_quoted_parent_and_branches_on_later_replies(spark):
    rows = make_thread(
        "How do I bake bread? I have no yeast. Thanks.",
        "> how do I  BAKE\n> bread?\nUse flour. Thanks.",
        "> I have no yeast.\nTry sourdough.",
        "> > How do I bake bread? I have no yeast.\n> Use flour. Thanks.\nWhich kind?",
        ">> Try sourdough.\n> This message was lost. Thanks.\nIt takes days.",
        "No quote here.",
        "> Said only later.\nOdd.",
        "Said only later.",
    )
    other_thread = make_thread(
        "Hello.", "Hi.", "> Try sourdough.\nWrong thread.", conv_id=2
    )
    assert collect_conversations(
        build(spark, rows[::-1] + other_thread), "turn", "quote_depth"
    ) == {
        ((0, None), (1, 1), (3, 1)),
        ((0, None), (2, 1), (4, 2), (5, None), (6, None), (7, None)),
        ((0, None), (1, None), (2, None)),
    }


def test_resolves_parent_despite_shared_footer_or_repost(spark):
    footer = "You get this mail because you joined the list of home bakers."
    texts = f"Rye? {footer}", f"Yes. {footer}", f"> Yes. {footer}\nGood."
    repost_thread = make_thread(
        "Any yeast?", "Hello.", "Any yeast?", "> Any yeast?\nNo.", conv_id=2
    )
    assert collect_conversations(
        build(spark, make_thread(*texts) + repost_thread), "turn", "quote_depth"
    ) == {
        ((0, None), (1, None), (2, 1)),
        ((0, None), (1, None), (2, None), (3, 1)),
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 30_000).replace(" ", ".\n")
    rows = [
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "a", long_text),
        (1, 1, "b", ">" * 9_000),
    ]
    rows += [
        (1, 5, "c", "after a gap"),
        (1, None, "d", "no turn"),
        (None, 1, "e", "no thread"),
    ]
    assert collect_conversations(build(spark, rows), "role", "content") == {
        (("unknown", ""), ("a", long_text)),
        (("unknown", ""), ("b", "")),
        *((row[2:],) for row in rows[4:]),
    }


def test_empty_table(spark):
    assert build(spark, []) == []
