"""All messages are made up for the tests."""

import pytest

from sidelined.llm import quoted_replies
from sidelined.llm.quoted_replies import build_conversations

SCHEMA = "message_id long, role string, text string, turn string, conversation long"
MESSAGES = [
    (1, "a", "Hello there\n\nHow  are you?"),
    (2, "b", "Fine.\n> hello there\n> How are   you?"),
    (3, "a", "Good!\n> Fine.\n> > Hello there\n>> How are you?"),
    (4, "c", "Hello there\nHow are you?"),
    (5, "d", ">Hello there\n>How are you?\nI answer the second greeting"),
    (6, "e", "> never sent\nAlone"),
    (7, None, None),
    (8, "f", "Also fine\n> Hello there\n> How are you?"),
    (None, "g", "> Hello there\n> How are you?"),
    (8, "f", "Also fine\n> Hello there\n> How are you?"),
    (9, "h", "x" * 20000),
]


@pytest.mark.parametrize("stretch", [2, 10_000])
def test_replies_follow_what_they_quote(spark, monkeypatch, stretch):
    monkeypatch.setattr(quoted_replies, "ROWS_PER_STRETCH", stretch)
    rows = [(*m, "clash", -1) for m in MESSAGES]
    got = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.conversation, r.turn, r.parent_id) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (4, 1, 4), 6: (6, 0, None), 7: (7, 0, None),
        8: (4, 2, 4), 9: (9, 0, None),
    }
    assert got[3].text == "Good!" and got[3].levels == 2
    assert got[5].text == "I answer the second greeting" and got[7].text == ""


def test_cut_and_mixed_quotes_still_link(spark):
    texts = {
        1: "The first point is long\nand wraps.\n\nThe second point.",
        2: "Agreed on this one.\n> The second point.",
        3: "A paragraph, wrapped anew\n> The first point\n> is long and wraps.",
        4: "Without the older quote\n> Agreed on this one.",
        5: "An unrelated start",
        6: "> Without the older quote\nYes.\n> A paragraph, wrapped anew\nNo.",
        7: "Only the older quote is left\n>> An unrelated start",
        8: "> An unrelated start\n\n> Never sent, though much longer than the rest\nBoth",
        9: "> The second\nPart of a line is no passage",
    }
    rows = [(i, "a", t, None, None) for i, t in texts.items()]
    got = {r.message_id: (r.conversation, r.parent_id) for r in build_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: (1, None), 2: (1, 1), 3: (1, 1), 4: (1, 2), 5: (5, None), 6: (1, 3), 7: (5, 5), 8: (5, 5), 9: (9, None),
    }


def test_no_rows(spark):
    assert build_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_chains_lead_to_their_first_message(spark):
    replies = [(i, i - 1) for i in range(1, 40)] + [(101, 100), (102, 100)]
    got = quoted_replies.first_messages(spark.createDataFrame(replies, "message_id long, parent_id long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(1, 40)} | {(101, 100), (102, 100)}
    assert len(got) == len(replies)
