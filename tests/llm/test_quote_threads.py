"""Conversations rebuilt from quotations in made-up mails."""

from __future__ import annotations

from arborist.llm.quote_threads import build_conversations

# Made-up mails: a chain with nested quotes, a reply to a repeated line, unanswered and odd ones.
MAILS = [
    ("a", 1, 10, "Shall we meet?\nOn Monday."),
    ("b", 1, 20, "> shall  we meet?\n> On Monday.\nYes."),
    ("c", 1, 30, ">> Shall we meet?\n> Yes.\n\nWhere?"),
    ("d", 1, 40, "Yes."),
    ("e", 1, 50, "> Yes.\nAgreed."),
    ("f", 2, 60, "> Yes.\nAnother list."),
    ("g", 1, None, "> Where?\nLost in time."),
    ("h", 1, 70, None),
    ("i", 1, 5, "> Where?\nToo early."),
    ("b", 1, 20, "> shall  we meet?\n> On Monday.\nYes."),
    (None, 1, 80, "No key."),
]


def test_follows_quotations(spark):
    mails = spark.createDataFrame([(*m, 9) for m in MAILS], "message_id string, place long, sent long, text string, depth int")
    rows = {r["message_id"]: r for r in build_conversations(mails).collect()}
    assert {k: (r["conversation_id"], r["reply_to"], r["depth"]) for k, r in rows.items()} == {
        "a": ("a", None, 0), "b": ("a", "a", 1), "c": ("a", "b", 2), "d": ("d", None, 0), "e": ("d", "d", 1),
        "f": ("f", None, 0), "g": ("g", None, 0), "h": ("h", None, 0), "i": ("i", None, 0),
    }
    assert rows["c"]["text"] == "Where?" and rows["b"]["text"] == "Yes." and rows["h"]["text"] == ""
    assert build_conversations(mails.limit(0)).count() == 0


def test_long_chains_are_followed_to_their_start(spark):
    chain = [(i, 1, i, f"line {i}" if i == 0 else f"> line {i - 1}\nline {i}") for i in range(40)]
    rows = build_conversations(spark.createDataFrame(chain, "message_id long, place long, sent long, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["depth"]) for r in rows} == {(i, 0, i) for i in range(40)}
