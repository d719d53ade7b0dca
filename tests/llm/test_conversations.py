"""Repairs against a plain search over all edits."""

import random

from fitloom.llm.conversations import conversation_digests, diagnose_conversations, repair_conversations
from tests.llm.conversation_cases import repair

COLUMNS = "conv_id long, turn long, role string, text string, audit int, step string"


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = diagnose_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair_conversations(turns, found)).collect()}
    empty = repair([])[-1]
    return {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, empty)) for r in found.collect()}


def test_random_conversations(spark):
    # Made-up turns.
    rng = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "so", " \t\n", "", None, "why? \r\n", "é", "a.b"]
    rows = []
    for conv_id in range(400):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(roles) if rng.random() < 0.3 else roles[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            row = (conv_id, None if rng.random() < 0.1 else turn + rng.randint(0, 2), role, text, 0, "x")
            rows += [row] * rng.choice([1, 1, 1, 2])
    want = {}
    for c, turn, role, text, *_ in rows:
        want.setdefault(c, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert repaired(spark, rows) == {c: repair(own) for c, own in want.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"Made up {i}.", 0, "") for i in range(120)]
    assert repaired(spark, rows) == {1: repair([r[1:4] for r in rows])}
    assert repaired(spark, rows[:0]) == {}


def test_repaired_turns(spark):
    # A made-up conversation that lost its answer and gained a repeated question.
    rows = [(5, 0, "system", "Be kind.", 0, ""), (5, 1, "user", "Why?", 0, ""), (5, 1, "user", "Why?", 0, ""), (5, 3, "user", "Go on.", 0, "")]
    turns = spark.createDataFrame(rows, COLUMNS)
    found = diagnose_conversations(turns)
    assert found.first()["audit"] == "KKDR"
    got = sorted(tuple(r) for r in repair_conversations(turns, found).collect())
    assert got == [(5, 0, "K", "system", "Be kind."), (5, 1, "K", "user", "Why?"), (5, 2, "R", "assistant", "Go on.")]
