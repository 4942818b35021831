"""Conversation repair against trying all edits cheapest first.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chargewell.llm import conversations
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, place string"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


@pytest.mark.parametrize("bits", [1, 16])
def test_repairs_equal_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "_BLOCK_BITS", bits)  # two turns a block: long conversations span many
    chance, rows = random.Random(bits), []
    for conv in range(150):
        for turn in range(chance.randrange(1, 14)):
            role = chance.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if conv % 3 else ["user", "assistant"][turn % 2]
            text = chance.choice(["Yes.", "No!", "Why? ", "half", " ", "", None, "a\n", "Sure.\n"])
            rows += [(conv, None if chance.random() < 0.1 else turn * chance.choice([1, 1, 2]), role, text, "clash")] * chance.choice([1, 1, 1, 2])
    by_id = defaultdict(list)
    for conv, *turn, _ in rows:
        by_id[conv].append(tuple(turn))
    turns = spark.createDataFrame([*rows, (None, 1, "user", "No id.", "clash")], SCHEMA)
    repaired, report = conversations.repaired_conversations(turns)
    got = {r.conv_id: tuple(r[c] for c in COUNTS) for r in report.collect()}
    lines = defaultdict(list)
    for r in repaired.orderBy("place", "step").collect():
        lines[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert set(got) == set(by_id)
    for conv, own in by_id.items():
        want, kept = plain.repaired(own)
        assert (got[conv], lines[conv]) == (want, kept)
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest() if kept else None)


def test_no_turns(spark):
    repaired, report = conversations.repaired_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == conversations.conversation_digests(repaired).count() == 0
