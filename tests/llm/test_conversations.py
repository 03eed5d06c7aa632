"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from rollcall.llm import conversations
from rollcall.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def fault(role, text, seen):
    visible = text.strip(" \t\n\v\f\r")
    if not visible:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def with_insertions(best):
    best = dict(best)
    for _ in range(3):
        for end, (cost, letters, turns) in list(best.items()):
            after = FOLLOWS[end]
            found = cost + 3, letters + "I", turns + [NAMES[after] + ":"]
            best[after] = min(best.get(after, found), found)
    return best


def expected(turns):
    """Faults, cost, letters and turns of the cheapest repair, trying insertions at every place."""
    seen, faults, best = set(), defaultdict(int), {"": (0, "", [])}
    for role, text in turns:
        found = fault(role, text, seen)
        seen.add((role, text))
        faults[found] += 1
        after = {}
        for end, (cost, letters, kept) in [*best.items(), *with_insertions(best).items()]:
            ways = [(end, (cost + 4, letters + "D", kept))]
            if found in (None, "truncated"):
                cost += 3 * (found is not None)
                if role[:1] == FOLLOWS[end] or (role[:1], end) == ("s", ""):
                    ways.append((role[:1], (cost, letters + "K", kept + [f"{role}:{text}"])))
                ways.append((FOLLOWS[end], (cost + 3, letters + "R", kept + [f"{NAMES[FOLLOWS[end]]}:{text}"])))
            for new, way in ways:
                after[new] = min(after.get(new, way), way)
        best = after
    cost, letters, kept = min(way for end, way in with_insertions(best).items() if end in ("", "a"))
    return faults["blank"], faults["duplicate"], faults["truncated"], cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest()


@pytest.mark.parametrize("block", [3, 1024])
def test_cheapest_repair(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 5, 9, 60]) if conv else 400):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No", " ", None, f"Number {turn}!", f"Number {turn}.\n", f"{turn} and"]), "x"))
    by_conversation = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conversation[conv].append((role or "", text or ""))
    rng.shuffle(rows)
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r["conv_id"]: r for r in repair_report(repaired).collect()}
    assert len(got) == 150
    for conv, turns in by_conversation.items():
        r = got[conv]
        assert expected(turns) == (r["blank"], r["duplicate"], r["truncated"], r["cost"], r["audit"], r["repaired_sha256"])
        assert r["gaps"] == 0
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_turns_returned(spark):
    rows = [(7, 4, "assistant", "Fine.", "a"), (7, None, "user", "Well?", "b"), (7, 9, "user", "Bye", "c"), (None, 1, "user", "Hi.", "d"), (None, 1, "user", "Hi.", "d")]
    repaired = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, Edit string"))
    assert repaired.columns == ["conv_id", "turn", "role", "text", "fault", "old_role", "edit", "place"]
    found = [tuple(r)[:7] for r in repaired.orderBy("conv_id", "place").collect()]
    assert found == [
        (None, 1, "user", "Hi.", None, "user", "K"), (None, 1, "user", "Hi.", "duplicate", "user", "D"), (None, None, "assistant", "", None, None, "I"),
        (7, None, "user", "Well?", None, "user", "K"), (7, 4, "assistant", "Fine.", None, "assistant", "K"), (7, 9, "user", "Bye", "truncated", "user", "D")]
    report = {r["conv_id"]: r for r in repair_report(repaired).collect()}
    assert (report[7]["gaps"], report[7]["cost"], report[None]["cost"]) == (4, 4, 7)


def test_no_turns(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == 0 and repair_report(repaired).count() == 0
