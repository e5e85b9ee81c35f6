"""Conversation repair against an exhaustive search; all turns are made up."""

from __future__ import annotations

import hashlib
import random
import sys
from functools import lru_cache

from tripstream.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def report(rows):
    """Counts of faults, cost, edits and digest for the (role, text) rows of a conversation."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        known = (role, text) in seen
        faults.append("blank" if not said else "duplicate" if known else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(at, last, inserted):
        """(cost, edits, lines) of the cheapest way on; at most three turns are inserted in a row."""
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(cost, letter, to, then, line=None, inserted=0):
            more, edits, lines = best(to, then, inserted)
            found.append((cost + more, letter + edits, lines if line is None else (line, *lines)))

        names = {"u": "user", "a": "assistant"}
        if inserted < 3:
            add(5, "I", at, FOLLOWS[last], f"{names[FOLLOWS[last]]}:", inserted + 1)
        if at < len(rows):
            add(2, "D", at + 1, last)
            if faults[at] not in ("blank", "duplicate"):
                (role, text), extra = rows[at], 5 * (faults[at] == "truncated")
                if role[:1] == FOLLOWS[last] or role[:1] == "s" and last == "":
                    add(extra, "K", at + 1, role[:1], f"{role}:{text}")
                add(1 + extra, "R", at + 1, FOLLOWS[last], f"{names[FOLLOWS[last]]}:{text}")
        return min(found, key=lambda f: f[:2], default=(10**9, "", ()))

    cost, edits, lines = best(0, "", 0)
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _found(spark, rows):
    turns = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    return {r["conv_id"]: tuple(r[c] for c in columns) for r in report_repairs(repair_conversations(turns)).collect()}


def test_cheapest_repairs_of_many_conversations(spark):
    """Also of some that are longer than a block, and of blocks that begin anywhere."""
    sys.setrecursionlimit(10_000)
    pick, rows = random.Random(5), []
    for conv in range(300):
        for turn in range(pick.choice([1, 2, 3, 5, 8, 8, 150 if conv % 50 == 0 else 4])):
            role = pick.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            text = pick.choice(["", "\t", "same.", f"said {turn}", *[f"said {turn}."] * 6])
            rows.append((conv, turn * 2 if conv % 3 else turn, role, text))
    found = _found(spark, rows)
    assert len(found) == 300
    for conv in range(300):
        own = [row for row in rows if row[0] == conv]
        assert found[conv] == ((len(own) - 1) * (conv % 3 > 0), *report([row[2:] for row in own]))


def test_odd_turns_have_a_defined_order(spark):
    rows = [(1, None, None, None), (1, None, "user", "b?"), (1, None, "user", "a?"), (1, 7, "assistant", "c."), (None, 1, "user", "x.")]
    found = _found(spark, [*rows, rows[3]])
    assert found[1] == (0, *report([(" ", " "), ("user", "a?"), ("user", "b?"), ("assistant", "c."), ("assistant", "c.")]))
    assert found[None] == (0, *report([("user", "x.")]))


def test_repaired_rows_carry_their_edits(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Bye.")], SCHEMA.rsplit(",", 1)[0])
    rows = {r["turn"]: r for r in repair_conversations(turns).collect()}
    assert [rows[k]["edits"] for k in range(3)] == ["D", "K", "R"]
    assert rows[2]["new_role"] == "assistant" and {r["tail"] for r in rows.values()} == {""}
    assert repair_conversations(turns.limit(0)).count() == 0 and _found(spark, []) == {}
