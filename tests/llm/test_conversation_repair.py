"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pytest

from duesight.llm import conversation_repair
from duesight.llm.conversation_repair import audit_conversations, repair_conversations

SPACES = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, at string, fault int"


def plain(turns):
    """The whole result row of one conversation whose turns are in order."""
    turns = [(t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(SPACES)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def least(i, last, inserted):
        """Least (cost, audit, lines) of the turns from i on, after a turn of role ``last``."""
        then = "user" if last != "u" else "assistant"
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        step = lambda cost, edit, line, rest: options.append((cost + rest[0], edit + rest[1], line + rest[2]))
        if inserted < 3:
            step(2, "I", (f"{then}:",), least(i, then[0], inserted + 1))
        if i < len(turns):
            (_, role, text), late = turns[i], int(faults[i] == "truncated")
            step(3, "D", (), least(i + 1, last, 0))
            if faults[i] in ("", "truncated"):
                step(2 + late, "R", (f"{then}:{text}",), least(i + 1, then[0], 0))
                if (last or "-") + role[:1] in ("-s", "-u", "su", "au", "ua"):
                    step(late, "K", (f"{role}:{text}",), least(i + 1, role[0], 0))
        return min(options) if options else (10**9, "", ())

    cost, audit, lines = least(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, lengths):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "I wonder", "Well. ", " ", "", None]
    rows = []
    for conv, n in enumerate(lengths):
        roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool", None, ""]])
        rows += [(conv, t if t or conv % 3 else None, rng.choice(roles), rng.choice(texts[:5] if conv % 2 else texts) if rng.random() < 0.4 else f"Made up {t}{rng.choice('.?a')}")
                 for t in range(n) if rng.random() > 0.1]
    return rows


def check(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in audit_conversations(df).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0))
    expected = {conv: plain([r[1:] for r in part]) for conv, part in groupby(order, key=lambda r: r[0])}
    assert found == expected


@pytest.mark.parametrize("bits", [12, 2])
def test_cheapest_repair_also_across_blocks(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    rows = made_up(bits, [rng.choice([1, 2, 3, 5, 8, 8, 12, 40]) for _ in range(80)] + [150])
    rows += [(None, 1, "user", "A conversation without an id."), (900, 0, "user", "Same."), (900, 0, "user", "Same."), (900, 0, "user", "Same.")]
    check(spark, rows)


def test_long_text_and_no_turns(spark):
    check(spark, [(1, 0, "user", "long " * 200_000 + "."), (1, 1, "assistant", "\t" * 100_000)])
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).count() == 0


def test_each_edit_has_its_row(spark):
    rows = [(7, 0, "user", "Hello?"), (7, 1, "user", "Hello?"), (7, 3, "user", "Fine.")]
    edits = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = [(r.turn, r.fault, r.edit, r.role, r.text) for r in edits.orderBy("at", "step").collect()]
    assert found == [(0, "", "K", "user", "Hello?"), (1, "duplicate", "D", None, None), (3, "", "R", "assistant", "Fine.")]
