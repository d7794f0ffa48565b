"""Conversation repair against trying all edits on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from flightmart.llm.repair import conversation_digests, repair_conversations

SCHEMA = "turn long, extra int, role string, conv_id long, text string"
SPACE = " \t\n\v\f\r"


def plain_repair(rows):
    """Cheapest edits by a search over (cost, letters), turn by turn."""
    faults, seen = [], set()
    for role, text in rows:
        stripped = (text or "").rstrip(SPACE)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else ""
        faults.append(fault or ("truncated" if stripped[-1] not in ".!?" else ""))
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        wanted = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[wanted]
        queue_more = [(cost + 3, audit + "I", at, wanted, (*out, f"{name}:"))]
        if at < len(rows):
            role, text = rows[at]
            queue_more.append((cost + 4, audit + "D", at + 1, state, out))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                queue_more.append((cost + 3 + more, audit + "R", at + 1, wanted, (*out, f"{name}:{text}")))
                first = (role or "")[:1]
                if first == wanted or (first == "s" and state == ""):
                    queue_more.append((cost + more, audit + "K", at + 1, first, (*out, f"{role}:{text}")))
        for entry in queue_more:
            heapq.heappush(queue, entry)
    initials = [(role or "o")[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def gaps(numbers):
    known = [n for n in numbers if n is not None]
    return max(known) - min(known) + 1 - len(set(known)) if known else 0


def made_up_turns():
    """Conversations with every kind of fault; one is long, one has no id, one no turn numbers."""
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why", "Is it? ", " \t", "", None, "Go on. And", "Well?\n"]
    rows = []
    for conv in [*range(60), None]:
        size = 400 if conv == 7 else draw.randint(1, 12)
        for turn in range(0, 2 * size, draw.choice([1, 2])):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = draw.choice(texts) if draw.random() < 0.5 else f"Line {draw.random()}{draw.choice(['.', '', '!'])}"
            rows.append((None if conv == 9 or draw.random() < 0.03 else turn, 1, role, conv, text))
    rows += [(turn, 1, ["user", "assistant"][turn % 2], 99, f"Turn {turn}.") for turn in range(300)]
    rows += [(5, 1, "user", 98, "Again.")] * 50
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("slice_rows", [37, 100_000])
def test_same_as_searching_all_edits(spark, slice_rows):
    rows = made_up_turns()
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA), slice_rows)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired.turns).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in repaired.conversations.collect()}
    assert len(found) == len({r[3] for r in rows})
    empty = hashlib.sha256().hexdigest()
    for conv in found:
        own = [r for r in rows if r[3] == conv]
        texts = {}  # turns of equal number and role may follow each other in any order
        for turn, _, role, _, text in own:
            texts.setdefault((turn, role), set()).add(text)
        assert found[conv][0] == gaps([r[0] for r in own])
        if all(len(t) == 1 for t in texts.values()):
            own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2] is not None, r[2] or ""))
            assert (*found[conv][1:], digests.get(conv, empty)) == plain_repair([(r[2], r[4]) for r in own])


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.conversations.collect() == [] and conversation_digests(repaired.turns).collect() == []
