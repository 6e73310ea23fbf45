"""Conversation repair against an independent search for the cheapest edits."""

import hashlib
import heapq
import random

import pytest

from churnkit.llm.conversation_repair import repair_conversations, transcript_digests

SCHEMA = "conv_id long, turn int, role string, text string, edit string, place int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_edits(roles, faults):
    """Uniform-cost search over the turns read and the last role written."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(roles) and last in ("", "a"):
            return cost, letters
        made = [r for r in FOLLOWS[last] if r != "s"]
        for role in made:
            heapq.heappush(heap, (cost + 2, letters + "I", at, role))
        if at < len(roles):
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if faults[at] in ("", "truncated"):
                more = cost + (faults[at] == "truncated")
                if roles[at][:1] and roles[at][:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (more, letters + "K", at + 1, roles[at][:1]))
                for role in made:
                    heapq.heappush(heap, (more + 2, letters + "R", at + 1, role))


def expected(turns):
    """Report and repaired turns of one conversation, from rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, letters = cheapest_edits([r for _, r, _ in rows], faults)
    repaired, at = [], 0
    for letter in letters:
        after = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        if letter in "IR":
            repaired.append((after, rows[at][2] if letter == "R" else ""))
        elif letter == "K":
            repaired.append(rows[at][1:])
        at += letter != "I"
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, letters), repaired


def made_up_conversations(rng):
    """Made-up chats with missing, repeated and unnumbered turns, odd roles and cut texts."""
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", " \n", None, "", "Why? \t", "A. b", "ü"]
    for conv in range(150):
        size = rng.choice([1, 2, 3, 5, 8, 20])
        yield conv, [(rng.choice([None, *range(size + 2)]), rng.choice(roles), f"{rng.choice(texts) or ''}" or None) for _ in range(size)]
    yield 500, [(k // 3, ("user", "assistant")[k % 2], f"{k % 70}.") for k in range(300)]


@pytest.mark.parametrize("batch", [7, 10_000])
def test_repairs_equal_an_independent_search(spark, batch):
    """Small batches cut conversations into many parts that are parsed apart."""
    chats = dict(made_up_conversations(random.Random(1)))
    rows = [(conv, *turn, "clashing", 1) for conv, turns in chats.items() for turn in turns]
    random.Random(2).shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
        reports = {r.conv_id: tuple(r)[1:] for r in report.collect()}
        digests = {r.conv_id: r.sha256 for r in transcript_digests(turns).collect()}
        repaired = {}
        for r in turns.orderBy("conv_id", "position").collect():
            repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv, turns in chats.items():
        found, transcript = expected(turns)
        assert (reports[conv], repaired.get(conv, [])) == (found, transcript)
        lines = "\n".join(f"{role}:{text}" for role, text in transcript)
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == transcript_digests(turns).count() == 0
