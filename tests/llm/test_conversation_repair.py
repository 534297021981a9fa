"""Repaired conversations, against a search over all edits.  All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from quotematch.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NAMES = {"u": "user", "a": "assistant"}


def expected(turns: list) -> tuple:
    turns = sorted(((t, *(" " if c is None else c for c in words)) for t, *words in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        inner = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not inner else "duplicate" if (role, text) in seen else "truncated" if inner[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:  # the cheapest way first, and of those the first in ASCII
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role, (*out, f"{NAMES[role]}:")))
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                cost += faults[i] == "truncated"
                heapq.heappush(heap, (cost + 2, audit + "R", i + 1, role, (*out, f"{NAMES[role]}:{text}")))
                if own[:1] == role or (own[:1] == "s" and not last):
                    heapq.heappush(heap, (cost, audit + "K", i + 1, own[:1], (*out, f"{own}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.fixture(scope="module")
def conversations() -> dict[int, list]:
    rng = random.Random(4)
    out = {i: [(rng.choice([None, rng.randint(0, 30)]), rng.choice(["user", "user", "assistant", "system", "tool", "", None]),
                rng.choice(["a.", "b", "c!", "", " \n", "d?\t", "e.", None])) for _ in range(rng.randint(1, 14))] for i in range(200)}
    out[900] = [(i, "user", f"{i}.") for i in range(1500)]  # one long run
    return out


def test_repairs_equal_a_full_search(spark, conversations):
    rows = [(i, *turn, "own") for i, turns in conversations.items() for turn in turns]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = report.join(conversation_digests(repaired), "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()
    assert {row[0]: tuple(row)[1:] for row in found} == {i: expected(turns) for i, turns in conversations.items()}


def test_no_turns_and_turns_without_a_conversation(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
    report, repaired = repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi.", ""), (None, 2, "assistant", "Yes.", "")], SCHEMA))
    assert [(r.conv_id, r.audit) for r in report.collect()] == [(None, "KK")]
    assert [r.text for r in repaired.collect()] == ["Hi.", "Yes."]
