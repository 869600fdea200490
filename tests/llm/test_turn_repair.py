"""Conversation repair against every possible edit sequence, on turns made up for the test."""

import heapq
import random
import re
from hashlib import sha256

from rillet.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string, fault string"


def faults(rows):
    found, seen = [], set()
    for _, role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired) by search in the order of cost, then letters."""
    marks, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, shape, turns = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, audit, turns
        if (i, shape[-1:]) in done:
            continue
        done.add((i, shape[-1:]))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[shape[-1:]]
        for letter, role in (("u", "user"), ("a", "assistant")):
            if letter in follows:
                heapq.heappush(heap, (cost + 5, audit + "I", i, shape + letter, (*turns, f"{role}:")))
        if i == len(rows):
            continue
        _, was, text = rows[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, shape, turns))
        if marks[i] in (None, "truncated"):
            extra = 5 if marks[i] else 0
            if was[:1] and was[:1] in follows:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, shape + was[0], (*turns, f"{was}:{text}")))
            for letter, role in (("u", "user"), ("a", "assistant")):
                if letter in follows:
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, shape + letter, (*turns, f"{role}:{text}")))


def expected(conv, rows):
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), sha256(r[2].encode()).hexdigest()))
    turns, marks = [t for t, _, _ in rows if t is not None], faults(rows)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, repaired = cheapest(rows)
    counts = [marks.count(f) for f in ("blank", "duplicate", "truncated")]
    return (conv, gaps, *counts, illegal, cost, audit, sha256("\n".join(repaired).encode()).hexdigest())


def frame(spark, conversations):
    rows = [(conv, *row, "p", "c", "f") for conv, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = random.Random(7)
    roles = ["user", "assistant"] * 4 + ["system", "u", "tool", "", " ", None]
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t\n", "é.  ", "x . y", None]
    conversations = {
        conv: [(rng.choice([None, rng.randrange(12), rng.randrange(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.")
               for _ in range(rng.randrange(1, 9))]
        for conv in range(600)
    }
    conversations[-1] = [(3, "user", "Same.")] * 5
    conversations[-2] = [(2**40, "assistant", "Far. " * 100_000), (2, "user", "Near.")]
    edits = turn_repair.repair(frame(spark, conversations))
    got = sorted(map(tuple, turn_repair.report(edits).collect()))
    assert got == sorted(expected(conv, rows) for conv, rows in conversations.items())


def test_a_conversation_longer_than_any_batch(spark):
    rng = random.Random(8)
    turns = [(i, rng.choice(["user", "assistant"]), f"Turn {i % 20_000}" + rng.choice([".", "."]) ) for i in range(25_000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        got = turn_repair.report(turn_repair.repair(frame(spark, {1: turns, None: [(0, "user", "Hm?")]}))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == sorted([expected(1, turns), expected(None, [(0, "user", "Hm?")])], key=str)


def test_no_turns(spark):
    edits = turn_repair.repair(spark.createDataFrame([], SCHEMA))
    assert edits.collect() == [] and turn_repair.report(edits).collect() == []
