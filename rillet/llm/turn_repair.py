"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant; or nothing at all.  Turns may be kept, given another role,
deleted or inserted.  Each choice is an arc with a whole-number cost in a lattice: its nodes are the places
between turns, once for each role that the repaired conversation may have reached there.

The cheapest way through the lattice is found by the auction algorithm for shortest
paths.  Every node has a price, never above the cost of an arc that leaves it plus the price
where that arc leads.  A path grows along the arcs that meet this bound; where none
does, the price of its last node rises and the path loses that node.  Once the path reaches nodes with final
prices, its own are final too.  Working from the last turn to the first, all prices become final,
and the arcs that meet their bound are just those on cheapest ways to the end.  Following
them from the first turn, always by the first letter in the alphabet, gives the repair.

Both directions pass over sorted rows and remember only one place of one conversation,
so a conversation can have any number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.tables import keep

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Roles reached so far: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: What may follow each of them.
NEXT = {NONE: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Prices after the last turn: a conversation must not end after a system or user turn.
END = (0, 2 * INSERT, INSERT, 0)

WHITE = " \t\n\x0b\f\r"
ORDER = ("conv_id", "turn", "role", "digest")
EDITS = "place long, turn long, was string, fault string, edit string, role string, text string, cost long"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _over(initial: str, fault: str | None, reached: int) -> list[tuple[str, int, int]]:
    """The arcs over one turn: (letter, cost, role reached after it)."""
    if fault in ("blank", "duplicate"):
        return [("D", DELETE, reached)]
    extra, arcs = TRUNCATED if fault else 0, [("D", DELETE, reached)]
    for to in NEXT[reached]:
        if NAMES[to][0] == initial:
            arcs.append(("K", KEEP + extra, to))
        elif to != SYSTEM:
            arcs.append(("R", REROLE + extra, to))
    return arcs


def _inserts(role: int) -> list[tuple[str, int, int]]:
    return [("I", INSERT, to) for to in NEXT[role] if to != SYSTEM]


@lru_cache(maxsize=65536)
def settle(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Final prices before a turn, by auction, from the final prices ``after`` it."""
    prices = [min(after)] * 4  # no arc costs less than nothing, so this is within all bounds
    for start in NEXT:
        path = [start]
        while True:
            node = path[-1]
            ways = [(cost + after[to], None) for _, cost, to in _over(initial, fault, node)] + [(cost + prices[to], to) for _, cost, to in _inserts(node)]
            bound, to = min(ways, key=lambda way: way[0])
            if prices[node] < bound:
                prices[node] = bound
                path = path[:-1] or path
            elif to is None:
                break
            else:
                path.append(to)
    return tuple(prices)


def _look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from the last turn to the first, with the final prices after each turn as ``ahead``."""
    current, prices = object(), END
    for batch in batches:
        ahead = []
        for conv, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
            if conv != current:
                current, prices = conv, END
            least = min(prices)
            prices = tuple(p - least for p in prices)
            ahead.append(bytes(prices))
            prices = settle(initial, fault, prices)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ahead, pa.binary())], names=[*batch.schema.names, "ahead"])


class _Trace:
    """The way through one conversation after another, in the order of their turns."""

    def __init__(self) -> None:
        self.conv, self.reached, self.place = None, NONE, 0

    def edit(self, kind: str, cost: int, role: str | None = None, turn: int | None = None, was: str | None = None,
             fault: str | None = None, row: int | None = None) -> tuple:
        self.place += 1
        return self.conv, self.place, turn, was, fault, kind, role, row, cost

    def insert(self) -> tuple:
        _, cost, self.reached = _inserts(self.reached)[0]
        return self.edit("insert", cost, NAMES[self.reached])

    def end(self) -> Iterator[tuple]:
        """What a conversation still needs after its last turn."""
        while self.reached in (SYSTEM, USER):
            yield self.insert()

    def over(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """The edits of one batch of turns."""
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "initial", "fault", "copies", "ahead"))
        for row, (conv, turn, was, initial, fault, copies, ahead) in enumerate(zip(*columns)):
            if conv != self.conv:
                yield from self.end()
                self.conv, self.reached, self.place = conv, NONE, 0
            before = settle(initial, fault, tuple(ahead))
            while True:
                price = before[self.reached]
                tight = [(letter, cost, to) for letter, cost, to in _over(initial, fault, self.reached) if cost + ahead[to] == price]
                tight += [arc for arc in _inserts(self.reached) if arc[1] + before[arc[2]] == price]
                letter, cost, to = min(tight)
                if letter != "I":
                    break
                yield self.insert()
            self.reached = to
            if letter == "D":
                yield self.edit("delete", cost, None, turn, was, fault)
            else:
                yield self.edit("keep" if letter == "K" else "rerole", cost, was if letter == "K" else NAMES[to], turn, was, fault, row)
            for _ in range(copies - 1):
                yield self.edit("delete", DELETE, None, turn, was, "blank" if fault == "blank" else "duplicate")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trace, names = _Trace(), ["conv_id", *(field.split()[0] for field in EDITS.split(", "))]

    def table(edits: tuple, texts: pa.Array, conv_type: pa.DataType) -> pa.RecordBatch:
        conv, place, turn, was, fault, kind, role, row, cost = zip(*edits)
        text = texts.take(pa.array(row, pa.int64()))
        inserted = pa.array([k == "insert" for k in kind])
        text = pc.if_else(inserted, pa.scalar("", texts.type), text)
        strings = [pa.array(c, pa.string()) for c in (was, fault, kind, role)]
        numbers = [pa.array(c, pa.int64()) for c in (place, turn)]
        return pa.RecordBatch.from_arrays([pa.array(conv, conv_type), *numbers, *strings, text, pa.array(cost, pa.int64())], names=names)

    kinds = pa.string(), pa.int64()
    for batch in batches:
        kinds = batch.column("text").type, batch.column("conv_id").type
        for edits in batched(trace.over(batch), 10_000):
            yield table(edits, batch.column("text"), kinds[1])
    last = tuple(trace.end())
    if last:
        yield table(last, pa.array([], kinds[0]), kinds[1])


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    One row per edit, in the order of ``place``: the ``turn`` it is about, the role that this ``was``, its
    first ``fault`` (blank, duplicate or truncated), the ``edit`` (keep, rerole, delete or insert) and its
    ``cost``, and the ``role`` and ``text`` that result, null if deleted.  Of equally cheap repairs the
    one whose letters D, I, K, R come first in the alphabet is taken.

    Turns are ordered by ``turn``, null ones first, then by role and a digest of the text, so repeated
    turn numbers have a defined order.  Null roles and texts count as one space.  Repeated rows are duplicates.
    A null ``conv_id`` is a conversation of its own, other columns are ignored, and empty input gives no rows.
    """
    texts = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("digest", F.sha2("text", 256))
    # Equal rows become one with a count before anything gathers a conversation.
    texts = keep(texts.groupBy(*ORDER).agg(F.first("text").alias("text"), F.count("*").alias("copies")), "turns")
    spot = F.struct(F.col("turn").isNotNull(), "turn")
    again = texts.groupBy("conv_id", "role", "digest").agg(F.min(spot).alias("earliest"), F.count("*").alias("spots")).where("spots > 1")
    again = again.select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "earliest")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    said = F.rtrim("text", F.lit(WHITE))
    fault = F.when(said == "", "blank").when(F.col("earliest") < spot, "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    rows = texts.join(again, same, "left").select(*ORDER, "text", "copies", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    backward = rows.repartition("conv_id").sortWithinPartitions(*[F.desc(c) for c in ORDER])
    priced = backward.mapInArrow(_look_ahead, T.StructType([*rows.schema.fields, T.StructField("ahead", T.BinaryType())]))
    # Both passes run in one task: the rows of a conversation stay where they are.
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(EDITS).fields])
    return priced.sortWithinPartitions(*ORDER).mapInArrow(_edits, schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order; only its letters are held in memory."""
    fields = [field.split()[0] for field in REPORT.split(", ")]

    def finished(conv, seen, turns, audit, digest) -> dict:
        gaps = turns["last"] - turns["first"] + 1 - turns["distinct"] if turns else 0
        return {"conv_id": conv, "gaps": gaps, **seen, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}

    conv, seen = None, None
    for batch in batches:
        done = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "was", "fault", "edit", "role", "text", "cost"))):
            now, turn, was, fault, edit, role, text, cost = row
            if seen is None or now != conv:
                if seen is not None:
                    done.append(finished(conv, seen, turns, audit, digest))
                conv, seen, turns = now, dict.fromkeys(fields[1:6], 0), {}
                audit, digest, before, lines = bytearray(), sha256(), None, 0
            if turn is not None:
                turns["distinct"] = turns.get("distinct", 0) + (turns.get("last") != turn)
                turns["last"] = turn
                turns.setdefault("first", turn)
            if edit != "insert":
                seen["illegal"] += before is not None and before + was[:1] not in ("su", "ua", "au")
                before = was[:1]
            if fault:
                seen[fault] += 1
            seen["cost"] += cost
            audit += edit[0].upper().encode()
            if role is not None:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if done:
            yield _report_table(done, fields, batch)
    if seen is not None:
        yield _report_table([finished(conv, seen, turns, audit, digest)], fields, batch)


def _report_table(rows: list[dict], fields: list[str], like: pa.RecordBatch) -> pa.RecordBatch:
    kinds = [like.column("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[f] for r in rows], k) for f, k in zip(["conv_id", *fields], kinds)], names=["conv_id", *fields])


def report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, from the rows of :func:`repair`.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faulty turns, and ``illegal``
    neighbouring turns whose roles don't follow each other.  ``audit`` has the first letter of each edit, and
    ``repaired_sha256`` covers the repaired ``role:text`` lines.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_reports, T.StructType([edits.schema["conv_id"], *T.StructType.fromDDL(REPORT).fields]))
