"""Secret scans: rules for known forms, and a character network for what they miss.

Rules find assignments to names such as ``password``, access keys and long hexadecimal
strings.  Every other run of eight or more characters without a space, quote, bracket, comma or
semicolon is a candidate, be it letters only or full of signs.  The network learns from the
rules' own findings what secrets and harmless runs look like, with and without their
surroundings, and adds the candidates it takes for secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrow_text import pieces
from rillet.llm.char_net import CharNet, around, parts
from rillet.llm.tables import keep, read

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{32,}")
RUN = re.compile(r"""[^\x00-\x20\x7F-\U0010FFFF"'`<>()\[\]{},;]{8,}""")
DIGIT = re.compile("[0-9]")
KINDS = ("assign", "access", "hex", "learned")
FOUND = "array<struct<start:int,kind:int,end:int>>"
REMOVED = "[secret]"


def rule_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """What the rules find, as (start, kind, end) in code points, in order; and the secrets in it without their names."""
    low = text.lower()
    spans, values = [], []
    if any(name in low for name in NAMES):
        found = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 0, m.end()) for m in found]
        values += [m.span(2) for m in found]
    other = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16] if "AKIA" in text else []
    for run in LONG.finditer(text):
        other += [(run.start() + m.start(), 2, run.start() + m.end()) for m in HEX.finditer(run[0])]
    return sorted(spans + other), values + [(start, end) for start, _, end in other]


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """All runs, or what the rules left of them, that may be secrets."""
    runs, at = [], 0
    for start, _, end in [*spans, (len(text), 0, 0)]:
        if start > at:
            runs += [m.span() for m in RUN.finditer(text, at, start)]
        at = max(at, end)
    return runs


def examples(docs: DataFrame, most: int) -> DataFrame:
    """(kind, place, run, near, n): in each task the ``most`` runs of each kind with the lowest hash.

    Kinds are harmless runs without (0) and with a digit (1), which are rare but closer to secrets, and
    secrets (2).  Equal runs count once, with the first of their surroundings.  ``n`` adds up to
    the number of all runs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest, bar, n = ({}, {}, {}), [1 << 32] * 3, [0] * 3
        for batch in pieces(batches):
            for text in batch.column("text").to_pylist():
                spans, values = rule_spans(text)
                for secret, runs in enumerate((candidates(text, spans), values)):
                    for first, last in runs:
                        for start, end in parts(first, last):
                            said = text[start:end]
                            kind = 2 if secret else int(DIGIT.search(said) is not None)
                            n[kind] += 1
                            place = crc32(said.encode("utf-8", "replace"))
                            if place <= bar[kind]:
                                look = (said, around(text, first, last))
                                lowest[kind][place] = min(look, lowest[kind].get(place, look))
            for kind, looks in enumerate(lowest):
                for place in sorted(looks)[most:]:
                    del looks[place]
                if len(looks) == most:
                    bar[kind] = max(looks)
        rows = [
            {"kind": kind, "place": place, "run": look[0], "near": look[1], "n": 0 if i else n[kind]}
            for kind, looks in enumerate(lowest) for i, (place, look) in enumerate(looks.items())
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return docs.select("text").mapInArrow(run, "kind long, place long, run string, near string, n long")


def train(docs: DataFrame, most: int = 4000) -> CharNet:
    """A network trained on at most ``most`` secrets that a rule found and as many runs of each harmless kind.

    They are those with the lowest hash, each run once, so reruns agree.  Without
    examples of both, secrets and harmless runs, the network adds nothing.
    """
    found = keep(examples(docs, most), "secret-examples")
    looks = found.groupBy("kind", "place").agg(F.min(F.struct("run", "near")).alias("look"))
    lowest = Window.partitionBy("kind").orderBy("place")
    sample = looks.withColumn("nth", F.row_number().over(lowest)).where(F.col("nth") <= most)
    rows = sample.orderBy("nth", "kind").select("look.run", "look.near", "kind").collect()
    n = {r.kind: r.n for r in found.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    odds = n.get(2, 0) / max(n.get(0, 0) + n.get(1, 0), 1)
    return CharNet().fit([(r.run, r.near) for r in rows], [r.kind == 2 for r in rows], odds)


def all_spans(texts: list[str], net: CharNet) -> list[list[tuple[int, int, int]]]:
    """Each text's secrets, by rules and network, as (start, kind, end) in order."""
    every = [rule_spans(text)[0] for text in texts]
    runs = [(i, start, end) for i, text in enumerate(texts) for start, end in candidates(text, every[i])]
    for (i, start, end), yes in zip(runs, net.secrets([(texts[i], start, end) for i, start, end in runs])):
        if yes:
            every[i].append((start, 3, end))
    return [sorted(spans) for spans in every]


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: all secrets as (start, kind, end), ends exclusive, in code points.

    Null text counts as empty.  Null or repeated ids give a row each.  Other columns are
    ignored, and empty input gives no rows.
    """
    net = train(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in pieces(batches):
            found = all_spans(batch.column("text").to_pylist(), net)
            every = [[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(every, kind)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans {FOUND}")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; null texts stay null."""
    net = train(docs)

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        kept, at = [], 0
        for start, _, end in spans:
            if start >= at:
                kept += [text[at:start], REMOVED]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, cleaned = batch.schema.get_field_index("text"), []
            texts = batch.column(at)
            for piece in pieces(iter([batch.select(["text"])])):
                said = piece.column("text").to_pylist()
                cleaned.append(pa.array([clean(t, spans) for t, spans in zip(said, all_spans(said, net))], texts.type))
            if cleaned:
                batch = batch.set_column(at, batch.schema.field(at), pc.if_else(texts.is_null(), texts, pa.concat_arrays(cleaned)))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets, counted by rule and listed."""
    rows = scan(read(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return rows.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
    )
