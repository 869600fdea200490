"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams (one to three letters, a
space marking word ends) by rank.  A document's own list is compared with each profile:
the out-of-place distance sums how far every n-gram is from its rank there, a missing one
counting as the length of the profile.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.arrow_text import pieces
from rillet.llm.tables import keep, read

UNKNOWN = "und"
SPACE = 32
#: Bits of a code point; three fit in a signed 64-bit key.
BITS = 21
#: Bytes of text looked at together; the arrays for them are about forty times as large.
PIECE = 1 << 20


def _letters(codes: np.ndarray) -> np.ndarray:
    """Code points as lower-case letters, and spaces for all that aren't letters."""
    table = np.full(int(codes.max(initial=0)) + 1, SPACE, np.int64)
    for code in np.flatnonzero(np.bincount(codes)):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table[codes]


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the keys of all its n-grams in order; none if it has no letter."""
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = _letters(codes)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
        own = np.concatenate([[SPACE], codes[start:end], [SPACE]])
        own = own[np.concatenate([[True], (own[1:] != SPACE) | (own[:-1] != SPACE)])]
        if len(own) < 3:
            yield own[:0]
            continue
        pairs = own[:-1] << BITS | own[1:]
        yield np.concatenate([own[own != SPACE], pairs, pairs[:-1] << BITS | own[2:]])


def _ranked(keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys and their ranks; equally frequent ones share their middle rank."""
    found, counts = np.unique(keys, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:length]
    counts = counts[order]
    starts = np.flatnonzero(np.concatenate([[True], counts[1:] != counts[:-1]]))
    ends = np.concatenate([starts[1:], [len(counts)]])
    return found[order], np.repeat((starts + ends - 1) / 2, ends - starts)


def learn_profiles(docs: DataFrame, length: int = 300, most_docs: int = 2000) -> dict[str, list[int]]:
    """Each language's ``length`` most frequent n-grams, learned from ``text`` and ``lang``.

    Of each language about ``most_docs`` whole documents are read, or all if there are
    fewer: those whose hashed id is in the language's share, so that reruns agree.  Rows
    without text or language teach nothing.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = labelled.groupBy("lang").agg((F.lit(float(most_docs)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=PIECE):
            lang = np.array(batch.column("lang").to_pylist(), object)
            grams = list(_grams(batch.column("text")))
            for name in sorted(set(lang)):
                keys, counts = np.unique(np.concatenate([g for g, own in zip(grams, lang) if own == name]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys), pa.array(counts)], names=["lang", "gram", "n"])

    rows = labelled.select("doc_id", "lang", "text").join(keep(shares, "language-shares"), "lang")
    rows = rows.where(place < F.col("share")).select("lang", "text")
    counted = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], length: int = 300, with_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, 1 for a perfect match of ranks).

    Only ``text`` is looked at.  Null text and text without a letter are ``und`` with score
    0, and so is everything when there are no profiles; of equally near languages the
    first by name is taken.  Without ``with_text`` the texts are left out of the result, which spares
    their way back from Python.  Repeated rows are judged alike; other columns are kept, and
    input columns named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], np.int64))
    places = np.full((len(known) + 1, len(names)), np.nan)
    for column, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))

    def judge(keys: np.ndarray) -> tuple[str, float]:
        if not len(keys) or not names:
            return UNKNOWN, 0.0
        top, ranks = _ranked(keys, length)
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        off = np.abs(places[at] - ranks[:, None])
        distance = np.where(np.isnan(off), length, np.minimum(off, length)).sum(axis=0)
        best = int(np.argmin(distance))
        return names[best], float(1 - distance[best] / (length * len(top)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(keys) for part in pieces(iter([batch]), most=PIECE) for keys in _grams(part.column("text"))]
            added = [pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=[*kept, "lang_pred", "score"])

    kept = [c for c in docs.columns if with_text or c != "text"]
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *added]))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id; never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), profiles, with_text=False)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
