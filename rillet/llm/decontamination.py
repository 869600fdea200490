"""Benchmark decontamination: find benchmark passages in training documents.

Benchmark texts and documents are normalised to the same words.  Every run of
``n`` words of a benchmark item is a window; a document word inside an occurrence
of a window is hit.  The hashes of all windows go to every task as a Bloom filter, which
the documents' own windows are looked up in, so documents are neither shuffled nor expanded:
only the few windows found in it leave their row, to be verified against the benchmark.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import keep, read

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Most longs in the filter (16 MB).  Beyond four million windows it gets fuller, and more windows wait for the join.
MOST_LONGS = 1 << 21

HITS = "array<struct<at:int,length:int,hash:bigint,check:bigint>>"


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and all other characters beyond ASCII."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    plain = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(plain, SEPARATORS), "")


def _codes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _marked(at: str, length: int | str) -> str:
    """A hash of three words of the window of ``codes`` at ``at``, quicker to make than the hash of all."""
    places = (at, f"{at} + {length} div 2", f"{at} + {length} - 1")
    return f"xxhash64({', '.join(f'get(codes, cast({p} AS int))' for p in places)})"


def _bits(hash: str) -> str:
    """Three bits of a long, picked by a hash."""
    return " | ".join(f"shiftleft(1L, cast(shiftrightunsigned({hash}, {by}) & 63 AS int))" for by in (58, 52, 46))


def _filter_longs(windows: DataFrame) -> DataFrame:
    """One row with the Bloom filter of all marks and hashes, an array of longs; each hash has its bits in one of them."""
    size = min(max(windows.count(), 1), MOST_LONGS)
    hashes = windows.select(F.explode(F.array("mark", "hash")).alias("h"))
    filled = hashes.groupBy(F.pmod("h", F.lit(size)).alias("id")).agg(F.expr(f"bit_or({_bits('h')})").alias("bits"))
    every = windows.sparkSession.range(size).join(filled, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"].alias("longs"))


def _windows(length: int, known: str) -> Column:
    """The windows of ``length`` words of a row's ``codes`` that the filter ``known`` holds, as (at, length, hash, check)."""
    held = lambda h: f"(~get({known}, cast(pmod({h}, size({known})) AS int)) & ({_bits(h)})) = 0"
    starts = f"CASE WHEN size(codes) >= {length} THEN sequence(0, size(codes) - {length}) ELSE cast(array() AS array<int>) END"
    likely = f"filter({starts}, at -> exists(array({_marked('at', length)}), mark -> {held('mark')}))"
    words = ", ".join(f"get(codes, at + {j})" for j in range(length))
    window = f"struct(at, {length} AS length, xxhash64(0, {words}) AS hash, xxhash64(1, {words}) AS check)"
    return F.expr(f"filter(transform({likely}, at -> {window}), w -> {held('w.hash')})")


def benchmark_windows(benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Distinct (item_id, length, hash, check, mark): each item's windows; a shorter item is one window.

    An array hashes like its elements one by one, so these hashes equal those of ``_windows``.
    """
    rows = benchmark.select("item_id", _codes(words_of(F.col("text"))).alias("codes")).where("size(codes) > 0")
    rows = rows.withColumn("length", F.least(F.size("codes"), F.lit(n)))
    rows = rows.withColumn("at", F.explode_outer(F.expr("sequence(0, size(codes) - length)")))
    window = F.slice("codes", F.col("at") + 1, F.col("length"))
    return rows.select(
        "item_id", "length", F.xxhash64(F.lit(0), window).alias("hash"), F.xxhash64(F.lit(1), window).alias("check"),
        F.expr(_marked("at", "length")).alias("mark"),
    ).distinct()


def scan(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """One row per ``doc_id``: n_words, n_hit (words inside a benchmark window), n_items and item_ids.

    A window that the filter holds is verified by a second, independent hash, which makes
    128 bits that must agree.

    Null or wordless documents have no hits and null or wordless items no windows.
    Rows with the same ``doc_id`` count as one document, repeated items as one item
    each.  Other columns are ignored; empty tables give no rows or no hits.
    """
    windows = keep(benchmark_windows(benchmark, n), "benchmark-windows")
    lengths = [r.length for r in windows.select("length").distinct().orderBy("length").collect()]
    spark, known = docs.sparkSession, f"benchmark_filter_{uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {known} array<bigint>")
    spark.sql(f"SET VARIABLE {known} = (SELECT longs FROM {{filter}})", filter=_filter_longs(windows))
    found = [_windows(length, known) for length in lengths]
    hit = F.explode_outer(F.concat(*found) if found else F.lit(None).cast(HITS))
    scanned = docs.select("doc_id", _codes(words_of(F.col("text"))).alias("codes")).select("doc_id", F.size("codes").alias("n_words"), hit.alias("hit"))
    spark.sql(f"DROP TEMPORARY VARIABLE {known}")  # The plan holds its value now.
    hits = (
        scanned.select("doc_id", "n_words", F.struct("hit.at", "hit.length").alias("span"), "hit.hash", "hit.check")
        .join(windows.select("hash", "check", "item_id"), ["hash", "check"], "left")
    )
    real = F.col("item_id").isNotNull()
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))
    return (
        hits.groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set(F.when(real, F.col("span"))).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .select(
            "doc_id", "n_words",
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.size("item_ids").cast("long").alias("n_items"), "item_ids",
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; rows with a null ``doc_id`` stay."""
    leaked = keep(scan(docs, benchmark, n).where("n_hit > 0").select("doc_id"), "contaminated")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside ten-word benchmark passages, and the items they come from."""
    found = scan(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
