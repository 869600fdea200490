"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed hash.  A source's budget is met by taking the
documents whose hash lies below a threshold, so a row is judged on its own and
nothing is sorted.  The threshold comes from a histogram of words per source and
hash bucket; only the bucket in which the budget runs out is counted again in
finer buckets.  A larger budget only ever adds documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import keep, read

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


def words_in(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Words wanted from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  The sources, in
    order of their names (null last), take the weights in turn.  They share
    ``share`` times all words by weight; none gets over ``max_repeats`` times its
    own size, and what it can't take goes to the others by weight.

    Filling sources in order of size per weight gives one water level per source;
    the highest is the final one.  The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_repeats))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / F.sum("weight").over(
        fill.rowsBetween(0, Window.unboundedFollowing)
    )
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _crossing(histogram: DataFrame, bucket: str, budget: str) -> DataFrame:
    """Per source, the bucket in which the running sum passes the budget, and what is left for it."""
    order = Window.partitionBy("source").orderBy(bucket)
    return (
        histogram.withColumn("below", F.sum("words").over(order) - F.col("words"))
        .where((F.col("below") <= F.col(budget)) & (F.col(budget) < F.col("below") + F.col("words")))
        .withColumn("left", F.col(budget) - F.col("below"))
        .drop("below")
    )


def thresholds(measured: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """One row per source: its target, whole repeats, threshold and the part taken at the threshold.

    ``measured`` has ``source``, ``size`` and ``hash`` for each document.
    """
    bucket, fine = _buckets(F.col("hash"))
    coarse = keep(measured.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(
        coarse.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_repeats
    )
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = keep(
        targets.withColumn("repeats", repeats.cast("long"))
        .withColumn("extra", F.col("target") - F.col("repeats") * F.col("source_size")),
        "mix-targets",
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    first = _crossing(coarse.join(targets, same(coarse, targets)).drop(targets["source"]), "bucket", "extra")
    first = keep(first.select("source", "bucket", F.col("left").alias("budget")), "mix-boundary")
    inside = (
        measured.withColumn("at", bucket)
        .join(first, same(measured, first) & (F.col("at") == first["bucket"]))
        .groupBy(measured["source"], "bucket", "budget", fine.alias("fine"))
        .agg(F.sum("size").alias("words"))
    )
    second = _crossing(inside, "fine", "budget").select(
        F.col("source").alias("cut_source"), "bucket", "fine", (F.col("left") / F.col("words")).alias("part")
    )
    plan = targets.join(second, targets["source"].eqNullSafe(second["cut_source"]), "left").drop("cut_source", "extra")
    return keep(plan, "mix-plan")


def _buckets(hashed: Column) -> tuple[Column, Column]:
    """The leading ten bits of a hash and the ten after them."""
    return F.shiftrightunsigned(hashed, 54), F.shiftrightunsigned(hashed, 44).bitwiseAND(F.lit(BUCKETS - 1))


def measure(docs: DataFrame, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, hash) of every document, written out so that texts are read once."""
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return keep(docs.select("doc_id", "source", words_in(F.col("text")).alias("size"), hashed.alias("hash")), "mix-sizes")


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (source, size, hash, ...) with what the plan of :func:`thresholds` takes of each."""
    plan = plan.select(*[F.col(c).alias(f"_plan_{c}") for c in plan.columns])
    bucket, fine = _buckets(F.col("hash"))
    place = F.struct(bucket.alias("b"), fine.alias("f"))
    cut = F.struct(F.col("_plan_bucket").alias("b"), F.col("_plan_fine").alias("f"))
    extra = F.when(place < cut, F.col("size")).when(place == cut, F.round(F.col("size") * F.col("_plan_part"))).otherwise(0)
    return (
        rows.join(plan, rows["source"].eqNullSafe(plan["_plan_source"]))
        .withColumn("source_size", F.col("_plan_source_size"))
        .withColumn("target", F.col("_plan_target"))
        .withColumn("taken", (F.col("_plan_repeats") * F.col("size") + F.coalesce(extra, F.lit(0))).cast("long"))
        .drop("hash", *plan.columns)
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0, seed: int = 7
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: words the mix takes of each document.

    ``taken`` counts repeats: a document read once and then half again has
    1.5 times its size.  Only documents exactly at a source's threshold are taken
    in part, so that the source meets its target to within a word per such
    document.  Reruns agree, whatever the order or partitioning of the rows.

    Null text has size 0 and takes 0.  A null source is a source.  Rows with the
    same ``doc_id`` are taken or left alike.  Empty input gives no rows.  Other
    columns are kept; input columns named like the added ones, or ``hash``, are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "hash")
    plan = thresholds(measure(docs, seed), weights, share, max_repeats)
    sized = docs.withColumn("size", words_in(F.col("text"))).withColumn("hash", F.xxhash64(F.lit(seed), F.col("doc_id")))
    return take(sized, plan)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 5 : 2 : 1 to one and a half times the corpus."""
    sizes = measure(read(spark, data_dir, "documents"))
    plan = thresholds(sizes, weights=(5, 2, 1), share=1.5, max_repeats=2.0)
    return take(sizes, plan).select("doc_id", "size", "source_size", "target", "taken")
