"""Document fingerprints from spot signatures.

Common words (articles, prepositions) occur all through running text but rarely in
menus and boilerplate.  Each is an anchor: with the chain of content words that follows it,
it is a signature.  A document's fingerprint is its set of hashed signatures,
so texts that share most of their running text have much of it in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
ANCHORS = ("a", "the", "is", "in", "that", "le", "la", "et", "une", "der", "die", "und", "das", "que", "el", "los")
#: What stands between words: anything but letters, marks and digits.
SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, reach: int = 8) -> Column:
    """The sorted distinct signatures of a text as 64-bit hashes.

    A signature is an anchor and the next two content words.  Where no common word is among
    the last ``reach`` words, as in lists, every word is an anchor.  A text too short for a
    signature is one as a whole; null counts as empty.  Case and what stands between words
    make no difference otherwise.
    """
    text = F.coalesce(text, F.lit(""))
    common = lambda word: word.isin(*anchors)

    def parts(words: Column) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: common(F.get(words, i)))
        return F.struct(words.alias("words"), at.alias("at"), F.filter(words, lambda w: ~common(w)).alias("content"))

    def spots(found: Column) -> Column:
        words, at, content = found["words"], found["at"], found["content"]
        chain = lambda anchor, i: F.when(i + 1 < F.size(content), F.xxhash64(anchor, F.get(content, i), F.get(content, i + 1)))

        def alone(end: Column, k: Column) -> Column:
            """Signatures of the words that are far behind the common word before ``end``, the ``k``-th one."""
            start = F.when(k == 0, F.lit(0)).otherwise(F.get(at, k - 1) + reach)
            places = F.when(start < end, F.sequence(start, F.greatest(start, end - 1))).otherwise(F.array().cast("array<int>"))
            return F.transform(places, lambda i: chain(F.get(content, i - k), i - k + 1))

        # Before the k-th common word, at place p, there are p - k content words.
        usual = F.transform(at, lambda p, k: chain(F.get(words, p), p - k))
        return F.array_compact(F.concat(usual, F.flatten(F.transform(F.concat(at, F.array(F.size(words))), alone))))

    # One-element arrays name a value that several lambdas read, so that it is made once.
    words = F.array(F.array_remove(F.split(F.lower(text), SEPARATORS), ""))
    return F.flatten(
        F.transform(
            F.transform(F.transform(words, parts), spots),
            lambda f: F.when(F.size(f) > 0, F.sort_array(F.array_distinct(f))).otherwise(F.array(F.xxhash64(text))),
        )
    )


def fingerprint(signed: Column) -> Column:
    """A signature array as one string of hexadecimal hashes; equal texts have equal fingerprints."""
    return F.array_join(F.transform(signed, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two signature arrays, 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return F.when(left == right, F.lit(1.0)).otherwise(shared / (F.size(left) + F.size(right) - shared)).cast("double")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (kept_id, doc_id, likeness) of documents whose fingerprints are alike by at least ``least``.

    Documents with equal fingerprints are one class, named by its smallest id and
    listed with it.  Between classes, sets are partitioned by length: two sets can only
    be alike enough if the shorter has ``least`` of the longer's length, so each set
    meets only its own partition and the one above.  Inside a partition sets meet on one
    of their rarest signatures; a set has more of those than it may miss, so no pair is
    lost.  Null ids are left out; null and empty texts are alike; empty input gives no pairs.
    """
    sets = docs.where("doc_id IS NOT NULL").select("doc_id", signatures(F.col("text")).alias("sigs"))
    classes = sets.groupBy("sigs").agg(F.min("doc_id").alias("kept_id"))
    same = sets.join(classes, "sigs").where("doc_id <> kept_id").select("kept_id", "doc_id", F.lit(1.0).alias("likeness"))
    count = classes.select(F.explode("sigs").alias("sig")).groupBy("sig").agg(F.count("*").alias("df"))
    tagged = classes.select("kept_id", F.size("sigs").alias("n"), F.explode("sigs").alias("sig")).join(count, "sig")
    part = F.floor(F.log(F.col("n")) / math.log(1 / least) + 1e-9)
    spots = tagged.groupBy("kept_id", "n").agg(F.collect_list(F.struct("df", "sig")).alias("all"))
    rare = F.slice(F.array_sort("all"), 1, F.floor(F.col("n") * (1 - least) + 1e-9).cast("int") + 1)
    spots = spots.withColumn("spot", F.explode(rare)).where("spot.df > 1").select("kept_id", "n", "spot.sig", part.alias("part"))
    above = spots.select(F.col("kept_id").alias("doc_id"), F.col("n").alias("m"), "sig", F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    fits = (F.col("n") <= F.col("m")) & (F.col("n") >= F.col("m") * least - 1e-9)
    order = (F.col("n") < F.col("m")) | (F.col("kept_id") < F.col("doc_id"))
    pairs = spots.join(above, ["sig", "part"]).where(fits & order & (F.col("kept_id") != F.col("doc_id"))).select("kept_id", "doc_id").distinct()
    left = classes.select("kept_id", F.col("sigs").alias("a"))
    right = classes.select(F.col("kept_id").alias("doc_id"), F.col("sigs").alias("b"))
    alike = pairs.join(left, "kept_id").join(right, "doc_id").select("kept_id", "doc_id", likeness(F.col("a"), F.col("b")).alias("likeness"))
    alike = alike.where(F.col("likeness") >= least - 1e-12)
    return same.unionByName(alike.select(F.least("kept_id", "doc_id").alias("kept_id"), F.greatest("kept_id", "doc_id").alias("doc_id"), "likeness"))
