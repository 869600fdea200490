"""Near duplicates through an inverted index of MinHash signatures.

A signature has 40 coordinates: for each of 40 hash functions, the smallest hash of a
document's word shingles.  Two documents agree in a coordinate as often as their sets are similar.

1. Documents are posted under every pair of coordinate and value.  A pair of documents has
   to collide in 22 coordinates, which a similarity of 0.85 misses once in 800,000 pairs.
2. So it collides in one of any 19.  Only as many lists of a document are merged, its shortest
   ones (the prefix); the longest are skipped and looked up in the signatures instead.
3. Each list proposes its hub, the document that shares most coordinates with all
   others, to its members.  Proposals with enough collisions are confirmed on full sets.  That joins most
   groups of near copies without making pairs within them.
4. Lists that still hold unconnected documents form cells.  Inside a cell only documents of
   different groups are compared.  A large cell is dealt to many tasks: its largest group is cut
   into blocks, and every block of other documents meets every block once.

Documents with equal sets are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrow_text import pieces
from rillet.llm.components import connected_components
from rillet.llm.shingles import shingle_sets
from rillet.llm.tables import keep, read

#: Least similarity in per cent, coordinates of a signature, and how many must collide.
LEAST, COORDINATES, COLLISIONS = 85, 40, 22
#: Lists that are merged: two documents with enough collisions share one of them.
PREFIX = COORDINATES - COLLISIONS + 1
#: Documents and shingles in one block of a large cell; a task compares two blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 2_000_000


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima per set; an empty one has zeros."""
    found = np.zeros((len(sets), COORDINATES), np.uint64)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        every = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for c, factor in enumerate(np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64)):
            mixed = every * (factor * np.uint64(2) + np.uint64(1))
            mixed ^= mixed >> np.uint64(32)
            found[full, c] = np.minimum.reduceat(mixed * factor, starts)
    return found


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(v) for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).view(np.int64)))


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(batch.column("text")))
        columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), _digests(sets), _lists(list(_signatures(sets)))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "node", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(batch.column("text")))
        found = pa.RecordBatch.from_arrays([_digests(sets), _lists(sets)], names=["node", "shingles"])
        # Another row with the same id may have another text.
        yield found.filter(pc.equal(found.column("node"), batch.column("node")))


def _postings(signatures: DataFrame) -> DataFrame:
    """(node, coordinate, value, holders) for every list that a document shares with another one."""
    posted = signatures.select("node", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("coordinate", "value").agg(F.count("*").alias("holders")).where("holders > 1")
    return posted.join(shared, ["coordinate", "value"])


def _prefixes(signatures: DataFrame) -> DataFrame:
    """(node, coordinate, value, weight): the lists to merge, with the documents that can have a partner.

    ``weight`` is a document's collisions with all others.
    """
    # Any 19 coordinates show who may have a partner, and that is a small part of most corpora.
    first = _postings(signatures.withColumn("signature", F.slice("signature", 1, PREFIX))).select("node").distinct()
    lists = _postings(signatures.join(keep(first, "colliding"), "node", "left_semi"))
    entry = F.struct("holders", "coordinate", "value")
    docs = lists.groupBy("node").agg(F.array_sort(F.collect_list(entry)).alias("lists"), F.sum("holders").alias("weight"))
    docs = docs.where(F.size("lists") >= COLLISIONS)
    shortest = F.slice("lists", F.lit(1), F.size("lists") - (COLLISIONS - 1))
    return docs.select("node", "weight", F.explode(shortest).alias("l")).select("node", "l.coordinate", "l.value", "weight")


def _similar(left: Column, right: Column) -> Column:
    both = F.size(F.array_intersect(left, right))
    return 100 * both >= LEAST * (F.size(left) + F.size(right) - both)


def _hub_links(lists: DataFrame, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): documents and hubs of their lists whose full sets are similar."""
    proposed = lists.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    side = lambda df, value, name: df.select(F.col("node").alias(name), F.col(value).alias(name + "_" + value))
    seen = proposed.join(side(signatures, "signature", "a"), "a").join(side(signatures, "signature", "b"), "b")
    collisions = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
    likely = keep(seen.where(collisions >= COLLISIONS).select("a", "b"), "likely-pairs")
    full = likely.join(side(sets, "shingles", "a"), "a").join(side(sets, "shingles", "b"), "b")
    return full.where(_similar(F.col("a_shingles"), F.col("b_shingles"))).select("a", "b")


def _dealt(cells: DataFrame, docs: int, shingles: int) -> DataFrame:
    """``cells`` (cell, node, group, shingles, ...) with ``part``: which task compares a row; some rows are in several.

    Any two documents of different groups of a cell share a part.
    """
    load = F.greatest(F.count("*") / docs, F.sum(F.size("shingles")) / shingles)
    groups = cells.groupBy("cell", "group").agg(load.alias("load"))
    whole = groups.groupBy("cell").agg(F.max(F.struct("load", "group")).alias("most"), F.sum("load").alias("load"))
    plan = whole.select("cell", F.col("most.group").alias("main"), F.ceil("most.load").alias("blocks"),
                        F.ceil(F.col("load") - F.col("most.load")).alias("others"), (F.col("load") > 2).alias("large"))
    rows = cells.join(keep(plan, "cell-plans"), "cell")
    luck, main = F.xxhash64("node"), F.col("group") == F.col("main")
    # Blocks of other documents come first; each of them meets itself and all later blocks.
    block = F.when(main, F.col("others") + F.pmod(luck, "blocks")).otherwise(F.pmod(luck, F.greatest("others", F.lit(1))))
    later = F.sequence(F.lit(0).cast("long"), F.col("others") + F.col("blocks") - 1)
    met = F.when(main, F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).otherwise(later)
    rows = rows.withColumn("block", F.when(F.col("large"), block).otherwise(F.lit(0)))
    met = F.when(F.col("large"), met).otherwise(F.array(F.lit(0).cast("long")))
    rows = rows.withColumn("other", F.explode(met)).withColumn("part", F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")))
    return rows.drop("main", "blocks", "others", "large", "block", "other")


def _links_in(part: pa.Table) -> pa.Table:
    """Similar documents of one part that connect groups not connected before: (a, b)."""
    part = part.combine_chunks()
    ids, groups = part.column("node").to_pylist(), part.column("group").to_pylist()
    sets = part.column("shingles").combine_chunks()
    bounds, values = sets.offsets.to_numpy(), sets.values.to_numpy()
    signatures = part.column("signature").combine_chunks().flatten().to_numpy().reshape(len(ids), COORDINATES)
    number = {name: i for i, name in enumerate(groups)}
    group, links = np.array([number[name] for name in groups]), []
    for i in range(1, len(ids)):
        collisions = (signatures[:i] == signatures[i]).sum(axis=1)
        own = values[bounds[i] : bounds[i + 1]]
        for j in np.flatnonzero((collisions >= COLLISIONS) & (group[:i] != group[i])):
            if group[i] == group[j]:
                continue
            other = values[bounds[j] : bounds[j + 1]]
            both = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * both >= LEAST * (len(own) + len(other) - both):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def near_duplicates(docs: DataFrame, block_docs: int = BLOCK_DOCS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents connected by links.

    Two documents link when they share at least 85% of all shingles of both.  ``component_id``
    is the smallest ``doc_id`` that can be reached, and that document is ``kept``.  Null texts
    and texts without a word have no shingles and stay alone.  Repeated rows and ids give a row
    each; ids must be integers, and null ones stay alone, with a null group, and are kept.  Other columns
    are ignored, and empty input gives no rows.  Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = keep(texts.mapInArrow(_profiles, "doc_id long, n long, node binary, signature array<long>"), "signatures")
    usable = profiles.where("n > 0 AND doc_id IS NOT NULL")
    distinct = keep(usable.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "distinct-sets")
    prefixes = keep(_prefixes(distinct.select("node", "signature")), "prefix-lists")
    chosen = keep(distinct.join(prefixes.select("node").distinct(), "node", "left_semi"), "may-have-partners")
    sets = texts.join(chosen.select("doc_id", "node"), "doc_id").select("node", "text").mapInArrow(_full_sets, "node binary, shingles array<long>")
    sets = keep(sets, "shingle-sets")

    hubs = prefixes.groupBy("coordinate", "value").agg(F.max(F.struct("weight", "node")).alias("hub"), F.count("*").alias("members"))
    lists = prefixes.join(hubs.where("members > 1"), ["coordinate", "value"])
    lists = keep(lists.select("node", "coordinate", "value", F.col("hub.node").alias("hub")), "lists-with-hubs")
    links = keep(_hub_links(lists, chosen, sets), "hub-links")
    joined = keep(connected_components(links), "hub-groups").withColumnRenamed("component", "group")

    # A hub has been compared with all members of its list; other members may still have links.
    groups = chosen.select("node", "signature").join(joined, "node", "left").withColumn("group", F.coalesce("group", "node"))
    members = lists.where("node <> hub").join(groups.drop("signature"), "node")
    mixed = members.groupBy("coordinate", "value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    touching = members.join(mixed, ["coordinate", "value"]).select(F.col("hub").alias("a"), F.col("node").alias("b"))
    cells = connected_components(touching).withColumnRenamed("component", "cell")
    cells = keep(cells.join(groups, "node").join(sets, "node"), "cells")
    more = _dealt(cells, block_docs, block_shingles).groupBy("part").applyInArrow(_links_in, "a binary, b binary")

    found = distinct.select("node", "doc_id").join(connected_components(links.unionByName(more)), "node", "left")
    found = keep(found.withColumn("component", F.coalesce("component", "node")), "set-groups")
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = keep(found.join(names, "component").select("node", "component_id"), "named-sets")
    linked = usable.select("doc_id", "n", "node").join(named, "node").select("doc_id", "n", "component_id")
    alone = profiles.where("n = 0 OR doc_id IS NULL").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"))
