"""Exact join of similar documents in the metric space of Jaccard distance.

Two documents link when their sets of word shingles have a Jaccard similarity of 0.8 or
more, a distance of at most 0.2.  The join narrows down where links can be:

1. A document with more than a fifth of its shingles to itself is over 0.2 away from every
   other one.  To see that for most documents, a slice of all shingles is enough.
2. The rest falls into cells: a document shares one with all that hold one of its rarest
   shingles, one more than it may miss.  Linked documents are in the same cell.
3. Every cell gets a few of its documents as pivots, far from each other and near to many.
   All of the cell is measured against them, which links what lies within 0.2 of a pivot.
4. Each document belongs to the region of its nearest pivot, and by the triangle inequality
   is copied to every other one whose pivot is at most 0.4 further away.  Regions are cells
   again.  Where they would not come apart, the cell stays whole.
5. Documents known to be connected need no comparison with each other.  So a cell is done when all
   of it is connected, and large groups of near copies shrink with every round of pivots.
6. What then fits a task is compared by one matrix product.  A large cell that neither comes
   apart nor gets connected is cut into blocks that meet each other.

Documents with equal sets are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.arrow_text import pieces
from rillet.llm.components import connected_components
from rillet.llm.shingles import shingle_sets
from rillet.llm.tables import keep, read

#: Least similarity in per cent, and how much larger a linked set can be.
LEAST, LARGER = 80, 1.25
#: Documents and shingles that one task compares at a time.
CELL_DOCS, CELL_SHINGLES = 2048, 4_000_000
#: Pivots of a cell, the documents they are chosen from, and the shingles looked at for that.
PIVOTS, CANDIDATES, SKETCH = 8, 32, 128
#: Regions come apart if the largest holds at most this part of a cell, and links go on if at most that part stays unconnected.
APART, UNLINKED = 0.75, 0.9


def _slice_end(size: np.ndarray | float) -> np.ndarray:
    """The part of all hashes that a set of ``size`` shows: enough to hold over a fifth of its shingles.

    It shrinks with size, so that a linked set, which may be larger, shows what is below
    ``_slice_end(LARGER * size)`` too.
    """
    return np.minimum(0.25 + 1.5 / np.sqrt(np.maximum(size, 1)), 1.0)


def _as_long(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n, digest of the set, the shingles that count as its own if nobody else has them, and others it shows."""
    for batch in pieces(batches):
        sizes, digests, own, shown = [], [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            mixed = found * np.uint64(0xD6E8FEB86659FD93)
            digests.append(int(np.bitwise_xor.reduce((mixed ^ (mixed >> np.uint64(31))) * found) if len(found) else 0))
            part = found / 2.0**64
            inner, outer = np.searchsorted(part, [_slice_end(LARGER * len(found)), _slice_end(len(found))])
            own.append(found[:inner])
            shown.append(found[inner:outer])
        lists = [
            pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(x) for x in group])]).astype(np.int32)), _as_long(np.concatenate(group))
            )
            for group in (own, shown)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), _as_long(np.array(digests, np.uint64)), *lists],
            names=["doc_id", "n", "digest", "own", "shown"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(batch.column("text")))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), _as_long(np.concatenate(sets)))], names=["doc_id", "shingles"]
        )


def _not_alone(profiles: DataFrame) -> DataFrame:
    """(doc_id) of one document per distinct set, without those too far from every other set to link."""
    mark = lambda column, counts: profiles.select(F.explode(column).alias("shingle"), "digest", F.lit(counts).alias("counts"))
    holders = mark("own", True).unionByName(mark("shown", False)).groupBy("shingle")
    holders = holders.agg(F.min("digest").alias("digest"), F.max("digest").alias("other"), F.min("counts").alias("counts"))
    alone = holders.where("digest = other AND counts").groupBy("digest").agg(F.count("*").alias("alone"))
    sets = profiles.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("doc_id"))
    return sets.join(alone, "digest", "left").where(f"coalesce(alone, 0) * 100 <= n * {100 - LEAST}").select("doc_id")


def _regions(sets: DataFrame) -> DataFrame:
    """(shingle, doc_id): every document in the regions of its rarest shingles that another one has too."""
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = rows.join(common, "shingle").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("s"))
    spare = F.floor(F.col("n") * (100 - LEAST) / 100 + 1e-9) + 1 - (F.col("n") - F.size("s"))
    rarest = F.slice("s", 1, F.greatest(spare, F.lit(0)).cast("int"))
    return shared.select("doc_id", F.explode(rarest).alias("s")).select("s.shingle", "doc_id")


def _choose_pivots(sample: pa.Table) -> pa.Table:
    """(cell, doc_id): documents near to many that are not connected yet, and more than 0.2 from each other."""
    sketches = [np.array(s, np.int64).view(np.uint64) for s in sample.column("sketch").to_pylist()]
    waiting = ~np.array(sample.column("joined").to_pylist(), bool)
    far = np.zeros((len(sketches), len(sketches)))
    for i, own in enumerate(sketches):
        for j, other in enumerate(sketches[:i]):
            lowest = np.union1d(own, other)[:SKETCH]
            both = np.intersect1d(own, other, assume_unique=True)
            far[i, j] = far[j, i] = 1 - len(np.intersect1d(both, lowest, assume_unique=True)) / len(lowest)
    chosen, free = [], np.ones(len(sketches), bool)
    while waiting.any() and len(chosen) < PIVOTS:
        best = int(np.argmin(np.where(free, far[:, waiting].mean(axis=1), np.inf)))
        chosen.append(best)
        free &= far[best] > 1 - LEAST / 100
        free[best] = False
        waiting &= free
    return sample.select(["cell", "doc_id"]).take(chosen)


def _measured(cells: DataFrame, sets: DataFrame, level: int) -> DataFrame:
    """``cells`` with ``pivots`` (their ids), ``near`` (places of the pivots whose regions a document is in) and ``links``."""
    full = cells.join(sets, "doc_id")
    order = Window.partitionBy("cell", "joined").orderBy(F.xxhash64("doc_id", F.lit(level)))
    sample = full.select("cell", "doc_id", "joined", F.slice("shingles", 1, SKETCH).alias("sketch"))
    sample = sample.withColumn("place", F.row_number().over(order)).where(F.col("place") <= CANDIDATES).drop("place")
    chosen = keep(sample.groupBy("cell").applyInArrow(_choose_pivots, "cell long, doc_id long").distinct(), "pivots")
    pivots = chosen.join(sets, "doc_id").groupBy("cell").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("p"))
    both = F.transform("p", lambda p: F.size(F.array_intersect(p["shingles"], "shingles")))
    met = full.join(keep(pivots, "pivot-sets"), "cell").select(
        *cells.columns, F.size("shingles").alias("own"), both.alias("both"),
        F.col("p.doc_id").alias("pivots"), F.transform("p", lambda p: F.size(p["shingles"])).alias("sizes"),
    )
    union = F.zip_with("sizes", "both", lambda size, both: size + F.col("own") - both)
    met = met.withColumn("union", union).withColumn("far", F.zip_with("both", "union", lambda both, union: 1 - both / union))
    places = F.sequence(F.lit(0), F.size("far") - 1)
    linked = F.filter(places, lambda i: 100 * F.get("both", i) >= LEAST * F.get("union", i))
    reach = F.array_min("far") + 2 * (1 - LEAST / 100) + 1e-9
    near = F.filter(places, lambda i: F.get("far", i) <= reach)
    return keep(met.select(*cells.columns, "pivots", near.alias("near"), F.transform(linked, lambda i: F.get("pivots", i)).alias("links")), "measured")


def _joined(measured: DataFrame) -> DataFrame:
    """What is left of the cells without their pivots; ``joined`` now holds for documents linked to the connected part too.

    The connected part of a cell begins with the pivot that has most links.
    """
    links = measured.select("cell", "joined", F.explode("links").alias("pivot"))
    links = links.groupBy("cell", "pivot").agg(F.max("joined").alias("touches"), F.count("*").alias("n"))
    begun = measured.groupBy("cell").agg(F.max("joined").alias("begun"))
    core = links.groupBy("cell").agg(F.collect_list(F.when(F.col("touches"), F.col("pivot"))).alias("core"), F.max(F.struct("n", "pivot")).alias("most"))
    core = core.join(begun, "cell").select("cell", F.when(F.col("begun"), F.col("core")).otherwise(F.array("most.pivot")).alias("core"))
    rest = measured.where(~F.array_contains("pivots", F.col("doc_id"))).join(core, "cell", "left")
    return rest.withColumn("joined", F.col("joined") | F.coalesce(F.arrays_overlap("links", "core"), F.lit(False))).drop("core", "links", "pivots")


def _sizes(cells: DataFrame, key: str) -> DataFrame:
    return cells.groupBy(key).agg(
        F.count("*").alias("docs"), F.sum("n").alias("shingles"), F.sum((~F.col("joined")).cast("long")).alias("open")
    )


def _in_regions(rest: DataFrame) -> DataFrame:
    """The cells divided into their pivots' regions where these come apart: (cell, doc_id, n, joined, parent)."""
    whole = rest.groupBy("cell").agg(F.count("*").alias("docs"))
    regions = rest.select("cell", F.explode("near").alias("i")).groupBy("cell", "i").agg(F.count("*").alias("docs"))
    regions = regions.groupBy("cell").agg(F.max("docs").alias("largest"), F.sum("docs").alias("copies"))
    apart = (F.col("largest") <= APART * F.col("docs")) & (F.col("copies") <= 1.5 * F.col("docs"))
    plan = whole.join(regions, "cell").select("cell", apart.alias("apart"))
    place = F.explode(F.when(F.col("apart"), F.col("near")).otherwise(F.array(F.lit(-1))))
    placed = rest.join(plan, "cell").select("cell", "doc_id", "n", "joined", place.alias("i"))
    region = placed.select(F.xxhash64("cell", "i").alias("region"), "doc_id", "n", "joined", F.col("cell").alias("parent"))
    # Rows that share an id share their links.
    return region.groupBy("region", "doc_id").agg(F.max("n").alias("n"), F.max("joined").alias("joined"), F.first("parent").alias("parent"))


def _blocks(cells: DataFrame, docs: int, shingles: int) -> DataFrame:
    """(cell, doc_id): large cells cut into blocks; each block of unconnected documents meets every block."""
    load = lambda side: F.greatest(F.sum(side.cast("long")) / docs, F.sum(F.when(side, F.col("n")).otherwise(0)) / shingles)
    count = lambda side: F.ceil(2 * load(side)).cast("int")
    plan = cells.groupBy("cell").agg(count(~F.col("joined")).alias("open"), count(F.col("joined")).alias("closed"))
    rows = cells.join(plan, "cell")
    luck = F.xxhash64("doc_id")
    block = F.when(F.col("joined"), F.col("open") + F.pmod(luck, "closed")).otherwise(F.pmod(luck, "open"))
    last = F.col("open") - 1 + F.when(F.col("joined"), 0).otherwise(F.col("closed"))
    rows = rows.select("cell", "doc_id", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return rows.select(F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "doc_id")


def _divide(cells: DataFrame, sets: DataFrame, docs: int, shingles: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) of the pivots of ``cells`` (cell, doc_id, n), and (cell, doc_id) that is left to compare within each cell."""
    cells, links, parts, level = cells.withColumn("joined", F.lit(False)), [], [], 0
    while True:
        measured = _measured(cells, sets, level)
        links.append(measured.select(F.explode("links").alias("a"), F.col("doc_id").alias("b")).where("a <> b"))
        regions = keep(_in_regions(_joined(measured)), "regions")
        before = _sizes(cells, "cell").select(F.col("cell").alias("parent"), F.col("docs").alias("docs_before"), F.col("open").alias("open_before"))
        sizes = _sizes(regions, "region").where("open > 0 AND docs > 1")
        sizes = sizes.join(regions.select("region", "parent").distinct(), "region").join(before, "parent")
        fits = (F.col("docs") <= docs) & (F.col("shingles") <= shingles)
        better = (F.col("docs") <= APART * F.col("docs_before")) | (F.col("open") <= UNLINKED * F.col("open_before"))
        fate = F.when(fits, "compare").when(better, "divide").otherwise("cut")
        fates = keep(sizes.select("region", fate.alias("fate")), "region-fates")
        live = regions.join(fates, "region").select(F.col("region").alias("cell"), "doc_id", "n", "joined", "fate")
        parts.append(live.where("fate = 'compare'").select("cell", "doc_id"))
        parts.append(_blocks(live.where("fate = 'cut'"), docs, shingles))
        if fates.where("fate = 'divide'").isEmpty():
            return reduce(DataFrame.unionByName, links), reduce(DataFrame.unionByName, parts)
        cells, level = keep(live.where("fate = 'divide'").drop("fate"), "cells"), level + 1


def _links_in(cell: pa.Table) -> pa.Table:
    """Links that hold the linked documents of one cell together: (a, b), each with an earlier one."""
    cell = cell.combine_chunks()
    ids, sets = cell.column("doc_id").to_numpy(), cell.column("shingles").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    number = np.cumsum(holders > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        start, end = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(ids), 4096), np.float32)
        part[owner[start:end], column[start:end] - first] = 1
        both += part @ part.T

    def linked(i: int) -> np.ndarray:
        shared = both[i].astype(np.int64)
        return 100 * shared >= LEAST * (sizes[i] + sizes - shared)

    pairs, unseen = [], np.ones(len(ids), bool)
    for seed in range(len(ids)):
        waiting = [seed] if unseen[seed] else []
        unseen[seed] = False
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(linked(at) & unseen)
            unseen[new] = False
            waiting += new.tolist()
            pairs += [(ids[at], ids[i]) for i in new]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def similar_groups(docs: DataFrame, cell_docs: int = CELL_DOCS, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents connected by links.

    ``component_id`` is the smallest ``doc_id`` that can be reached.  Null texts and texts
    without a word have no shingles and stay alone.  Repeated rows and ids give a row
    each; ids must be integers, and null ones stay alone with a null group.  Other columns are
    ignored, and empty input gives no rows.  Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = texts.mapInArrow(_profiles, "doc_id long, n long, digest long, own array<long>, shown array<long>")
    profiles = keep(profiles, "shingle-profiles")
    rest = keep(_not_alone(profiles.where("doc_id IS NOT NULL")), "not-alone")
    chosen = texts.join(rest, "doc_id", "left_semi")
    sets = keep(chosen.mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    regions = keep(_regions(sets), "regions")
    pivots = regions.groupBy("shingle").agg(F.min("doc_id").alias("a"))
    touching = connected_components(regions.join(pivots, "shingle").select("a", F.col("doc_id").alias("b")))
    cells = touching.select(F.col("node").alias("doc_id"), F.col("component").alias("cell"))
    sizes = sets.groupBy("doc_id").agg(F.max(F.size("shingles")).alias("n"))
    links, rest = _divide(keep(cells.join(sizes, "doc_id"), "cells"), sets, cell_docs, cell_shingles)
    compared = rest.join(sets, "doc_id").groupBy("cell").applyInArrow(_links_in, "a long, b long")
    links = links.unionByName(compared)
    groups = connected_components(links)
    first = profiles.where("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("node"))
    first = keep(first.join(groups, "node", "left").select("digest", "n", F.coalesce("component", "node").alias("group")), "set-groups")
    rows = profiles.select("doc_id", "n", "digest")
    found = rows.where("n > 0 AND doc_id IS NOT NULL").join(first, ["digest", "n"])
    alone = rows.where("n = 0 OR doc_id IS NULL").withColumn("group", F.col("doc_id"))
    every = found.select("doc_id", "n", "group").unionByName(alone.select("doc_id", "n", "group"))
    return every.select("doc_id", F.col("n").alias("n_shingles"), F.col("group").alias("component_id"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id."""
    extra = keep(similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return similar_groups(read(spark, data_dir, "documents"))
