"""A Merkle manifest of a dataset, and proofs that a received document belongs to it.

Every document is a leaf.  The leaves of a language are hashed eight at a time, level by
level, up to its subroot, and the subroots in the same way up to the root of the dataset.  Who knows
the root can check one document from its siblings on the way up alone.

Trees are worked on in superblocks of 4,096 nodes:

1. Each superblock is reduced to its own root.  These are the nodes of a tree 4,096 times
   smaller, handled in the same way until one node is left.
2. From the top down, each superblock is cogrouped with the outer nodes that its proofs need.
   One task finishes the reduction inside, joins both parts of every proof and folds the
   received leaves.

Leaves are numbered from a sorted table and its counts per part, so a language that holds
most documents is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import keep

#: Nodes hashed into one, levels finished inside one superblock, and nodes in it.
FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
OUTER = "tree string, block long, left array<string>, right array<string>"


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of all values, each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``at``, the place of each in its ``tree`` from 0, and ``size``, the nodes of that tree."""
    order = ["tree", *order]
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    placed = keep(placed, "manifest-nodes").withColumn("part", F.shiftright("row", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock on each level, from ``digests`` up to its root, in a tree of ``size`` nodes."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_sha("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def _block_root(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("at")
    size = int(block["size"].iloc[0])
    root = _levels(block["digest"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": int(block["at"].iloc[0]) // BLOCK, "size": -(-size // BLOCK), "digest": root})


def _siblings(levels: list[list[str]], i: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of node ``i`` in its run, and then of each node above it."""
    for level in levels[:-1]:
        run = i - i % FAN
        yield "".join(level[run:i]), "".join(level[i + 1 : run + FAN])
        i //= FAN


def _finish(inner: pd.DataFrame, outer: pd.DataFrame) -> Iterator[tuple[int, list[str], list[str]]]:
    """(row of ``inner``, left, right) with the siblings of each node from its own level up to the root."""
    above = (list(outer["left"].iloc[0]), list(outer["right"].iloc[0])) if len(outer) else ([], [])
    levels = _levels(inner["digest"].tolist(), int(inner["size"].iloc[0]))
    for i in range(len(inner)):
        pairs = list(_siblings(levels, i))
        yield i, [p[0] for p in pairs] + above[0], [p[1] for p in pairs] + above[1]


def _hand_down(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The outer nodes that every superblock below ``inner`` needs."""
    inner = inner.sort_values("at")
    found = list(_finish(inner, outer))
    return pd.DataFrame({"tree": inner["tree"].tolist(), "block": inner["at"].tolist(), "left": [f[1] for f in found], "right": [f[2] for f in found]})


def _prove(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Every leaf's proof, and the root that its received form folds to."""
    inner = inner.sort_values("at")
    proofs, roots = [], []
    for node, (_, left, right) in zip(inner["received"], _finish(inner, outer)):
        proofs.append(_sha("".join(a + b for a, b in zip(left, right))))
        for a, b in zip(left, right):
            node = _sha(a + node + b)
        roots.append(node)
    return inner[["tree", "key", "digest"]].assign(proof_sha256=proofs, folded_root=roots)


def _towers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, at, size, digest), the roots of their superblocks, the roots of these, up to one per tree."""
    towers = [nodes.withColumn("block", F.floor(F.col("at") / BLOCK))]
    while not towers[-1].where("size > 1").isEmpty():
        roots = towers[-1].groupBy("tree", "block").applyInPandas(_block_root, "tree string, at long, size long, digest string")
        towers.append(keep(roots, "manifest-roots").withColumn("block", F.floor(F.col("at") / BLOCK)))
    return towers


def _outer(towers: list[DataFrame], top: DataFrame) -> DataFrame:
    """(tree, block, left, right): what lies outside each superblock below ``towers``; ``top`` says it for whole trees."""
    for tower in reversed(towers):
        pairs = tower.groupBy("tree", "block").cogroup(top.groupBy("tree", "block"))
        top = keep(pairs.applyInPandas(_hand_down, OUTER), "manifest-outer")
    return top


def prove(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``received`` is the text as somebody got it, by default the document's own.  The leaf of
    that form is folded with the siblings of the document up to ``folded_root``, which equals
    ``root`` only if nothing was changed.  ``proof_sha256`` covers the siblings from the leaf up.

    Nulls have a mark of their own, so null and empty texts differ; documents without a
    language form the first tree.  Rows with the same id are ordered by their digests, so
    repeated rows are leaves of their own.  Other columns are ignored, and empty input gives no rows.
    """
    own = [F.col(name) for name in FIELDS]
    leaves = docs.select(
        # The mark keeps a null language apart from every other one, and first.
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"), F.col("doc_id").alias("key"),
        leaf_digest(*own).alias("digest"), leaf_digest(*own[:-1], own[-1] if received is None else received).alias("received"),
    )
    # Written first, because the range sort reads its input twice and texts should be hashed once.
    leaves = _numbered(keep(leaves, "manifest-leaves"), ["key", "digest", "received"]).withColumn("key", F.col("key").cast("string"))
    towers = _towers(leaves)
    subroots = _numbered(towers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest"), ["lang"])
    tops = _towers(subroots)
    root = tops[-1].first()
    outer = _outer(tops, docs.sparkSession.createDataFrame([], OUTER)).select(F.col("block").alias("at"), "left", "right")
    outer = subroots.join(outer, "at").select(F.col("lang").alias("tree"), F.lit(0).cast("long").alias("block"), "left", "right")
    outer = _outer(towers[1:], outer)
    proofs = towers[0].groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
    proofs = proofs.applyInPandas(_prove, "tree string, key string, digest string, proof_sha256 string, folded_root string")
    return proofs.join(subroots.select(F.col("lang").alias("tree"), F.col("digest").alias("subroot")), "tree").select(
        F.col("key").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root and root["digest"])).alias("verified"),
    )
