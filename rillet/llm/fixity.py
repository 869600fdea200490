"""Fixity audit of archived web records (WARC) with Merkle trees.

Records are hashed where they are stored.  Their digests are combined over ranges of
hashed record ids in a file, these over larger ranges, and so on up to the file.  Two copies
of an archive are compared from the top: only branches whose digests differ are followed
down, to the records that are damaged, missing or unexpected.  A lost record moves all later
ones of its file, but not their ids, so it changes one branch only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import keep

#: Places that hashed ids are spread over, and those covered by a node on each level between the records and the file.
PLACES = 1 << 30
SPANS = (1 << 18, 1 << 22, 1 << 26)


def warc_record(url: Column, payload: Column) -> Column:
    """A page as it is stored in an archive."""
    payload = F.coalesce(payload, F.lit(""))
    size = F.octet_length(payload).cast("string")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")))
    return F.concat(head, F.lit("\r\nContent-Length: "), size, F.lit("\r\n\r\n"), payload, F.lit("\r\n\r\n"))


def offsets(records: DataFrame) -> DataFrame:
    """``records`` (file, position, length, ...) with the ``offset`` of each in its file."""
    before = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _trees(records: DataFrame, spans: Sequence[int]) -> list[DataFrame]:
    """The levels of both copies' trees, from the records up to the files: (copy, file, at, parent, digest).

    ``at`` is the first place of a node; records have their ``id`` and ``offset`` as well.
    """
    sizes = [*spans, None]
    up = lambda at, size: F.floor(at / size) * size if size else F.lit(0).cast("long")
    levels = []
    level = records.withColumn("at", F.pmod(F.xxhash64("id"), F.lit(PLACES))).withColumn("digest", F.concat_ws(":", "length", "digest")).drop("length")
    for size in sizes:
        level = keep(level.withColumn("parent", up(F.col("at"), size)), "merkle-level")
        child = F.struct("id", "digest") if not levels else F.struct("at", "digest")
        levels.append(level)
        level = level.groupBy("copy", "file", F.col("parent").alias("at")).agg(
            F.sha2(F.to_json(F.array_sort(F.collect_list(child))), 256).alias("digest")
        )
    levels.append(keep(level.withColumn("parent", F.lit(0).cast("long")), "merkle-level"))
    return levels


def _different(level: DataFrame, key: str = "at", *more: Column) -> DataFrame:
    """(file, key, expected, found, ...) where the two copies differ; null where one has nothing.

    Several records with one id count as different if any is.
    """
    digest = lambda copy: F.array_join(F.array_sort(F.collect_list(F.when(F.col("copy") == copy, F.col("digest")))), " ")
    both = level.groupBy("file", key).agg(F.nullif(digest(0), F.lit("")).alias("expected"), F.nullif(digest(1), F.lit("")).alias("found"), *more)
    return both.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit(primary: DataFrame, replica: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Where ``replica`` differs from ``primary``: (file, at, fault, expected, found), one row per record.

    Both have file, record_id, offset, length and digest of every record.  A record is known
    by its id, wherever it lies in its file; if a copy has no column ``record_id``, by its
    offset, and then lost records must have left their gaps.  ``fault`` is changed, missing or
    unexpected; ``at`` is the offset in ``primary``, or in ``replica`` for unexpected records;
    ``expected`` and ``found`` are length:digest, null where there is no record.  Equal copies
    give no rows, as do two empty ones.  A null file is a file of its own, null digests count
    as empty, repeated records must be repeated in both copies, and other columns are ignored.
    """
    name = "record_id" if "record_id" in primary.columns and "record_id" in replica.columns else "offset"
    fields = ("file", F.col(name).cast("string").alias("id"), F.col("offset").cast("long").alias("offset"), "length", "digest")
    both = primary.select(*fields, F.lit(0).alias("copy")).unionByName(replica.select(*fields, F.lit(1).alias("copy")))
    *below, roots = _trees(both, spans)
    different = _different(roots)
    offset = F.coalesce(*[F.min(F.when(F.col("copy") == copy, F.col("offset"))) for copy in (0, 1)]).alias("at")
    for level in reversed(below):
        branch = different.select(F.col("file").alias("in_file"), F.col("at").alias("in_node"))
        inside = level["file"].eqNullSafe(branch["in_file"]) & (level["parent"] == branch["in_node"])
        reached = level.join(branch, inside, "left_semi")
        different = _different(reached, "id", offset) if level is below[0] else _different(reached)
    fault = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").otherwise("changed")
    return different.select("file", "at", fault.alias("fault"), "expected", "found")
