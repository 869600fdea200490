"""Data layout: which rows share a partition, and so an output file.

Each function returns the frame with its rows placed and, when asked, a
``file_no`` column holding the partition number, so a write of the frame puts
``file_no`` k into part file k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_file_no(df: DataFrame, label: str | None) -> DataFrame:
    return df.withColumn(label, F.spark_partition_id()) if label else df


def rebalance(df: DataFrame, n: int, file_no: str | None = None) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, whatever their content.

    Rows are numbered across their partitions and dealt out in turn, so partition sizes
    differ by one at most.  ``df`` is read twice and must give the same rows both times.
    """
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = df.withColumn("__part", F.spark_partition_id()).withColumn("__row", within)
    sizes = df.groupBy(F.spark_partition_id().alias("__part")).agg(F.count("*").alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    turn = F.pmod(F.col("__start") + F.col("__row"), F.lit(n)).cast("int")
    placed = rows.join(starts, "__part").repartitionById(n, turn)
    return _with_file_no(placed.drop("__part", "__row", "__start"), file_no)


def partition_by_range(df: DataFrame, n: int, *keys: str | Column, file_no: str | None = None) -> DataFrame:
    """``n`` disjoint, ordered key ranges; rows inside a range are unordered.

    Range bounds are sampled from the data, so equal keys never span two
    partitions and partition k holds only keys below those of partition k+1.
    Keys compare by their type: text by code point, numbers numerically.
    """
    return _with_file_no(df.repartitionByRange(n, *keys), file_no)


def partition_by_hash(df: DataFrame, n: int, *keys: str | Column, file_no: str | None = None) -> DataFrame:
    """Equal keys share a partition (hash placement)."""
    return _with_file_no(df.repartition(n, *keys), file_no)


def partition_by_rule(df: DataFrame, n: int, rule: Column, file_no: str | None = None) -> DataFrame:
    """Place each row in the partition the integer ``rule`` names (taken modulo ``n``)."""
    return _with_file_no(df.repartitionById(n, F.pmod(rule.cast("int"), F.lit(n))), file_no)


def output_files(df: DataFrame, n: int) -> DataFrame:
    """Fix the number of output parts just before a write (1 gives a single file)."""
    return df.repartition(n)
