"""Projections, filters, flat maps, routing and stream merging.

These are thin on purpose: each is the Spark expression a user would write, kept
here so jobs compose them with ``df.transform`` and stay readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, *positions: int) -> DataFrame:
    """Keep and reorder fields by position."""
    return df.select(*[df.columns[i] for i in positions])


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """One output per input: add or replace columns with expressions."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep the rows that satisfy ``condition``."""
    return df.where(condition)


def filter_date_range(df: DataFrame, column: str, lo: str | dt.date, hi: str | dt.date, out: str | None = None) -> DataFrame:
    """Keep rows whose calendar date lies strictly between ``lo`` and ``hi``.

    Both bounds are excluded.  The parsed date is projected once, as ``out``
    (default: replaces ``column``), so later steps don't parse it again.
    """
    day = F.to_date(F.col(column))
    lo_d = F.lit(lo if isinstance(lo, dt.date) else dt.date.fromisoformat(lo))
    hi_d = F.lit(hi if isinstance(hi, dt.date) else dt.date.fromisoformat(hi))
    return df.withColumn(out or column, day).where((F.col(out or column) > lo_d) & (F.col(out or column) < hi_d))


def flat_map(df: DataFrame, array: Column, name: str = "token", position: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Zero or more output rows per input row, one per element of ``array``.

    With ``position`` the element index (from 0) is kept, which preserves the
    order of pieces within a row.
    """
    if position:
        return df.select(*keep, F.posexplode(array).alias(position, name))
    return df.select(*keep, F.explode(array).alias(name))


def flat_map_rows(df: DataFrame, column: str, parse: Callable[[Any], Iterable[tuple]], schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Zero or more typed rows per input row, as ``parse`` gives them for the value of ``column``.

    For parsers that column expressions can't state, such as nested formats; :func:`flat_map` is faster.
    ``schema`` names the new columns and their types.  ``parse`` gets null as None.
    """

    class Rows:
        def eval(self, value: Any) -> Iterator[tuple]:
            yield from parse(value)

    table = F.udtf(Rows, returnType=schema, useArrow=True)
    names = T.StructType.fromDDL(schema).names
    rows = df.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(column).alias("parsed"))
    found = rows.lateralJoin(table(F.col("parsed").outer()))
    return found.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], *names)


def key_value(df: DataFrame, key: str, value: str = "score") -> DataFrame:
    """Project ``(key, value)`` for a later per-key aggregate."""
    return df.select(F.col(key), F.col(value))


def tag_routes(df: DataFrame, routes: Mapping[str, Column], column: str = "routes") -> DataFrame:
    """Tag each row with the names of every route whose predicate it satisfies."""
    tags = [F.when(pred, F.lit(name)) for name, pred in routes.items()]
    return df.withColumn(column, F.filter(F.array(*tags), lambda t: t.isNotNull()))


def select_routes(df: DataFrame, *names: str, column: str = "routes") -> DataFrame:
    """Rows tagged with any of ``names``; each selected row appears once."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.where(F.arrays_overlap(F.col(column), wanted))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """N-way union by column name that keeps duplicates; a frame may be merged with itself."""
    out = first
    for other in others:
        out = out.unionByName(other)
    return out


def connect_map(
    left: DataFrame,
    right: DataFrame,
    left_map: Callable[[DataFrame], DataFrame],
    right_map: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge two differently typed inputs, mapping each with its own function to one shape."""
    return left_map(left).unionByName(right_map(right))


def repeat_rows(df: DataFrame, times: str, block: int = 4096) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column.

    Copies are made in blocks, so that a row with a huge number needs no list as long.
    """
    n = F.col(times).cast("bigint")
    others = [c for c in df.columns if c != times]
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, F.lit(block).cast("bigint")))
    blocks = df.where(n > 0).withColumn("__start", starts)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(n - F.col("__start"), F.lit(block).cast("bigint"))))
    return blocks.withColumn("__copy", copies).select(*others)
