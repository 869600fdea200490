"""Per-key totals and running (per-record) aggregates.

Running aggregates emit one row per input row: the aggregate of the key's rows
up to and including this one, in ``seq`` order.  A plain
``Window.partitionBy(key)`` would send every row of a key to one task, so a key
holding a third of the data would stall the job.  :func:`prefix_scan` instead
cuts each key's rows into ``seq`` chunks:

1. a small table of per-(key, chunk) summaries, pre-aggregated map-side;
2. an exclusive prefix of those summaries over the key's earlier chunks;
3. a window per (key, chunk) for the rows inside a chunk, joined with the
   prefix on (key, chunk), which the window's own shuffle already co-locates.

Each task then holds at most one chunk of one key.  All steps are built-in
expressions, so they stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Width of a chunk in units of seq.  With a dense arrival counter this is the
# most rows one task handles for one key.
DEFAULT_CHUNK = 1 << 18


def group_sum(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "total") -> DataFrame:
    """One 64-bit total per key (partial sums are combined before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def global_reduce(df: DataFrame, value: str, identity: int | None = 0, out: str = "total") -> DataFrame:
    """One-row sum of ``value``; empty input gives ``identity`` (null when there is none)."""
    total = F.sum(F.col(value).cast("bigint"))
    if identity is not None:
        total = F.coalesce(total, F.lit(identity).cast("bigint"))
    return df.agg(total.alias(out))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``max``, ``min`` or ``first``.

    ``first`` is the value of the key's earliest row (smallest seq), whatever
    comes later.  ``max``/``min`` skip nulls and accept structs, which
    compare field by field, so ``max`` of ``struct(age, -seq, ...)`` is a
    max-by with the earliest row winning ties.
    """

    name: str
    kind: str
    value: Column


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(before + inside)
    if kind == "max":
        return F.greatest(before, inside)
    if kind == "min":
        return F.least(before, inside)
    raise ValueError(kind)


def _key_group(keys: Sequence[str]) -> Column:
    """One never-null grouping value per key; null keys form their own group, as in groupBy."""
    if not keys:
        return F.lit(0)
    return F.struct(*[F.struct(F.col(k).isNull(), F.coalesce(F.col(k).cast("string"), F.lit(""))) for k in keys])


# Chunk number given to carried-in totals: before every real chunk.
_BEFORE_ALL = -(1 << 62)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    seq: str | Sequence[str],
    specs: Sequence[Running],
    chunk: int = DEFAULT_CHUNK,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add one column per spec: the running aggregate of the key's rows up to this one.

    ``seq`` (a column or a list, compared in order) orders rows within a key and
    must be unique within it; chunks are cut on its first, numeric column.
    With no ``keys`` the whole input is one sequence.

    ``initial`` continues earlier input: it holds the key columns and, for each
    spec, a column of the spec's name with the key's aggregate so far (the
    total, maximum, minimum, or first value).  It enters as one more summary row
    per key, ahead of every chunk, so it is added without a per-key join of the
    rows.
    """
    keys = list(keys)
    order = [seq] if isinstance(seq, str) else list(seq)
    seq_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    # The (group, chunk) pair is joined by plain equality, which keeps the
    # partitioning that the per-chunk window reuses, so rows are shuffled once.
    group = _key_group(keys)
    chunk_col = F.coalesce(F.floor(F.col(order[0]) / F.lit(chunk)).cast("bigint"), F.lit(-1).cast("bigint"))
    tmp = [f"__v{i}" for i in range(len(specs))]
    rows = df.withColumns({"__g": group, "__chunk": chunk_col}).withColumns({t: s.value for t, s in zip(tmp, specs)})

    summary_aggs = []
    for t, s in zip(tmp, specs):
        if s.kind == "sum":
            summary_aggs.append(F.sum(t).alias(t))
        elif s.kind == "max":
            summary_aggs.append(F.max(t).alias(t))
        elif s.kind == "min":
            summary_aggs.append(F.min(t).alias(t))
        elif s.kind == "first":
            summary_aggs.append(F.min_by(t, seq_key).alias(t))
        else:
            raise ValueError(f"unknown running aggregate {s.kind!r}")
    summaries = rows.groupBy("__g", "__chunk").agg(*summary_aggs)
    if initial is not None:
        carried = initial.select(group.alias("__g"), F.lit(_BEFORE_ALL).cast("bigint").alias("__chunk"),
                                 *[F.col(sp.name).cast(summaries.schema[t].dataType).alias(t) for t, sp in zip(tmp, specs)])
        summaries = summaries.unionByName(carried)

    by_chunk = Window.partitionBy("__g").orderBy("__chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefix_cols = []
    for t, s in zip(tmp, specs):
        if s.kind == "sum":
            prefix_cols.append(F.sum(t).over(earlier).alias(t + "_p"))
        elif s.kind == "max":
            prefix_cols.append(F.max(t).over(earlier).alias(t + "_p"))
        elif s.kind == "min":
            prefix_cols.append(F.min(t).over(earlier).alias(t + "_p"))
        else:
            prefix_cols.append(F.first(t).over(whole).alias(t + "_p"))
    prefixes = summaries.select("__g", "__chunk", *prefix_cols)

    inside = Window.partitionBy("__g", "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(prefixes, on=["__g", "__chunk"], how="inner")
    outputs = {}
    for t, s in zip(tmp, specs):
        if s.kind == "first":
            outputs[s.name] = F.col(t + "_p")
        else:
            agg = {"sum": F.sum, "max": F.max, "min": F.min}[s.kind]
            outputs[s.name] = _combine(s.kind, F.col(t + "_p"), agg(t).over(inside))
    return joined.withColumns(outputs).drop("__g", "__chunk", *tmp, *[t + "_p" for t in tmp])


def running_sum(df: DataFrame, keys: str | Sequence[str], seq: str, value: str, out: str = "total", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The key's 64-bit total so far, at every row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return prefix_scan(df, keys, seq, [Running(out, "sum", F.col(value).cast("bigint"))], chunk)


def running_count(df: DataFrame, keys: str | Sequence[str], seq: str, out: str = "n", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """How many rows the key has had so far, this one included."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return prefix_scan(df, keys, seq, [Running(out, "sum", F.lit(1).cast("bigint"))], chunk)


def running_reduce(df: DataFrame, keys: str | Sequence[str], seq: str, value: str, how: str = "sum", out: str = "reduced") -> DataFrame:
    """Combine the previous result with each new row: ``sum`` adds, ``latest`` keeps the newest value."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how == "sum":
        return running_sum(df, keys, seq, value, out)
    if how == "latest":
        return df.withColumn(out, F.col(value))
    raise ValueError(how)


def running_fold(
    df: DataFrame,
    keys: str | Sequence[str],
    seq: str,
    value: Column,
    seed: str = "start",
    sep: str = "-",
    out: str = "folded",
) -> DataFrame:
    """Seeded ordered fold into text: ``seed``, then ``sep`` and each value in ``seq`` order.

    The output of a key's n-th row holds n values, so a key's output grows
    quadratically with its row count; that is inherent in the operator.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    run = Window.partitionBy(*keys).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    texts = F.collect_list(F.coalesce(value.cast("string"), F.lit("null"))).over(run)
    return df.withColumn(out, F.concat(F.lit(seed + sep), F.array_join(texts, sep)))


def running_max(
    df: DataFrame,
    keys: str | Sequence[str],
    seq: str,
    value: str,
    out: str = "max_value",
    first_fields: Sequence[str] = (),
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Largest non-null ``value`` so far; ``first_fields`` come from the key's first row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    specs = [Running(out, "max", F.col(value))]
    if first_fields:
        specs.append(Running("__first", "first", F.struct(*[F.col(f).alias(f) for f in first_fields])))
    res = prefix_scan(df, keys, seq, specs, chunk)
    if first_fields:
        res = res.withColumns({f"first_{f}": F.col("__first")[f] for f in first_fields}).drop("__first")
    return res


def running_max_by(
    df: DataFrame,
    keys: str | Sequence[str],
    seq: str,
    value: str,
    fields: Sequence[str],
    prefix: str = "max_",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """The whole row with the largest non-null ``value`` so far; the earliest wins a tie.

    Adds ``{prefix}{value}``, ``{prefix}{seq}`` and ``{prefix}{field}`` for each
    of ``fields``; all null while no row has a value.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    best = F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(value).alias("v"), (-F.col(seq)).alias("neg_seq"), F.col(seq).alias("s"),
                 *[F.col(f).alias(f) for f in fields]),
    )
    res = prefix_scan(df, keys, seq, [Running("__best", "max", best)], chunk)
    cols = {f"{prefix}{value}": F.col("__best")["v"], f"{prefix}{seq}": F.col("__best")["s"]}
    cols.update({f"{prefix}{f}": F.col("__best")[f] for f in fields})
    return res.withColumns(cols).drop("__best")
