"""Equality joins, lookups, and two-stream window, co-group and interval joins.

Every join has an equality key.  Strategy is left to Spark: it broadcasts a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(checked at plan time and again by adaptive execution), otherwise it
sort-merges, splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.windows import _seconds


def equi_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
              left_fields: Sequence[str] | None = None, right_fields: Sequence[str] | None = None) -> DataFrame:
    """Inner join on equal keys, keeping chosen fields of each side; duplicates multiply.

    Null keys never match.
    """
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "inner")
    cols = [left[c] for c in (left_fields if left_fields is not None else left.columns)]
    cols += [right[c] for c in (right_fields if right_fields is not None else right.columns)]
    return joined.select(*cols)


def lookup_join(requests: DataFrame, table: DataFrame, request_col: str, key_col: str) -> DataFrame:
    """Answer each request with every table row whose key equals it; a miss gives nothing.

    ``requests`` may be a stream and ``table`` a static frame (a stream-static
    join): each micro-batch of requests is joined with the table as it is.
    """
    return requests.join(table, requests[request_col] == table[key_col], "inner")


def window_join(left: DataFrame, right: DataFrame, key: str, time_col: str, size: str,
                left_value: str, right_value: str) -> DataFrame:
    """Pair every left row with every right row of the same key and tumbling window.

    Emits ``window_start, key, left value, right value``.  On streams both sides
    need a watermark on ``time_col``; a pair is final once its window closes.
    """
    lw = left.withColumn("__w", F.window(time_col, size))
    rw = right.withColumn("__w", F.window(time_col, size))
    lw = lw.select(F.col("__w").alias("__lw"), F.col(key).alias("__lk"), F.col(left_value).alias("__lv"), F.col(time_col).alias("__lt"))
    rw = rw.select(F.col("__w").alias("__rw"), F.col(key).alias("__rk"), F.col(right_value).alias("__rv"), F.col(time_col).alias("__rt"))
    j = lw.join(rw, (F.col("__lk") == F.col("__rk")) & (F.col("__lw") == F.col("__rw")), "inner")
    return j.select(F.col("__lw.start").alias("window_start"), F.col("__lk").alias(key),
                    F.col("__lv").alias("left_value"), F.col("__rv").alias("right_value"))


def window_cogroup(left: DataFrame, right: DataFrame, key: str, time_col: str, size: str,
                   left_weight: int = 1, right_weight: int = 100) -> DataFrame:
    """One row per key and tumbling window present on either side, even if one side is empty.

    Counts each side (``left_n``, ``right_n``, 0 when absent) and scores
    ``left_weight * left_n + right_weight * right_n``.  Sides are tagged and
    unioned, then grouped once, so only two counters per group are kept.
    """
    tagged = (
        left.select(F.col(key), F.col(time_col), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
        .unionByName(right.select(F.col(key), F.col(time_col), F.lit(0).alias("__l"), F.lit(1).alias("__r")))
    )
    g = tagged.groupBy(F.window(time_col, size).alias("w"), key).agg(
        F.sum("__l").cast("bigint").alias("left_n"), F.sum("__r").cast("bigint").alias("right_n")
    )
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col(key),
        "left_n", "right_n",
        (F.lit(left_weight) * F.col("left_n") + F.lit(right_weight) * F.col("right_n")).alias("score"),
    )


def cogroup(left: DataFrame, right: DataFrame, keys: str | Sequence[str], function: Callable[[dict, pa.Table, pa.Table], pa.Table],
            schema: str, time_col: str | None = None, size: str | None = None) -> DataFrame:
    """What ``function(key, left rows, right rows)`` makes of every key that either side has.

    The side without the key is an empty table.  ``keys`` are columns of both sides, and null is a
    key like any other.  With ``size`` the rows are also grouped by tumbling windows of
    ``time_col``, and ``key`` has their ``window_start`` and ``window_end``.  The result has the columns
    of ``schema``, in any order.

    One task holds all rows of one key, so aggregate them first where a key can have very many.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    names = list(T.StructType.fromDDL(schema).names)
    sides = [left, right]
    if size:
        window = F.window(time_col, size)
        sides = [side.withColumn("__w", window).withColumns({"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}).drop("__w") for side in sides]
        keys += ["window_start", "window_end"]

    def run(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        return function({name: value.as_py() for name, value in zip(keys, key)}, one, other).select(names)

    return sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(run, schema)


def interval_join(left: DataFrame, right: DataFrame, key: str, time_col: str, lower: str, upper: str,
                  left_cols: Sequence[str] = (), right_cols: Sequence[str] = (), parts: int = 4) -> DataFrame:
    """Pair left and right rows of equal key with ``right.t`` in ``[left.t + lower, left.t + upper]``.

    Bounds are signed durations such as ``"-3 seconds"`` and ``"3 seconds"``;
    both ends are included.  Besides the key, rows are matched on a time bucket
    as wide as the interval: a left row sits in one bucket and a right row is
    copied to the (at most two) buckets its range reaches, so a frequent key is
    only compared with rows near it in time, never with all of its rows.  The
    range condition on the time columns also lets a stream drop old state.

    The left rows of every key and bucket are dealt to ``parts`` parts and the right
    ones are copied to each, so the pairs of a very frequent key are made by several tasks.
    """
    lo_s, hi_s = _signed_seconds(lower), _signed_seconds(upper)
    width = max(hi_s - lo_s, 1)
    lt, rt = F.col("__lt"), F.col("__rt")
    l = left.select(F.col(key).alias("__lk"), F.col(time_col).alias("__lt"), *[F.col(c).alias("l_" + c) for c in left_cols])
    l = l.withColumn("__b", F.floor(F.unix_micros(lt) / F.lit(width * 1_000_000)).cast("bigint"))
    l = l.withColumn("__p", F.pmod(F.xxhash64(*l.columns), F.lit(parts)))
    r = right.select(F.col(key).alias("__rk"), F.col(time_col).alias("__rt"), *[F.col(c).alias("r_" + c) for c in right_cols])
    first = F.floor((F.unix_micros(rt) - F.lit(hi_s * 1_000_000)) / F.lit(width * 1_000_000)).cast("bigint")
    last = F.floor((F.unix_micros(rt) - F.lit(lo_s * 1_000_000)) / F.lit(width * 1_000_000)).cast("bigint")
    r = r.withColumn("__rb", F.explode(F.sequence(first, last)))
    r = r.withColumn("__rp", F.explode(F.array(*[F.lit(p).cast("bigint") for p in range(parts)])))
    cond = (
        (F.col("__lk") == F.col("__rk")) & (F.col("__b") == F.col("__rb")) & (F.col("__p") == F.col("__rp"))
        & (rt >= lt + F.expr(f"INTERVAL {lo_s} SECONDS")) & (rt <= lt + F.expr(f"INTERVAL {hi_s} SECONDS"))
    )
    j = l.join(r, cond, "inner")
    return j.select(F.col("__lk").alias(key), F.col("__lt").alias("left_ts"), F.col("__rt").alias("right_ts"),
                    *["l_" + c for c in left_cols], *["r_" + c for c in right_cols])


def _signed_seconds(duration: str) -> int:
    d = duration.strip()
    if d.startswith("-"):
        return -_seconds(d[1:].strip())
    return _seconds(d.lstrip("+").strip())


def multi_join(first: DataFrame, *steps: tuple[DataFrame, Column | Sequence[str]]) -> DataFrame:
    """Left-deep chain of inner joins, in the order written."""
    out = first
    for frame, cond in steps:
        out = out.join(frame, cond, "inner")
    return out
