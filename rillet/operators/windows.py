"""Event time, tumbling and sliding windows, count windows and per-window top N.

Windows are half-open, ``[start, end)``, and aligned to the epoch.  Batch and
streaming input share these functions; where Spark needs different plans they
branch on ``df.isStreaming``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from rillet.streaming.state import buffer_until


def event_time(df: DataFrame, column: str, unit: str = "s", out: str = "event_time", lateness: str | None = None) -> DataFrame:
    """Add an event-time timestamp from epoch ``s``/``ms``/``us`` numbers or a timestamp.

    On a stream, ``lateness`` sets the watermark delay: a row whose time trails the
    largest time seen by more than that may be dropped once its windows closed.
    ``"0 seconds"`` assumes ascending time.
    """
    src = F.col(column)
    if unit == "s":
        ts = F.timestamp_seconds(src)
    elif unit == "ms":
        ts = F.timestamp_millis(src)
    elif unit == "us":
        ts = F.timestamp_micros(src)
    elif unit == "timestamp":
        ts = src.cast("timestamp")
    else:
        raise ValueError(unit)
    df = df.withColumn(out, ts)
    if df.isStreaming and lateness is not None:
        df = df.withWatermark(out, lateness)
    return df


def processing_time(df: DataFrame, out: str = "event_time", lateness: str = "0 seconds") -> DataFrame:
    """Stamp rows with the wall clock, for windows on processing time.

    Results depend on when rows arrive and aren't reproducible; tests pass a
    recorded time column to the window operators instead.
    """
    df = df.withColumn(out, F.current_timestamp())
    return df.withWatermark(out, lateness) if df.isStreaming else df


def _seconds(duration: str) -> int:
    """``"5 seconds"``, ``"60 minutes"``, ``"1 hour"``, ``"1 day"`` as whole seconds."""
    amount, unit = duration.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * factor


def tumbling(df: DataFrame, time_col: str, size: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding each row."""
    w = F.window(time_col, size)
    return df.withColumn("__w", w).withColumns({"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}).drop("__w")


def tumbling_agg(df: DataFrame, keys: Sequence[str], time_col: str, size: str, *aggs: Column) -> DataFrame:
    """Per key and tumbling window aggregates (an incremental fold per window).

    Streams keep one partial aggregate per key and window in state, so the state
    doesn't grow with the number of rows in a window.
    """
    grouped = df.groupBy(F.window(time_col, size).alias("w"), *keys).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
                          *[c for c in grouped.columns if c not in ("w", *keys)])


def tumbling_apply(df: DataFrame, keys: Sequence[str], time_col: str, size: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str | T.StructType) -> DataFrame:
    """Call ``fn`` on all records of each key and tumbling window.

    ``fn(pdf)`` gets the group's rows as a pandas frame, with ``window_start``
    and ``window_end`` added, and returns rows of ``schema``.  Prefer a built-in
    aggregate when one fits: this path moves every record of a group to one
    Python worker.

    On a stream with a watermark the rows wait in the state store until their window closes, and ``fn``
    is called once for it.  Start such a query with ``start_append(..., stateful=True)``.
    """
    with_window = tumbling(df, time_col, size)
    group = [*keys, "window_start", "window_end"]
    if df.isStreaming:
        return buffer_until(with_window, group, "window_end", lambda key, rows: fn(rows), schema, with_window.columns)
    return with_window.groupBy(*group).applyInPandas(fn, schema)


def tumbling_all(df: DataFrame, time_col: str, size: str, value: str, order: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Unkeyed tumbling window: the value of the last row (largest ``order``) and the row count.

    The last value is an ``max_by`` over the ordering, so no window holds its rows
    in memory; partial results are merged before the shuffle.
    """
    last_key = F.struct(*[F.col(c) for c in order])
    n = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    g = df.groupBy(F.window(time_col, size).alias("w")).agg(F.max_by(F.col(value), last_key).alias("last_value"), n.alias("n"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "last_value", "n")


def sliding_count(df: DataFrame, key: str, epoch_seconds: str, size: str = "60 minutes", slide: str = "5 minutes", out: str = "views",
                  event_time_col: str | None = None) -> DataFrame:
    """Rows per key in sliding windows, as ``(key, window_end, count)``.

    Batch input is first counted per key and slide-sized pane, which collapses a hot
    key to one row per pane; :func:`sums_from_panes` adds the panes up.
    Streams use Spark's sliding window aggregate on ``event_time_col`` (the
    watermarked timestamp, see :func:`event_time`), so the watermark closes
    each window and its count is emitted once.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("size must be a multiple of slide")
    if df.isStreaming:
        t = F.col(event_time_col) if event_time_col else F.timestamp_seconds(F.col(epoch_seconds))
        g = df.groupBy(key, F.window(t, size, slide).alias("window")).count()
        return g.select(F.col(key), F.col("window.end").alias("window_end"), F.col("count").alias(out))
    panes = _pane_counts(df, key, epoch_seconds, slide_s, out).repartition(key)  # before each pane becomes two rows
    sums = sums_from_panes(panes, key, size_s // slide_s, slide_s, out)
    return sums.select(F.col(key), F.timestamp_seconds(F.col("window_end")).alias("window_end"), F.col(out))


def _pane_counts(df: DataFrame, key: str, epoch_seconds: str, slide_s: int, out: str) -> DataFrame:
    """Rows per key and pane of ``slide_s`` seconds, as ``(key, pane_end, out)``."""
    pane_end = (F.floor(F.col(epoch_seconds) / F.lit(slide_s)).cast("bigint") + 1) * F.lit(slide_s)
    return df.groupBy(key, pane_end.alias("pane_end")).agg(F.count(F.lit(1)).alias(out))


def sums_from_panes(panes: DataFrame, key: str, k: int, slide_s: int, out: str = "views") -> DataFrame:
    """``(key, window_end, out)``: per-pane counts added up for every sliding window of ``k`` panes.

    A key's sum changes only at the first window that holds a pane and at the first that no
    longer does.  So a running total over these changes, in order of time, gives the sums of all
    windows up to the next change.  A task sorts two rows per pane and then streams, instead of
    holding every key and window in a hash table.
    """
    changes = panes.select(key, F.inline(F.array(
        F.struct(F.col("pane_end").alias("__from"), F.col(out).alias("__change")),
        F.struct((F.col("pane_end") + F.lit(k * slide_s)).alias("__from"), (-F.col(out)).alias("__change")),
    )))
    in_order = Window.partitionBy(key).orderBy("__from")
    totals = changes.select(key, "__from", F.sum("__change").over(in_order).alias(out), F.lead("__from").over(in_order).alias("__next"))
    lasting = totals.where((F.col(out) > 0) & (F.col("__next") > F.col("__from")))
    ends = F.sequence(F.col("__from"), F.col("__next") - F.lit(slide_s), F.lit(slide_s).cast("bigint"))
    return lasting.select(key, F.explode(ends).alias("window_end"), out)


def top_n_sliding_count(df: DataFrame, key: str, epoch_seconds: str, n: int, size: str = "60 minutes",
                        slide: str = "5 minutes", out: str = "views") -> DataFrame:
    """The ``n`` keys with most rows in every sliding window (ties by smaller key), without
    sorting every key of every window.

    Returns ``window_end, rank, key, out``.  Rows are counted per key and
    slide-sized pane, then ranked by :func:`top_n_from_panes`.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("size must be a multiple of slide")
    panes = _pane_counts(df, key, epoch_seconds, slide_s, out)
    ranked = top_n_from_panes(panes, key, n, size_s // slide_s, slide_s, out=out)
    return ranked.select(F.timestamp_seconds(F.col("window_end")).alias("window_end"), "rank", key, out)


def top_n_from_panes(panes: DataFrame, key: str, n: int, k: int, slide_s: int, out: str = "views",
                     after: int | None = None, upto: int | None = None) -> DataFrame:
    """Top ``n`` keys per sliding window from per-pane counts ``(key, pane_end, out)``.

    Windows are ``k`` panes long and slide by one pane (``slide_s`` seconds);
    ``pane_end`` and the returned ``window_end`` are epoch seconds.  Only
    windows ending in ``(after, upto]`` are ranked when those are given, and
    every pane of those windows must be among ``panes``.

    ``n`` keys that have some number of rows in a window set a bar for it: a key that
    ranks behind all of them can't be among the window's best (see :func:`_bars`).  A
    pane is dropped early if its key stays below the bars of all windows that hold the
    pane.  So a task sorts each pane once, and only the few that are left are added up
    for every window and ranked.
    """
    span = (k - 1) * slide_s
    in_order = Window.partitionBy(key).orderBy("pane_end")
    panes = panes.repartition(key).select(key, "pane_end", out, F.sum(out).over(in_order.rangeBetween(-span, 0)).alias("__sum"))
    bars = _bars(panes, key, n, span, slide_s, out)

    held = F.explode(F.sequence(F.col("window_end") - F.lit(span), F.col("window_end"), F.lit(slide_s).cast("bigint")))
    lowest = bars.select(held.alias("pane_end"), "__bar").groupBy("pane_end").agg(F.max("__bar").alias("__lowest"), F.count(F.lit(1)).alias("__bars"))
    lowest = lowest.where(F.col("__bars") == k).select("pane_end", "__lowest")
    # A key has most rows in a window that ends with one of its own panes.
    most = panes.withColumn("__most", F.max("__sum").over(in_order.rangeBetween(0, span))).join(F.broadcast(lowest), "pane_end", "left")
    panes = most.where(F.col("__lowest").isNull() | (_place("__most", key) <= F.col("__lowest"))).select(key, "pane_end", out)

    sums = sums_from_panes(panes, key, k, slide_s, out)
    if upto is not None:
        sums = sums.where(F.col("window_end") <= F.lit(upto))
    if after is not None:
        sums = sums.where(F.col("window_end") > F.lit(after))
    able = sums.join(F.broadcast(bars), "window_end", "left").where(F.col("__bar").isNull() | (_place(out, key) <= F.col("__bar")))
    ranked = top_n_per_window(able.select(key, "window_end", out), "window_end", [F.desc(out), F.asc(key)], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), key, out)


def _place(count: str, key: str) -> Column:
    """Sorts by most rows, then smaller key: the smaller place ranks first."""
    return F.struct((-F.col(count)).alias("fewer"), F.col(key).alias("key"))


def _bars(panes: DataFrame, key: str, n: int, span: int, slide_s: int, out: str) -> DataFrame:
    """``(window_end, __bar)``: a place that at least ``n`` keys of the window reach.

    A key has ``__sum`` rows in the window that ends with its pane, and at least the pane's own
    rows in every window that holds the pane.  Keys are dealt into groups, and the best of each group
    stands for it: ``n`` groups give ``n`` different keys, without sorting all of them.
    """
    known = panes.select(key, "pane_end", F.inline(F.array(
        F.struct(F.col("pane_end").alias("__until"), F.col("__sum").alias("__rows")),
        F.struct((F.col("pane_end") + F.lit(span)).alias("__until"), F.col(out).alias("__rows")),
    )))
    best = known.groupBy("pane_end", "__until", F.pmod(F.hash(key), F.lit(16 * n)).alias("__group")).agg(
        F.max_by(key, "__rows").alias(key), F.max("__rows").alias("__rows"))
    nth = top_n_per_window(best, ["pane_end", "__until"], [F.desc("__rows"), F.asc(key)], n).where(F.col("rank") == n)
    ends = F.explode(F.sequence(F.col("pane_end"), F.col("__until"), F.lit(slide_s).cast("bigint")))
    return nth.select(ends.alias("window_end"), _place("__rows", key).alias("__bar")).groupBy("window_end").agg(F.min("__bar").alias("__bar"))


def top_n_per_window(df: DataFrame, window_col: str | Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each window by ``order``, numbered from 1.

    Ties must be broken by ``order`` itself for a deterministic result.  Spark
    plans this as a group limit that keeps ``n`` rows per window in each task
    before the shuffle, so only ``n`` rows per window and task move.
    """
    parts = [window_col] if isinstance(window_col, str) else list(window_col)
    w = Window.partitionBy(*parts).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def count_window(
    df: DataFrame,
    seq: str,
    value: str,
    size: int = 4,
    slide: int = 2,
    chunk: int = 1 << 20,
    out: str = "total",
    offset: int = 0,
    emit: str | None = None,
) -> DataFrame:
    """Count windows over the whole input in ``seq`` order.

    At the k-th row, for every k divisible by ``slide``, emit ``seq`` and the sum
    of rows k - size + 1 to k (fewer at the start).  Trailing rows after the last
    multiple of ``slide`` emit nothing.

    Rows are numbered without a single-task global sort: per-chunk counts (a
    small table) give each chunk its offset, and rows are numbered within their
    chunk.  Each emitting row then needs the ``size - 1`` rows before it, which
    may lie in the previous chunk, so the last ``size - 1`` rows of every chunk
    are copied into the next one.

    ``offset`` shifts the row numbers (rows already counted before this input)
    and ``emit``, a boolean column, limits which rows may emit; a stream uses
    both to continue from the rows carried over from earlier micro-batches.
    """
    if chunk < size:
        raise ValueError("chunk must hold at least one window")
    c0 = F.floor(F.col(seq) / F.lit(chunk)).cast("bigint")
    may_emit = F.col(emit) if emit else F.lit(True)
    rows = df.select(F.col(seq), F.col(value).cast("bigint").alias("__v"), c0.alias("__c0"), may_emit.alias("__emit"))
    counts = rows.groupBy("__c0").count()
    offsets = counts.select(
        "__c0", F.coalesce(F.sum("count").over(Window.orderBy("__c0").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off")
    )
    numbered = rows.join(offsets, "__c0").withColumn(
        "__k", F.col("__off") + F.row_number().over(Window.partitionBy("__c0").orderBy(seq))
    )
    c1 = F.floor((F.col("__k") - 1) / F.lit(chunk)).cast("bigint")
    base = numbered.select(seq, "__v", "__k", "__emit", c1.alias("__c"), F.lit(True).alias("__own"))
    halo = base.where(F.pmod(F.col("__k") - 1, F.lit(chunk)) >= chunk - (size - 1)).withColumns(
        {"__c": F.col("__c") + 1, "__own": F.lit(False)}
    )
    both = base.unionByName(halo)
    w = Window.partitionBy("__c").orderBy("__k").rowsBetween(-(size - 1), 0)
    summed = both.withColumn(out, F.sum("__v").over(w))
    due = (F.col("__k") + F.lit(offset)) % slide == 0
    return summed.where(F.col("__own") & F.col("__emit") & due).select(seq, out)
