"""Keyed state on streams: running aggregates at every record, and rows that wait for their time.

Spark's update mode emits one row per key and micro-batch; the running aggregates here emit one row
per *record*.  Each group's rows of a micro-batch are sorted by the order columns and continued
from the key's saved state.  State is kept in Spark's state store and restored from the checkpoint on
restart, and a micro-batch writes only the keys that it holds.  Its rows of one key are handled in one
task, so ``max_files_per_trigger`` bounds that work.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators.accumulate import Accumulator


def running_totals_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str | None,
    out: str,
    output_schema: str,
) -> DataFrame:
    """Per record: the key's running total of ``value`` (a count when ``value`` is None).

    ``output_schema`` lists the columns to emit; they must be input columns
    plus ``out``.
    """
    order = list(order)
    out_cols = [c.strip().split()[0] for c in output_schema.split(",")]

    def step(k: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        base = int(state.get[0]) if state.exists else 0
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        inc = np.ones(len(pdf), dtype=np.int64) if value is None else pdf[value].astype("int64").to_numpy()
        running = base + np.cumsum(inc)
        pdf[out] = running
        state.update((int(running[-1]) if len(running) else base,))
        yield pdf[out_cols]

    return df.groupBy(key).applyInPandasWithState(
        step, output_schema, f"{out} long", "append", GroupStateTimeout.NoTimeout
    )


def _grouped(df: DataFrame, keys: Sequence[str], time_ms: Column) -> GroupedData:
    """``df`` by ``keys``, with ``time_ms`` as last column.

    Stateful processors get rows as named tuples, which change some names, so columns are numbered on their way.
    """
    numbered = df.select(*[F.col(name).alias(f"c{i}") for i, name in enumerate(df.columns)], time_ms.alias("time_ms"))
    return numbered.groupBy(*[f"c{df.columns.index(key)}" for key in keys])


class _UntilClosed(StatefulProcessor):
    """Appends a key's rows to a list and sets a timer; when it goes off, the rows are handed on and forgotten."""

    def __init__(self, names: Sequence[str], columns: Sequence[str], fire: Callable[[tuple, pd.DataFrame], pd.DataFrame]) -> None:
        self.names, self.columns, self.fire = [*names, "time_ms"], list(columns), fire

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # One entry for each batch of rows: earlier ones are neither read nor written again.
        self.parts = handle.getListState("parts", "rows binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            self.parts.appendValue((pickle.dumps(part.set_axis(self.names, axis=1)[self.columns]),))
            self.handle.registerTimer(int(part["time_ms"].iloc[0]) + 1)
        return iter([])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pickle.loads(part) for (part,) in self.parts.get()], ignore_index=True)
        self.parts.clear()
        yield self.fire(key, rows)


def buffer_until(
    df: DataFrame,
    key: str | Sequence[str],
    fire_at: str,
    fire: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    output_schema: str | T.StructType,
    columns: Sequence[str],
) -> DataFrame:
    """Buffer each key's rows until event time passes ``fire_at``, then hand them to ``fire``.

    ``df`` must be a stream with a watermark, and ``fire_at`` a timestamp column that is the same for
    all rows of a key, such as a window end.  When the watermark passes it, ``fire(key, rows)`` gets
    the buffered ``columns`` as a pandas frame and returns the output frame.  Each micro-batch only
    appends its own rows.  One task holds a key's rows when they are handed on.

    Start the query with ``start_append(..., stateful=True)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = _grouped(df, keys, F.unix_millis(F.col(fire_at)))
    return rows.transformWithStateInPandas(_UntilClosed(df.columns, columns, fire), output_schema, "Append", "EventTime")


class _InOrder(StatefulProcessor):
    """Keeps a key's rows until event time has passed them, then hands them on in order with the key's state."""

    def __init__(self, names: Sequence[str], order: Sequence[str], step: Callable) -> None:
        self.names, self.order, self.step = [*names, "time_ms"], list(order), step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.parts = handle.getListState("parts", "rows binary")
        self.state = handle.getValueState("state", "value binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            self.parts.appendValue((pickle.dumps(part.set_axis(self.names, axis=1)),))
            self.handle.registerTimer(int(part["time_ms"].min()) + 1)
        return iter([])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        parts = [pickle.loads(part) for (part,) in self.parts.get()]
        if not parts:  # an earlier timer of this micro-batch has taken them
            return
        rows = pd.concat(parts, ignore_index=True)
        due = rows["time_ms"] < timerValues.getCurrentWatermarkInMs()
        self.parts.clear()
        if not due.all():
            later = rows[~due]
            self.parts.appendValue((pickle.dumps(later),))
            self.handle.registerTimer(int(later["time_ms"].min()) + 1)
        saved = self.state.get()
        state, found = self.step(key, pickle.loads(saved[0]) if saved else None, rows[due].sort_values(self.order, kind="stable"))
        self.state.update((pickle.dumps(state),))
        yield found


def in_time_order(df: DataFrame, key: str | Sequence[str], time_col: str, order: Sequence[str],
                  step: Callable[[tuple, Any, pd.DataFrame], tuple[Any, pd.DataFrame]], output_schema: str | T.StructType) -> DataFrame:
    """Each key's rows in the order of event time, however late they came, with a state of one's own.

    ``df`` must be a stream with a watermark on ``time_col``.  Once the watermark has passed some rows of a
    key, ``step(key, state, rows)`` gets them sorted by ``order``, which has to begin with ``time_col``, and
    returns the new state (any object that can be pickled, None at first) and the output frame.

    Start the query with ``start_append(..., stateful=True)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = _grouped(df, keys, F.unix_millis(F.col(time_col)))
    return rows.transformWithStateInPandas(_InOrder(df.columns, order, step), output_schema, "Append", "EventTime")


class _Running(StatefulProcessor):
    """Continues a key's accumulated state at every row."""

    def __init__(self, order: Sequence[int], values: Sequence[int], columns: dict[str, int], accumulator: Accumulator) -> None:
        self.order, self.values, self.columns, self.accumulator = order, values, columns, accumulator

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "value binary")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        saved = self.state.get()
        state = pickle.loads(saved[0]) if saved else self.accumulator.start()
        for row in sorted(rows, key=lambda row: [(row[i] is not None, row[i]) for i in self.order]):
            state = self.accumulator.add(state, *(row[i] for i in self.values))
            yield Row(**{name: row[i] for name, i in self.columns.items()}, **self.accumulator.finish(state))
        self.state.update((pickle.dumps(state),))


def running_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], values: Sequence[str], accumulator: Accumulator,
                   columns: Sequence[str]) -> DataFrame:
    """At every record of a stream: ``columns`` and the accumulated ``values`` of its key so far.

    The result of ``accumulator`` is a struct whose fields become columns.  Records must arrive in ``order``
    across micro-batches.  Start the query with ``start_append(..., stateful=True)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    result = T.StructType.fromDDL(f"result {accumulator.result}")["result"].dataType
    at = lambda names: [df.columns.index(name) for name in names]
    step = _Running(at(order), at(values), dict(zip(columns, at(columns))), accumulator)
    schema = T.StructType([*(df.schema[c] for c in columns), *result.fields])
    return _grouped(df, keys, F.lit(0)).transformWithState(step, schema, "Append", "None")
