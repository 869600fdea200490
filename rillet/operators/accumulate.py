"""Aggregates and ordered folds with functions of the user's own.

Built-in expressions are faster and come first.  These operators are for what they can't
state: an :class:`Accumulator` holds any Python object as its state, adds rows to it and
merges two states.  Since states can be merged, no key's rows have to meet in one task:

* :func:`aggregate` gives one result per key.  Each task adds up its own rows, and only one
  state per key and task is shuffled.
* :func:`running` gives a result at every row, over the key's rows so far in order.  A
  key's rows are cut into chunks.  The chunks' states are merged from first to last, and each chunk
  then goes on from the state before it.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: States that a task holds before it hands them on.
HELD_KEYS = 1 << 16
#: Width of a chunk in units of the first order column, as for the built-in running aggregates.
DEFAULT_CHUNK = 1 << 18


class Accumulator(ABC):
    """How rows add up.  ``merge`` must give the state of the left rows followed by the right ones.

    A state is any object that can be pickled.  ``add`` and ``merge`` may change and return their first one.
    """

    #: Type of the results, as in a schema, for example ``struct<n: long, mean: double>``.
    result: str

    @abstractmethod
    def start(self) -> Any:
        """The state before any row."""

    @abstractmethod
    def add(self, state: Any, *values: Any) -> Any:
        """``state`` with one more row, given as the values of the chosen columns."""

    @abstractmethod
    def merge(self, left: Any, right: Any) -> Any:
        """The state of all rows of two states."""

    def finish(self, state: Any) -> Any:
        """The result; a struct is a dict."""
        return state


def _rows(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    """The values of ``columns`` row by row; without columns an empty tuple for each."""
    return zip(*(table.column(c).to_pylist() for c in columns)) if columns else iter([()] * table.num_rows)


def _result_type(accumulator: Accumulator) -> tuple[T.DataType, pa.DataType]:
    kind = T.StructType.fromDDL(f"result {accumulator.result}")["result"].dataType
    return kind, to_arrow_type(kind)


def aggregate(df: DataFrame, keys: str | Sequence[str], values: Sequence[str], accumulator: Accumulator, out: str = "result") -> DataFrame:
    """``keys`` and ``out``: the accumulated ``values`` of each key's rows, in no particular order.

    Null keys form a group, and without keys the whole input is one.  Empty input gives no rows.  A task passes its
    states on when it holds more than 65,536, so memory doesn't grow with the number of keys.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_fields = [df.schema[k] for k in keys]
    key_types = [to_arrow_type(f.dataType) for f in key_fields]
    kind, arrow_kind = _result_type(accumulator)

    def table(found: dict[tuple, Any], last: pa.Array) -> pa.RecordBatch:
        columns = list(zip(*found)) if keys and found else [()] * len(keys)
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, key_types)), last], names=[*keys, out])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        packed = lambda: table(states, pa.array([pickle.dumps(s) for s in states.values()], pa.binary()))
        for batch in batches:
            for key, row in zip(_rows(batch, keys), _rows(batch, values)):
                states[key] = accumulator.add(states[key] if key in states else accumulator.start(), *row)
            if len(states) > HELD_KEYS:
                yield packed()
                states = {}
        if states:
            yield packed()

    def merged(parts: pa.Table) -> pa.Table:
        every = iter(parts.column(out))
        state = pickle.loads(next(every).as_py())
        for other in every:
            state = accumulator.merge(state, pickle.loads(other.as_py()))
        result = pa.array([accumulator.finish(state)], arrow_kind)
        return pa.table([*(parts.column(k).slice(0, 1) for k in keys), result], names=[*keys, out])

    partials = df.select(*dict.fromkeys([*keys, *values])).mapInArrow(partial, T.StructType([*key_fields, T.StructField(out, T.BinaryType())]))
    return partials.groupBy(*keys).applyInArrow(merged, T.StructType([*key_fields, T.StructField(out, kind)]))


def running(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str], values: Sequence[str], accumulator: Accumulator,
            out: str = "result", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``df`` with ``out``: the result over the key's rows up to and including this one, in ``order``.

    ``order`` (a column or several) must be unique within a key; chunks are ``chunk`` wide on its first
    column, which must be a number.  Null comes first.  A task holds one chunk of one key.  Without keys the whole
    input is one sequence.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    kind, arrow_kind = _result_type(accumulator)
    wanted = df.columns
    ascending = [(c, "ascending") for c in order]
    in_order = lambda rows: rows.take(pc.sort_indices(rows, sort_keys=ascending, null_placement="at_start"))

    def chunk_state(rows: pa.Table) -> pa.Table:
        state = accumulator.start()
        for row in _rows(in_order(rows), values):
            state = accumulator.add(state, *row)
        return pa.table([*(rows.column(k).slice(0, 1) for k in [*keys, "__chunk"]), pa.array([pickle.dumps(state)], pa.binary())], names=[*keys, "__chunk", "__state"])

    def states_before(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("__chunk")
        state, before = accumulator.start(), []
        for part in chunks.column("__state"):
            before.append(pickle.dumps(state))
            state = accumulator.merge(state, pickle.loads(part.as_py()))
        return chunks.set_column(chunks.column_names.index("__state"), "__state", pa.array(before, pa.binary()))

    def go_on(rows: pa.Table, before: pa.Table) -> pa.Table:
        rows = in_order(rows)
        state, results = pickle.loads(before.column("__state")[0].as_py()), []
        for row in _rows(rows, values):
            state = accumulator.add(state, *row)
            # Converted at once, because the state may change with the next row.
            results.append(pa.scalar(accumulator.finish(state), arrow_kind))
        return rows.select(wanted).append_column(out, pa.array(results, arrow_kind))

    number = F.coalesce(F.floor(F.col(order[0]) / F.lit(chunk)).cast("long"), F.lit(-(1 << 62)))
    rows = df.withColumn("__chunk", number)
    schema = T.StructType([*(df.schema[k] for k in keys), T.StructField("__chunk", T.LongType()), T.StructField("__state", T.BinaryType())])
    used = rows.select(*dict.fromkeys([*keys, "__chunk", *order, *values]))
    states = used.groupBy(*keys, "__chunk").applyInArrow(chunk_state, schema)
    states = states.groupBy(*keys).applyInArrow(states_before, schema)
    pairs = rows.groupBy(*keys, "__chunk").cogroup(states.groupBy(*keys, "__chunk"))
    return pairs.applyInArrow(go_on, T.StructType([*df.schema.fields, T.StructField(out, kind)]))
