"""Running streaming queries and reading their results back.

Three sink shapes cover the jobs:

* **append** – each output row is final when emitted (window closed, join pair
  found); the Parquet file sink with a checkpoint writes every micro-batch
  exactly once.
* **changelog** – update-mode aggregates emit a key again whenever its value
  changes.  Each micro-batch is written to its own ``batch_id=N`` slot; a
  batch replayed after a failure writes a new attempt in the same slot and
  readers take one committed attempt per slot (see
  :mod:`rillet.streaming.folders`), so a restart never duplicates rows.  The
  current state is the newest row per key.
* **batch function** – a micro-batch is handed to a batch function (for
  operators streams don't support, such as ranking) and written the same
  write-once way.

A finite replay of landed data can also append an end-of-input marker: one row
far in the future on every input, which moves the watermark past every real
window so all of them close.  The marker's own windows never close, so it never
reaches the output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillet.streaming.folders import committed_slots, make_dirs, new_attempt


def end_marker_source(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A watched folder for the end-of-input marker, as a stream with ``schema``.

    Keep it among a query's inputs on every run, so restarts see the same
    sources; it stays empty until :func:`land_end_marker` is called.
    """
    make_dirs(spark, folder)
    return spark.readStream.schema(schema).parquet(folder)


def land_end_marker(spark: SparkSession, folder: str, schema: T.StructType, *rows: dict) -> None:
    """Land the marker rows in ``folder`` unless they are already there."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and any(st.getPath().getName().endswith(".parquet") for st in fs.listStatus(path)):
        return
    values = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(folder)


#: Later than any real event.
END_OF_INPUT = dt.datetime(9999, 12, 30)


def until_end_of_input(stream: DataFrame, time_col: str, lateness: str, folder: str, ended: bool) -> DataFrame:
    """``stream`` with a watermark on ``time_col``; if it has ``ended``, no more rows will come.

    An end-of-input marker is then landed in ``folder``.  It moves the watermark past all real rows, and
    is left out before any other step sees it.  The folder belongs to the query's inputs on every run.
    """
    marker = end_marker_source(stream.sparkSession, folder, stream.schema)
    if ended:
        land_end_marker(stream.sparkSession, folder, stream.schema, {time_col: END_OF_INPUT})
    return stream.unionByName(marker).withWatermark(time_col, lateness).where(F.col(time_col) < F.lit(END_OF_INPUT - dt.timedelta(days=1)))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def _started_with(spark: SparkSession, **settings: str | None):
    """Session settings for a stream that is started inside; None leaves a setting alone.

    A stream copies its session's settings when it starts, so they are restored right after.
    """
    names = {"eviction": "spark.sql.streaming.noDataMicroBatches.enabled", "store": "spark.sql.streaming.stateStore.providerClass"}
    wanted = {names[k]: v for k, v in settings.items() if v is not None}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


#: The state store that stateful processors need.  It appends to a list without reading it.
PROCESSOR_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _no_eviction(skip: bool) -> str | None:
    """Skip the state-eviction batch that follows the data of a finite replay.

    Eviction still happens at the next run's first batch; it never changes update-mode
    results or inner-join matches, only how long their state is kept.
    """
    return "false" if skip else None


def trigger(writer: DataStreamWriter, every: str | None, available_now: bool = True) -> DataStreamWriter:
    """Look for new input ``every`` so often until the query is stopped, or else once."""
    if every:
        return writer.trigger(processingTime=every)
    return writer.trigger(availableNow=True) if available_now else writer


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, fmt: str = "parquet",
                 closes_windows: bool = True, stateful: bool = False, every: str | None = None) -> StreamingQuery:
    """Append every emitted row to files under ``path``.

    With ``every``, such as ``"5 seconds"``, the query keeps looking for new input until it is stopped.
    Pass ``stateful=True`` for operators with a stateful processor (:mod:`rillet.streaming.state`).

    Pass ``closes_windows=False`` when rows don't wait for the watermark (an
    inner stream-stream join emits a pair when it is found), so a finite replay
    needn't run the final eviction batch.
    """
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    w = trigger(w, every, available_now)
    skip = available_now and not every and not closes_windows
    with _started_with(df.sparkSession, eviction=_no_eviction(skip), store=PROCESSOR_STORE if stateful else None):
        return w.start()


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("errorifexists").parquet(new_attempt(f"{path}/batch_id={batch_id}"))

    return write


def start_changelog(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Write an update-mode aggregate's changes, one folder per micro-batch."""
    w = (df.writeStream.outputMode("update").foreachBatch(_batch_writer(path, None))
         .option("checkpointLocation", checkpoint))
    w = trigger(w, every, available_now)
    with _started_with(df.sparkSession, eviction=_no_eviction(available_now and not every)):
        return w.start()


def start_batches(df: DataFrame, path: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame], every: str | None = None) -> StreamingQuery:
    """Write what ``transform`` makes of each micro-batch, which it gets as a batch, one folder per micro-batch."""
    return trigger(df.writeStream.foreachBatch(_batch_writer(path, transform)).option("checkpointLocation", checkpoint), every).start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by the batch writers, one committed attempt per batch, with its ``batch_id``."""
    slots = committed_slots(spark, path, "batch_id")
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
    if not slots:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", path).parquet(*slots.values()).drop("attempt")


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current state of a changelog: the newest row of every key."""
    rows = read_batches(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__r"))
    return latest.select(*[f.name if f.name in keys else F.col("__r." + f.name).alias(f.name) for f in schema.fields])
