"""Line-oriented sources: text files, literal rows, integer sequences and line streams.

Every reader returns a DataFrame with one ``value`` string per line, which is the
shape the text jobs take.  Streams use file sources so that a restart can replay
from the checkpoint; the socket source is offered only as a demo, since it can't
replay.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of files (column ``value``)."""
    return spark.read.text(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of text files read as a stream of lines.

    Run it with ``trigger(availableNow=True)`` to read what is there once and end,
    or with a processing-time trigger to keep watching (see :func:`watch_text`).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def watch_text(spark: SparkSession, path: str) -> DataFrame:
    """A folder watched for new text files.

    Pair it with ``trigger(processingTime="5 seconds")`` to poll every five
    seconds.  Only new files are read: a file is read once, in full, when it is
    first seen, so producers should write files elsewhere and move them in.
    """
    return spark.readStream.text(path)


def line_stream(spark: SparkSession, path: str | None = None, host: str | None = None, port: int | None = None) -> DataFrame:
    """Unbounded lines as a stream with a ``value`` column.

    With ``path`` the lines come from files landing in a folder (replayable, the
    choice for production and tests).  ``host`` and ``port`` read a TCP socket,
    which suits demos only: it can't be replayed after a failure.
    """
    if path is not None:
        return spark.readStream.text(path)
    if host is None or port is None:
        raise ValueError("give either a folder path or a host and port")
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str, with_seq: bool = True) -> DataFrame:
    """Literal rows as a table; ``seq`` records the order they were given in.

    DataFrames have no row order, so operators that depend on arrival order read
    it from ``seq``.
    """
    rows = [tuple(row) if isinstance(row, (list, tuple)) else (row,) for row in rows]
    df = spark.createDataFrame(rows, schema)
    if not with_seq:
        return df
    with_order = T.StructType([T.StructField("seq", T.LongType(), False), *df.schema.fields])
    return spark.createDataFrame([(i + 1, *row) for i, row in enumerate(rows)], with_order)


def from_rows_stream(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str, folder: str) -> DataFrame:
    """Literal rows as a finite stream: landed once as a file in ``folder`` (which must
    not exist yet), then read as a stream with their ``seq``."""
    staged = from_rows(spark, rows, schema)
    staged.coalesce(1).write.mode("errorifexists").parquet(folder)
    return spark.readStream.schema(staged.schema).parquet(folder)


def sequence(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Integers from ``start`` to ``end``, both included, as column ``value``."""
    return spark.range(start, end + 1).select(F.col("id").alias("value"))
