"""Text sinks.

Records render as tuples, ``(a,b,c)``, one per line; that format is what the
reload step (:func:`rillet.functions.parsing.parse_tuple_text`) reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def render_tuple(*cols: str | Column) -> Column:
    """``(a,b,c)``: the fields in plain text, comma separated, in parentheses."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_as_text(c) for c in cols]), F.lit(")"))


def render_record(df: DataFrame, name: str | None = None) -> Column:
    """``Name{field:value, ...}``: a readable one-line rendering of a record."""
    body = F.concat_ws(", ", *[F.concat(F.lit(f"{f}:"), _as_text(f)) for f in df.columns])
    if name:
        return F.concat(F.lit(name + "{"), body, F.lit("}"))
    return body


def add_missing_parts(spark: SparkSession, path: str, n: int, folder: str | None = None) -> None:
    """Create an empty text file for every one of ``n`` parts that had no rows and so no file.

    With ``folder`` the parts are folders ``{folder}={k}`` instead of part files.
    """
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(hadoop(path))]
    for k in range(n):
        start = f"{folder}={k}" if folder else f"part-{k:05d}"
        if not any(name == start or name.startswith(start + "-") for name in names):
            files.create(hadoop(f"{path}/{start}/part-00000.txt" if folder else f"{path}/{start}-empty.txt")).close()


def write_tuples(
    df: DataFrame,
    path: str,
    overwrite: bool = False,
    num_files: int | None = None,
) -> None:
    """Write one ``(a,b,c)`` line per row.

    An existing ``path`` fails the write unless ``overwrite`` is set.
    ``num_files`` fixes the number of output files (1 for a single file);
    otherwise each partition writes its own.
    """
    out = df.select(render_tuple(*df.columns).alias("value"))
    if num_files is not None:
        out = out.repartition(num_files)  # a shuffle, so that one file doesn't put all earlier work into one task
    out.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "|",
    line_sep: str = "\n",
    overwrite: bool = False,
) -> None:
    """Delimited text with chosen field and row separators; nulls become empty fields.

    Fields are written as they are, without quoting, like TPC-H ``.tbl`` files.
    """
    out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value"))
    out.write.mode("overwrite" if overwrite else "errorifexists").option("lineSep", line_sep).text(path)


def write_text_stream(df: DataFrame, path: str, checkpoint: str, render: bool = True) -> DataStreamWriter:
    """Append every record of a stream to text files under ``path``.

    Returns the configured writer; call ``.trigger(...).start()``.  The file
    sink with a checkpoint writes each micro-batch exactly once, so a restart
    neither loses nor repeats lines.
    """
    out = df.select(render_tuple(*df.columns).alias("value")) if render else df
    return out.writeStream.format("text").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)


def write_text_changelog(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Write an update-mode stream's changes as ``(a,b,c)`` text lines, one folder per micro-batch.

    Each micro-batch lands in ``path/batch_id=N`` as a new write-once attempt
    (see :mod:`rillet.streaming.folders`), so a replayed batch never mixes with
    or removes an earlier write.  Returns the configured writer; call
    ``.trigger(...).start()``.
    """
    from rillet.streaming.folders import new_attempt

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(render_tuple(*batch.columns).alias("value"))
        lines.write.mode("errorifexists").text(new_attempt(f"{path}/batch_id={batch_id}"))

    return df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def preview(df: DataFrame, n: int = 20, name: str | None = None):
    """Print records in readable form: ``show`` for a table, the console sink for a stream."""
    out = df.select(render_record(df, name).alias("record"))
    if df.isStreaming:
        return out.writeStream.format("console").option("truncate", False).outputMode("append")
    out.show(n, truncate=False)
    return None
