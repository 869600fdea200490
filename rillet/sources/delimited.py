"""Delimited records: pipe-separated files and CSV streams with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"  # \z: the very end; $ would also match before a final newline


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "|",
    keep: Sequence[int] | None = None,
    trailing_sep: bool = True,
) -> DataFrame:
    """A headerless delimited file as typed rows, failing on malformed lines.

    ``schema`` lists every field of the file in order (CSV schemas are
    positional).  TPC-H style files end each line with the delimiter, which
    reads as one extra empty field; ``trailing_sep`` declares it.  ``keep``
    picks fields by position, like a 0/1 include mask.
    """
    fields = list(schema.fields)
    if trailing_sep:
        fields.append(T.StructField("_trailing", T.StringType()))
    df = (
        spark.read.schema(T.StructType(fields))
        .options(sep=sep, quote="", header=False, mode="FAILFAST", enforceSchema=True)
        .csv(path)
    )
    names = [f.name for f in schema.fields]
    kept = [names[i] for i in keep] if keep is not None else names
    return df.select(*kept)


def parse_delimited_lines(
    lines: DataFrame,
    schema: T.StructType,
    sep: str = "|",
    trailing_sep: bool = True,
    value_col: str = "value",
) -> DataFrame:
    """Parse ``value`` lines into the typed fields of ``schema``; a bad line fails the run.

    A line must hold exactly ``len(schema)`` fields (plus an empty one after a
    trailing delimiter).  Integer fields must be plain integers; text fields are
    kept exactly as written.
    """
    n = len(schema.fields)
    parts = F.split(F.col(value_col), _regex_quote(sep), -1)
    expected = n + 1 if trailing_sep else n
    shape_ok = F.size(parts) == expected
    if trailing_sep:
        shape_ok = shape_ok & (F.element_at(parts, -1) == F.lit(""))
    checks = [shape_ok]
    outputs = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            typed = raw.try_cast(field.dataType)
            checks.append(raw.rlike(_INTEGER_TEXT) & typed.isNotNull())
            outputs.append((field.name, typed))
        else:
            outputs.append((field.name, raw.cast(field.dataType)))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & F.coalesce(c, F.lit(False))
    guarded = F.when(valid, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed delimited line: "), F.coalesce(F.col(value_col), F.lit("null"))))
    )
    return lines.select(
        *[F.when(guarded, expr).alias(name) for name, expr in outputs]
    )


def read_csv_stream(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """A folder of headerless CSV files as a stream of records in the declared field order."""
    return spark.readStream.schema(schema).options(sep=sep, header=False).csv(path)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
