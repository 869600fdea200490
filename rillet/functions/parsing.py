"""Tolerant and strict record parsers as column expressions.

Strict parsers fail the run with the offending line in the message
(``raise_error``); tolerant parsers replace a bad record with a sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim removes: every code point up to U+0020.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))
INTEGER_TEXT = r"^[+-]?[0-9]+\z"  # \z: the very end; $ would also match before a final newline


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: str | Column) -> Column:
    """Remove spaces, tabs and control characters (code points up to U+0020) at both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_integer_text(text: Column, type_name: str = "int") -> Column:
    """True when ``text`` is an optional sign and ASCII digits within the type's range."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast(type_name).isNotNull(), F.lit(False))


def parse_integer(text: str | Column, context: str | Column | None = None, type_name: str = "int") -> Column:
    """Strictly parse integer text; anything else fails the run naming the line.

    Accepts an optional ``+`` or ``-`` and leading zeros; nothing else, not even
    surrounding spaces.
    """
    t = _col(text)
    label = _col(context) if context is not None else t
    return F.when(is_integer_text(t, type_name), t.try_cast(type_name)).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: "), F.coalesce(label.cast("string"), F.lit("null"))))
    )


def parse_pairs(line: str | Column, value_type: str = "int") -> Column:
    """``"id 12"`` to ``struct(id, number)``: cut at single spaces, extra fields ignored.

    A line with fewer than two fields or a non-integer number fails the run.
    """
    value = _col(line)
    parts = F.split(value, " ", -1)
    number_text = F.get(parts, 1)
    ok = (F.size(parts) >= 2) & is_integer_text(number_text, value_type)
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed id/number line: "), F.coalesce(value, F.lit("null"))))
    )
    return F.when(checked, F.struct(F.get(parts, 0).alias("id"), number_text.try_cast(value_type).alias("number")))


def parse_game_log(line: str | Column) -> Column:
    """Tolerant parse of ``user,team,score,timestamp_ms[,...]`` lines.

    The line is cut at commas, with trailing empty fields dropped.  It is valid
    with at least four fields, a 32-bit score and a 64-bit timestamp (both
    trimmed).  A valid line gives its trimmed user and team; any other line
    becomes the sentinel ``("bad", "bad", 1, 0)`` with ``is_bad`` true.
    Returns ``struct(user, team, score, ts, is_bad)``.

    The line is cut into at most five pieces (four fields and the ignored
    rest).  A valid line's fourth field is a non-empty integer, so dropping
    trailing empty fields never changes whether a line is valid and needs no
    separate pass.
    """
    value = _col(line)
    parts = F.split(value, ",", 5)
    score_text = java_trim(F.get(parts, 2))
    ts_text = java_trim(F.get(parts, 3))
    valid = (
        value.isNotNull()
        & (F.size(parts) >= 4)
        & is_integer_text(score_text, "int")
        & is_integer_text(ts_text, "bigint")
    )
    return F.when(
        valid,
        F.struct(
            java_trim(F.get(parts, 0)).alias("user"),
            java_trim(F.get(parts, 1)).alias("team"),
            score_text.try_cast("int").alias("score"),
            ts_text.try_cast("bigint").alias("ts"),
            F.lit(False).alias("is_bad"),
        ),
    ).otherwise(
        F.struct(
            F.lit("bad").alias("user"),
            F.lit("bad").alias("team"),
            F.lit(1).alias("score"),
            F.lit(0).cast("bigint").alias("ts"),
            F.lit(True).alias("is_bad"),
        )
    )


def parse_tuple_text(line: str | Column) -> Column:
    """Read a ``(id,price,number)`` line, as written by :func:`rillet.sinks.write_tuples`.

    The id is the text between ``(`` and the first comma; price and number are
    32-bit integers.  A line of another shape fails the run.
    """
    value = _col(line)
    m = r"^\(([^,]*),([+-]?[0-9]+),([+-]?[0-9]+)\)\z"
    ok = F.coalesce(value.rlike(m), F.lit(False))
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed tuple line: "), F.coalesce(value, F.lit("null"))))
    )
    return F.when(
        checked,
        F.struct(
            F.regexp_extract(value, m, 1).alias("id"),
            F.regexp_extract(value, m, 2).cast("int").alias("price"),
            F.regexp_extract(value, m, 3).cast("int").alias("number"),
        ),
    )
