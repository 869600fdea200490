"""Tokenizers as array-valued column expressions.

A *word* is a maximal run of ASCII letters, digits and underscore.  Every other
character separates words, accented and CJK letters included, so ``café``
gives ``caf``.  The tokenizers return arrays; explode them (``posexplode`` to
keep the position) to get one row per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character class and its complement (ASCII letters, digits, underscore).
WORD = "[A-Za-z0-9_]+"
NON_WORD = "[^A-Za-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: str | Column, pattern: str = WORD) -> Column:
    """The words of a line in order, case kept; separators never give empty words."""
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def normalized_words(line: str | Column, pattern: str = WORD) -> Column:
    """The words of a line, lower-cased.

    Words are cut first and lower-cased after, so a non-ASCII letter whose lower
    case is ASCII (the Kelvin sign, dotted capital I) still separates words.
    """
    return F.transform(words(line, pattern), lambda w: F.lower(w))


def raw_tokens(line: str | Column, separator_class: str = "[^A-Za-z0-9_]", runs: bool = True) -> Column:
    """Cut a line at separators the way a plain string split does.

    Empty pieces after the last separator are dropped; a line that starts with a
    separator yields a leading empty token; an empty line yields one empty token
    and a line of separators only yields none.  ``separator_class`` is a single
    character class; with ``runs`` a run of separators cuts once, otherwise each
    separator character cuts (so two in a row leave an empty piece).
    """
    value = _col(line)
    cut = separator_class + "+" if runs else separator_class
    stripped = F.regexp_replace(value, separator_class + "+\\z", "")
    return (
        F.when(value.isNull(), F.lit(None))
        .when((value != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, cut, -1))
    )


def space_pieces(line: str | Column) -> Column:
    """Cut a line at every single space; tabs and other white space stay inside pieces."""
    return raw_tokens(line, separator_class=" ", runs=False)
