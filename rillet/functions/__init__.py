"""Column expressions for text and record parsing; all run JVM-side, no Python UDFs."""

from rillet.functions.text import (
    NON_WORD,
    WORD,
    normalized_words,
    raw_tokens,
    space_pieces,
    words,
)
from rillet.functions.parsing import (
    is_integer_text,
    java_trim,
    parse_game_log,
    parse_integer,
    parse_pairs,
    parse_tuple_text,
)
from rillet.functions.report import ranking_report

__all__ = [
    "NON_WORD", "WORD", "normalized_words", "raw_tokens", "space_pieces", "words",
    "is_integer_text", "java_trim", "parse_game_log", "parse_integer", "parse_pairs", "parse_tuple_text",
    "ranking_report",
]
