"""Readers: tables with declared schemas, text files, delimited files and streams."""

from rillet.sources.tables import SCHEMAS, read_table, stream_table, table_path
from rillet.sources.text import from_rows, from_rows_stream, line_stream, read_text, read_text_stream, sequence, watch_text
from rillet.sources.delimited import read_csv_stream, read_delimited

__all__ = [
    "SCHEMAS", "read_table", "stream_table", "table_path",
    "from_rows", "from_rows_stream", "line_stream", "read_text", "read_text_stream", "sequence", "watch_text",
    "read_csv_stream", "read_delimited",
]
