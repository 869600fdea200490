"""Writers: tuple-style text, delimited text, text streams and previews."""

from rillet.sinks.text import (
    preview,
    render_record,
    render_tuple,
    write_delimited,
    write_text_changelog,
    write_text_stream,
    write_tuples,
)

__all__ = ["preview", "render_record", "render_tuple", "write_delimited", "write_text_changelog", "write_text_stream", "write_tuples"]
