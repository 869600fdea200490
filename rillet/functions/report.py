"""The printable ranking block of the trending-items job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE = "=" * 36  # the framing line above and below each block


def ranking_report(window_end: Column, ranked: Column, key_field: str = "item_id") -> Column:
    """One text block for a window.

    ``ranked`` is an array of ``struct(rank, <key_field>, views)`` sorted by
    rank.  The block is a rule line, the time (window end minus 1 ms, UTC), one
    line per ranked entry numbered from 0, a rule line and an empty line.
    """
    # Shift to UTC wall-clock time whatever the session time zone is, then format.
    utc_wall = F.to_utc_timestamp(window_end - F.expr("INTERVAL 1 MILLISECOND"), F.current_timezone())
    shown_time = F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss.SSS")
    lines = F.transform(
        ranked,
        lambda r: F.format_string(
            "No%d:  商品ID=%d  浏览量=%d\n", r["rank"] - 1, r[key_field], r["views"]
        ),
    )
    return F.concat(
        F.lit(RULE + "\n"),
        F.lit("时间: "),
        shown_time,
        F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(RULE + "\n\n"),
    )
