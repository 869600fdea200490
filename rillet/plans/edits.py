"""Wiki edit events: net bytes changed per user in windows, top editors, running totals.

``edit_events`` holds ``(edit_id, ts, user_name, title, byte_diff, is_bot,
summary)``.  An edit delivered twice carries the same ``edit_id`` and is
counted once.  On streams the copies are dropped within the watermark delay,
so state holds only recent ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.aggregates import running_sum
from rillet.operators.windows import top_n_per_window
from rillet.session import run_dir
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import read_latest, run_available, start_append, start_changelog, until_end_of_input
from rillet.streaming.state import in_time_order, running_totals_by_key


EDIT_COLUMNS = ["edit_id", "ts", "user_name", "byte_diff"]


def distinct_edits(edits: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Each edit once, with the columns the jobs use.

    Copies of an edit are identical rows, so a batch drops them with a plain
    distinct, which combines partially in each task before the shuffle.  On a
    stream, copies arriving within ``lateness`` of each other are dropped.
    """
    if edits.isStreaming:
        return edits.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["edit_id"]).select(*EDIT_COLUMNS)
    return edits.select(*EDIT_COLUMNS).distinct()


def bytes_per_window(edits: DataFrame, size: str = "5 seconds") -> DataFrame:
    """``window_start, window_end, user_name, bytes``: 64-bit net byte change per user and tumbling window."""
    g = edits.groupBy(F.window("ts", size).alias("w"), "user_name").agg(F.sum(F.col("byte_diff").cast("bigint")).alias("bytes"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_name", "bytes")


EDIT_VOLUME_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("user_name", T.StringType()), T.StructField("bytes", T.LongType())])


def edit_volume(spark: SparkSession, data_dir: str, size: str = "5 seconds", lateness: str = "1 minute",
                work: str | None = None) -> DataFrame:
    """Net bytes per user and five-second window over the edits read as a stream; final state.

    Edits later than ``lateness`` behind the newest one seen may be dropped.
    """
    base = work or run_dir(spark, "edit-volume")
    edits = distinct_edits(stream_table(spark, data_dir, "edit_events"), lateness)
    run_available(start_changelog(bytes_per_window(edits, size), base + "/out", base + "/checkpoint"))
    return read_latest(spark, base + "/out", EDIT_VOLUME_SCHEMA, ["window_start", "user_name"])


def edit_volume_batch(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """``edit_volume`` over the whole table as a batch (the stream's final state)."""
    return bytes_per_window(distinct_edits(read_table(spark, data_dir, "edit_events")), size)


def edit_volume_top_users(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """The three users with the largest net byte change in each hour (ties by user name)."""
    hourly = bytes_per_window(distinct_edits(read_table(spark, data_dir, "edit_events")), "1 hour")
    ranked = top_n_per_window(hourly, "window_start", [F.desc("bytes"), F.asc("user_name")], top_n)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "user_name", "bytes")


def running_edit_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's running byte total at every distinct edit, in edit_id order.

    Uses the chunked prefix scan, so a bot holding a large share of all edits is
    still spread over many tasks.
    """
    edits = distinct_edits(read_table(spark, data_dir, "edit_events")).select("edit_id", "user_name", "byte_diff")
    return running_sum(edits, "user_name", "edit_id", "byte_diff", out="total").select("edit_id", "user_name", "total")


def edit_volume_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article title and hour: distinct edits and their 64-bit net byte change."""
    edits = read_table(spark, data_dir, "edit_events").select(*EDIT_COLUMNS, "title").distinct()
    g = edits.groupBy(F.window("ts", "1 hour").alias("w"), "title").agg(
        F.count(F.lit(1)).alias("edits"), F.sum(F.col("byte_diff").cast("bigint")).alias("bytes"))
    return g.select(F.col("w.start").alias("window_start"), "title", "edits", "bytes")


def bot_edit_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: distinct edits, edits by bots, and the bots' share of edits.

    Reads ``is_bot`` besides the edit columns; copies of an edit count once.
    """
    edits = read_table(spark, data_dir, "edit_events").select(*EDIT_COLUMNS, "is_bot").distinct()
    g = edits.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("edits"), F.count(F.when(F.col("is_bot"), F.lit(1))).alias("bot_edits"))
    return g.select(F.col("w.start").alias("window_start"), "edits", "bot_edits",
                    (F.col("bot_edits") / F.col("edits")).alias("bot_share"))


def edit_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that take back exactly the bytes of another user's edit just before on the same title.

    Titles are ordered within each hour, and the last edit of a title's earlier hours is
    carried on, so a title in the middle of an edit war is spread over many tasks.
    """
    edits = read_table(spark, data_dir, "edit_events").select(*EDIT_COLUMNS, "title").distinct().withColumn("hour", F.date_trunc("hour", "ts"))
    edit = F.struct("ts", "edit_id", "user_name", "byte_diff")
    hours = edits.groupBy("title", "hour").agg(F.max(edit).alias("last"))
    carried = hours.select("title", "hour", F.lag("last").over(Window.partitionBy("title").orderBy("hour")).alias("carried"))
    inside = Window.partitionBy("title", "hour").orderBy("ts", "edit_id")
    rows = edits.withColumn("inside", F.lag(edit).over(inside)).join(carried, ["title", "hour"])
    rows = rows.withColumn("before", F.coalesce("inside", "carried"))
    opposite = (F.col("byte_diff") != 0) & (F.col("byte_diff").cast("bigint") + F.col("before.byte_diff") == 0)
    return rows.where(opposite & (F.col("user_name") != F.col("before.user_name"))).select(
        "edit_id", "ts", "title", "user_name", "byte_diff",
        F.col("before.edit_id").alias("reverted_edit_id"), F.col("before.user_name").alias("reverted_user"),
    )


def running_edit_bytes_stream(spark: SparkSession, data_dir: str, lateness: str = "1 minute", work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The running totals over the edits read as a stream; per-user totals survive restarts.

    A micro-batch reads and writes only the totals of the users it holds.
    """
    base = work or run_dir(spark, "running-edit-bytes")
    edits = distinct_edits(stream_table(spark, data_dir, "edit_events", max_files_per_trigger), lateness)
    schema = "edit_id long, user_name string, total long"
    totals = running_totals_by_key(edits.select("edit_id", "user_name", "byte_diff"), "user_name", ["edit_id"], "byte_diff", "total", schema)
    run_available(start_append(totals, base + "/out", base + "/checkpoint"))
    return spark.read.schema(schema).parquet(base + "/out")


ALERTS = T.StructType([
    T.StructField("title", T.StringType()), T.StructField("alerted_at", T.TimestampType()), T.StructField("edit_id", T.LongType()),
    T.StructField("users", T.LongType()), T.StructField("edits", T.LongType())])


def page_alerts(edits: DataFrame, users: int = 3, within: str = "10 minutes", quiet: str = "60 minutes") -> DataFrame:
    """An alert when ``users`` different users edit a title ``within`` some time, then none for a ``quiet`` time.

    ``edits`` is a stream with a watermark on ``ts``.  A title's state holds its recent edits and the time of its last
    alert.  Equal ``edit_id`` are deliveries of one edit.
    """
    span, pause = pd.Timedelta(within), pd.Timedelta(quiet)

    def step(key: tuple, state: tuple | None, rows: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        recent, alerted = state or ([], None)
        found = []
        for row in rows.drop_duplicates("edit_id").itertuples():
            recent = [edit for edit in recent if row.ts - edit[0] < span] + [(row.ts, row.user_name)]
            names = {name for _, name in recent}
            if len(names) >= users and (alerted is None or row.ts - alerted >= pause):
                alerted = row.ts
                found.append((key[0], row.ts, row.edit_id, len(names), len(recent)))
        return (recent, alerted), pd.DataFrame(found, columns=ALERTS.names)

    return in_time_order(edits.select("title", "ts", "edit_id", "user_name"), "title", "ts", ["ts", "edit_id"], step, ALERTS)


def start_page_edit_alerts(spark: SparkSession, data_dir: str, work: str, lateness: str = "1 minute", every: str | None = None,
                           ended: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write alerts to ``{work}/out``; see :func:`rillet.plans.feeds.start_feed_transcript` for the parameters."""
    edits = stream_table(spark, data_dir, "edit_events", max_files_per_trigger)
    edits = until_end_of_input(edits, "ts", lateness, work + "/end-of-input", ended)
    return start_append(page_alerts(edits), work + "/out", work + "/checkpoint", stateful=True, every=every)


def page_edit_alerts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Moments at which three users had edited the same page within ten minutes, at most one an hour for each page."""
    base = work or run_dir(spark, "page-edit-alerts")
    run_available(start_page_edit_alerts(spark, data_dir, base, ended=True))
    return spark.read.schema(ALERTS).parquet(base + "/out")


# DuckDB statements that state the same results, used by the tests.
_DISTINCT = "d AS (SELECT DISTINCT edit_id, ts, user_name, byte_diff FROM edit_events)"

EDIT_VOLUME_SQL = f"""
WITH {_DISTINCT}
SELECT time_bucket(INTERVAL 5 SECOND, ts::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 5 SECOND, ts::TIMESTAMP) + INTERVAL 5 SECOND AS window_end,
       user_name, CAST(sum(byte_diff) AS BIGINT) AS bytes
FROM d GROUP BY 1, 2, 3
"""

EDIT_VOLUME_TOP_USERS_SQL = f"""
WITH {_DISTINCT},
h AS (SELECT time_bucket(INTERVAL 1 HOUR, ts::TIMESTAMP) AS window_start, user_name, CAST(sum(byte_diff) AS BIGINT) AS bytes
      FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY bytes DESC, user_name) AS rk FROM h)
SELECT window_start, CAST(rk AS INTEGER) AS rank, user_name, bytes FROM r WHERE rk <= 3
"""

RUNNING_EDIT_BYTES_SQL = f"""
WITH {_DISTINCT}
SELECT edit_id, user_name,
       CAST(sum(byte_diff) OVER (PARTITION BY user_name ORDER BY edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM d
"""

BOT_EDIT_SHARE_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT edit_id, ts, user_name, byte_diff, is_bot FROM edit_events)
SELECT time_bucket(INTERVAL 1 HOUR, ts::TIMESTAMP) AS window_start, count(*) AS edits,
       count(*) FILTER (WHERE is_bot) AS bot_edits,
       CAST(count(*) FILTER (WHERE is_bot) AS DOUBLE) / count(*) AS bot_share
FROM d GROUP BY 1
"""

EDIT_VOLUME_BY_TITLE_SQL = """
WITH d AS (SELECT DISTINCT edit_id, ts, user_name, byte_diff, title FROM edit_events)
SELECT time_bucket(INTERVAL 1 HOUR, ts::TIMESTAMP) AS window_start, title, count(*) AS edits,
       CAST(sum(byte_diff) AS BIGINT) AS bytes
FROM d GROUP BY 1, 2
"""

EDIT_REVERTS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, ts, title, user_name, byte_diff FROM edit_events),
b AS (SELECT *, lag(edit_id) OVER w AS reverted_edit_id, lag(user_name) OVER w AS reverted_user, lag(byte_diff) OVER w AS undone
      FROM e WINDOW w AS (PARTITION BY title ORDER BY ts, edit_id))
SELECT edit_id, ts, title, user_name, byte_diff, reverted_edit_id, reverted_user FROM b
WHERE byte_diff <> 0 AND CAST(byte_diff AS BIGINT) + undone = 0 AND user_name <> reverted_user
"""
