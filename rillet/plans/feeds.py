"""Two timed line feeds: windowed counts, window and interval joins, co-groups,
per-occurrence running counts and an archive.

``feed_lines`` holds ``(seq, stream, ts, value)``: ``stream`` is ``left`` or
``right``, ``seq`` the arrival order and ``ts`` the recorded arrival time, used
as event time.  Each job has a core that takes batch or streaming frames, and a
runner that reads the feed as a stream, runs it until the landed lines are
processed and returns the result.  Runners keep their progress in ``work`` (a
fresh folder below the work folder unless given); calling a runner again with
the same ``work`` resumes from the saved progress.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import normalized_words, raw_tokens, words
from rillet.operators.aggregates import running_count
from rillet.operators.joins import interval_join as pair_within
from rillet.operators.joins import window_cogroup as cogroup_counts
from rillet.operators.joins import window_join as pair_in_window
from rillet.operators.windows import tumbling_all as last_and_count
from rillet.operators.windows import tumbling_apply
from rillet.session import run_dir
from rillet.sinks.text import render_tuple
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import read_latest, run_available, start_append, start_changelog, until_end_of_input
from rillet.streaming.state import running_totals_by_key

STARS = "*" * 14  # the divider between the two sides in a co-group report
BLOCK = 1 << 16  # rows that one counted block of pairs stands for


def feed_words(feed: DataFrame, lower: bool = False, raw: bool = False) -> DataFrame:
    """One row per word occurrence: ``seq, stream, ts, pos, word`` (``pos`` from 0 within the line).

    ``raw`` cuts with the plain split instead (case kept, a leading empty token
    for a line that starts with a separator).
    """
    if raw:
        arr = raw_tokens(F.col("value"))
    else:
        arr = normalized_words(F.col("value")) if lower else words(F.col("value"))
    return feed.select("seq", "stream", "ts", F.posexplode(arr).alias("pos", "word"))


def _side(feed: DataFrame, side: str) -> DataFrame:
    return feed.where(F.col("stream") == F.lit(side))


def _watermarked(df: DataFrame, lateness: str) -> DataFrame:
    return df.withWatermark("ts", lateness) if df.isStreaming else df


# --- windowed word count --------------------------------------------------------

def doubled_window_counts(left: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Case-kept word counts per tumbling window of the left feed merged with itself."""
    g = feed_words(left).groupBy(F.window("ts", size).alias("w"), "word").agg((2 * F.count(F.lit(1))).alias("n"))
    return g.select(F.col("w.start").alias("window_start"), "word", "n")


WINDOWED_WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def windowed_word_count(spark: SparkSession, data_dir: str, lateness: str = "10 seconds", size: str = "5 seconds",
                        work: str | None = None) -> DataFrame:
    """Per five-second window, each left-feed word counted twice; the stream's final state."""
    base = work or run_dir(spark, "windowed-word-count")
    left = _watermarked(_side(stream_table(spark, data_dir, "feed_lines"), "left"), lateness)
    run_available(start_changelog(doubled_window_counts(left, size), base + "/out", base + "/checkpoint"))
    return read_latest(spark, base + "/out", WINDOWED_WORD_COUNT_SCHEMA, ["window_start", "word"])


def windowed_word_count_batch(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """``windowed_word_count`` over the whole table as a batch."""
    return doubled_window_counts(_side(read_table(spark, data_dir, "feed_lines"), "left"), size)


# --- last word and count per window over both feeds ----------------------------------

def tumbling_all(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per five-second window of both feeds: the last word seen (by seq, then position) and the word count."""
    w = feed_words(read_table(spark, data_dir, "feed_lines"))
    r = last_and_count(w, "ts", size, "word", ["seq", "pos"])
    return r.select("window_start", F.col("last_value").alias("last_word"), F.col("n").cast("bigint").alias("n"))


# --- window join ------------------------------------------------------------------------

def window_pairs(left: DataFrame, right: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Every pair of equal left and right words in the same tumbling window."""
    lw = feed_words(left).withColumn("n", F.lit(1))
    rw = feed_words(right).withColumn("n", F.lit(1))
    j = pair_in_window(lw, rw, "word", "ts", size, "n", "n")
    return j.select("window_start", "word", F.col("left_value").alias("left_n"), F.col("right_value").alias("right_n"),
                    (F.col("left_value") + F.col("right_value")).alias("total"))


def expand_pairs(counts: DataFrame) -> DataFrame:
    """Rows of the window join from per-(window, word) counts: ``left_n * right_n`` copies of
    ``(window_start, word, 1, 1, 2)``.

    Every pair of a group is the same row, so the pairs follow from the two counts.
    A group's pairs are counted off in blocks of ``BLOCK`` rows, and these in sets of
    ``BLOCK`` blocks, so no array is longer than that however frequent a word is.  Only
    the blocks are shuffled; the tasks that get them make the rows.
    """
    def cut(df: DataFrame, size: int, name: str) -> DataFrame:
        """One row per piece of at most ``size`` pairs, with what it holds in ``left_over``."""
        pieces = F.sequence(F.lit(0).cast("bigint"), F.expr(f"(left_over - 1) div {size}"))
        df = df.withColumn(name, F.explode(pieces))
        return df.withColumn("left_over", F.least(F.col("left_over") - F.col(name) * size, F.lit(size)))

    both = counts.where((F.col("left_n") > 0) & (F.col("right_n") > 0))
    groups = both.select("window_start", "word", (F.col("left_n") * F.col("right_n")).alias("left_over"))
    blocks = cut(cut(groups, BLOCK * BLOCK, "__set"), BLOCK, "__block")
    blocks = blocks.repartition("window_start", "word", "__set", "__block")
    pairs = blocks.select("window_start", "word", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("left_over"))))
    return pairs.select("window_start", "word", F.lit(1).alias("left_n"), F.lit(1).alias("right_n"), F.lit(2).alias("total"))


def window_join(spark: SparkSession, data_dir: str, lateness: str = "10 seconds", size: str = "5 seconds",
                work: str | None = None) -> DataFrame:
    """Left and right feed words paired per word and five-second window, read as streams.

    The stream keeps two counters per word and window (update mode) instead of
    every occurrence of both sides; the pairs are generated from the final counts.
    """
    base = work or run_dir(spark, "window-join")
    feed = _watermarked(stream_table(spark, data_dir, "feed_lines"), lateness)
    counts = feed_counts(feed, size)
    run_available(start_changelog(counts, base + "/out", base + "/checkpoint"))
    return expand_pairs(read_latest(spark, base + "/out", COGROUP_SCHEMA, ["window_start", "word"]))


def window_join_batch(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """``window_join`` over the whole table as a batch."""
    feed = read_table(spark, data_dir, "feed_lines")
    return expand_pairs(feed_counts(feed, size))


# --- window co-group ----------------------------------------------------------------------

def cogroup_report(counts: DataFrame) -> DataFrame:
    """Add the report text: each left occurrence after two spaces, the stars, each right one after a space, the score."""
    left_part = F.repeat(F.concat(F.lit("  "), F.col("word")), F.col("left_n").cast("int"))
    right_part = F.repeat(F.concat(F.lit(" "), F.col("word")), F.col("right_n").cast("int"))
    return counts.withColumn("report", F.concat(left_part, F.lit(STARS), right_part, F.col("score").cast("string")))


def feed_counts(feed: DataFrame, size: str = "10 seconds") -> DataFrame:
    """``window_counts_both`` of the left and right rows of one feed table, read once."""
    words_ = feed_words(feed.where(F.col("stream").isin("left", "right")))
    side = lambda name: F.count_if(F.col("stream") == name)
    g = words_.groupBy(F.window("ts", size).alias("w"), "word").agg(side("left").alias("left_n"), side("right").alias("right_n"))
    score = F.col("left_n") + 100 * F.col("right_n")
    return g.select(F.col("w.start").alias("window_start"), "word", "left_n", "right_n", score.alias("score"))


def window_counts_both(left: DataFrame, right: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window on each side, 0 where a side has none."""
    g = cogroup_counts(feed_words(left), feed_words(right), "word", "ts", size)
    return g.select("window_start", "word", "left_n", "right_n", "score")


COGROUP_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
    T.StructField("left_n", T.LongType()), T.StructField("right_n", T.LongType()), T.StructField("score", T.LongType())])


def window_cogroup(spark: SparkSession, data_dir: str, lateness: str = "10 seconds", size: str = "10 seconds",
                   work: str | None = None) -> DataFrame:
    """Per word and ten-second window, both feeds' occurrence counts, score and report, read as streams.

    The stream keeps two counters per word and window; the report is rendered
    from them, so no occurrence list is held in state.
    """
    base = work or run_dir(spark, "window-cogroup")
    feed = _watermarked(stream_table(spark, data_dir, "feed_lines"), lateness)
    counts = feed_counts(feed, size)
    run_available(start_changelog(counts, base + "/out", base + "/checkpoint"))
    return cogroup_report(read_latest(spark, base + "/out", COGROUP_SCHEMA, ["window_start", "word"]))


def window_cogroup_batch(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """``window_cogroup`` over the whole table as a batch."""
    feed = read_table(spark, data_dir, "feed_lines")
    return cogroup_report(feed_counts(feed, size))


# --- interval join -------------------------------------------------------------------------

def interval_pairs(left: DataFrame, right: DataFrame, bound: str = "3 seconds", parts: int = 4) -> DataFrame:
    """Left/right occurrences of the same word with right ts within ``bound`` of left ts, bounds included.

    The pairs of a frequent word are made by up to ``parts`` tasks; each gets a copy of its right side.
    """
    j = pair_within(feed_words(left), feed_words(right), "word", "ts", "-" + bound, bound,
                    left_cols=["seq", "pos"], right_cols=["seq", "pos"], parts=parts)
    return j.select("word", F.col("l_seq").alias("left_seq"), F.col("l_pos").alias("left_pos"), "left_ts",
                    F.col("r_seq").alias("right_seq"), F.col("r_pos").alias("right_pos"), "right_ts")


def interval_join(spark: SparkSession, data_dir: str, bound: str = "3 seconds", lateness: str = "10 seconds",
                  work: str | None = None, parts: int = 4) -> DataFrame:
    """Interval join of the two feeds read as streams; see :func:`interval_pairs` for ``parts``."""
    base = work or run_dir(spark, "interval-join")
    feed = stream_table(spark, data_dir, "feed_lines")
    pairs = interval_pairs(_watermarked(_side(feed, "left"), lateness), _watermarked(_side(feed, "right"), lateness), bound, parts)
    run_available(start_append(pairs, base + "/out", base + "/checkpoint", closes_windows=False))
    return spark.read.schema(pairs.schema).parquet(base + "/out")


def interval_join_batch(spark: SparkSession, data_dir: str, bound: str = "3 seconds") -> DataFrame:
    """``interval_join`` over the whole table as a batch."""
    feed = read_table(spark, data_dir, "feed_lines")
    return interval_pairs(_side(feed, "left"), _side(feed, "right"), bound)


# --- per-occurrence running counts -------------------------------------------------------

OCCURRENCE_SCHEMA = "seq long, pos int, word string, n long"


def occurrence_counts(feed: DataFrame, keyword: str | None = None, raw: bool = False) -> DataFrame:
    """``seq, pos, word, n``: at each occurrence of a normalised word, its count so far.

    Batch input uses the chunked prefix scan.  A stream keeps one counter per word in the state
    store, and a micro-batch reads and writes only those of its own words.  With ``raw`` the tokens of the
    plain split are counted, case kept.
    """
    w = feed_words(feed, lower=True, raw=raw).select("seq", "pos", "word")
    if keyword is not None:
        w = w.where(F.col("word") == F.lit(keyword.lower()))
    if w.isStreaming:
        return running_totals_by_key(w, "word", ["seq", "pos"], None, "n", OCCURRENCE_SCHEMA)
    return running_count(w, "word", ["seq", "pos"], out="n").select("seq", "pos", "word", "n")


def _run_occurrences(spark: SparkSession, data_dir: str, keyword: str | None, work: str, raw: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    counts = occurrence_counts(stream_table(spark, data_dir, "feed_lines", max_files_per_trigger), keyword, raw)
    run_available(start_append(counts, work + "/out", work + "/checkpoint", closes_windows=False))
    return spark.read.schema(OCCURRENCE_SCHEMA).parquet(work + "/out")


def word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None, raw: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count at every word occurrence of the live feeds.

    With ``raw`` the tokens of the plain split are counted, case kept.
    """
    return _run_occurrences(spark, data_dir, None, work or run_dir(spark, "word-count-stream"), raw, max_files_per_trigger)


def keyword_count_stream(spark: SparkSession, data_dir: str, keyword: str = "ma", work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of one keyword at each of its occurrences in the live feeds."""
    return _run_occurrences(spark, data_dir, keyword, work or run_dir(spark, "keyword-count-stream"), max_files_per_trigger=max_files_per_trigger)


def word_count_stream_text(spark: SparkSession, data_dir: str, out_path: str, checkpoint: str):
    """Append every running-count row as a ``(seq,pos,word,n)`` text line; returns the started query."""
    counts = occurrence_counts(stream_table(spark, data_dir, "feed_lines"))
    lines = counts.select(render_tuple("seq", "pos", "word", "n").alias("value"))
    return start_append(lines, out_path, checkpoint, fmt="text")


def word_count_batch(spark: SparkSession, data_dir: str, keyword: str | None = None) -> DataFrame:
    """Per-occurrence running word counts over the whole table as a batch (one keyword if given)."""
    return occurrence_counts(read_table(spark, data_dir, "feed_lines"), keyword)


TOTALS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def word_count_stream_totals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Latest total per normalised word of the live feeds (update mode; final state returned)."""
    base = work or run_dir(spark, "word-count-totals")
    w = feed_words(stream_table(spark, data_dir, "feed_lines"), lower=True)
    totals = w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_available(start_changelog(totals, base + "/out", base + "/checkpoint"))
    return read_latest(spark, base + "/out", TOTALS_SCHEMA, ["word"])


# --- archive -------------------------------------------------------------------------------------

def archive_lines(feed: DataFrame) -> DataFrame:
    """``(seq,stream,value)`` text per feed line, the value unchanged."""
    return feed.select(F.concat(F.lit("("), F.col("seq").cast("string"), F.lit(","), F.col("stream"), F.lit(","),
                                F.col("value"), F.lit(")")).alias("value"))


def feed_archive(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Append every feed line to a text archive and return the archived lines."""
    base = work or run_dir(spark, "feed-archive")
    run_available(start_append(archive_lines(stream_table(spark, data_dir, "feed_lines")), base + "/archive",
                               base + "/checkpoint", fmt="text"))
    return spark.read.text(base + "/archive").select(F.col("value").alias("line"))


# --- transcript ----------------------------------------------------------------------------------

TRANSCRIPT = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("turn", T.IntegerType()),
    T.StructField("stream", T.StringType()), T.StructField("text", T.StringType())])


def turns(lines: pd.DataFrame) -> pd.DataFrame:
    """The lines of one window in order, neighbouring ones of the same stream joined."""
    lines = lines.sort_values(["ts", "seq"])
    turn = (lines["stream"] != lines["stream"].shift()).cumsum().astype("int32").rename("turn")
    joined = lines.groupby(["window_start", turn, "stream"], sort=True)["value"].agg("\n".join)
    return joined.rename("text").reset_index()


def start_feed_transcript(spark: SparkSession, data_dir: str, work: str, size: str = "1 minute", lateness: str = "10 seconds",
                          every: str | None = None, ended: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each window's transcript to ``{work}/out`` when it closes.

    The query processes what has landed, or keeps looking for new lines ``every`` so often until it is
    stopped.  If the feeds have ``ended``, all their windows close.
    """
    lines = stream_table(spark, data_dir, "feed_lines", max_files_per_trigger)
    lines = until_end_of_input(lines, "ts", lateness, work + "/end-of-input", ended)
    return start_append(tumbling_apply(lines, [], "ts", size, turns, TRANSCRIPT), work + "/out", work + "/checkpoint", stateful=True, every=every)


def feed_transcript(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """A readable transcript of the two live feeds, minute by minute, with each side's neighbouring lines joined."""
    base = work or run_dir(spark, "feed-transcript")
    run_available(start_feed_transcript(spark, data_dir, base, ended=True))
    return spark.read.schema(TRANSCRIPT).parquet(base + "/out")


# DuckDB statements that state the same results, used by the tests.
FEED_TRANSCRIPT_SQL = """
WITH l AS (SELECT *, date_trunc('minute', ts::TIMESTAMP) AS window_start FROM feed_lines),
s AS (SELECT *, stream IS DISTINCT FROM lag(stream) OVER w AS starts FROM l WINDOW w AS (PARTITION BY window_start ORDER BY ts, seq)),
t AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY window_start ORDER BY ts, seq) AS INTEGER) AS turn FROM s)
SELECT window_start, turn, stream, string_agg(value, chr(10) ORDER BY ts, seq) AS text FROM t GROUP BY 1, 2, 3
"""

_WORDS = """
words AS (
  SELECT seq, stream, ts, unnest(m) AS word, unnest(range(0, len(m))) AS pos
  FROM (SELECT seq, stream, ts, regexp_extract_all(value, '[A-Za-z0-9_]+') AS m FROM feed_lines))
"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH {_WORDS}
SELECT time_bucket(INTERVAL 5 SECOND, ts::TIMESTAMP) AS window_start, word, 2 * count(*) AS n
FROM words WHERE stream = 'left' GROUP BY 1, 2
"""

TUMBLING_ALL_SQL = f"""
WITH {_WORDS}
SELECT time_bucket(INTERVAL 5 SECOND, ts::TIMESTAMP) AS window_start, arg_max(word, seq * 1000000 + pos) AS last_word,
       count(*) AS n
FROM words GROUP BY 1
"""

WINDOW_JOIN_SQL = f"""
WITH {_WORDS},
l AS (SELECT time_bucket(INTERVAL 5 SECOND, ts::TIMESTAMP) AS wb, word FROM words WHERE stream = 'left'),
r AS (SELECT time_bucket(INTERVAL 5 SECOND, ts::TIMESTAMP) AS wb, word FROM words WHERE stream = 'right')
SELECT l.wb AS window_start, l.word, 1 AS left_n, 1 AS right_n, 2 AS total FROM l JOIN r ON l.wb = r.wb AND l.word = r.word
"""

WINDOW_COGROUP_SQL = f"""
WITH {_WORDS},
c AS (SELECT time_bucket(INTERVAL 10 SECOND, ts::TIMESTAMP) AS window_start, word,
             count(*) FILTER (WHERE stream = 'left') AS left_n, count(*) FILTER (WHERE stream = 'right') AS right_n
      FROM words GROUP BY 1, 2)
SELECT window_start, word, left_n, right_n, left_n + 100 * right_n AS score,
       repeat('  ' || word, CAST(left_n AS INTEGER)) || '{STARS}' || repeat(' ' || word, CAST(right_n AS INTEGER))
       || CAST(left_n + 100 * right_n AS VARCHAR) AS report
FROM c
"""

INTERVAL_JOIN_SQL = f"""
WITH {_WORDS},
l AS (SELECT * FROM words WHERE stream = 'left'), r AS (SELECT * FROM words WHERE stream = 'right')
SELECT l.word, l.seq AS left_seq, CAST(l.pos AS INTEGER) AS left_pos, l.ts::TIMESTAMP AS left_ts,
       r.seq AS right_seq, CAST(r.pos AS INTEGER) AS right_pos, r.ts::TIMESTAMP AS right_ts
FROM l JOIN r ON l.word = r.word AND r.ts BETWEEN l.ts - INTERVAL 3 SECOND AND l.ts + INTERVAL 3 SECOND
"""

WORD_COUNT_STREAM_SQL = f"""
WITH {_WORDS}
SELECT seq, CAST(pos AS INTEGER) AS pos, lower(word) AS word,
       row_number() OVER (PARTITION BY lower(word) ORDER BY seq, pos) AS n
FROM words
"""

KEYWORD_COUNT_STREAM_SQL = f"""
WITH {_WORDS}
SELECT seq, CAST(pos AS INTEGER) AS pos, lower(word) AS word,
       row_number() OVER (PARTITION BY lower(word) ORDER BY seq, pos) AS n
FROM words WHERE lower(word) = 'ma'
"""

WORD_COUNT_STREAM_TOTALS_SQL = f"WITH {_WORDS} SELECT lower(word) AS word, count(*) AS n FROM words GROUP BY 1"

FEED_ARCHIVE_SQL = "SELECT '(' || CAST(seq AS VARCHAR) || ',' || stream || ',' || value || ')' AS line FROM feed_lines"
