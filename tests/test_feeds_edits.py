import datetime as dt

from pyspark.sql import functions as F

from rillet.plans import edits, feeds
from rillet.sources.tables import SCHEMAS
from tests.compare import assert_same


def test_window_jobs_match_sql(spark, sf_dir, duck):
    assert_same(feeds.windowed_word_count_batch(spark, sf_dir), duck, feeds.WINDOWED_WORD_COUNT_SQL)
    assert_same(feeds.tumbling_all(spark, sf_dir), duck, feeds.TUMBLING_ALL_SQL)
    assert_same(feeds.window_join_batch(spark, sf_dir), duck, feeds.WINDOW_JOIN_SQL)
    assert_same(feeds.window_cogroup_batch(spark, sf_dir), duck, feeds.WINDOW_COGROUP_SQL)
    assert_same(feeds.interval_join_batch(spark, sf_dir), duck, feeds.INTERVAL_JOIN_SQL)


def test_occurrence_counts_match_sql(spark, sf_dir, duck):
    assert_same(feeds.word_count_batch(spark, sf_dir), duck, feeds.WORD_COUNT_STREAM_SQL)
    assert_same(feeds.word_count_batch(spark, sf_dir, keyword="ma"), duck, feeds.KEYWORD_COUNT_STREAM_SQL)


def test_streams_match_sql(spark, sf_dir, duck):
    assert_same(feeds.windowed_word_count(spark, sf_dir), duck, feeds.WINDOWED_WORD_COUNT_SQL)
    assert_same(feeds.window_join(spark, sf_dir), duck, feeds.WINDOW_JOIN_SQL)
    assert_same(feeds.window_cogroup(spark, sf_dir), duck, feeds.WINDOW_COGROUP_SQL)
    assert_same(feeds.interval_join(spark, sf_dir), duck, feeds.INTERVAL_JOIN_SQL)


def test_occurrence_streams_match_sql(spark, sf_dir, duck):
    assert_same(feeds.word_count_stream(spark, sf_dir), duck, feeds.WORD_COUNT_STREAM_SQL)
    assert_same(feeds.keyword_count_stream(spark, sf_dir), duck, feeds.KEYWORD_COUNT_STREAM_SQL)
    assert_same(feeds.word_count_stream_totals(spark, sf_dir), duck, feeds.WORD_COUNT_STREAM_TOTALS_SQL)
    assert_same(feeds.feed_archive(spark, sf_dir), duck, feeds.FEED_ARCHIVE_SQL)


def test_feed_jobs_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(feeds.window_cogroup_batch(spark, odd_dir), duck_odd, feeds.WINDOW_COGROUP_SQL)
    assert_same(feeds.interval_join_batch(spark, odd_dir), duck_odd, feeds.INTERVAL_JOIN_SQL)
    assert_same(feeds.word_count_batch(spark, odd_dir), duck_odd, feeds.WORD_COUNT_STREAM_SQL)


def _feed(spark, rows):
    t0 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i + 1, side, t0 + dt.timedelta(seconds=s), word) for i, (side, s, word) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["feed_lines"])


def test_small_two_feed_cases(spark):
    # Made-up feeds: left a@1, a@2, b@6; right a@4, c@7 (seconds).
    feed = _feed(spark, [("left", 1, "a"), ("left", 2, "a"), ("left", 6, "b"), ("right", 4, "a"), ("right", 7, "c")])
    left, right = feed.where("stream = 'left'"), feed.where("stream = 'right'")
    pairs = feeds.window_pairs(left, right).collect()
    assert sorted((r.word, r.left_n, r.right_n, r.total) for r in pairs) == [("a", 1, 1, 2), ("a", 1, 1, 2)]
    near = feeds.interval_pairs(left, right).collect()
    assert sorted((int(r.left_ts.timestamp()), int(r.right_ts.timestamp())) for r in near) == [(1, 4), (2, 4)]
    reports = sorted(r.report for r in feeds.cogroup_report(feeds.window_counts_both(left, right)).collect())
    assert reports == sorted(["  a  a************** a102", "  b**************1", "************** c100"])
    doubled = sorted((r.word, r.n) for r in feeds.doubled_window_counts(left).collect())
    assert doubled == [("a", 4), ("b", 2)]


def test_edit_jobs_match_sql(spark, sf_dir, duck):
    assert_same(edits.edit_volume_batch(spark, sf_dir), duck, edits.EDIT_VOLUME_SQL)
    assert_same(edits.edit_volume_top_users(spark, sf_dir), duck, edits.EDIT_VOLUME_TOP_USERS_SQL)
    assert_same(edits.running_edit_bytes(spark, sf_dir), duck, edits.RUNNING_EDIT_BYTES_SQL)


def test_edit_streams_match_sql(spark, sf_dir, duck):
    assert_same(edits.edit_volume(spark, sf_dir), duck, edits.EDIT_VOLUME_SQL)
    assert_same(edits.running_edit_bytes_stream(spark, sf_dir), duck, edits.RUNNING_EDIT_BYTES_SQL)


def test_edit_jobs_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(edits.running_edit_bytes(spark, odd_dir), duck_odd, edits.RUNNING_EDIT_BYTES_SQL)
    assert_same(edits.edit_volume_batch(spark, odd_dir), duck_odd, edits.EDIT_VOLUME_SQL)


def test_running_edit_law(spark, sf_dir):
    r = edits.running_edit_bytes(spark, sf_dir)
    last = r.groupBy("user_name").agg(F.max_by("total", "edit_id").alias("last"))
    whole = spark.read.parquet(f"{sf_dir}/edit_events.parquet").dropDuplicates(["edit_id"]).groupBy("user_name").agg(F.sum("byte_diff").alias("s"))
    assert last.join(whole, "user_name").where("last != s").count() == 0


def test_bot_edit_share_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd):
    assert_same(edits.bot_edit_share_hourly(spark, sf_dir), duck, edits.BOT_EDIT_SHARE_HOURLY_SQL)
    assert_same(edits.bot_edit_share_hourly(spark, odd_dir), duck_odd, edits.BOT_EDIT_SHARE_HOURLY_SQL)


def test_pairs_from_counts_equal_the_join(spark, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/feed_lines.parquet")
    left, right = feed.where("stream = 'left'"), feed.where("stream = 'right'")
    joined = feeds.window_pairs(left, right).groupBy("window_start", "word").count()
    counted = feeds.expand_pairs(feeds.window_counts_both(left, right, "5 seconds")).groupBy("window_start", "word").count()
    assert joined.exceptAll(counted).count() == 0 and counted.exceptAll(joined).count() == 0


def test_edit_volume_by_title_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd):
    assert_same(edits.edit_volume_by_title(spark, sf_dir), duck, edits.EDIT_VOLUME_BY_TITLE_SQL)
    assert_same(edits.edit_volume_by_title(spark, odd_dir), duck_odd, edits.EDIT_VOLUME_BY_TITLE_SQL)


def test_pairs_are_complete_whatever_the_counts(spark, monkeypatch):
    # Made-up counts: one against many, many against one, many against many, and pairs that fill blocks exactly.
    monkeypatch.setattr(feeds, "BLOCK", 5)
    groups = [("a", 1, 130), ("b", 130, 1), ("c", 23, 17), ("d", 5, 5), ("e", 1, 1), ("f", 0, 9)]
    counts = spark.createDataFrame([(0, *g) for g in groups], "ws long, word string, left_n long, right_n long") \
        .selectExpr("timestamp_seconds(ws) AS window_start", "word", "left_n", "right_n")
    got = feeds.expand_pairs(counts).groupBy("word").count().collect()
    assert sorted((r.word, r["count"]) for r in got) == [("a", 130), ("b", 130), ("c", 391), ("d", 25), ("e", 1)]
