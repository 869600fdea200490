"""Stream jobs resumed from saved progress: a first run over part of the landed
files, a second run after the rest has landed, and the final result compared
with the whole table."""

import os

import pyarrow.parquet as pq
import pytest

from rillet.plans import edits, feeds, numbers, scores
from rillet.sources.tables import read_table
from tests.compare import assert_same


def _land(src_dir, dest_dir, name, parts, upto):
    """Land the first ``upto`` of ``parts`` slices of a table as separate files, oldest first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def landing(scratch_dir, sf_dir):
    def land(name, parts, upto):
        _land(sf_dir, os.path.join(scratch_dir, "landed"), name, parts, upto)
        return os.path.join(scratch_dir, "landed")
    return land


def test_user_score_stream_resumes(spark, landing, scratch_dir, duck):
    work = os.path.join(scratch_dir, "scores")
    scores.user_score_stream(spark, landing("score_lines", 4, 2), work=work, max_files_per_trigger=1)
    assert_same(scores.user_score_stream(spark, landing("score_lines", 4, 4), work=work, max_files_per_trigger=1),
                duck, scores.USER_SCORE_SQL)


def test_count_window_stream_resumes(spark, landing, scratch_dir, duck):
    work = os.path.join(scratch_dir, "cw")
    numbers.count_window_sum_stream(spark, landing("number_lines", 5, 2), work=work, max_files_per_trigger=1)
    got = numbers.count_window_sum_stream(spark, landing("number_lines", 5, 5), work=work, max_files_per_trigger=1)
    assert_same(got, duck, numbers.COUNT_WINDOW_SUM_SQL)


def test_feed_streams_resume(spark, landing, scratch_dir, duck):
    w1, w2, w3 = (os.path.join(scratch_dir, n) for n in ("occ", "archive", "cogroup"))
    d = landing("feed_lines", 3, 1)
    feeds.word_count_stream(spark, d, work=w1)
    feeds.feed_archive(spark, d, work=w2)
    feeds.window_cogroup(spark, d, work=w3)
    d = landing("feed_lines", 3, 3)
    assert_same(feeds.word_count_stream(spark, d, work=w1), duck, feeds.WORD_COUNT_STREAM_SQL)
    assert_same(feeds.feed_archive(spark, d, work=w2), duck, feeds.FEED_ARCHIVE_SQL)
    assert_same(feeds.window_cogroup(spark, d, work=w3), duck, feeds.WINDOW_COGROUP_SQL)


def test_join_streams_resume(spark, landing, scratch_dir, duck):
    w1, w2 = os.path.join(scratch_dir, "wj"), os.path.join(scratch_dir, "ij")
    d = landing("feed_lines", 3, 2)
    feeds.window_join(spark, d, work=w1)
    feeds.interval_join(spark, d, work=w2)
    d = landing("feed_lines", 3, 3)
    assert_same(feeds.window_join(spark, d, work=w1), duck, feeds.WINDOW_JOIN_SQL)
    assert_same(feeds.interval_join(spark, d, work=w2), duck, feeds.INTERVAL_JOIN_SQL)


def test_edit_streams_resume(spark, landing, scratch_dir, duck):
    w1, w2 = os.path.join(scratch_dir, "ev"), os.path.join(scratch_dir, "rb")
    d = landing("edit_events", 3, 1)
    edits.edit_volume(spark, d, work=w1)
    edits.running_edit_bytes_stream(spark, d, work=w2, max_files_per_trigger=1)
    d = landing("edit_events", 3, 3)
    assert_same(edits.edit_volume(spark, d, work=w1), duck, edits.EDIT_VOLUME_SQL)
    assert_same(edits.running_edit_bytes_stream(spark, d, work=w2, max_files_per_trigger=1), duck, edits.RUNNING_EDIT_BYTES_SQL)


def test_student_running_streams_resume(spark, landing, scratch_dir, duck):
    from rillet.plans import students
    works = [os.path.join(scratch_dir, n) for n in ("fold", "max", "maxby")]
    d = landing("students", 3, 1)
    for fn, w in zip((students.running_fold_stream, students.running_max_stream, students.running_max_by_stream), works):
        fn(spark, d, work=w, max_files_per_trigger=1)
    d = landing("students", 3, 3)
    assert_same(students.running_fold_stream(spark, d, work=works[0], max_files_per_trigger=1), duck, students.RUNNING_FOLD_SQL)
    assert_same(students.running_max_stream(spark, d, work=works[1], max_files_per_trigger=1), duck, students.RUNNING_MAX_SQL)
    assert_same(students.running_max_by_stream(spark, d, work=works[2], max_files_per_trigger=1), duck, students.RUNNING_MAX_BY_SQL)


def test_iterate_on_a_stream(spark, scratch_dir):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from rillet.streaming.iteration import start_iterate
    from rillet.streaming.runner import read_batches, run_available

    src = os.path.join(scratch_dir, "numbers")
    # Made-up inputs: 0 to 5, then six 3s, landed as two files.
    spark.createDataFrame([(i, v) for i, v in enumerate(range(6))], "seq long, value int").coalesce(1).write.parquet(src + "/a")
    spark.createDataFrame([(10 + i, 3) for i in range(6)], "seq long, value int").coalesce(1).write.parquet(src + "/b")
    stream = spark.readStream.schema("seq long, value int").option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(src)
    base = os.path.join(scratch_dir, "loop")
    run_available(start_iterate(stream, lambda d: d.withColumn("value", F.col("value") - 1), lambda d: F.col("value") > 0, base))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.IntegerType()), T.StructField("round", T.IntegerType())])
    exits = read_batches(spark, base + "/exits", schema).toPandas()
    feedback = read_batches(spark, base + "/feedback", schema).toPandas()
    assert sorted(exits.value) == [-1] + [0] * 11
    assert len(feedback[feedback.seq < 10]) == 10
    assert sorted(feedback[feedback.seq >= 10].value) == [1] * 6 + [2] * 6


def test_finite_replay_leaves_session_settings_alone(spark, sf_dir, scratch_dir):
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, None)
    feeds.window_cogroup(spark, sf_dir, work=os.path.join(scratch_dir, "cg")).count()
    assert spark.conf.get(key, None) == before
