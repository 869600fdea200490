import os

import pytest
from pyspark.sql import functions as F

from rillet.operators.iteration import iterate
from rillet.plans import numbers, students
from rillet.sources.tables import SCHEMAS
from tests.compare import assert_same


def test_student_jobs_match_sql(spark, sf_dir, duck):
    assert_same(students.student_latest(spark, sf_dir), duck, students.STUDENT_LATEST_SQL)
    assert_same(students.running_fold(spark, sf_dir), duck, students.RUNNING_FOLD_SQL)
    assert_same(students.running_max(spark, sf_dir), duck, students.RUNNING_MAX_SQL)
    assert_same(students.running_max_by(spark, sf_dir), duck, students.RUNNING_MAX_BY_SQL)
    assert_same(students.global_reduce(spark, sf_dir), duck, students.GLOBAL_REDUCE_SQL)


def test_student_jobs_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(students.running_max(spark, odd_dir), duck_odd, students.RUNNING_MAX_SQL)
    assert_same(students.running_max_by(spark, odd_dir), duck_odd, students.RUNNING_MAX_BY_SQL)
    assert_same(students.running_fold(spark, odd_dir), duck_odd, students.RUNNING_FOLD_SQL)


def _students(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["students"])


def test_running_max_keeps_first_record_and_small_chunks(spark):
    # Made-up records: one school, ages 20, 5(no), null, 25; tiny chunks force several per school.
    rows = [(1, 11, "a", 20, 1, "m", "S"), (2, 12, "b", 5, 2, "m", "S"), (3, 13, "c", None, None, "m", "S"),
            (4, 14, "d", 25, 3, "m", "S"), (5, 15, "e", 25, 3, "m", "S"), (6, 16, "f", None, 1, "m", "T")]
    from rillet.operators.aggregates import running_max, running_max_by
    got = running_max(_students(spark, rows), "school", "seq", "age", first_fields=["id"], chunk=2).orderBy("seq").collect()
    assert [(r.max_value, r.first_id) for r in got] == [(20, 11), (20, 11), (20, 11), (25, 11), (25, 11), (None, 16)]
    got = running_max_by(_students(spark, rows), "school", "seq", "age", fields=["id"], chunk=2).orderBy("seq").collect()
    assert [(r.max_seq, r.max_id, r.max_age) for r in got] == [(1, 11, 20), (1, 11, 20), (1, 11, 20), (4, 14, 25), (4, 14, 25), (None, None, None)]


def test_fold_of_grades(spark):
    rows = [(1, 7, "a", 1, 1, "m", "S"), (2, 7, "a", 1, 2, "m", "S"), (3, 8, "b", 1, None, "m", "S"), (4, 7, "a", 1, 3, "m", "S")]
    from rillet.operators.aggregates import running_fold
    got = running_fold(_students(spark, rows), "id", "seq", F.col("grade")).orderBy("seq").collect()
    assert [r.folded for r in got] == ["start-1", "start-1-2", "start-null", "start-1-2-3"]


def test_global_reduce_identity(spark, sf_dir):
    assert students.global_reduce(spark, sf_dir, major="no such major").first().total == 0


def test_merge_latest_is_idempotent(spark, sf_dir, scratch_dir):
    target = os.path.join(scratch_dir, "latest")
    updates = spark.read.parquet(f"{sf_dir}/students.parquet")
    first = sorted(map(tuple, students.merge_latest(spark, updates, target).collect()))
    again = sorted(map(tuple, students.merge_latest(spark, updates, target).collect()))
    assert first == again == sorted(map(tuple, students.student_latest(spark, sf_dir).collect()))


def test_number_jobs_match_sql(spark, sf_dir, duck):
    assert_same(numbers.parse_integers(spark, sf_dir), duck, numbers.PARSE_INTEGERS_SQL)
    assert_same(numbers.split_select_parity(spark, sf_dir), duck, numbers.SPLIT_SELECT_PARITY_SQL)
    assert_same(numbers.count_window_sum(spark, sf_dir), duck, numbers.COUNT_WINDOW_SUM_SQL)
    assert_same(numbers.iterate_decrement(spark, sf_dir), duck, numbers.ITERATE_DECREMENT_SQL)
    assert_same(numbers.connect_map(spark, sf_dir), duck, numbers.CONNECT_MAP_SQL)


def test_number_jobs_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(numbers.count_window_sum(spark, odd_dir), duck_odd, numbers.COUNT_WINDOW_SUM_SQL)


def _numbers(spark, values):
    return spark.createDataFrame([(i + 1, str(v)) for i, v in enumerate(values)], SCHEMAS["number_lines"])


def test_count_window_small_cases(spark):
    from rillet.operators.windows import count_window
    nums = numbers.typed_numbers(_numbers(spark, range(1, 10)))
    assert [r.total for r in count_window(nums, "seq", "value", 4, 2).orderBy("seq").collect()] == [3, 10, 18, 26]
    assert [r.total for r in count_window(nums, "seq", "value", 5, 2).orderBy("seq").collect()] == [3, 10, 20, 30]
    # Chunks of 5 rows force windows that straddle chunk borders.
    assert [r.total for r in count_window(nums, "seq", "value", 4, 2, chunk=5).orderBy("seq").collect()] == [3, 10, 18, 26]


def test_parse_integers_fails_on_bad_line(spark):
    bad = _numbers(spark, ["1", "+7", "007", "1.5"])
    with pytest.raises(Exception, match="line seq=4 value=1.5"):
        numbers.typed_numbers(bad).collect()
    ok = numbers.typed_numbers(_numbers(spark, ["+7", "007", "-3"])).collect()
    assert [r.value for r in ok] == [7, 7, -3]


def test_decrement_loop_matches_generic_iteration(spark):
    nums = numbers.typed_numbers(_numbers(spark, [0, 1, 2, 3, 4, 5, 3, 3]))
    exits, feedback = iterate(nums, lambda d: d.withColumn("value", F.col("value") - 1), lambda d: F.col("value") > 0)
    assert sorted((r.seq, r.value) for r in exits.collect()) == sorted((r.seq, r.value) for r in numbers.decrement_exits(nums).collect())
    assert sorted((r.seq, r.value) for r in feedback.collect()) == sorted((r.seq, r.value) for r in numbers.decrement_feedback(nums).collect())
    assert exits.where("seq = 1").first().value == -1
    assert feedback.where("seq = 6").count() == 4


def test_decrement_max_rounds_fails(spark):
    nums = numbers.typed_numbers(_numbers(spark, [5000]))
    with pytest.raises(Exception, match="max_rounds"):
        numbers.decrement_summary(nums).collect()
    with pytest.raises(RuntimeError, match="did not finish"):
        iterate(nums, lambda d: d.withColumn("value", F.col("value") - 1), lambda d: F.col("value") > 0, max_rounds=3)
    # A value needing exactly max_rounds rounds fails in both forms; one round fewer passes.
    three = numbers.typed_numbers(_numbers(spark, [3]))
    with pytest.raises(RuntimeError, match="did not finish"):
        iterate(three, lambda d: d.withColumn("value", F.col("value") - 1), lambda d: F.col("value") > 0, max_rounds=3)
    with pytest.raises(Exception, match="max_rounds"):
        numbers.decrement_summary(three, max_rounds=3).collect()
    exits, _ = iterate(three, lambda d: d.withColumn("value", F.col("value") - 1), lambda d: F.col("value") > 0, max_rounds=4)
    assert exits.first().value == 0 and numbers.decrement_summary(three, max_rounds=4).first().rounds == 3


def test_parity_routes_written_separately(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "parity")
    numbers.run_split_select_parity(spark, sf_dir, out)
    assert sorted(n for n in os.listdir(out) if n.startswith("route=")) == ["route=even", "route=odd"]
    routed = numbers.split_select_parity(spark, sf_dir)
    assert numbers.select_parity(routed, "even", "odd").count() == routed.count()


# Made up for these tests: (id, age, major) in order of arrival, all at one school.
RECORDS = [(71, 19, "history"), (12, 26, "botany"), (55, 22, "botany"), (30, 26, "history"), (48, 31, "botany"), (17, 28, "music")]


def _one_school(spark):
    return _students(spark, [(i + 1, sid, f"student{sid}", age, 1, major, "north") for i, (sid, age, major) in enumerate(RECORDS)])


def test_running_max_and_max_by_on_one_key(spark):
    from rillet.operators.aggregates import running_max, running_max_by
    rows = _one_school(spark)
    got = running_max(rows, "school", "seq", "age", first_fields=["id"], chunk=3).orderBy("seq").collect()
    assert [r.max_value for r in got] == [19, 26, 26, 26, 31, 31]
    assert {r.first_id for r in got} == {71}
    best = running_max_by(rows, "school", "seq", "age", fields=["id"], chunk=3).orderBy("seq").collect()
    assert [r.max_id for r in best] == [71, 12, 12, 12, 48, 48]


def test_sum_of_ages_in_one_major(spark):
    from rillet.operators.aggregates import global_reduce
    rows = _one_school(spark)
    assert global_reduce(rows.where(F.col("major") == "botany"), "age").first().total == 79
    assert global_reduce(rows.where(F.col("major") == "none"), "age").first().total == 0
    assert global_reduce(rows.where(F.col("major") == "none"), "age", identity=None).first().total is None
