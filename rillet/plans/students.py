"""Student records: latest-wins upserts, running folds, running maxima, a filtered sum.

``seq`` is the arrival order.  Per-school running aggregates use the chunked
prefix scan of :mod:`rillet.operators.aggregates`, so a school holding most of
the records is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.accumulate import Accumulator
from rillet.operators.aggregates import global_reduce as sum_all
from rillet.operators.aggregates import running_fold as fold
from rillet.operators.aggregates import running_max as run_max
from rillet.operators.aggregates import running_max_by as run_max_by
from rillet.session import run_dir
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.folders import is_committed, subfolders
from rillet.streaming.runner import run_available, start_append
from rillet.streaming.state import running_by_key

COLUMNS = ["id", "seq", "name", "age", "grade", "major", "school"]
COMPUTER_SCIENCE = "计算机科学"  # the default major of the filtered sum


def latest_per_id(records: DataFrame) -> DataFrame:
    """The record with the largest ``seq`` for every id, nulls included (latest wins).

    ``max_by`` is merged partially in each task, so a frequently updated id
    costs one row per task in the shuffle.
    """
    latest = records.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in COLUMNS if c != "id"]), F.col("seq")).alias("r"))
    return latest.select("id", *[F.col("r." + c).alias(c) for c in COLUMNS if c != "id"])


def student_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student id with its latest record."""
    return latest_per_id(read_table(spark, data_dir, "students"))


def merge_latest(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Upsert ``updates`` into the table at ``target``, keyed by id, latest record winning.

    The table is a sequence of snapshots ``target/version=N``; each merge reads
    the newest committed one, combines it with the updates and writes the next
    (numbered past any unfinished attempt, which is left alone).  Merging the
    same input again gives a snapshot with the same rows, so reruns leave the
    content unchanged.  Returns the new snapshot.
    """
    versions = [int(n.split("=", 1)[1]) for n in subfolders(spark, target) if n.startswith("version=")]
    committed = [v for v in versions if is_committed(spark, f"{target}/version={v}")]
    merged_input = updates.select(*COLUMNS)
    if committed:
        current = spark.read.parquet(f"{target}/version={max(committed)}").select(*COLUMNS)
        merged_input = current.unionByName(merged_input)
    nxt = max(versions) + 1 if versions else 0
    latest_per_id(merged_input).write.mode("errorifexists").parquet(f"{target}/version={nxt}")
    return spark.read.parquet(f"{target}/version={nxt}")


def running_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """``start-g1-g2...``: each student's grades folded in arrival order, at every record."""
    s = read_table(spark, data_dir, "students")
    return fold(s, "id", "seq", F.col("grade"), seed="start", sep="-").select("seq", "id", "folded")


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum age per school, with id and name of the school's first record."""
    s = read_table(spark, data_dir, "students")
    r = run_max(s, "school", "seq", "age", out="max_age", first_fields=["id", "name"])
    return r.select("seq", "school", "max_age", F.col("first_id").alias("id"), F.col("first_name").alias("name"))


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record with the highest age so far per school, the earliest winning ties."""
    s = read_table(spark, data_dir, "students")
    r = run_max_by(s, "school", "seq", "age", fields=["id"])
    return r.select("seq", "school", "max_seq", "max_id", "max_age")


def global_reduce(spark: SparkSession, data_dir: str, major: str = COMPUTER_SCIENCE) -> DataFrame:
    """Sum of ages of the records in one major (exact match); 0 when none match."""
    s = read_table(spark, data_dir, "students").where(F.col("major") == F.lit(major))
    return sum_all(s, "age", identity=0, out="total")


class Folded(Accumulator):
    """The grades so far as one text, in order."""

    result = "struct<folded: string>"

    def start(self) -> str:
        return "start"

    def add(self, state: str, grade: int | None) -> str:
        return f"{state}-{'null' if grade is None else grade}"

    def merge(self, left: str, right: str) -> str:
        return left + right.removeprefix("start")

    def finish(self, state: str) -> dict:
        return {"folded": state}


class Oldest(Accumulator):
    """The first record, and the one with the highest age so far; the earliest wins a tie."""

    result = "struct<first_id: long, first_name: string, max_seq: long, max_id: long, max_age: int>"

    def start(self) -> tuple:
        return None, None

    def add(self, state: tuple, seq: int, id: int, name: str, age: int | None) -> tuple:
        return self.merge(state, ((id, name), None if age is None else (seq, id, age)))

    def merge(self, left: tuple, right: tuple) -> tuple:
        later = right[1] and (left[1] is None or right[1][2] > left[1][2])
        return left[0] or right[0], right[1] if later else left[1]

    def finish(self, state: tuple) -> dict:
        (first_id, first_name), best = state
        seq, id, age = best or (None, None, None)
        return {"first_id": first_id, "first_name": first_name, "max_seq": seq, "max_id": id, "max_age": age}


def _running_stream(spark: SparkSession, data_dir: str, key: str, values: list[str], accumulator: Accumulator, work: str,
                    max_files_per_trigger: int | None) -> DataFrame:
    """``seq``, ``key`` and the accumulated values at every record that has landed."""
    records = stream_table(spark, data_dir, "students", max_files_per_trigger)
    rows = running_by_key(records, key, ["seq"], values, accumulator, ["seq", key])
    run_available(start_append(rows, work + "/out", work + "/checkpoint", stateful=True))
    return spark.read.schema(rows.schema).parquet(work + "/out")


def running_fold_stream(spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """``running_fold`` over the records read as a stream; each id's text survives restarts."""
    return _running_stream(spark, data_dir, "id", ["grade"], Folded(), work or run_dir(spark, "running-fold"), max_files_per_trigger)


def running_max_stream(spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """``running_max`` over the records read as a stream."""
    rows = _running_stream(spark, data_dir, "school", ["seq", "id", "name", "age"], Oldest(), work or run_dir(spark, "running-max"), max_files_per_trigger)
    return rows.select("seq", "school", "max_age", F.col("first_id").alias("id"), F.col("first_name").alias("name"))


def running_max_by_stream(spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """``running_max_by`` over the records read as a stream."""
    rows = _running_stream(spark, data_dir, "school", ["seq", "id", "name", "age"], Oldest(), work or run_dir(spark, "running-max-by"), max_files_per_trigger)
    return rows.select("seq", "school", "max_seq", "max_id", "max_age")


# DuckDB statements that state the same results, used by the tests.
STUDENT_LATEST_SQL = """
SELECT id, seq, name, age, grade, major, school FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rk FROM students) WHERE rk = 1
"""

RUNNING_FOLD_SQL = """
SELECT seq, id, 'start' || string_agg('-' || coalesce(CAST(grade AS VARCHAR), 'null'), '')
         OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS folded
FROM students
"""

RUNNING_MAX_SQL = """
SELECT seq, school,
       max(age) OVER (PARTITION BY school ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_age,
       first_value(id) OVER (PARTITION BY school ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS id,
       first_value(name) OVER (PARTITION BY school ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name
FROM students
"""

RUNNING_MAX_BY_SQL = """
WITH w AS (
  SELECT seq, school,
         max(CASE WHEN age IS NOT NULL THEN {'age': age, 'neg_seq': -seq, 'seq': seq, 'id': id} END)
           OVER (PARTITION BY school ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM students)
SELECT seq, school, best.seq AS max_seq, best.id AS max_id, best.age AS max_age FROM w
"""

GLOBAL_REDUCE_SQL = "SELECT CAST(coalesce(sum(age), 0) AS BIGINT) AS total FROM students WHERE major = '计算机科学'"
