"""Integer lines: strict parsing, parity routing, count windows, a decrement loop,
and merging a text stream with an integer stream.

``number_lines`` holds ``(seq, value)`` with ``value`` one 32-bit integer as text
(an optional sign and leading zeros allowed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.parsing import parse_integer
from rillet.operators.transforms import connect_map as merge_mapped
from rillet.operators.transforms import select_routes, tag_routes
from rillet.operators.windows import count_window
from rillet.session import run_dir
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.count_window import start_count_window
from rillet.streaming.runner import read_batches, run_available


def typed_numbers(lines: DataFrame) -> DataFrame:
    """``(seq, value int)``; a value that isn't an integer fails the run, naming its line."""
    label = F.concat(F.lit("line seq="), F.col("seq").cast("string"), F.lit(" value="), F.coalesce(F.col("value"), F.lit("null")))
    return lines.select("seq", parse_integer(F.col("value"), label).alias("value"))


def parse_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed integers of ``number_lines``, one row per line."""
    return typed_numbers(read_table(spark, data_dir, "number_lines"))


def even_numbers(lines: DataFrame) -> DataFrame:
    """``(line, pos, value)``: the even integers in lines of several, ``pos`` counting all of a line's from 0.

    ``lines`` has ``line`` and its text ``value``, as a table or a stream.  A piece that
    isn't an integer fails the run, naming its line.
    """
    pieces = F.array_remove(F.split(F.col("value"), r"\s+"), "")
    label = F.concat_ws(" ", F.lit("line"), F.col("line").cast("string"), F.lit("piece"), F.col("piece"))
    cut = lines.select("line", F.posexplode(pieces).alias("pos", "piece"))
    return cut.select("line", "pos", parse_integer(F.col("piece"), label).alias("value")).where(F.col("value") % 2 == 0)


def parity_routes(numbers: DataFrame) -> DataFrame:
    """Tag every number with its route, ``even`` or ``odd`` (negatives included)."""
    tagged = tag_routes(numbers, {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 != 0})
    return tagged.withColumn("route", F.element_at("routes", 1)).drop("routes")


def split_select_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(seq, value, route)`` for every number."""
    return parity_routes(parse_integers(spark, data_dir)).select("seq", "value", "route")


def select_parity(routed: DataFrame, *routes: str) -> DataFrame:
    """The rows of the chosen routes; choosing both gives every row once."""
    return select_routes(routed.withColumn("routes", F.array("route")), *routes).drop("routes")


def run_split_select_parity(spark: SparkSession, data_dir: str, out_path: str, overwrite: bool = False) -> None:
    """Write each route to its own folder, ``route=even`` and ``route=odd``."""
    routed = split_select_parity(spark, data_dir)
    routed.write.mode("overwrite" if overwrite else "errorifexists").partitionBy("route").parquet(out_path)


def count_window_sum(spark: SparkSession, data_dir: str, size: int = 4, slide: int = 2) -> DataFrame:
    """At every ``slide``-th number (in seq order), the sum of the last ``size`` numbers."""
    return count_window(parse_integers(spark, data_dir), "seq", "value", size=size, slide=slide)


def count_window_sum_stream(spark: SparkSession, data_dir: str, size: int = 4, slide: int = 2, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Count-window sums over ``number_lines`` read as a stream, resumable from ``work``."""
    base = work or run_dir(spark, "count-window")
    nums = typed_numbers(stream_table(spark, data_dir, "number_lines", max_files_per_trigger))
    run_available(start_count_window(nums, "seq", "value", base, size, slide))
    return read_batches(spark, base + "/out", T.StructType([T.StructField("seq", T.LongType()), T.StructField("total", T.LongType())])).select("seq", "total")


def decrement_summary(numbers: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Outcome of the decrement loop for each number, computed in closed form.

    The step subtracts 1 and runs at least once; a result above 0 goes round
    again.  So a value v <= 1 exits as v - 1 after one round, and a larger v
    exits as 0 after v rounds with v - 1 fed-back rows.  A number that would
    need ``max_rounds`` or more rounds fails the run, as the loop would.
    """
    v = F.col("value")
    rounds = F.when(v <= 1, F.lit(1)).otherwise(v)
    checked = F.when(rounds < max_rounds, rounds).otherwise(
        F.raise_error(F.concat(F.lit("iteration reached max_rounds for seq="), F.col("seq").cast("string")))
    )
    return numbers.select(
        "seq", "value",
        F.when(v <= 1, v - 1).otherwise(F.lit(0)).alias("exit_value"),
        checked.cast("int").alias("rounds"),
        (checked - 1).cast("int").alias("feedback"),
    )


def decrement_feedback(numbers: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Every fed-back row of the decrement loop: ``(seq, round, value)``, values v-1 down to 1."""
    s = decrement_summary(numbers, max_rounds)
    fed = s.where(F.col("feedback") > 0).select("seq", F.explode(F.sequence(F.lit(1), F.col("feedback"))).alias("round"), "value")
    return fed.select("seq", "round", (F.col("value") - F.col("round")).alias("value"))


def decrement_exits(numbers: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Every row that left the decrement loop: ``(seq, round, value)``."""
    s = decrement_summary(numbers, max_rounds)
    return s.select("seq", F.col("rounds").alias("round"), F.col("exit_value").alias("value"))


def iterate_decrement(spark: SparkSession, data_dir: str, max_rounds: int = 1000) -> DataFrame:
    """Per number: its exit value, rounds run and fed-back rows."""
    return decrement_summary(parse_integers(spark, data_dir), max_rounds)


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text requests and typed integers merged into one ``(source, value, flag)`` stream."""
    texts = read_table(spark, data_dir, "lookup_ids")
    numbers = parse_integers(spark, data_dir)
    return merge_mapped(
        texts, numbers,
        lambda t: t.select(F.lit("lookup_ids").alias("source"), F.col("value"), F.lit(False).alias("flag")),
        lambda n: n.select(F.lit("number_lines").alias("source"), F.col("value").cast("string").alias("value"), F.lit(True).alias("flag")),
    )


# DuckDB statements that state the same results, used by the tests.
PARSE_INTEGERS_SQL = "SELECT seq, CAST(value AS INTEGER) AS value FROM number_lines"

SPLIT_SELECT_PARITY_SQL = """
SELECT seq, CAST(value AS INTEGER) AS value, CASE WHEN CAST(value AS INTEGER) % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM number_lines
"""

COUNT_WINDOW_SUM_SQL = """
WITH n AS (SELECT seq, CAST(value AS INTEGER) AS v, row_number() OVER (ORDER BY seq) AS k FROM number_lines),
s AS (SELECT seq, k, CAST(sum(v) OVER (ORDER BY k ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM n)
SELECT seq, total FROM s WHERE k % 2 = 0
"""

ITERATE_DECREMENT_SQL = """
WITH n AS (SELECT seq, CAST(value AS INTEGER) AS v FROM number_lines)
SELECT seq, v AS value, CASE WHEN v <= 1 THEN v - 1 ELSE 0 END AS exit_value,
       CAST(CASE WHEN v <= 1 THEN 1 ELSE v END AS INTEGER) AS rounds,
       CAST(CASE WHEN v <= 1 THEN 0 ELSE v - 1 END AS INTEGER) AS feedback
FROM n
"""

CONNECT_MAP_SQL = """
SELECT 'lookup_ids' AS source, value, false AS flag FROM lookup_ids
UNION ALL
SELECT 'number_lines' AS source, CAST(CAST(value AS INTEGER) AS VARCHAR) AS value, true AS flag FROM number_lines
"""
