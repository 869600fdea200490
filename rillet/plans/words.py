"""Word counting over a collection of text lines.

Input is one ``value`` per line.  A word is a maximal run of ASCII letters,
digits and underscore; normalised words are lower-cased.  Counting explodes
each line's words and aggregates with partial (map-side) counts, so a word that
fills a tenth of the text is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rillet.functions.text import normalized_words, raw_tokens, space_pieces
from rillet.sinks.text import write_tuples
from rillet.sources.tables import read_table


def count_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, n)`` over normalised words."""
    w = lines.select(F.explode(normalized_words(F.col(value))).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_raw_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, n)`` over case-kept tokens of a plain split, the leading empty token included."""
    t = lines.select(F.explode(raw_tokens(F.col(value))).alias("word"))
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of normalised words over ``word_lines``."""
    return count_words(read_table(spark, data_dir, "word_lines"))


def run_word_count(spark: SparkSession, lines_path: str, out_path: str, overwrite: bool = False) -> None:
    """Count the words of text files under ``lines_path``; write ``(word,n)`` lines.

    An existing output folder is replaced only when ``overwrite`` is set.
    """
    write_tuples(count_words(spark.read.text(lines_path)), out_path, overwrite=overwrite)


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive token histogram that keeps the leading empty token."""
    return count_raw_tokens(read_table(spark, data_dir, "word_lines"))


def run_word_count_raw(spark: SparkSession, lines_path: str, out_path: str, overwrite: bool = False) -> None:
    """Raw token counts of text files, written as a single file of ``(word,n)`` lines."""
    write_tuples(count_raw_tokens(spark.read.text(lines_path)), out_path, overwrite=overwrite, num_files=1)


def keyword_count(spark: SparkSession, data_dir: str, keyword: str = "ma") -> DataFrame:
    """Occurrences of one lower-case keyword as ``(word, n)``; no row when there is none.

    Lines that can't contain the keyword are dropped before the words are cut: a
    normalised word occurs in the lower-cased line, so the substring test keeps
    every line that matters.
    """
    kw = keyword.lower()
    lines = read_table(spark, data_dir, "word_lines").where(F.lower(F.col("value")).contains(kw))
    w = lines.select(F.explode(normalized_words(F.col("value"))).alias("word")).where(F.col("word") == F.lit(kw))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised words, ties broken by word (code point order).

    Spark takes the top ``k`` of each task and merges them, so only ``k`` rows
    per task reach the final ranking.
    """
    counts = count_words(read_table(spark, data_dir, "word_lines"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int"))
    return ranked.select("rank", "word", "n")


def distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.007) -> DataFrame:
    """Estimated number of distinct normalised words (HyperLogLog++, relative error ``rsd``)."""
    lines = read_table(spark, data_dir, "word_lines")
    w = lines.select(F.explode(normalized_words(F.col("value"))).alias("word"))
    return w.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line cut at single spaces, one row per piece."""
    lines = read_table(spark, data_dir, "word_lines")
    return lines.select(F.explode(space_pieces(F.col("value"))).alias("token"))


# DuckDB statements that state the same results, used by the tests.
WORD_COUNT_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM word_lines)
GROUP BY 1
"""

WORD_COUNT_RAW_SQL = """
WITH t AS (SELECT value, regexp_replace(value, '[^A-Za-z0-9_]+$', '') AS s FROM word_lines),
toks AS (
  SELECT unnest(CASE WHEN value <> '' AND s = '' THEN CAST([] AS VARCHAR[])
                     ELSE regexp_split_to_array(s, '[^A-Za-z0-9_]+') END) AS word
  FROM t)
SELECT word, count(*) AS n FROM toks GROUP BY word
"""

KEYWORD_COUNT_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM word_lines)
WHERE lower(w) = 'ma'
GROUP BY 1
"""

TOP_WORDS_SQL = """
WITH c AS (
  SELECT lower(w) AS word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM word_lines)
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 10
"""

DISTINCT_WORDS_EXACT_SQL = """
SELECT CAST(count(DISTINCT lower(w)) AS DOUBLE) AS distinct_words
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM word_lines)
"""

TOKENIZE_SPACE_SQL = """
WITH t AS (SELECT value, regexp_replace(value, ' +$', '') AS s FROM word_lines)
SELECT unnest(CASE WHEN value <> '' AND s = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(s, ' ') END) AS token
FROM t
"""
