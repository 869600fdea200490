"""Token and line exports with controlled placement.

Each job returns its rows with ``file_no``, the output file a row goes to, and a
``run_*`` variant writes the files.  Placement follows the job: sampled ordered
ranges, hashing, a fixed rule, or round robin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import raw_tokens
from rillet.operators.layout import partition_by_hash, partition_by_range, partition_by_rule, rebalance
from rillet.operators.transforms import repeat_rows
from rillet.sinks.text import add_missing_parts, render_tuple
from rillet.sources.tables import read_table

# Placement rules by name: the file number for a token.
RULES: dict[str, Callable[[Column], Column]] = {
    # the token "j" goes to file 1, every other token to file 0
    "j": lambda w: F.when(w == F.lit("j"), F.lit(1)).otherwise(F.lit(0)),
    # the tokens "a" to "e" go to file 0, every other token to file 1
    "a-e": lambda w: F.when(w.isin("a", "b", "c", "d", "e"), F.lit(0)).otherwise(F.lit(1)),
}


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-kept tokens of ``word_lines`` (plain split, leading empty token kept)."""
    lines = read_table(spark, data_dir, "word_lines")
    return lines.select(F.explode(raw_tokens(F.col("value"))).alias("word"))


def token_range_export(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Tokens placed in ``n`` disjoint, ordered word ranges.

    The range exchange reads tokens from every tokenizing task, so tokenizing
    is already spread over the cluster and no separate round-robin pass is
    needed (Spark would drop one placed right before it).
    """
    return partition_by_range(tokens(spark, data_dir), n, "word", file_no="file_no").select("file_no", "word")


def rule_partition_export(spark: SparkSession, data_dir: str, rule: str = "j") -> DataFrame:
    """Tokens placed in file 0 or 1 by a fixed rule (``"j"`` or ``"a-e"``).

    One task writes each file, and nearly all tokens go to the same one.  So equal tokens travel
    there as one row with their number, and only become single tokens again in that task.
    """
    counted = tokens(spark, data_dir).groupBy("word").count()
    placed = partition_by_rule(counted, 2, RULES[rule](F.col("word")), file_no="file_no")
    return repeat_rows(placed, "count").select("file_no", "word")


def hash_partition_export(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Tokens placed in ``n`` files so that equal words share a file."""
    return partition_by_hash(tokens(spark, data_dir), n, "word", file_no="file_no").select("file_no", "word")


def rebalance_export(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Lines rewritten as ``n`` evenly sized files, unchanged."""
    lines = read_table(spark, data_dir, "word_lines").select(F.col("value").alias("line"))
    return rebalance(lines, n, file_no="file_no").select("file_no", "line")


def write_placed(placed: DataFrame, out_path: str, value: Column, n: int, overwrite: bool = False) -> None:
    """Write each partition of a placed frame as its own text file.

    Rows keep the placement computed upstream (no further shuffle), so part
    file k holds exactly the rows with ``file_no`` k; a part without rows is an empty file.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    placed.select(value.alias("value")).write.mode(mode).text(out_path)
    add_missing_parts(placed.sparkSession, out_path, n)


def run_token_range_export(spark: SparkSession, data_dir: str, out_path: str, n: int = 2, overwrite: bool = False) -> None:
    """Write ``(word,1)`` lines into ``n`` range files."""
    write_placed(token_range_export(spark, data_dir, n), out_path, render_tuple("word", F.lit(1)), n, overwrite)


def run_rule_partition_export(spark: SparkSession, data_dir: str, out_path: str, rule: str = "j", overwrite: bool = False) -> None:
    """Write tokens into exactly two files chosen by the rule."""
    placed = rule_partition_export(spark, data_dir, rule)
    mode = "overwrite" if overwrite else "errorifexists"
    placed.write.mode(mode).partitionBy("file_no").text(out_path)
    add_missing_parts(spark, out_path, 2, folder="file_no")


def run_hash_partition_export(spark: SparkSession, data_dir: str, out_path: str, n: int = 4, overwrite: bool = False) -> None:
    """Write ``(word,1)`` lines into ``n`` hash-placed files."""
    write_placed(hash_partition_export(spark, data_dir, n), out_path, render_tuple("word", F.lit(1)), n, overwrite)


def run_rebalance_export(spark: SparkSession, data_dir: str, out_path: str, n: int = 4, overwrite: bool = False) -> None:
    """Write the lines into ``n`` evenly sized files."""
    write_placed(rebalance_export(spark, data_dir, n), out_path, F.col("line"), n, overwrite)
