"""Product prices joined with stock counts, saved, reloaded and used for lookups.

``price_lines`` and ``stock_lines`` hold ``"id number"`` lines cut at single
spaces (extra fields ignored; a short line or a non-integer number fails the
run).  The joined table is written as ``(id,price,number)`` text and then
serves a stream of requested ids.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.parsing import parse_pairs, parse_tuple_text
from rillet.operators.joins import cogroup, equi_join, lookup_join
from rillet.session import run_dir
from rillet.sinks.text import write_tuples
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.folders import committed_attempt, new_attempt
from rillet.streaming.runner import read_batches, run_available, start_batches


def parse_id_numbers(lines: DataFrame, number_name: str) -> DataFrame:
    """``(id, <number_name>)`` from ``"id number"`` lines."""
    return lines.select(parse_pairs(F.col("value")).alias("p")).select(
        F.col("p.id").alias("id"), F.col("p.number").alias(number_name)
    )


def join_prices_stock(prices: DataFrame, stock: DataFrame) -> DataFrame:
    """Every pair of a price row and a stock row with the same id (duplicates multiply)."""
    j = equi_join(prices, stock.withColumnRenamed("id", "stock_id"), ["id"], ["stock_id"],
                  ["id", "price"], ["number"])
    return j


def product_join_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined ``(id, price, number)`` rows of ``price_lines`` and ``stock_lines``."""
    prices = parse_id_numbers(read_table(spark, data_dir, "price_lines"), "price")
    stock = parse_id_numbers(read_table(spark, data_dir, "stock_lines"), "number")
    return join_prices_stock(prices, stock)


def write_joined(joined: DataFrame, out_path: str, overwrite: bool = False) -> None:
    """Save the joined rows as ``(id,price,number)`` lines in one file."""
    write_tuples(joined, out_path, overwrite=overwrite, num_files=1)


def read_joined(spark: SparkSession, path: str) -> DataFrame:
    """Read saved ``(id,price,number)`` lines back into typed rows."""
    return spark.read.text(path).select(parse_tuple_text(F.col("value")).alias("r")).select("r.*")


def run_product_join_export(spark: SparkSession, data_dir: str, out_path: str, overwrite: bool = False) -> None:
    """Join prices with stock and save ``(id,price,number)`` lines in one file."""
    write_joined(product_join_export(spark, data_dir), out_path, overwrite)


def product_export_reload(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Save the joined product file, then read it back as typed rows.

    Without ``out_path`` the file goes to a fresh folder below the work folder;
    an existing ``out_path`` is never replaced.
    """
    path = out_path or run_dir(spark, "product-export") + "/joined"
    run_product_join_export(spark, data_dir, path)
    return read_joined(spark, path)


def stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock and number of stock lines per product id."""
    stock = parse_id_numbers(read_table(spark, data_dir, "stock_lines"), "number")
    return stock.groupBy("id").agg(F.sum(F.col("number").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines"))


GAPS = "id string, price_lines bigint, stock_lines bigint, prices bigint, likely_id string"


def _gaps(key: dict, prices: pa.Table, stock: pa.Table) -> pa.Table:
    """Rows for the ids of one spelling that the files disagree about."""
    priced = {row["id"]: row for row in prices.to_pylist()}
    stocked = {row["id"]: row["lines"] for row in stock.to_pylist()}
    found = []
    for name in priced.keys() | stocked.keys():
        price = priced.get(name, {"lines": 0, "prices": 0})
        only = (name in priced) != (name in stocked)
        if only or price["prices"] > 1:
            others = stocked if name in priced else priced
            likely = min(others, default=None) if only else None
            found.append((name, price["lines"], stocked.get(name, 0), price["prices"], likely))
    columns = list(zip(*found)) or [()] * 5
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "price_lines", "stock_lines", "prices", "likely_id"])


def product_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are in only one of the price and stock files, or have several prices.

    ``likely_id`` is the id in the other file that differs only in the case of its ASCII letters.
    Lines are counted per id first, so a task sees one row for each spelling of an id.
    """
    prices = parse_id_numbers(read_table(spark, data_dir, "price_lines"), "price")
    prices = prices.groupBy("id").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("price").alias("prices"))
    stock = parse_id_numbers(read_table(spark, data_dir, "stock_lines"), "number").groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    lower = F.translate("id", ascii_uppercase, ascii_lowercase)
    return cogroup(prices.withColumn("spelling", lower), stock.withColumn("spelling", lower), "spelling", _gaps, GAPS)


#: Equal requests answered together by one task.
REQUESTS = 1 << 16


def answer_requests(requests: DataFrame, joined: DataFrame, together: int = REQUESTS) -> DataFrame:
    """``(request, id, price, number)`` for each request and each joined row with that id.

    Requests are matched exactly as written.  Equal ones are counted first, so a popular id is
    looked up once.  Its answers are then written out by as many tasks as it has blocks of ``together`` requests.
    """
    asked = requests.groupBy(F.col("value").alias("request")).agg(F.count(F.lit(1)).alias("times"))
    found = lookup_join(asked, joined, "request", "id")
    blocks = found.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(times - 1) div {together}"))))
    # Blocks are small until they are written out, so Spark would put them all in one task unless told how many.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(tasks, "request", "price", "number", "block")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("times") - F.col("block") * together, F.lit(together))))
    return blocks.select("request", "id", "price", "number", copies.alias("copy")).drop("copy")


ANSWER = T.StructType([
    T.StructField("request", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("price", T.IntegerType()), T.StructField("number", T.IntegerType())])


def start_product_lookup(spark: SparkSession, data_dir: str, work: str, every: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer the requests that have landed, or keep looking for new ones ``every`` so often; answers go to ``{work}/answers``.

    The joined table is built and saved first, unless ``work`` has it already.
    """
    table = committed_attempt(spark, work + "/joined")
    if table is None:
        table = new_attempt(work + "/joined")
        write_joined(product_join_export(spark, data_dir), table)
    requests = stream_table(spark, data_dir, "lookup_ids", max_files_per_trigger)
    answer = lambda batch: answer_requests(batch, read_joined(batch.sparkSession, table))
    return start_batches(requests, work + "/answers", work + "/checkpoint", answer, every)


def product_lookup(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Build and save the joined table, then answer ``lookup_ids`` read as a stream.

    Progress is kept in ``work`` (a fresh folder below the work folder by default); running again with the same
    folder reuses the saved table and resumes without repeating answers.
    """
    base = work or run_dir(spark, "product-lookup")
    run_available(start_product_lookup(spark, data_dir, base))
    return read_batches(spark, base + "/answers", ANSWER).drop("batch_id")


# DuckDB statements that state the same results, used by the tests.
_PAIRS = """
prices AS (SELECT string_split(value, ' ')[1] AS id, CAST(string_split(value, ' ')[2] AS INTEGER) AS price FROM price_lines),
stock AS (SELECT string_split(value, ' ')[1] AS id, CAST(string_split(value, ' ')[2] AS INTEGER) AS number FROM stock_lines)
"""

PRODUCT_JOIN_SQL = f"WITH {_PAIRS} SELECT p.id, p.price, s.number FROM prices p JOIN stock s ON p.id = s.id"

STOCK_TOTALS_SQL = f"WITH {_PAIRS} SELECT id, CAST(sum(number) AS BIGINT) AS total, count(*) AS lines FROM stock GROUP BY id"

PRODUCT_GAPS_SQL = f"""
WITH {_PAIRS},
p AS (SELECT id, count(*) AS lines, count(DISTINCT price) AS prices FROM prices GROUP BY id),
s AS (SELECT id, count(*) AS lines FROM stock GROUP BY id),
spelled AS (SELECT id, translate(id, '{ascii_uppercase}', '{ascii_lowercase}') AS low, 'p' AS file FROM p
            UNION ALL SELECT id, translate(id, '{ascii_uppercase}', '{ascii_lowercase}'), 's' FROM s),
nearest AS (SELECT low, file, min(id) AS id FROM spelled GROUP BY 1, 2)
SELECT id, coalesce(p.lines, 0) AS price_lines, coalesce(s.lines, 0) AS stock_lines, coalesce(p.prices, 0) AS prices,
       CASE WHEN p.id IS NULL OR s.id IS NULL THEN
         (SELECT n.id FROM nearest n WHERE n.low = translate(coalesce(p.id, s.id), '{ascii_uppercase}', '{ascii_lowercase}')
            AND n.file = CASE WHEN p.id IS NULL THEN 'p' ELSE 's' END) END AS likely_id
FROM p FULL JOIN s USING (id) WHERE p.id IS NULL OR s.id IS NULL OR p.prices > 1
"""

PRODUCT_LOOKUP_SQL = f"""
WITH {_PAIRS}, joined AS (SELECT p.id, p.price, s.number FROM prices p JOIN stock s ON p.id = s.id)
SELECT r.value AS request, j.id, j.price, j.number FROM lookup_ids r JOIN joined j ON r.value = j.id
"""
