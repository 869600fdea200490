"""Supply-chain exports over TPC-H style tables.

``supply_chain`` follows each line item shipped strictly inside a date range to
its supplier, order and customer and to both nations.  ``partsupp_*`` parse the
pipe-delimited part-supplier file and export it in ordered key ranges.

Scale notes: the ship-date range is written as bounds on the raw timestamp, so
it reaches the Parquet scan as a pushed filter and skips row groups.  The
nation tables (25 rows) and the supplier table are small enough for Spark's
size check to broadcast them; orders and customers are joined by sort-merge
unless their measured size says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.layout import partition_by_range
from rillet.sinks.text import add_missing_parts, render_tuple, write_delimited
from rillet.sources.delimited import parse_delimited_lines
from rillet.sources.tables import read_table

PARTSUPP_SCHEMA = T.StructType([
    T.StructField("partkey", T.LongType()),
    T.StructField("suppkey", T.LongType()),
    T.StructField("availqty", T.StringType()),
    T.StructField("supplycost", T.StringType()),
    T.StructField("comment", T.StringType()),
])


def shipments(spark: SparkSession, data_dir: str, lo: str = "1995-01-01", hi: str = "1996-12-31") -> DataFrame:
    """Line items whose ship date lies strictly between ``lo`` and ``hi``, with both nations."""
    lo_d, hi_d = dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)
    first_kept = dt.datetime.combine(lo_d + dt.timedelta(days=1), dt.time())
    first_dropped = dt.datetime.combine(hi_d, dt.time())
    nation = read_table(spark, data_dir, "nation")
    supp_nation = nation.select(F.col("n_nationkey").alias("supp_nation_key"), F.col("n_name").alias("supp_nation"))
    cust_nation = nation.select(F.col("n_nationkey").alias("cust_nation_key"), F.col("n_name").alias("cust_nation"))
    supplier = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    lineitem = (
        read_table(spark, data_dir, "lineitem")
        .where((F.col("l_shipdate") >= F.lit(first_kept)) & (F.col("l_shipdate") < F.lit(first_dropped)))
        .select("l_orderkey", "l_suppkey", F.to_date("l_shipdate").alias("l_shipdate"))
    )
    supp = supp_nation.join(supplier, F.col("supp_nation_key") == F.col("s_nationkey"))
    cust = customer.join(cust_nation, F.col("c_nationkey") == F.col("cust_nation_key"))
    rows = (
        supp.join(lineitem, F.col("s_suppkey") == F.col("l_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(cust, F.col("o_custkey") == F.col("c_custkey"))
    )
    return rows.select(
        "supp_nation_key", "supp_nation", "s_suppkey", "s_nationkey", "l_orderkey", "l_suppkey", "l_shipdate",
        "o_orderkey", "o_custkey", "c_custkey", "c_nationkey", "cust_nation_key", "cust_nation",
    )


def supply_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column shipment export for 1995-01-01 < ship date < 1996-12-31."""
    return shipments(spark, data_dir)


def run_supply_chain(spark: SparkSession, data_dir: str, out_path: str, overwrite: bool = False) -> None:
    """Write the export as pipe-delimited lines."""
    write_delimited(supply_chain(spark, data_dir), out_path, sep="|", line_sep="\n", overwrite=overwrite)


def supply_chain_nation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per (supplier nation, customer nation) in the date range."""
    return shipments(spark, data_dir).groupBy("supp_nation", "cust_nation").agg(F.count(F.lit(1)).alias("shipments"))


def shipping_volume(spark: SparkSession, data_dir: str, lo: str = "1995-01-01", hi: str = "1996-12-31") -> DataFrame:
    """Revenue shipped between each supplier nation and customer nation per ship year.

    Revenue is ``extendedprice * (1 - discount)`` summed in exact decimals over
    the shipments of the strict ship-date range, then given as a double (the
    exact sum rounded once, so it doesn't depend on summation order).
    """
    lo_d, hi_d = dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)
    first_kept = dt.datetime.combine(lo_d + dt.timedelta(days=1), dt.time())
    first_dropped = dt.datetime.combine(hi_d, dt.time())
    nation = read_table(spark, data_dir, "nation")
    supp = nation.select(F.col("n_nationkey").alias("sk"), F.col("n_name").alias("supp_nation")).join(
        read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey"), F.col("sk") == F.col("s_nationkey"))
    cust = nation.select(F.col("n_nationkey").alias("ck"), F.col("n_name").alias("cust_nation")).join(
        read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey"), F.col("ck") == F.col("c_nationkey"))
    lineitem = (
        read_table(spark, data_dir, "lineitem")
        .where((F.col("l_shipdate") >= F.lit(first_kept)) & (F.col("l_shipdate") < F.lit(first_dropped)))
        .select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"),
                (F.col("l_extendedprice").cast("decimal(15,2)") * (F.lit(1) - F.col("l_discount").cast("decimal(15,2)"))).alias("volume"))
    )
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    rows = (lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(supp, F.col("l_suppkey") == F.col("s_suppkey"))
            .join(cust, F.col("o_custkey") == F.col("c_custkey")))
    return rows.groupBy("supp_nation", "cust_nation", "l_year").agg(F.sum("volume").cast("double").alias("revenue"))


def partsupp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed part-supplier rows; a line of the wrong shape or a non-integer key fails the run."""
    return parse_delimited_lines(read_table(spark, data_dir, "partsupp_lines"), PARTSUPP_SCHEMA, sep="|", trailing_sep=True)


def supply_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and profit of shipped parts per supplier nation and order year, in exact decimals.

    A part costs what its supplier asks for it in the part-supplier file.
    """
    money = lambda column: F.col(column).cast("decimal(15,2)")
    needed = ["l_quantity", "l_extendedprice", "l_discount"]
    lines = read_table(spark, data_dir, "lineitem").dropna(subset=needed).select(
        "l_orderkey", "l_partkey", "l_suppkey", money("l_quantity").alias("quantity"),
        (money("l_extendedprice") * (F.lit(1) - money("l_discount"))).alias("revenue"),
    )
    costs = partsupp_parse(spark, data_dir).select("partkey", "suppkey", money("supplycost").alias("supplycost"))
    orders = read_table(spark, data_dir, "orders").where("o_orderdate IS NOT NULL").select("o_orderkey", F.year("o_orderdate").alias("order_year"))
    suppliers = read_table(spark, data_dir, "supplier").join(read_table(spark, data_dir, "nation"), F.col("s_nationkey") == F.col("n_nationkey"))
    rows = (
        lines.join(costs, (F.col("l_partkey") == F.col("partkey")) & (F.col("l_suppkey") == F.col("suppkey")))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(suppliers.select("s_suppkey", F.col("n_name").alias("nation")), F.col("l_suppkey") == F.col("s_suppkey"))
    )
    exact = lambda amount: amount.cast("decimal(38,4)")
    sums = rows.groupBy("nation", "order_year").agg(
        exact(F.sum("revenue")).alias("revenue"), exact(F.sum(F.col("supplycost") * F.col("quantity"))).alias("cost")
    )
    return sums.withColumn("profit", exact(F.col("revenue") - F.col("cost")))


def partsupp_range_export(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Part-supplier rows placed in ``n`` ordered ranges of (supplycost, partkey, availqty).

    Cost and quantity compare as text, so ``"100.00"`` sorts before ``"20.00"``.
    """
    rows = partsupp_parse(spark, data_dir)
    placed = partition_by_range(rows, n, "supplycost", "partkey", "availqty", file_no="file_no")
    return placed.select("file_no", "partkey", "suppkey", "availqty", "supplycost", "comment")


def run_partsupp_range_export(spark: SparkSession, data_dir: str, out_path: str, n: int = 2, overwrite: bool = False) -> None:
    """Write ``(partkey,suppkey,availqty,supplycost,comment)`` lines, one file per range."""
    placed = partsupp_range_export(spark, data_dir, n)
    line = render_tuple("partkey", "suppkey", "availqty", "supplycost", "comment")
    placed.select(line.alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(out_path)
    add_missing_parts(spark, out_path, n)


# DuckDB statements that state the same results, used by the tests.
SUPPLY_CHAIN_SQL = """
SELECT sn.n_nationkey AS supp_nation_key, sn.n_name AS supp_nation, s.s_suppkey, s.s_nationkey,
       l.l_orderkey, l.l_suppkey, CAST(l.l_shipdate AS DATE) AS l_shipdate, o.o_orderkey, o.o_custkey,
       c.c_custkey, c.c_nationkey, cn.n_nationkey AS cust_nation_key, cn.n_name AS cust_nation
FROM nation sn
JOIN supplier s ON sn.n_nationkey = s.s_nationkey
JOIN lineitem l ON s.s_suppkey = l.l_suppkey
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey
WHERE CAST(l.l_shipdate AS DATE) > DATE '1995-01-01' AND CAST(l.l_shipdate AS DATE) < DATE '1996-12-31'
"""

SUPPLY_CHAIN_NATION_PAIRS_SQL = f"""
SELECT supp_nation, cust_nation, count(*) AS shipments FROM ({SUPPLY_CHAIN_SQL}) GROUP BY 1, 2
"""

SHIPPING_VOLUME_SQL = """
SELECT sn.n_name AS supp_nation, cn.n_name AS cust_nation, CAST(year(l.l_shipdate) AS INTEGER) AS l_year,
       CAST(sum(CAST(l.l_extendedprice AS DECIMAL(15,2)) * (1 - CAST(l.l_discount AS DECIMAL(15,2)))) AS DOUBLE) AS revenue
FROM nation sn
JOIN supplier s ON sn.n_nationkey = s.s_nationkey
JOIN lineitem l ON s.s_suppkey = l.l_suppkey
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey
WHERE CAST(l.l_shipdate AS DATE) > DATE '1995-01-01' AND CAST(l.l_shipdate AS DATE) < DATE '1996-12-31'
GROUP BY 1, 2, 3
"""

PARTSUPP_PARSE_SQL = """
SELECT CAST(string_split(value, '|')[1] AS BIGINT) AS partkey, CAST(string_split(value, '|')[2] AS BIGINT) AS suppkey,
       string_split(value, '|')[3] AS availqty, string_split(value, '|')[4] AS supplycost,
       string_split(value, '|')[5] AS comment
FROM partsupp_lines
"""

SUPPLY_PROFIT_SQL = f"""
WITH costs AS (SELECT partkey, suppkey, CAST(supplycost AS DECIMAL(15,2)) AS supplycost FROM ({PARTSUPP_PARSE_SQL})),
rows AS (
  SELECT n_name AS nation, CAST(year(o_orderdate) AS INTEGER) AS order_year,
         CAST(l_extendedprice AS DECIMAL(15,2)) * (1 - CAST(l_discount AS DECIMAL(15,2))) AS revenue,
         supplycost * CAST(l_quantity AS DECIMAL(15,2)) AS cost
  FROM lineitem JOIN costs ON l_partkey = partkey AND l_suppkey = suppkey JOIN orders ON l_orderkey = o_orderkey
  JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
  WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND o_orderdate IS NOT NULL)
SELECT nation, order_year, sum(revenue) AS revenue, sum(cost) AS cost, sum(revenue) - sum(cost) AS profit
FROM rows GROUP BY 1, 2
"""
