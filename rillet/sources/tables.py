"""Landed source tables, read with the schemas the jobs declare.

Each table is stored as Parquet at ``{data_dir}/{name}.parquet`` (a single file
or a folder of part files).  Schemas are declared, never inferred, so a change
in the landed data fails loudly instead of silently changing a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINES = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    # shop behaviour log: user, item, category, behaviour kind, epoch seconds
    "behavior_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    # the same records as they reach a stream, with the time of arrival in epoch milliseconds
    "behavior_arrivals": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrived_ms", T.LongType()),
    ]),
    "score_lines": _LINES,
    "price_lines": _LINES,
    "stock_lines": _LINES,
    "lookup_ids": _LINES,
    "partsupp_lines": _LINES,
    "word_lines": _LINES,
    "edit_events": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("byte_diff", T.IntegerType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("summary", T.StringType()),
    ]),
    "feed_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "number_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "students": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("major", T.StringType()),
        T.StructField("school", T.StringType()),
    ]),
    "nation": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
    ]),
    "supplier": T.StructType([
        T.StructField("s_suppkey", T.LongType()),
        T.StructField("s_name", T.StringType()),
        T.StructField("s_nationkey", T.IntegerType()),
        T.StructField("s_acctbal", T.DoubleType()),
    ]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lands below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one landed table; new part files are picked up as they land.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream source needs a folder to watch.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def stream_landed(spark: SparkSession, path: str, schema_name: str, fmt: str = "json",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of records landing as files in ``path`` (JSON lines by default), read with a declared schema.

    For example, edit events delivered by a feed client as JSON files:
    ``stream_landed(spark, "/landing/edits", "edit_events")``.
    """
    reader = spark.readStream.schema(SCHEMAS[schema_name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
