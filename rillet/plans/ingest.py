"""Taking shop behaviour records from a watched folder into a table kept by day.

The table holds every record once, however often and in whatever order it is delivered.
New records are compared with the table itself, and only with the days they fall on, so no
list of all records ever taken in has to be kept.  A micro-batch that is repeated after a failure finds
its own records there and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.trending import BEHAVIORS
from rillet.session import run_dir
from rillet.sources.tables import SCHEMAS, stream_table
from rillet.streaming.folders import exists, new_attempt
from rillet.streaming.runner import run_available, trigger

RECORD = [f for f in SCHEMAS["behavior_arrivals"].fields if f.name != "arrived_ms"]
BY_DAY = T.StructType([T.StructField("day", T.DateType()), *RECORD])


def read_records(spark: SparkSession, work: str) -> DataFrame:
    """The table of records below ``work``, one folder per day; empty before the first record."""
    if not exists(spark, work + "/records"):
        return spark.createDataFrame([], BY_DAY)
    return spark.read.schema(BY_DAY).parquet(work + "/records").select(BY_DAY.names)


def add_records(batch: DataFrame, work: str) -> None:
    """Add the records of ``batch`` that the table doesn't have yet."""
    names = [f.name for f in RECORD]
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86_400).cast("int"))
    records = batch.select(*names).distinct().withColumn("day", day)
    first, last = records.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    # Only the folders of these days are read.
    known = read_records(batch.sparkSession, work).where(F.col("day").between(F.lit(first), F.lit(last)))
    known = known.select(*[F.col(c).alias("known_" + c) for c in names])
    same = [F.col(c).eqNullSafe(F.col("known_" + c)) for c in names]
    new = records.join(known, same, "left_anti")
    # A day is written by few tasks, and a day with most records still by several.
    new.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(work + "/records")


def start_behavior_ingest(spark: SparkSession, data_dir: str, work: str, every: str | None = "5 seconds",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Look for new files ``every`` so often until the returned query is stopped; without it, take what is there and end.

    Records go to ``{work}/records``.  Rows of no known kind of behaviour are set aside, unchanged, in
    ``{work}/set-aside``.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = F.coalesce(F.col("behavior").isin(*BEHAVIORS), F.lit(False))
        batch.where(~known).write.parquet(new_attempt(f"{work}/set-aside/batch_id={batch_id}"))
        add_records(batch.where(known), work)
        batch.unpersist()

    arrivals = stream_table(spark, data_dir, "behavior_arrivals", max_files_per_trigger)
    writer = arrivals.writeStream.foreachBatch(take).option("checkpointLocation", work + "/checkpoint")
    return trigger(writer, every).start()


def behavior_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The table of shop behaviour records by day, once all files that have landed are taken in."""
    base = work or run_dir(spark, "behavior-ingest")
    run_available(start_behavior_ingest(spark, data_dir, base, every=None))
    return read_records(spark, base)


# A DuckDB statement that states the same result, used by the tests.
BEHAVIOR_INGEST_SQL = """
SELECT DISTINCT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, user_id, item_id, category_id, behavior, ts
FROM behavior_arrivals WHERE behavior IN ('pv', 'buy', 'cart', 'fav')
"""
