"""Count windows over a stream: every ``slide``-th record emits the sum of the last ``size``.

Each micro-batch is numbered and summed with the batch form
(:func:`rillet.operators.windows.count_window`), continued from a small carry:
the number of records seen so far and the last ``size - 1`` values.  The carry
and the output of micro-batch N are both written under ``batch_id=N`` (as a
new attempt, see :mod:`rillet.streaming.folders`) and derived only from the
carry of the batch before, so a replayed batch writes the same rows again and
a restart neither loses nor repeats windows.  Records must
arrive in ``seq`` order across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.windows import count_window
from rillet.streaming.folders import committed_slots, new_attempt

CARRY_SCHEMA = T.StructType([
    T.StructField("seen", T.LongType()),
    T.StructField("tail", T.ArrayType(T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.LongType())]))),
])


def _latest_carry(spark: SparkSession, carry_path: str, before: int) -> tuple[int, list]:
    slots = {n: a for n, a in committed_slots(spark, carry_path, "batch_id").items() if n < before}
    if not slots:
        return 0, []
    row = spark.read.schema(CARRY_SCHEMA).parquet(slots[max(slots)]).first()
    return int(row.seen), [(int(t.seq), int(t.value)) for t in row.tail]


def start_count_window(stream: DataFrame, seq: str, value: str, base: str, size: int = 4, slide: int = 2,
                       available_now: bool = True) -> StreamingQuery:
    """Run count windows over ``stream`` of ``(seq, value)``; output under ``base/out``."""
    out_path, carry_path = base + "/out", base + "/carry"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen, tail = _latest_carry(spark, carry_path, batch_id)
        rows = batch.select(F.col(seq).alias("seq"), F.col(value).cast("bigint").alias("value"), F.lit(True).alias("new"))
        if tail:
            carried = spark.createDataFrame([(s, v, False) for s, v in tail], "seq long, value long, new boolean")
            rows = carried.unionByName(rows)
        rows = rows.persist()
        sums = count_window(rows, "seq", "value", size, slide, offset=seen - len(tail), emit="new")
        sums.write.mode("errorifexists").parquet(new_attempt(f"{out_path}/batch_id={batch_id}"))
        n_new = rows.where("new").count()
        last = rows.orderBy(F.desc("seq")).limit(size - 1).collect() if size > 1 else []
        new_tail = sorted((int(r.seq), int(r.value)) for r in last)
        spark.createDataFrame([(seen + n_new, new_tail)], CARRY_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            new_attempt(f"{carry_path}/batch_id={batch_id}"))
        rows.unpersist()

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", base + "/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
