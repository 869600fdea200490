"""Jobs that keep looking for new files until they are stopped."""

import os
import shutil
import time

from pyspark.sql import functions as F

from rillet.plans import ingest
from rillet.sources import line_stream, watch_text
from rillet.sources.tables import SCHEMAS
from rillet.streaming.runner import read_batches, start_append
from tests.compare import assert_same


def until(found, seconds=60):
    """The first true answer of ``found``."""
    for _ in range(seconds * 5):
        answer = found()
        if answer:
            return answer
        time.sleep(0.2)
    raise AssertionError("nothing new was found in time")


def land(folder, name, text):
    """Write elsewhere, then move: a file is read once, when it is first seen."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}-{name}", "w") as file:
        file.write(text)
    os.replace(f"{folder}-{name}", f"{folder}/{name}")


def test_a_watched_folder_is_polled_until_the_job_is_stopped(spark, scratch_dir):
    for source in (watch_text, line_stream):
        base = f"{scratch_dir}/{source.__name__}"
        land(f"{base}/in", "one", "a\nb\n")
        query = start_append(source(spark, f"{base}/in"), f"{base}/out", f"{base}/ck", every="1 second")
        try:
            lines = lambda: sorted(r.value for r in spark.read.schema("value string").parquet(f"{base}/out").collect()) if os.path.exists(f"{base}/out/_spark_metadata") else []
            assert until(lines) == ["a", "b"]
            land(f"{base}/in", "two", "c\n")
            assert until(lambda: len(lines()) > 2 and lines()) == ["a", "b", "c"] and query.isActive
        finally:
            query.stop()
        assert not query.isActive


def test_records_are_taken_in_once_while_files_keep_coming(spark, scratch_dir, sf_dir, duck):
    rows = spark.read.parquet(f"{sf_dir}/behavior_arrivals.parquet")
    half = rows.approxQuantile("arrived_ms", [0.5], 0.01)[0]
    target, work = f"{scratch_dir}/behavior_arrivals.parquet", f"{scratch_dir}/work"
    os.makedirs(target)

    def deliver(name, part):
        part.coalesce(1).write.parquet(f"{scratch_dir}/{name}")
        made = next(f for f in os.listdir(f"{scratch_dir}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch_dir}/{name}/{made}", f"{scratch_dir}/{name}.tmp")
        os.replace(f"{scratch_dir}/{name}.tmp", f"{target}/{name}.parquet")

    first, second = rows.where(F.col("arrived_ms") < half), rows.where(F.col("arrived_ms") > half - 3_600_000)
    deliver("first", first)
    query = ingest.start_behavior_ingest(spark, scratch_dir, work, every="1 second")
    try:
        before = until(lambda: ingest.read_records(spark, work).count())
        deliver("second", second)
        until(lambda: ingest.read_records(spark, work).count() > before)
        query.processAllAvailable()
    finally:
        query.stop()
    # Everything is delivered again while the job is down.
    deliver("again", rows)
    got = ingest.behavior_ingest(spark, scratch_dir, work)
    assert_same(got, duck, ingest.BEHAVIOR_INGEST_SQL)
    aside = read_batches(spark, f"{work}/set-aside", SCHEMAS["behavior_arrivals"])
    strange = lambda df: df.where("behavior IS NULL OR behavior NOT IN ('pv', 'buy', 'cart', 'fav')").count()
    assert aside.count() == strange(rows) + strange(first) + strange(second)
    assert {d for d in os.listdir(f"{work}/records") if d.startswith("day=")} == {f"day={r.day}" for r in got.select("day").distinct().collect()}


def test_odd_records(spark, odd_dir, duck_odd):
    assert_same(ingest.behavior_ingest(spark, odd_dir), duck_odd, ingest.BEHAVIOR_INGEST_SQL)
