"""Popular lookups, loops as one query, and exports with fewer rows than files."""

import glob

import pytest
from pyspark.sql import functions as F

from rillet.operators.iteration import iterate, iterate_rows
from rillet.plans import products, supply


def test_a_popular_id_is_answered_by_several_tasks(spark):
    joined = spark.createDataFrame([("p1", 3, 4), ("p1", 3, 5), ("p2", 1, 1)], "id string, price int, number int")
    requests = spark.createDataFrame([("p1",)] * 900 + [("p2",)] * 3 + [("P2",), ("",), (None,)], "value string")
    got = products.answer_requests(requests, joined, together=50).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.request, r.price, r.number) for r in got) == sorted([("p1", 3, 4), ("p1", 3, 5)] * 900 + [("p2", 1, 1)] * 3)
    assert len({r.task for r in got if r.request == "p1"}) > 3


def test_a_loop_as_one_query_equals_the_loop_of_jobs(spark):
    numbers = spark.createDataFrame([(i, v, "same") for i, v in enumerate([5, 0, -3, 1, 7, 5, None])], "seq long, value int, note string")
    want = iterate(numbers.where("value IS NOT NULL"), lambda df: df.withColumn("value", F.col("value") - 1), lambda df: F.col("value") > 0)
    got = iterate_rows(numbers, {"value": "value - 1"}, "value > 0", max_rounds=9)
    for one, other in zip(got, want):
        assert sorted(map(tuple, one.where("value IS NOT NULL").select("seq", "value", "note", "round").collect())) == sorted(
            map(tuple, other.select("seq", "value", "note", "round").collect()))
    assert [tuple(r) for r in got[0].where("value IS NULL").collect()] == [(6, None, "same", 1)]
    with pytest.raises(Exception, match="did not finish"):
        iterate_rows(numbers, {"value": "value - 1"}, "value > 0", max_rounds=7)


def test_every_range_has_a_file(spark, scratch_dir):
    spark.createDataFrame([("1|1|5|20.00|x|",)], "value string").write.parquet(f"{scratch_dir}/partsupp_lines.parquet")
    supply.run_partsupp_range_export(spark, scratch_dir, f"{scratch_dir}/out", n=2)
    assert len(glob.glob(f"{scratch_dir}/out/part-*")) == 2
