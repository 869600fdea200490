"""Exports write every part, even one without rows."""

import os

import pytest

from rillet.plans import exports


def _parts(path):
    return sorted(os.path.relpath(os.path.join(d, n), path) for d, _, names in os.walk(path) for n in names if n.startswith("part-"))


@pytest.mark.parametrize("job,n", [("token_range", 2), ("hash_partition", 3), ("rebalance", 4), ("rule_partition", 2)])
def test_every_part_has_a_file(spark, scratch_dir, job, n):
    # Made up: one word four times, none of them in the second part of the fixed rule.
    spark.createDataFrame([("pear",)] * 4, "value string").repartition(4).write.parquet(f"{scratch_dir}/word_lines.parquet")
    out = f"{scratch_dir}/out"
    more = () if job == "rule_partition" else (n,)
    getattr(exports, f"run_{job}_export")(spark, scratch_dir, out, *more)
    assert len(_parts(out)) == n
    assert sum(1 for p in _parts(out) for _ in open(os.path.join(out, p))) == 4


def test_a_frequent_word_travels_to_its_file_once(spark, scratch_dir):
    # Made up: one word 10,000 times, another 3 times.
    spark.createDataFrame([("pear " * 100,)] * 100 + [("j",)] * 3, "value string").write.parquet(f"{scratch_dir}/word_lines.parquet")
    placed = exports.rule_partition_export(spark, scratch_dir)
    assert {(r.file_no, r.word): r["count"] for r in placed.groupBy("file_no", "word").count().collect()} == {(0, "pear"): 10_000, (1, "j"): 3}
    below = placed._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1]
    assert "Aggregate" in below.split("Generate explode")[0]
