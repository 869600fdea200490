"""Aggregates and folds with functions of one's own against built-in ones and plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.accumulate import Accumulator, aggregate, running
from rillet.plans import scores, shopping
from tests.compare import assert_same


class Mean(Accumulator):
    result = "struct<n: long, mean: double>"

    def start(self):
        return [0, 0]

    def add(self, state, value):
        if value is not None:
            state[0] += 1
            state[1] += value
        return state

    def merge(self, left, right):
        return [left[0] + right[0], left[1] + right[1]]

    def finish(self, state):
        return {"n": state[0], "mean": state[1] / state[0] if state[0] else None}


class Seen(Accumulator):
    """How often each value came so far, and the text of all in order."""

    result = "struct<counts: map<string, int>, path: string>"

    def start(self):
        return {}, ""

    def add(self, state, value):
        counts, path = state
        counts[str(value)] = counts.get(str(value), 0) + 1
        return counts, path + str(value)

    def merge(self, left, right):
        return {k: left[0].get(k, 0) + right[0].get(k, 0) for k in left[0] | right[0]}, left[1] + right[1]

    def finish(self, state):
        return {"counts": state[0], "path": state[1]}


def test_an_aggregate_equals_the_built_in_one_on_a_hot_key(spark):
    rows = spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, F.lit(7)).when(F.col("id") % 5 > 0, F.col("id") % 40).alias("key"),
        F.when(F.col("id") % 11 > 0, F.col("id")).alias("value"), F.lit("x").alias("result"),
    )
    got = aggregate(rows, "key", ["value"], Mean())
    want = rows.groupBy("key").agg(F.struct(F.count("value").alias("n"), F.avg("value").alias("mean")).alias("result"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    # Tasks hand on one state per key, however many rows it has.
    partials = got._jdf.queryExecution().executedPlan().toString()
    assert partials.index("FlatMapGroupsInArrow") < partials.index("Exchange") < partials.index("MapInArrow")


def test_an_aggregate_of_everything_and_of_nothing(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None), (None, 4.0)], "key int, value double")
    assert [tuple(r.result) for r in aggregate(rows, [], ["value"], Mean()).collect()] == [(2, 3.0)]
    assert aggregate(rows.limit(0), "key", ["value"], Mean()).collect() == []


@pytest.mark.parametrize("chunk", [7, 1 << 18])
def test_a_fold_into_a_map_equals_plain_python(spark, chunk):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice("xyz")) for i in range(-50, 300)] + [(None, "a", "z")]
    want, state = [], {}
    for seq, key, value in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        state[key] = (*state.get(key, ()), value)
        want.append((seq, key, value, {v: state[key].count(v) for v in set(state[key])}, "".join(state[key])))
    rng.shuffle(rows)
    got = running(spark.createDataFrame(rows, "seq long, key string, value string"), "key", "seq", ["value"], Seen(), "seen", chunk)
    found = [(r.seq, r.key, r.value, dict(r.seen.counts), r.seen.path) for r in got.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_visit_streaks(spark, sf_dir, duck, odd_dir, duck_odd):
    assert_same(shopping.visit_streaks(spark, sf_dir), duck, shopping.VISIT_STREAKS_SQL)
    assert_same(shopping.visit_streaks(spark, odd_dir), duck_odd, shopping.VISIT_STREAKS_SQL)


def changes(records):
    totals, leader, found = {}, None, []
    for ts in sorted({r[2] for r in records}):
        for team, score, _ in (r for r in records if r[2] == ts):
            totals[team] = totals.get(team, 0) + score
        best = [team for team, total in totals.items() if total == max(totals.values())]
        if leader not in best:
            found.append((ts, min(best, key=str.encode), max(totals.values()), leader))
            leader = found[-1][1]
    return found


@pytest.mark.parametrize("chunk", [5, 1000])
def test_lead_changes_in_a_close_game(spark, chunk):
    rng = random.Random(9)
    records = [(rng.choice(["red", "blue", "", "é"]), rng.randrange(-3, 4), rng.randrange(-40, 120)) for _ in range(400)]
    got = scores.leader_changes(spark.createDataFrame(records, "team string, score int, ts long"), chunk).collect()
    assert sorted(map(tuple, got)) == changes(records) and len(got) > 5


def test_lead_changes_of_the_log(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        records = [tuple(r) for r in scores.valid_records(spark, folder).select("team", "score", "ts").collect()]
        assert sorted(map(tuple, scores.lead_changes(spark, folder).collect())) == changes(records)
