"""What shoppers do next: carts left behind, the items viewed after an item, and late views.

All jobs read the shop's behaviour records (``ts`` in epoch seconds).  Orderings within a
user or along the arrival of records are cut into stretches of time, so that neither a
very active user nor the whole log is ordered by one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.accumulate import Accumulator, aggregate
from rillet.operators.windows import top_n_per_window
from rillet.plans.trending import PANE_SECONDS, WINDOW_PANES, page_views
from rillet.sources.tables import read_table


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in a user's cart that the user has not bought at or after the last time they went in."""
    log = read_table(spark, data_dir, "behavior_log").where(F.col("behavior").isin("cart", "buy"))
    last = lambda behavior: F.max(F.when(F.col("behavior") == behavior, F.col("ts")))
    items = log.groupBy("user_id", "item_id").agg(last("cart").alias("carted"), last("buy").alias("bought"))
    left = items.where(F.col("carted") > F.coalesce("bought", F.col("carted") - 1))
    return left.select("user_id", "item_id", F.timestamp_seconds("carted").alias("carted_at"))


def view_steps(views: DataFrame, gap_seconds: int = 1800, stretch_seconds: int = 21_600) -> DataFrame:
    """(item_id, next_item_id) for each two neighbouring views of a user, of different items, under ``gap_seconds`` apart.

    A user's views are ordered by time, then item, within stretches of ``stretch_seconds``.
    Each stretch also sees the first ``gap_seconds`` of the next one, where its last view
    may go on to.
    """
    views = views.select("user_id", "item_id", "ts", F.floor(F.col("ts") / stretch_seconds).alias("stretch"))
    early = F.col("ts") - F.col("stretch") * stretch_seconds < gap_seconds
    borrowed = views.where(early).withColumn("stretch", F.col("stretch") - 1).withColumn("own", F.lit(False))
    order = Window.partitionBy("user_id", "stretch").orderBy("ts", "item_id")
    rows = views.withColumn("own", F.lit(True)).unionByName(borrowed).select(
        "own", "item_id", "ts", F.lead("item_id").over(order).alias("next_item_id"), F.lead("ts").over(order).alias("next_ts")
    )
    steps = rows.where(F.col("own") & (F.col("next_item_id") != F.col("item_id")) & (F.col("next_ts") - F.col("ts") < gap_seconds))
    return steps.select("item_id", "next_item_id")


def next_item_views(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """For every item, the three items that shoppers most often view next (ties by item)."""
    steps = view_steps(page_views(read_table(spark, data_dir, "behavior_log")))
    counts = steps.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("steps"))
    ranked = top_n_per_window(counts, "item_id", [F.desc("steps"), F.asc("next_item_id")], top_n)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "next_item_id", "steps")


def latest_seen_before(arrivals: DataFrame, stretch_ms: int = 10_000) -> DataFrame:
    """Page views per arrival moment and five-minute pane, with ``seen``: the latest ``ts`` that arrived earlier.

    The largest ``ts`` of every stretch of arrivals is carried to the later ones; inside a
    stretch only its own moments, at most ``stretch_ms`` of them, are ordered.
    """
    moments = arrivals.groupBy("arrived_ms", F.floor(F.col("ts") / PANE_SECONDS).alias("pane")).agg(
        F.max("ts").alias("latest"), F.count_if(F.col("behavior") == "pv").alias("views")
    ).withColumn("stretch", F.floor(F.col("arrived_ms") / stretch_ms))
    stretches = arrivals.groupBy(F.floor(F.col("arrived_ms") / stretch_ms).alias("stretch")).agg(F.max("ts").alias("latest"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select("stretch", F.max("latest").over(earlier).alias("carried"))
    inside = Window.partitionBy("stretch").orderBy("arrived_ms").rangeBetween(Window.unboundedPreceding, -1)
    rows = moments.withColumn("inside", F.max("latest").over(inside)).join(carried, "stretch")
    return rows.select("pane", "views", F.greatest("inside", "carried").alias("seen"))


def hot_items_late_report(spark: SparkSession, data_dir: str, lateness: int = 0) -> DataFrame:
    """Per window of the trending ranking: page views kept, those dropped as late, and the lateness that drops none.

    A stream drops a view from a window when an earlier arrival has already moved event
    time ``lateness`` seconds past the window's end.
    """
    views = latest_seen_before(read_table(spark, data_dir, "behavior_arrivals")).where("views > 0")
    end = F.explode(F.transform(F.sequence(F.lit(1), F.lit(WINDOW_PANES)), lambda k: (F.col("pane") + k) * PANE_SECONDS))
    rows = views.select(end.alias("end"), "views", "seen")
    late = F.coalesce(F.col("seen") >= F.col("end") + lateness, F.lit(False))
    total = lambda which: F.sum(F.when(which, F.col("views")).otherwise(0))
    report = rows.groupBy("end").agg(total(~late).alias("kept"), total(late).alias("dropped"), F.max("seen").alias("seen"))
    needed = F.greatest(F.coalesce(F.col("seen") - F.col("end") + 1, F.lit(0)), F.lit(0)).cast("bigint")
    return report.select(F.timestamp_seconds("end").alias("window_end"), "kept", "dropped", needed.alias("lateness_needed"))


class ActiveDays(Accumulator):
    """The days on which something happened, and their longest run without a gap (the earliest of equally long ones)."""

    result = "struct<days: int, streak: int, since: date>"

    def start(self) -> set:
        return set()

    def add(self, state: set, day: date) -> set:
        state.add(day.toordinal())
        return state

    def merge(self, left: set, right: set) -> set:
        return left | right

    def finish(self, state: set) -> dict:
        longest, since, length = 0, None, 0
        for day in sorted(state):
            length = length + 1 if day - 1 in state else 1
            if length > longest:
                longest, since = length, day - length + 1
        return {"days": len(state), "streak": longest, "since": date.fromordinal(since)}


def visit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the number of days (UTC) with any activity and the longest run of days in a row."""
    visits = read_table(spark, data_dir, "behavior_log").select("user_id", _day(F.col("ts")).alias("day"))
    # Most rows repeat a day, and dropping them costs less than a call of Python for each.
    return aggregate(visits.distinct(), "user_id", ["day"], ActiveDays(), "found").select("user_id", "found.*")


def _day(seconds: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who first came on a day (UTC) are active again one, two and more days later."""
    days = read_table(spark, data_dir, "behavior_log").select("user_id", _day(F.col("ts")).alias("day")).distinct()
    firsts = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    active = days.join(firsts, "user_id").groupBy("first_day", F.date_diff("day", "first_day").alias("day_no"))
    active = active.agg(F.count(F.lit(1)).alias("users"))
    # Everybody is active on their first day.
    share = F.col("users") / F.max("users").over(Window.partitionBy("first_day"))
    return active.select("first_day", "day_no", "users", share.alias("share"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day (UTC) of a shopper's first view of an item: views, and how many led into the cart and then to a purchase."""
    log = read_table(spark, data_dir, "behavior_log").where(F.col("behavior").isin("pv", "cart", "buy"))
    when = lambda behavior, how: how(F.when(F.col("behavior") == behavior, F.col("ts")))
    pairs = log.groupBy("user_id", "item_id").agg(when("pv", F.min).alias("viewed"), when("buy", F.max).alias("bought"))
    pairs = pairs.where("viewed IS NOT NULL")
    carts = log.where("behavior = 'cart'").select("user_id", "item_id", "ts").join(pairs, ["user_id", "item_id"]).where("ts >= viewed")
    carts = carts.groupBy("user_id", "item_id").agg(F.min("ts").alias("carted"))
    steps = pairs.join(carts, ["user_id", "item_id"], "left")
    return steps.groupBy(_day(F.col("viewed")).alias("day")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count("carted").alias("carted"), F.count_if(F.col("bought") >= F.col("carted")).alias("bought")
    )


# DuckDB statements that state the same results, used by the tests.
RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM behavior_log),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS users FROM d JOIN f USING (user_id) GROUP BY 1, 2)
SELECT first_day, day_no, users, users / (SELECT count(*) FROM f WHERE f.first_day = c.first_day)::DOUBLE AS share FROM c
"""

PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min(ts) AS viewed FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2),
c AS (SELECT v.*, (SELECT min(ts) FROM behavior_log b WHERE b.behavior = 'cart' AND b.user_id = v.user_id AND b.item_id = v.item_id AND b.ts >= v.viewed) AS carted FROM v),
s AS (SELECT c.*, EXISTS (SELECT 1 FROM behavior_log b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.carted) AS bought FROM c)
SELECT CAST(make_timestamp(viewed * 1000000) AS DATE) AS day, count(*) AS viewed, count(carted) AS carted, count(*) FILTER (bought) AS bought
FROM s GROUP BY 1
"""

VISIT_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM behavior_log),
g AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM d),
runs AS (SELECT user_id, count(*) AS streak, min(day) AS since FROM g GROUP BY user_id, run)
SELECT user_id, CAST(sum(streak) AS INTEGER) AS days, CAST(max(streak) AS INTEGER) AS streak, arg_max(since, (streak, -epoch(since))) AS since
FROM runs GROUP BY user_id
"""

ABANDONED_CARTS_SQL = """
WITH carts AS (SELECT user_id, item_id, max(ts) AS ts FROM behavior_log WHERE behavior = 'cart' GROUP BY 1, 2)
SELECT user_id, item_id, make_timestamp(ts * 1000000) AS carted_at FROM carts c
WHERE NOT EXISTS (SELECT 1 FROM behavior_log b
                  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.ts)
"""

NEXT_ITEM_VIEWS_SQL = """
WITH views AS (
  SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
  FROM behavior_log WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_id)),
counts AS (SELECT item_id, next_item_id, count(*) AS steps FROM views
           WHERE item_id <> next_item_id AND next_ts - ts < 1800 GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS rk FROM counts)
SELECT item_id, CAST(rk AS INTEGER) AS rank, next_item_id, steps FROM ranked WHERE rk <= 3
"""

HOT_ITEMS_LATE_REPORT_SQL = """
WITH a AS (SELECT behavior, ts, max(ts) OVER (ORDER BY arrived_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM behavior_arrivals),
v AS (SELECT (CAST(floor(ts / 300.0) AS BIGINT) + k) * 300 AS we, seen FROM a, range(1, 13) t(k) WHERE behavior = 'pv')
SELECT make_timestamp(we * 1000000) AS window_end, count(*) FILTER (seen IS NULL OR seen < we) AS kept,
       count(*) FILTER (seen >= we) AS dropped, greatest(coalesce(max(seen) - we + 1, 0), 0) AS lateness_needed
FROM v GROUP BY we
"""
