import pytest

from rillet.plans import edits, scores, shopping, supply
from tests.compare import assert_same

JOBS = [
    (shopping.abandoned_carts, shopping.ABANDONED_CARTS_SQL),
    (shopping.next_item_views, shopping.NEXT_ITEM_VIEWS_SQL),
    (shopping.hot_items_late_report, shopping.HOT_ITEMS_LATE_REPORT_SQL),
    (edits.edit_reverts, edits.EDIT_REVERTS_SQL),
    (supply.supply_profit, supply.SUPPLY_PROFIT_SQL),
    (scores.suspicious_players, scores.SUSPICIOUS_PLAYERS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_steps_cross_stretches_and_end_at_the_gap(spark):
    views = spark.createDataFrame(
        [(1, 10, 21_500), (1, 11, 21_700), (1, 12, 23_500), (1, 13, 25_299), (2, 10, 0), (2, 10, 5), (2, 9, 5)],
        "user_id long, item_id long, ts long",
    )
    steps = sorted(map(tuple, shopping.view_steps(views).collect()))
    assert steps == [(9, 10), (10, 9), (10, 11), (12, 13)]


def test_late_report_of_a_few_arrivals(spark, scratch_dir):
    rows = [
        (1, 1, "pv", 100, 1_000), (1, 1, "cart", 301, 50_000),
        (1, 1, "pv", 200, 50_000), (1, 1, "pv", 299, 50_001), (1, 1, "pv", 299, 90_000),
    ]
    columns = "user_id long, item_id long, behavior string, ts long, arrived_ms long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/behavior_arrivals.parquet")
    report = lambda late: {int(r.window_end.timestamp()): tuple(r)[1:] for r in shopping.hot_items_late_report(spark, scratch_dir, late).collect()}
    assert report(0)[300] == (2, 2, 2) and report(0)[600] == (4, 0, 0)
    assert report(1)[300] == (2, 2, 2) and report(2)[300] == (4, 0, 2)


def test_players_at_the_exact_bound_are_not_flagged(spark):
    totals = [(0, "a", 5), (0, "b", 1), (0, "c", 0), (1, "a", 51), (1, "b", 0), (1, "c", 9), (2, "a", 3), (2, "b", -3)]
    hours = spark.createDataFrame(totals, "hour long, user string, total long")
    flagged = scores.far_above_average(hours).collect()
    assert [tuple(r) for r in flagged] == [(1, "a", 51, 20.0)]


def test_returning_users_and_purchases(spark, sf_dir, duck, odd_dir, duck_odd):
    for folder, con in ((sf_dir, duck), (odd_dir, duck_odd)):
        assert_same(shopping.retention_cohorts(spark, folder), con, shopping.RETENTION_COHORTS_SQL)
        assert_same(shopping.purchase_funnel(spark, folder), con, shopping.PURCHASE_FUNNEL_SQL)
