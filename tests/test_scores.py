import os

from rillet.plans import scores
from tests.compare import assert_same


def _lines(spark, rows, scratch_dir):
    path = os.path.join(scratch_dir, "score_lines.parquet")
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.parquet(path)
    return scratch_dir


# Made-up game log lines covering each way a line can be malformed.
SAMPLE = [
    "u1,red,10,1000,x",
    " u1 ,\tred , 5 , 2000",
    "u2,blue,-3,3000,x,y",
    "u3,blue,7.0,4000",
    "u4,blue,2",
    "",
    "u5,red,2147483648,5000",
    "bad,green,4,6000",
    "u6,red,+2,7000,,",
    "u7,red,3,,",
]


def test_sample_parse_and_totals(spark, scratch_dir):
    d = _lines(spark, SAMPLE, scratch_dir)
    parsed = scores.parse_game_log(spark, d).collect()
    assert [r.is_bad for r in parsed] == [False, False, False, True, True, True, True, False, False, True]
    assert (parsed[1].user, parsed[1].team, parsed[1].score) == ("u1", "red", 5)
    assert parsed[8].score == 2
    users = {r.user: r.total for r in scores.user_score(spark, d).collect()}
    assert users == {"u1": 15, "u2": -3, "bad": 9, "u6": 2}
    teams = {r.team: r.total for r in scores.team_score(spark, d).collect()}
    assert teams == {"red": 17, "blue": -3, "bad": 5, "green": 4}
    assert [tuple(r) for r in scores.bad_record_count(spark, d).collect()] == [("bad", 5)]
    assert sorted(r.line for r in scores.bad_record_quarantine(spark, d).collect()) == sorted(
        ["u3,blue,7.0,4000", "u4,blue,2", "", "u5,red,2147483648,5000", "u7,red,3,,"])


def test_no_malformed_line_gives_no_row(spark, scratch_dir):
    d = _lines(spark, ["u1,red,10,1000"], scratch_dir)
    assert scores.bad_record_count(spark, d).count() == 0


def test_parse_matches_sql(spark, sf_dir, duck):
    assert_same(scores.parse_game_log(spark, sf_dir), duck, scores.PARSE_GAME_LOG_SQL)


def test_user_and_team_scores_match_sql(spark, sf_dir, duck):
    assert_same(scores.user_score(spark, sf_dir), duck, scores.USER_SCORE_SQL)
    assert_same(scores.team_score(spark, sf_dir), duck, scores.TEAM_SCORE_SQL)


def test_bad_records_match_sql(spark, sf_dir, duck):
    assert_same(scores.bad_record_count(spark, sf_dir), duck, scores.BAD_RECORD_COUNT_SQL)
    assert_same(scores.bad_record_quarantine(spark, sf_dir), duck, scores.BAD_RECORD_QUARANTINE_SQL)


def test_hourly_and_leaderboard_match_sql(spark, sf_dir, duck):
    assert_same(scores.team_score_hourly(spark, sf_dir), duck, scores.TEAM_SCORE_HOURLY_SQL)
    assert_same(scores.score_leaderboard(spark, sf_dir), duck, scores.SCORE_LEADERBOARD_SQL)


def test_score_jobs_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(scores.parse_game_log(spark, odd_dir), duck_odd, scores.PARSE_GAME_LOG_SQL)
    assert_same(scores.user_score(spark, odd_dir), duck_odd, scores.USER_SCORE_SQL)


def test_totals_written_as_tuples(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log")
    spark.createDataFrame([(r,) for r in SAMPLE], "value string").coalesce(1).write.text(src)
    out = os.path.join(scratch_dir, "totals")
    scores.run_score_totals(spark, src, out, key="user")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(bad,9)", "(u1,15)", "(u2,-3)", "(u6,2)"]


def test_user_score_stream_matches_sql(spark, sf_dir, duck):
    assert_same(scores.user_score_stream(spark, sf_dir), duck, scores.USER_SCORE_SQL)


def test_hours_beyond_all_timestamps_join_the_last_one_held(spark, scratch_dir):
    # Made-up lines with the smallest and two of the largest 64-bit times.
    lines = [f"u,red,{n},{t},x" for n, t in ((1, -(2**63)), (2, 2**63 - 1), (4, 2**62), (8, 3_600_000))]
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(f"{scratch_dir}/score_lines.parquet")
    got = scores.team_score_hourly(spark, scratch_dir).selectExpr("year(window_start) AS y", "total").orderBy("y").collect()
    assert [tuple(r) for r in got] == [(1, 1), (1970, 8), (9999, 6)]
