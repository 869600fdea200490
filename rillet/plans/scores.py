"""Game score logs: tolerant parsing, totals, malformed-line accounting.

Lines are ``user,team,score,timestamp_ms[,readable_time...]``.  A malformed
line is not dropped: it becomes the sentinel record ``("bad", "bad", 1, 0)``
so totals still account for it, and ``is_bad`` marks it (a real user named
``bad`` keeps ``is_bad`` false).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.parsing import parse_game_log as parse_line
from rillet.operators.accumulate import Accumulator, running
from rillet.operators.aggregates import group_sum
from rillet.operators.windows import top_n_per_window
from rillet.sinks.text import write_tuples
from rillet.session import run_dir
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.runner import read_latest, run_available, start_changelog

# First and last millisecond of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(user, team, score, ts, is_bad)`` for every line, malformed ones as the sentinel."""
    return lines.select(parse_line(F.col(value)).alias("r")).select("r.*")


def parse_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of ``score_lines``, one per line."""
    return parse_lines(read_table(spark, data_dir, "score_lines"))


def totals(parsed: DataFrame, key: str) -> DataFrame:
    """64-bit total score per ``key`` (``user`` or ``team``); malformed lines add 1 to ``bad``."""
    return group_sum(parsed, key, "score", out="total")


def user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per user, malformed lines under ``bad``."""
    return totals(parse_game_log(spark, data_dir), "user")


def team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per team, malformed lines under ``bad``."""
    return totals(parse_game_log(spark, data_dir), "team")


def run_score_totals(spark: SparkSession, lines_path: str, out_path: str, key: str = "user", overwrite: bool = False) -> None:
    """Read a game log from text files and write ``(key,total)`` lines."""
    write_tuples(totals(parse_lines(spark.read.text(lines_path)), key), out_path, overwrite=overwrite)


USER_TOTALS_SCHEMA = T.StructType([T.StructField("user", T.StringType()), T.StructField("total", T.LongType())])


def user_score_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user totals kept current while game log lines arrive; returns the current state.

    Totals are kept in the state store (one partial sum per user) and every
    change is written once per micro-batch, so a restart from ``work`` neither
    loses nor double-counts lines.
    """
    base = work or run_dir(spark, "user-score-stream")
    parsed = parse_lines(stream_table(spark, data_dir, "score_lines", max_files_per_trigger))
    run_available(start_changelog(totals(parsed, "user"), base + "/out", base + "/checkpoint"))
    return read_latest(spark, base + "/out", USER_TOTALS_SCHEMA, ["user"])


def bad_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``("bad", n)``: the number of malformed lines; no row when there are none."""
    bad = parse_game_log(spark, data_dir).where(F.col("is_bad"))
    return bad.groupBy(F.lit("bad").alias("key")).agg(F.count(F.lit(1)).alias("n"))


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed lines, exactly as read."""
    lines = read_table(spark, data_dir, "score_lines")
    return lines.where(parse_line(F.col("value"))["is_bad"]).select(F.col("value").alias("line"))


def run_bad_record_quarantine(spark: SparkSession, data_dir: str, out_path: str, overwrite: bool = False) -> None:
    """Write the malformed lines, unchanged, to a quarantine folder."""
    bad_record_quarantine(spark, data_dir).write.mode("overwrite" if overwrite else "errorifexists").text(out_path)


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed game-log records without the malformed lines."""
    return parse_game_log(spark, data_dir).where(~F.col("is_bad"))


def team_score_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per team and tumbling hour of game time, valid lines only.

    A time before year 1 or after year 9999, which no timestamp holds, counts to the first
    or last hour of that range.
    """
    ms = F.least(F.greatest(F.col("ts"), F.lit(FIRST_MS)), F.lit(LAST_MS))
    start = F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))
    g = valid_records(spark, data_dir).groupBy(start.alias("window_start"), "team")
    return g.agg(F.sum(F.col("score").cast("bigint")).alias("total"))


PLAYER_HOURS_SCHEMA = T.StructType([
    T.StructField("hour", T.LongType()), T.StructField("user", T.StringType()), T.StructField("total", T.LongType())])


def far_above_average(totals: DataFrame, factor: float = 2.5) -> DataFrame:
    """``(hour, user, total, mean)`` where a player's total is over ``factor`` times the hour's average.

    Both sides are multiplied by the number of players and compared as decimals.  An
    average of 0 or less flags nobody.
    """
    hours = totals.groupBy("hour").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("all"), F.count(F.lit(1)).alias("players"))
    above = F.col("total").cast("decimal(20,0)") * F.col("players").cast("decimal(12,0)") > F.col("all") * F.lit(Decimal(str(factor)))
    flagged = totals.join(hours, "hour").where((F.col("all") > 0) & above)
    return flagged.select("hour", "user", "total", (F.col("all").cast("double") / F.col("players")).alias("mean"))


def suspicious_players(spark: SparkSession, data_dir: str, factor: float = 2.5, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Players who score far above an hour's average, from the game log read as a stream.

    ``hour`` counts whole hours since the epoch.  Totals per player and hour are kept
    current however late lines arrive, and a restart from ``work`` continues them.
    """
    base = work or run_dir(spark, "suspicious-players")
    parsed = parse_lines(stream_table(spark, data_dir, "score_lines", max_files_per_trigger)).where(~F.col("is_bad"))
    hour = F.expr("ts div 3600000 - CASE WHEN ts % 3600000 < 0 THEN 1 ELSE 0 END")
    player_hours = parsed.groupBy(hour.alias("hour"), "user").agg(F.sum(F.col("score").cast("bigint")).alias("total"))
    run_available(start_changelog(player_hours, base + "/out", base + "/checkpoint"))
    return far_above_average(read_latest(spark, base + "/out", PLAYER_HOURS_SCHEMA, ["hour", "user"]), factor)


def score_leaderboard(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top 10 users of every team by total score, ties by user (code point order)."""
    per_user = valid_records(spark, data_dir).groupBy("team", "user").agg(F.sum(F.col("score").cast("bigint")).alias("total"))
    ranked = top_n_per_window(per_user, "team", [F.desc("total"), F.asc("user")], top_n)
    return ranked.select("team", F.col("rank").cast("int").alias("rank"), "user", "total")


class Standing(Accumulator):
    """Total score per team; the result names the teams that share the highest one."""

    result = "struct<total: long, teams: array<string>>"

    def start(self) -> dict:
        return {}

    def add(self, state: dict, scores: list[dict]) -> dict:
        for score in scores:
            state[score["team"]] = state.get(score["team"], 0) + score["total"]
        return state

    def merge(self, left: dict, right: dict) -> dict:
        return {team: left.get(team, 0) + right.get(team, 0) for team in left | right}

    def finish(self, state: dict) -> dict:
        best = max(state.values())
        return {"total": best, "teams": sorted((t for t, total in state.items() if total == best), key=str.encode)}


class Leader(Accumulator):
    """Who leads, and who led one step before, when a leader who is still among the best stays.

    The leader after some steps depends on the one before them.  So the state is a function:
    a team's successor if it leads before, and another one for all other teams.  Functions of
    neighbouring steps can be merged without knowing who led first.
    """

    result = "struct<leader: string, before: string>"

    def start(self) -> tuple:
        return None, None

    def add(self, state: tuple, teams: list[str]) -> tuple:
        return self.merge(state, (None, ({team: team for team in teams}, teams[0])))

    def merge(self, left: tuple, right: tuple) -> tuple:
        return self._after(left[1], right[0]) if right[1] else left[0], self._after(left[1], right[1])

    @staticmethod
    def _after(first: tuple | None, then: tuple | None) -> tuple | None:
        if first is None or then is None:
            return then or first
        follow = lambda team: then[0].get(team, then[1])
        return {team: follow(successor) for team, successor in first[0].items()}, follow(first[1])

    def finish(self, state: tuple) -> dict:
        before, now = state
        return {"leader": now[1], "before": before and before[1]}


def leader_changes(records: DataFrame, chunk: int = 3_600_000) -> DataFrame:
    """``(ts, team, total, overtaken)`` for every ``ts`` of ``records`` (team, score, ts) at which another team takes the lead.

    All records of one ``ts`` count at once.  Of several teams with the highest total the present leader stays, or
    else the first by name leads.  Time is cut into pieces of ``chunk`` milliseconds, worked on side by side.
    """
    steps = records.groupBy("ts", "team").agg(F.sum(F.col("score").cast("long")).alias("total"))
    steps = steps.groupBy("ts").agg(F.collect_list(F.struct("team", "total")).alias("scores"))
    standings = running(steps, [], "ts", ["scores"], Standing(), "best", chunk).select("ts", "best.*")
    led = running(standings, [], "ts", ["teams"], Leader(), "led", chunk)
    changed = led.where(~F.col("led.leader").eqNullSafe(F.col("led.before")))
    return changed.select("ts", F.col("led.leader").alias("team"), "total", F.col("led.before").alias("overtaken"))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moment of the game at which another team takes the lead in total score."""
    return leader_changes(valid_records(spark, data_dir))


# DuckDB statements that state the same results, used by the tests.
PARSED_SQL = r"""
WITH p AS (
  SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM score_lines),
f AS (
  SELECT value, parts,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS score_t,
         regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_t
  FROM p),
v AS (
  SELECT *, coalesce(len(parts) >= 4
         AND regexp_full_match(score_t, '[+-]?[0-9]+') AND try_cast(score_t AS INTEGER) IS NOT NULL
         AND regexp_full_match(ts_t, '[+-]?[0-9]+') AND try_cast(ts_t AS BIGINT) IS NOT NULL, false) AS ok
  FROM f)
SELECT CASE WHEN ok THEN regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE 'bad' END AS "user",
       CASE WHEN ok THEN regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE 'bad' END AS team,
       CASE WHEN ok THEN CAST(score_t AS INTEGER) ELSE 1 END AS score,
       CASE WHEN ok THEN CAST(ts_t AS BIGINT) ELSE CAST(0 AS BIGINT) END AS ts,
       NOT ok AS is_bad,
       value
FROM v
"""

PARSE_GAME_LOG_SQL = f'SELECT "user", team, score, ts, is_bad FROM ({PARSED_SQL})'

USER_SCORE_SQL = f'SELECT "user", CAST(sum(score) AS BIGINT) AS total FROM ({PARSED_SQL}) GROUP BY "user"'

TEAM_SCORE_SQL = f"SELECT team, CAST(sum(score) AS BIGINT) AS total FROM ({PARSED_SQL}) GROUP BY team"

BAD_RECORD_COUNT_SQL = f"SELECT 'bad' AS key, count(*) AS n FROM ({PARSED_SQL}) WHERE is_bad GROUP BY 1"

BAD_RECORD_QUARANTINE_SQL = f"SELECT value AS line FROM ({PARSED_SQL}) WHERE is_bad"

TEAM_SCORE_HOURLY_SQL = f"""
SELECT make_timestamp((ts - (ts % 3600000 + 3600000) % 3600000) * 1000) AS window_start, team,
       CAST(sum(score) AS BIGINT) AS total
FROM ({PARSED_SQL}) WHERE NOT is_bad GROUP BY 1, 2
"""

SCORE_LEADERBOARD_SQL = f"""
WITH t AS (SELECT team, "user", CAST(sum(score) AS BIGINT) AS total FROM ({PARSED_SQL}) WHERE NOT is_bad GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY total DESC, "user") AS rk FROM t)
SELECT team, CAST(rk AS INTEGER) AS rank, "user", total FROM r WHERE rk <= 10
"""

SUSPICIOUS_PLAYERS_SQL = f"""
WITH t AS (SELECT CAST(floor(ts / 3600000.0) AS BIGINT) AS hour, "user", CAST(sum(score) AS BIGINT) AS total
           FROM ({PARSED_SQL}) WHERE NOT is_bad GROUP BY 1, 2),
m AS (SELECT hour, sum(total) AS every, count(*) AS players FROM t GROUP BY 1)
SELECT hour, "user", total, CAST(every AS DOUBLE) / players AS mean
FROM t JOIN m USING (hour) WHERE every > 0 AND 2 * players * total > 5 * every
"""
