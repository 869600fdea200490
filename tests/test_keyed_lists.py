"""Streams that keep rows in state until their time has come: transcripts, alerts and windows with a function."""

import datetime as dt
import os
import shutil

import pandas as pd
import pytest

from rillet.operators.windows import tumbling_apply
from rillet.plans import edits, feeds
from rillet.sources.tables import SCHEMAS
from rillet.streaming.runner import run_available, start_append
from tests.compare import assert_same


@pytest.fixture()
def in_parts(spark, scratch_dir, sf_dir):
    """A landed table, cut into parts in the order of arrival, of which some are there from the start."""

    def land(name, order, parts, there):
        rows = spark.read.parquet(f"{sf_dir}/{name}.parquet").toPandas().sort_values(order)
        target = f"{scratch_dir}/{name}.parquet"
        os.makedirs(target, exist_ok=True)
        for i in range(parts):
            path = f"{target}/part-{i}.parquet"
            if i < there and not os.path.exists(path):
                part = rows.iloc[len(rows) * i // parts : len(rows) * (i + 1) // parts]
                spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.parquet(f"{scratch_dir}/new-{name}-{i}")
                made = next(f for f in os.listdir(f"{scratch_dir}/new-{name}-{i}") if f.endswith(".parquet"))
                shutil.copy(f"{scratch_dir}/new-{name}-{i}/{made}", path)
        return scratch_dir

    return land


def test_a_transcript_is_the_same_after_a_restart(spark, scratch_dir, duck, in_parts):
    work = f"{scratch_dir}/work"
    run_available(feeds.start_feed_transcript(spark, in_parts("feed_lines", "seq", 3, 2), work, max_files_per_trigger=1))
    early = spark.read.parquet(f"{work}/out").count()
    run_available(feeds.start_feed_transcript(spark, in_parts("feed_lines", "seq", 3, 3), work, ended=True, max_files_per_trigger=1))
    got = spark.read.schema(feeds.TRANSCRIPT).parquet(f"{work}/out")
    assert_same(got, duck, feeds.FEED_TRANSCRIPT_SQL)
    assert 0 < early < got.count()


def test_a_transcript_of_odd_lines(spark, odd_dir, duck_odd):
    assert_same(feeds.feed_transcript(spark, odd_dir), duck_odd, feeds.FEED_TRANSCRIPT_SQL)


def alerts(rows, users=3, within=600, quiet=3600):
    found, recent, last = set(), {}, {}
    for title, ts, edit_id, name in sorted(set(rows), key=lambda r: (r[1], r[2])):
        recent[title] = [e for e in recent.get(title, []) if (ts - e[0]).total_seconds() < within] + [(ts, name)]
        names = {n for _, n in recent[title]}
        if len(names) >= users and (title not in last or (ts - last[title]).total_seconds() >= quiet):
            last[title] = ts
            found.add((title, ts, edit_id, len(names), len(recent[title])))
    return found


def test_page_alerts_in_spite_of_late_and_repeated_edits(spark, scratch_dir, sf_dir, in_parts):
    work = f"{scratch_dir}/work"
    run_available(edits.start_page_edit_alerts(spark, in_parts("edit_events", "edit_id", 3, 1), work, max_files_per_trigger=1))
    run_available(edits.start_page_edit_alerts(spark, in_parts("edit_events", "edit_id", 3, 3), work, ended=True, max_files_per_trigger=1))
    rows = spark.read.parquet(f"{sf_dir}/edit_events.parquet").select("title", "ts", "edit_id", "user_name").collect()
    want = alerts([tuple(r) for r in rows])
    assert {tuple(r) for r in spark.read.parquet(f"{work}/out").collect()} == want and len(want) > 3


def test_a_function_per_window_gives_the_batch_result_on_a_stream(spark, scratch_dir):
    at = lambda minute: dt.datetime(2026, 3, 5, 9, minute)
    rows = [(at(0), "a", None), (at(1), "a", 5), (at(2), "b", 7), (at(6), "a", 1), (at(50), "b", 2)]
    path, schema = f"{scratch_dir}/in", "ts timestamp, k string, v long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)

    def widest(pdf):
        return pd.DataFrame({"k": pdf.k[:1], "n": len(pdf), "most": pdf.v.max(), "until": pdf.window_end[:1]})

    apply = lambda df: tumbling_apply(df, ["k"], "ts", "5 minutes", widest, "k string, n long, most double, until timestamp")
    run_available(start_append(apply(spark.readStream.schema(schema).parquet(path).withWatermark("ts", "0 seconds")),
                               f"{scratch_dir}/out", f"{scratch_dir}/ck", stateful=True))
    got = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == {tuple(r) for r in apply(spark.read.parquet(path)).collect() if r.until < at(50)} and len(got) == 3
