"""Small, hand-built cases for the individual operators."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators import aggregates, joins, layout, transforms, windows
from rillet.sinks.text import preview, render_record, write_text_stream
from rillet.sources import delimited, from_rows, read_text_stream, sequence
from rillet.sources.tables import SCHEMAS
from rillet.streaming.runner import run_available, start_append
from rillet.streaming.state import buffer_until


def test_project_map_filter_flat_map(spark):
    df = from_rows(spark, [(1, "a", "b"), (2, "c", "d")], "x int, y string, z string", with_seq=False)
    assert [tuple(r) for r in transforms.project(df, 0, 1).collect()] == [(1, "a"), (2, "c")]
    one = from_rows(spark, [(6, 2.75, "kettle")], "a int, b double, c string", with_seq=False)
    assert [tuple(r) for r in transforms.project(one, 2, 0).collect()] == [("kettle", 6)]
    nums = from_rows(spark, [12, 40, 7, 40, 33], "value int")
    assert [r.value for r in transforms.filter_rows(nums, F.col("value") != 40).orderBy("seq").collect()] == [12, 7, 33]
    doubled = transforms.map_rows(from_rows(spark, [1], "value int"), value=F.col("value") * 2)
    assert doubled.first().value == 2
    lines = from_rows(spark, ["rain over the harbour", "the boats wait", "rain again"], "value string")
    toks = transforms.flat_map(lines, F.split("value", " "), position="pos", keep=["seq"]).toPandas()
    assert len(toks) == 9 and (toks.token == "rain").sum() == 2 and (toks.token == "the").sum() == 2


def test_sequence_and_rows(spark):
    assert [r.value for r in sequence(spark, 0, 5).collect()] == [0, 1, 2, 3, 4, 5]
    rows = from_rows(spark, [("x",), ("y",)], "v string").collect()
    assert [(r.seq, r.v) for r in rows] == [(1, "x"), (2, "y")]


def test_filter_date_range_excludes_bounds(spark):
    days = ["1995-01-01", "1995-01-02", "1996-12-30", "1996-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    kept = transforms.filter_date_range(df, "d", "1995-01-01", "1996-12-31").collect()
    assert [str(r.d) for r in kept] == ["1995-01-02", "1996-12-30"]


def test_union_and_connect(spark):
    one = from_rows(spark, [31], "value int", with_seq=False)
    assert [r.value for r in transforms.union_all(one, one, one).collect()] == [31, 31, 31]
    texts = from_rows(spark, ["oak", "elm", "ash"], "value string", with_seq=False)
    ints = from_rows(spark, [70, 80], "value int", with_seq=False)
    merged = transforms.connect_map(texts, ints, lambda t: t.select(F.lit(False).alias("flag")),
                                    lambda n: n.select(F.lit(True).alias("flag"))).collect()
    assert sorted(r.flag for r in merged) == [False] * 3 + [True] * 2


def test_routes_select_both(spark):
    nums = from_rows(spark, list(range(1, 9)), "value int")
    tagged = transforms.tag_routes(nums, {"even": F.col("value") % 2 == 0, "odd": F.col("value") % 2 == 1})
    assert sorted(r.value for r in transforms.select_routes(tagged, "odd").collect()) == [1, 3, 5, 7]
    assert transforms.select_routes(tagged, "even", "odd").count() == 8


def test_running_sum_and_reduce(spark):
    vals = [4, 10, -2, 6, 0, 25, 7]
    df = from_rows(spark, [(0, v) for v in vals], "key int, value int")
    got = aggregates.running_sum(df, "key", "seq", "value", chunk=3).orderBy("seq").collect()
    assert [r.total for r in got] == [4, 14, 12, 18, 18, 43, 50]
    kv = from_rows(spark, [(8, 50), (9, 20), (8, 35)], "key int, value int")
    assert [tuple(r)[1:] for r in aggregates.running_reduce(kv, "key", "seq", "value", how="latest", out="v").orderBy("seq").collect()] \
        == [(8, 50, 50), (9, 20, 20), (8, 35, 35)]


def test_folds_on_one_key_and_keyed(spark):
    df = from_rows(spark, [(0, v) for v in [30, 8, 8, 41]], "key int, value int")
    got = aggregates.running_fold(df, "key", "seq", F.col("value")).orderBy("seq").collect()
    assert [r.folded for r in got] == ["start-30", "start-30-8", "start-30-8-8", "start-30-8-8-41"]
    kv = from_rows(spark, [(8, "tin"), (9, "zinc"), (8, "lead")], "key int, value string")
    got = aggregates.running_fold(kv, "key", "seq", F.col("value"), sep="---").orderBy("seq").collect()
    assert [r.folded for r in got] == ["start---tin", "start---zinc", "start---tin---lead"]


def test_global_reduce_identity_and_none(spark):
    empty = spark.createDataFrame([], "age int")
    assert aggregates.global_reduce(empty, "age").first().total == 0
    assert aggregates.global_reduce(empty, "age", identity=None).first().total is None


def _timed(spark, rows):
    t0 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(t0 + dt.timedelta(seconds=s), u, v) for s, u, v in rows], "ts timestamp, user string, v int")


def test_tumbling_fold_and_apply(spark):
    # Made-up edits: (1,u,10), (2,u,-4), (3,v,7), (5,u,1) in seconds.
    edits = _timed(spark, [(1, "u", 10), (2, "u", -4), (3, "v", 7), (5, "u", 1)])
    got = windows.tumbling_agg(edits, ["user"], "ts", "5 seconds", F.sum("v").alias("bytes")).collect()
    assert sorted((int(r.window_start.timestamp()), r.user, r.bytes) for r in got) == [(0, "u", 6), (0, "v", 7), (5, "u", 1)]

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"user": [pdf.user.iloc[0]], "bytes": [int(pdf.v.sum())]})
    applied = windows.tumbling_apply(edits, ["user"], "ts", "5 seconds", total, "user string, bytes long").collect()
    assert sorted((r.user, r.bytes) for r in applied) == [("u", 1), ("u", 6), ("v", 7)]


def test_tumbling_all_last_word(spark):
    t0 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t0 + dt.timedelta(seconds=1), "a"), (2, t0 + dt.timedelta(seconds=2), "a"), (3, t0 + dt.timedelta(seconds=4), "a"),
            (4, t0 + dt.timedelta(seconds=6), "b"), (5, t0 + dt.timedelta(seconds=7), "c")]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, word string")
    got = windows.tumbling_all(df, "ts", "5 seconds", "word", ["seq"]).orderBy("window_start").collect()
    assert [(r.last_value, r.n) for r in got] == [("a", 3), ("c", 2)]


def test_layout_invariants(spark):
    # Made up: 16 words, more than half of them the same.
    line = "salt salt salt salt salt salt salt salt salt rice rice rice tea j oil egg"
    toks = spark.createDataFrame([(w,) for _ in range(50) for w in line.split()], "word string")
    by_rule = layout.partition_by_rule(toks, 2, F.when(F.col("word") == "j", 1).otherwise(0), file_no="p").toPandas()
    assert (by_rule.p == 1).sum() == 50 and (by_rule.p == 0).sum() == 750
    ranged = layout.partition_by_range(toks, 2, "word", file_no="p").toPandas()
    assert ranged.groupby("word").p.nunique().max() == 1
    hashed = layout.partition_by_hash(toks, 3, "word", file_no="p").toPandas()
    assert hashed.groupby("word").p.nunique().max() == 1 and len(hashed) == 800
    spread = layout.rebalance(toks, 4, file_no="p").toPandas()
    assert spread.groupby("p").size().max() - spread.groupby("p").size().min() <= 1
    assert layout.output_files(toks, 1).rdd.getNumPartitions() == 1


def test_equi_and_multi_join(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "k int, a string")
    b = spark.createDataFrame([(1, "p"), (1, "q"), (None, "r")], "k2 int, b string")
    got = joins.equi_join(a, b, ["k"], ["k2"], ["k", "a"], ["b"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, "x", "p"), (1, "x", "q")]
    c = spark.createDataFrame([("p", 10)], "b2 string, c int")
    chained = joins.multi_join(a, (b, F.col("k") == F.col("k2")), (c, F.col("b") == F.col("b2"))).collect()
    assert [(r.a, r.c) for r in chained] == [("x", 10)]


def test_delimited_file_round_trip(spark, scratch_dir):
    from rillet.plans.supply import PARTSUPP_SCHEMA
    path = os.path.join(scratch_dir, "partsupp.tbl")
    with open(path, "w") as f:
        f.write("1|2|30|100.00|first comment|\n3|4|50|20.00|second|\n")
    got = delimited.read_delimited(spark, path, PARTSUPP_SCHEMA, keep=[0, 3]).collect()
    assert [tuple(r) for r in got] == [(1, "100.00"), (3, "20.00")]


def test_csv_stream_and_text_stream_sink(spark, scratch_dir):
    src = os.path.join(scratch_dir, "csv")
    os.makedirs(src)
    with open(os.path.join(src, "part-0.csv"), "w") as f:
        f.write("1,10,1,pv,3600\n2,10,1,pv,3660\n1,20,1,pv,3720\n")
    stream = delimited.read_csv_stream(spark, src, SCHEMAS["behavior_log"])
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run_available(write_text_stream(stream.select("item_id", "behavior"), out, ck).trigger(availableNow=True).start())
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(10,pv)", "(10,pv)", "(20,pv)"]
    lines = read_text_stream(spark, out)
    assert lines.isStreaming


def test_preview_renders_records(spark, capsys):
    df = spark.createDataFrame([(88, "Ida", 31)], "id long, name string, age int")
    assert df.select(render_record(df, "Student").alias("r")).first().r == "Student{id:88, name:Ida, age:31}"
    preview(df, name="Student")
    assert "Student{id:88" in capsys.readouterr().out


def test_buffer_until_fires_after_window_end(spark, scratch_dir):
    # Made-up per-window counts; each window's list is released once event time passes its end.
    src = os.path.join(scratch_dir, "counts")
    t0 = dt.datetime(1970, 1, 1)
    rows = [(t0 + dt.timedelta(seconds=300), 10, 2), (t0 + dt.timedelta(seconds=300), 20, 1), (t0 + dt.timedelta(seconds=300), 30, 3),
            (t0 + dt.timedelta(seconds=600), 40, 1), (t0 + dt.timedelta(days=1000), 0, 0)]
    spark.createDataFrame(rows, "window_end timestamp, item_id long, views long").coalesce(1).write.parquet(src)
    stream = spark.readStream.schema("window_end timestamp, item_id long, views long").parquet(src).withWatermark("window_end", "0 seconds")

    def top2(key, pdf):
        best = pdf.sort_values(["views", "item_id"], ascending=[False, True]).head(2)
        return pd.DataFrame({"window_end": [key[0]] * len(best), "item_id": best.item_id.astype("int64"), "views": best.views.astype("int64")})
    fired = buffer_until(stream, "window_end", "window_end", top2, "window_end timestamp, item_id long, views long", ["item_id", "views"])
    out, ck = os.path.join(scratch_dir, "fired"), os.path.join(scratch_dir, "ck")
    run_available(start_append(fired, out, ck, stateful=True))
    got = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.item_id, r.views) for r in spark.read.parquet(out).collect())
    assert got == [(300, 10, 2), (300, 30, 3), (600, 40, 1)]


def test_scale_conf_sizes_partitions():
    from rillet.session import scale_conf
    big = scale_conf(100 << 40, 8000)
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(409_600)
    small = scale_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(scale_conf(1 << 40, 1000)["spark.sql.shuffle.partitions"]) == 4096


def test_processing_time_windows_on_a_stream(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    spark.createDataFrame([("a",), ("b",), ("a",)], "word string").coalesce(1).write.parquet(src)
    stream = windows.processing_time(spark.readStream.schema("word string").parquet(src))
    counts = windows.tumbling_agg(stream, ["word"], "event_time", "5 seconds", F.count(F.lit(1)).alias("n"))
    ck = os.path.join(scratch_dir, "ck")
    q = counts.writeStream.outputMode("update").format("memory").queryName("processing_time_counts") \
        .option("checkpointLocation", ck).trigger(availableNow=True).start()
    run_available(q)
    got = spark.sql("SELECT word, sum(n) AS n FROM processing_time_counts GROUP BY word").collect()
    assert sorted((r.word, r.n) for r in got) == [("a", 2), ("b", 1)]


def test_prefix_scan_continues_from_initial_totals(spark):
    from rillet.operators.aggregates import Running, prefix_scan
    # Made-up rows: key "hot" holds most rows; chunks of 2 split it many ways.
    rows = [("hot", i, 1) for i in range(1, 12)] + [("cold", 5, 10), (None, 3, 7), (None, 4, 1)]
    df = spark.createDataFrame(rows, "k string, s long, v long")
    initial = spark.createDataFrame([("hot", 100), ("cold", 1), ("gone", 5), (None, 2)], "k string, total long")
    got = prefix_scan(df, ["k"], "s", [Running("total", "sum", F.col("v"))], chunk=2, initial=initial).toPandas()
    hot = got[got.k == "hot"].sort_values("s")
    assert list(hot.total) == list(range(101, 112))
    assert list(got[got.k == "cold"].total) == [11]
    assert sorted(got[got.k.isna()].total) == [9, 10]
    assert "gone" not in set(got.k.dropna())


def test_rows_as_a_finite_stream_and_text_changelog(spark, scratch_dir):
    from rillet.sinks.text import write_text_changelog
    from rillet.sources import from_rows_stream
    stream = from_rows_stream(spark, ["a", "b", "a"], "word string", os.path.join(scratch_dir, "rows"))
    counts = stream.groupBy("word").count()
    out = os.path.join(scratch_dir, "changes")
    run_available(write_text_changelog(counts, out, os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
    lines = sorted(r.value for r in spark.read.option("recursiveFileLookup", True).text(out).collect())
    assert lines == ["(a,2)", "(b,1)"]


def test_raw_token_stream_counts(spark, scratch_dir):
    from rillet.plans import feeds
    t0 = dt.datetime(2026, 3, 5, 9, tzinfo=dt.timezone.utc)
    rows = [(1, "left", t0, ",Apple apple"), (2, "right", t0, "Apple")]
    d = os.path.join(scratch_dir, "landed")
    spark.createDataFrame(rows, SCHEMAS["feed_lines"]).coalesce(1).write.parquet(os.path.join(d, "feed_lines.parquet"))
    got = sorted(tuple(r) for r in feeds.word_count_stream(spark, d, raw=True).collect())
    assert got == [(1, 0, "", 1), (1, 1, "Apple", 1), (1, 2, "apple", 1), (2, 0, "Apple", 2)]


def test_edit_events_landed_as_json(spark, scratch_dir):
    import json

    from rillet.plans.edits import bytes_per_window, distinct_edits
    from rillet.sources.tables import stream_landed
    src = os.path.join(scratch_dir, "edits")
    os.makedirs(src)
    # Made-up edit events, one delivered twice.
    events = [(1, 1, "u", 10), (2, 2, "u", -4), (3, 3, "v", 7), (4, 5, "u", 1), (4, 5, "u", 1)]
    with open(os.path.join(src, "part-0.json"), "w") as f:
        for eid, sec, user, diff in events:
            f.write(json.dumps({"edit_id": eid, "ts": f"1970-01-01T00:00:0{sec}Z", "user_name": user, "title": "t",
                                "byte_diff": diff, "is_bot": False, "summary": None}) + "\n")
    counts = bytes_per_window(distinct_edits(stream_landed(spark, src, "edit_events")), "5 seconds")
    ck = os.path.join(scratch_dir, "ck")
    q = counts.writeStream.outputMode("update").format("memory").queryName("landed_edit_volume") \
        .option("checkpointLocation", ck).trigger(availableNow=True).start()
    run_available(q)
    got = spark.sql("SELECT window_start, user_name, max(bytes) AS bytes FROM landed_edit_volume GROUP BY 1, 2").collect()
    assert sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.user_name, r.bytes) for r in got) == \
        [(0, "u", 6), (0, "v", 7), (5, "u", 1)]


def test_few_rows_in_many_partitions_fill_every_part(spark):
    for rows in (4, 5, 6):
        df = spark.range(rows).repartitionByRange(rows, "id")
        sizes = layout.rebalance(df, 4, file_no="p").groupBy("p").count().toPandas()["count"]
        assert len(sizes) == 4 and sizes.max() - sizes.min() <= 1
