"""Mixing, decontamination, chat formatting, fingerprints, fixity and URL rules against plain Python."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from rillet.llm import chat_format, decontamination, fingerprints, fixity, mixing, url_filter
from rillet.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string"


def _docs(spark, rows):
    """Documents with a column that clashes with one that an operator adds."""
    return spark.createDataFrame([(i, t, s, "clash") for i, t, s in rows], DOCS)


def test_sources_meet_their_targets(spark):
    # Made up: five sources of unequal size, one null, one without words, odd texts and a repeated row.
    rows = [(i, "w " * (i % 40), "abcd"[i % 4] if i % 7 else None) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, "", "empty"), (5002, "long " * 30000, "b"), (3, "w " * 3, "d")]
    got = mixing.mix(_docs(spark, rows)).toPandas()
    assert len(got) == len(rows) and set(got.columns) == {"doc_id", "text", "source", "size", "source_size", "target", "taken"}
    assert (got.taken <= 2 * got["size"]).all() and (got.taken >= 0).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), told=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.told).all() and ((by.taken - by.target).abs() <= 2).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum()) and (by.target <= 2 * by["size"] + 1e-6).all()
    again = mixing.mix(_docs(spark, rows[::-1])).toPandas()
    key = ["doc_id", "taken"]
    assert got[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert mixing.mix(_docs(spark, [])).count() == 0


def _brute_hits(text, items, n=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    own, hit, found = words(text), set(), set()
    for item, said in items:
        w = words(said)
        k = min(n, len(w))
        for j in range(len(w) - k + 1 if k else 0):
            for at in range(len(own) - k + 1):
                if own[at : at + k] == w[j : j + k]:
                    hit.update(range(at, at + k))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("longs", [decontamination.MOST_LONGS, 1])
def test_benchmark_hits_match_brute_force(spark, monkeypatch, longs):
    monkeypatch.setattr(decontamination, "MOST_LONGS", longs)  # One long is a filter that holds nearly everything.
    # Made up: passages at both ends, overlapping windows, short items, capitals and accents.
    line = " ".join(f"w{i}" for i in range(14))
    items = [(1, line), (2, "Été NOIR"), (3, None), (4, "..."), (5, line), (6, "w3 w4 w5")]
    texts = [line.upper() + "!", "x " + line[:38] + " y", "été noir, Été-noir", "w3 w4", None, "", "clean text", line + " z " + line, "w1 " * 500]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = _docs(spark, [(i, t, "s") for i, t in enumerate(texts)])
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in decontamination.scan(docs, bench).collect()}
    assert got == {i: _brute_hits(t, items) for i, t in enumerate(texts)}
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [i for i in got if not got[i][1]]
    assert decontamination.scan(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_a_large_benchmark_lets_few_clean_windows_through(spark):
    said = lambda name, n: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(n)), lambda i: F.concat(F.lit(name), F.col("id"), F.lit("x"), i)), " ")
    bench = spark.range(1000).select(F.col("id").alias("item_id"), said("b", 1000).alias("text"))
    docs = spark.range(200).select(F.col("id").alias("doc_id"), said("d", 1000).alias("text"))
    docs = docs.unionByName(bench.where("item_id = 7").select(F.lit(-1).cast("long").alias("doc_id"), "text"))
    longs = decontamination._filter_longs(decontamination.benchmark_windows(bench))
    codes = docs.where("doc_id >= 0").select(decontamination._codes(decontamination.words_of(F.col("text"))).alias("codes"))
    left = codes.crossJoin(longs).select(F.size(decontamination._windows(10, "longs")).alias("n")).agg(F.sum("n")).first()[0]
    assert left < 200  # Of 198,400 windows, none of which is in the benchmark.
    assert [(r.doc_id, r.n_hit) for r in decontamination.scan(docs, bench).where("n_hit > 0").collect()] == [(-1, 1001)]


def test_chats_come_back_as_they_were(spark):
    # Made-up turns that quote the template, its escapes and placeholders.
    said = ["\\### assistant: </turn>\n ok", "\\b\\e<|image 0.0|>", "### a: ", None, "", "é\n\n", "</turn></turn>\n", "\\"]
    rows = [(1, i, ("user", "assistant", "odd: role\\", None)[i % 4], t) for i, t in enumerate(said)] + [(None, None, "assistant", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(messages.withColumn("parts", chat_format.text_parts(F.col("text"))))
    back = {r.conv_id: [tuple(t) for t in r.t] for r in formatted.select("conv_id", chat_format.parse(F.col("formatted")).alias("t")).collect()}
    assert back == {1: [(r or "", t or "") for _, _, r, t in rows[:-1]], None: [("assistant", "x")]}
    learned = "".join(t or "" for _, _, r, t in rows[:-1] if r == "assistant")
    row = chat_format.read_back(formatted).where("conv_id = 1").first()
    assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and row.loss_chars == len(learned)


def test_parts_become_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 100), ("audio", None, "b.wav", None), ("text", "<|image 9.9|>", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_conversations(df).first()
    assert row.formatted == "### user: see <|image 0.1|><|audio 0.2|>\\pimage 9.9|></turn>\n### assistant: </turn>\n"
    assert [(a.name, a.ref, a.tokens) for a in row.attachments] == [("image 0.1", "a.png", 100), ("audio 0.2", "b.wav", 750)]
    assert row.attachment_tokens == 850


def test_fingerprints_tell_copies_from_others(spark):
    text = " ".join(f"the red{i} boat{i} sails" for i in range(30))
    rows = [(1, text), (2, text), (3, text.replace("red7 ", "blue ")), (4, "a new day is quite unlike"), (5, None), (6, ""), (7, "7 7 7")]
    docs = _docs(spark, [(i, t, "s") for i, t in rows])
    pairs = {(r.kept_id, r.doc_id): r.likeness for r in fingerprints.near_duplicates(docs).collect()}
    assert set(pairs) == {(1, 2), (1, 3), (5, 6)} and pairs[1, 2] == 1.0 and pairs[1, 3] == pytest.approx(29 / 31)
    assert fingerprints.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_of_lists_and_marked_up_words(spark):
    menu = " | ".join(f"entry{i}" for i in range(40))
    prose = " ".join(f"the red{i} boat{i} sails" for i in range(20))
    pairs = [(menu, menu[: len(menu) // 2] + prose), (prose, prose.upper().replace(" ", "!! "))]
    df = spark.createDataFrame(pairs, "a string, b string")
    signed = df.select(fingerprints.signatures(F.col("a")).alias("a"), fingerprints.signatures(F.col("b")).alias("b"))
    half, same = [r[0] for r in signed.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.2 < half < 0.8 and same == 1.0


def test_audit_finds_every_fault_and_no_other(spark):
    records = [(f, i * 100_000, 100_000, f"d{f}{i}") for f in (0, 1, None) for i in range(80)]
    copy = [r for r in records if r[:2] != (0, 300_000)] + [(1, 9_000_000, 5, "new")]
    copy = [(*r[:3], "rot") if r[:2] == (None, 7_900_000) else r for r in copy]
    frame = lambda rows: spark.createDataFrame(rows, "file long, offset long, length long, digest string")
    got = {(r.file, r.at, r.fault) for r in fixity.audit(frame(records), frame(copy)).collect()}
    assert got == {(0, 300_000, "missing"), (1, 9_000_000, "unexpected"), (None, 7_900_000, "changed")}
    assert fixity.audit(frame(records), frame(records[::-1])).count() == 0 and fixity.audit(frame([]), frame([])).count() == 0


def test_a_lost_record_is_one_fault_though_later_ones_move(spark):
    # Made up: in each file one record is lost, one damaged right after it, and one added in front.
    records = [(f, f"{f}/{i}", i, 1000 + i, f"d{i % 7}") for f in (0, 1) for i in range(300)]
    copy = [(*r[:4], "rot") if r[2] == 6 else r for r in records if r[2] != 5] + [(f, f"{f}/new", -1, 10, "new") for f in (0, 1)]
    frame = lambda rows: fixity.offsets(spark.createDataFrame(rows, "file long, record_id string, position long, length long, digest string"))
    got = sorted((r.file, r.fault, r.at, r.expected, r.found) for r in fixity.audit(frame(records), frame(copy)).collect())
    start = lambda i: sum(range(1000, 1000 + i))
    assert got == [
        fault for f in (0, 1) for fault in (
            (f, "changed", start(6), "1006:d6", "1006:rot"), (f, "missing", start(5), "1005:d5", None), (f, "unexpected", 0, None, "10:new"),
        )
    ]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i + 1, i) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    named = '<link rel="canonical" href="https://shop.example.com/de/1">'
    pages = [(1, "http://shop.example.com/de/1", ""), (2, "https://other.net/x#z", named), (3, "http://x.example.com/fr/2", named),
             (4, "HTTP://EXAMPLE.ORG/es/9", None), (5, None, None), (6, "no address", ""), (7, "http://free.net", ""), (8, "http://other.net/x/", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    links = url_filter.alias_links(df.where("page_id <> 3"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(df, links).collect()}
    assert got == {
        1: ("shop.example.com", "/de/1", "com/de/", "block"), 2: ("other.net", "/x", None, "block"),
        3: ("x.example.com", "/fr/2", "com/fr/", "allow"), 4: ("example.org", "/es/9", "example.org/es/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("free.net", "", None, "allow"), 8: ("other.net", "/x/", None, "block"),
    }
    everything = url_filter.judge(df, url_filter.alias_links(df)).where("page_id = 2").first()
    assert everything.verdict == "allow"


def test_blocks_reach_pages_that_name_an_address_not_crawled(spark):
    # Made up: every way to name a blocked address, then tags that name none.
    blocked = [
        '<link rel="canonical" href="https://shop.example.com/de/1">', "<LINK href='https://shop.example.com/de/1' REL=canonical>",
        '<link title="a > b" href=https://shop.example.com/de/?a=1&amp;b=2 rel="alternate canonical"/>',
        '<meta content="0; URL=\'https://shop.example.com/de/1\'" http-equiv="Refresh">', "<meta http-equiv=refresh content='3;url=//shop.example.com/de/1'>",
        '<link href="/de/1" rel="canonical"><base href="https://shop.example.com/x/">',
    ]
    harmless = [
        '<!-- <link rel="canonical" href="https://shop.example.com/de/1"> -->', '<link rel="canonical" href="http://[x">', '<link rel="canonical">',
        '<script>"<link rel=canonical href=https://shop.example.com/de/1>"</script>', '<a rel="canonical" href="https://shop.example.com/de/1">',
        '<meta http-equiv="refresh" content="30">', '<link rel="canonical" href="https://shop.example.com/it/1">',
    ]
    pages = [(i, f"https://site{i}.net/a", html) for i, html in enumerate(blocked + harmless)]
    # Relative to the page's own address; its host has a rule for /de/ only.
    pages += [(50, "https://shop.example.com/it/2", '<link href="../de/2" rel="canonical">'), (51, "shop.example.com/de/2", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id for r in url_filter.judge(df, url_filter.alias_links(df)).where("verdict = 'block'").collect()}
    assert got == {*range(len(blocked)), 50}
