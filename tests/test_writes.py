"""Jobs that write files: what lands on disk."""

import glob
import os

from rillet.plans import exports, feeds, products, scores
from rillet.streaming.runner import run_available
from tests.compare import assert_same


def test_quarantine_folder_holds_bad_lines(spark, sf_dir, scratch_dir, duck):
    out = os.path.join(scratch_dir, "quarantine")
    scores.run_bad_record_quarantine(spark, sf_dir, out)
    got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    want = sorted(duck.execute(scores.BAD_RECORD_QUARANTINE_SQL).df().line)
    assert not any("\n" in w or "\r" in w for w in want)
    assert got == want


def test_word_count_stream_appends_text(spark, sf_dir, scratch_dir, duck):
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    run_available(feeds.word_count_stream_text(spark, sf_dir, out, ck))
    lines = spark.read.text(out)
    assert lines.count() == duck.execute(f"SELECT count(*) FROM ({feeds.WORD_COUNT_STREAM_SQL})").fetchone()[0]
    assert lines.where("value NOT LIKE '(%,%,%,%)'").count() == 0


def test_joined_products_written_as_one_file(spark, sf_dir, scratch_dir, duck):
    out = os.path.join(scratch_dir, "joined")
    products.run_product_join_export(spark, sf_dir, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert_same(products.read_joined(spark, out), duck, products.PRODUCT_JOIN_SQL)


def test_hash_export_writes_one_file_per_partition(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "hashed")
    exports.run_hash_partition_export(spark, sf_dir, out, n=4)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 4
    seen = {}
    for i, path in enumerate(sorted(files)):
        for w in {line.rstrip("\n")[1:-3] for line in open(path, encoding="utf-8")}:
            assert seen.setdefault(w, i) == i
