import glob
import os

from pyspark.sql import functions as F

from rillet.functions.text import normalized_words, raw_tokens, space_pieces, words
from rillet.plans import exports, words as wordjobs
from tests.compare import assert_same


def test_tokenizers_on_edge_lines(spark):
    df = spark.createDataFrame([(",A b, ",), ("",), ("--",), ("café a_1",), ("  two  spaces ",), ("\ttab x",)], "value string")
    got = df.select(
        normalized_words("value").alias("f1"), words("value").alias("f2"),
        raw_tokens("value").alias("f3"), space_pieces("value").alias("sp"),
    ).collect()
    assert [r.f1 for r in got] == [["a", "b"], [], [], ["caf", "a_1"], ["two", "spaces"], ["tab", "x"]]
    assert [r.f2 for r in got] == [["A", "b"], [], [], ["caf", "a_1"], ["two", "spaces"], ["tab", "x"]]
    assert [r.f3 for r in got] == [["", "A", "b"], [""], [], ["caf", "a_1"], ["", "two", "spaces"], ["", "tab", "x"]]
    assert [r.sp for r in got] == [[",A", "b,"], [""], ["--"], ["café", "a_1"], ["", "", "two", "", "spaces"], ["\ttab", "x"]]


def test_kelvin_sign_separates_words(spark):
    # U+212A lower-cases to an ASCII k, but it is not an ASCII letter, so it separates words.
    df = spark.createDataFrame([("a\u212ab",)], "value string")
    assert df.select(normalized_words("value").alias("w")).first().w == ["a", "b"]


def test_saved_word_counts(spark, scratch_dir):
    verse = ["The ferry left at nine; the gulls stayed.", "At noon -- no ferry!", "Gulls, gulls and the tide."]
    src = os.path.join(scratch_dir, "verse")
    spark.createDataFrame([(v,) for v in verse], "value string").coalesce(1).write.text(src)
    out = os.path.join(scratch_dir, "counts")
    wordjobs.run_word_count(spark, src, out)
    lines = spark.read.text(out).collect()
    counts = dict(line.value.strip("()").rsplit(",", 1) for line in lines)
    assert len(counts) == 11 and sum(int(v) for v in counts.values()) == 17
    assert counts["the"] == "3" and counts["gulls"] == "3" and counts["ferry"] == "2"
    try:
        wordjobs.run_word_count(spark, src, out)
        raise AssertionError("an existing output must not be replaced unless asked")
    except Exception as exc:
        assert "already exists" in str(exc).lower()
    wordjobs.run_word_count(spark, src, out, overwrite=True)


def test_word_count_matches_sql(spark, sf_dir, duck):
    assert_same(wordjobs.word_count(spark, sf_dir), duck, wordjobs.WORD_COUNT_SQL)


def test_word_count_raw_matches_sql(spark, sf_dir, duck):
    assert_same(wordjobs.word_count_raw(spark, sf_dir), duck, wordjobs.WORD_COUNT_RAW_SQL)


def test_word_count_raw_single_file(spark, sf_dir, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    spark.read.parquet(f"{sf_dir}/word_lines.parquet").write.text(src)
    out = os.path.join(scratch_dir, "raw")
    wordjobs.run_word_count_raw(spark, src, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_keyword_count_matches_sql(spark, sf_dir, duck):
    assert_same(wordjobs.keyword_count(spark, sf_dir), duck, wordjobs.KEYWORD_COUNT_SQL)


def test_keyword_count_absent_gives_no_row(spark, sf_dir):
    assert wordjobs.keyword_count(spark, sf_dir, keyword="zzzzqqqq").count() == 0


def test_top_words_matches_sql(spark, sf_dir, duck):
    assert_same(wordjobs.top_words(spark, sf_dir), duck, wordjobs.TOP_WORDS_SQL)


def test_distinct_words_within_two_percent(spark, sf_dir, duck):
    est = wordjobs.distinct_words_approx(spark, sf_dir).first().distinct_words
    exact = duck.execute(wordjobs.DISTINCT_WORDS_EXACT_SQL).fetchone()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_tokenize_space_matches_sql(spark, sf_dir, duck):
    assert_same(wordjobs.tokenize_space(spark, sf_dir), duck, wordjobs.TOKENIZE_SPACE_SQL)


def test_word_jobs_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(wordjobs.word_count(spark, odd_dir), duck_odd, wordjobs.WORD_COUNT_SQL)
    assert_same(wordjobs.word_count_raw(spark, odd_dir), duck_odd, wordjobs.WORD_COUNT_RAW_SQL)
    assert_same(wordjobs.tokenize_space(spark, odd_dir), duck_odd, wordjobs.TOKENIZE_SPACE_SQL)


def _token_multiset(duck):
    return duck.execute("SELECT word, count(*) AS n FROM (" + wordjobs.WORD_COUNT_RAW_SQL.replace("SELECT word, count(*) AS n FROM toks GROUP BY word", "SELECT word FROM toks") + ") GROUP BY word").df()


def test_token_range_export_laws(spark, sf_dir, duck):
    got = exports.token_range_export(spark, sf_dir, n=3).toPandas()
    assert got.groupby("word").size().sort_index().to_dict() == _token_multiset(duck).set_index("word")["n"].sort_index().to_dict()
    bounds = got.groupby("file_no")["word"].agg(["min", "max"]).sort_index()
    assert set(got.file_no) <= {0, 1, 2}
    for a, b in zip(bounds.index[:-1], bounds.index[1:]):
        assert bounds.loc[a, "max"].encode() < bounds.loc[b, "min"].encode()


def test_rule_partition_export_is_exact(spark, sf_dir):
    got = exports.rule_partition_export(spark, sf_dir, rule="j")
    assert got.where((F.col("word") == "j") != (F.col("file_no") == 1)).count() == 0
    got2 = exports.rule_partition_export(spark, sf_dir, rule="a-e")
    bad = got2.where(F.col("word").isin("a", "b", "c", "d", "e") != (F.col("file_no") == 0))
    assert bad.count() == 0


def test_hash_partition_export_laws(spark, sf_dir, duck):
    got = exports.hash_partition_export(spark, sf_dir, n=4).toPandas()
    assert got.groupby("word")["file_no"].nunique().max() == 1
    assert len(got) == int(_token_multiset(duck)["n"].sum())


def test_rebalance_export_laws(spark, sf_dir, duck):
    got = exports.rebalance_export(spark, sf_dir, n=4).toPandas()
    sizes = got.groupby("file_no").size()
    assert len(sizes) == 4 and sizes.max() <= 2 * sizes.mean()
    want = duck.execute("SELECT value AS line FROM word_lines").df()
    assert sorted(got.line) == sorted(want.line)


def test_exports_write_files(spark, sf_dir, scratch_dir):
    exports.run_token_range_export(spark, sf_dir, os.path.join(scratch_dir, "range"), n=2)
    assert len(glob.glob(os.path.join(scratch_dir, "range", "part-*"))) == 2
    exports.run_rule_partition_export(spark, sf_dir, os.path.join(scratch_dir, "rule"))
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch_dir, "rule", "file_no=*"))) == ["file_no=0", "file_no=1"]
    exports.run_rebalance_export(spark, sf_dir, os.path.join(scratch_dir, "rebalanced"), n=4)
    assert len(glob.glob(os.path.join(scratch_dir, "rebalanced", "part-*"))) == 4
