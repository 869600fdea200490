"""Co-groups with a function of one's own, and the products that two files disagree about."""

import datetime as dt

import pyarrow as pa
import pytest

from rillet.operators.joins import cogroup
from rillet.plans import products
from tests.compare import assert_same


def side_by_side(key, left, right):
    text = lambda rows: " ".join(sorted(rows.column("said").to_pylist()))
    return pa.table({"both": [f"{text(left)} | {text(right)}"], "word": [key["word"]], "at": [key.get("window_start")]}, schema=pa.schema(
        [("both", pa.string()), ("word", pa.string()), ("at", pa.timestamp("us", "UTC"))]))


def test_a_function_sees_both_sides_also_when_one_is_empty(spark):
    at = lambda second: dt.datetime(2026, 3, 5, 9, 0, second)
    left = spark.createDataFrame([("a", "1", at(1)), ("a", "2", at(4)), (None, "3", at(7)), ("a", "4", at(9))], "word string, said string, ts timestamp")
    right = spark.createDataFrame([(at(2), "5", "a"), (at(3), "6", "b"), (at(8), "7", None)], "ts timestamp, said string, word string")
    schema = "word string, both string, at timestamp"
    whole = {(r.word, r.both) for r in cogroup(left, right, "word", side_by_side, schema).collect()}
    assert whole == {("a", "1 2 4 | 5"), ("b", " | 6"), (None, "3 | 7")}
    windows = {(r.word, r.both, r["at"].second) for r in cogroup(left, right, ["word"], side_by_side, schema, "ts", "5 seconds").collect()}
    assert windows == {("a", "1 2 | 5", 0), ("b", " | 6", 0), (None, "3 | 7", 5), ("a", "4 | ", 5)}
    assert cogroup(left.limit(0), right.limit(0), "word", side_by_side, schema).collect() == []


def test_product_gaps(spark, sf_dir, duck, odd_dir, duck_odd):
    assert_same(products.product_gaps(spark, sf_dir), duck, products.PRODUCT_GAPS_SQL)
    assert_same(products.product_gaps(spark, odd_dir), duck_odd, products.PRODUCT_GAPS_SQL)


def test_likely_ids_differ_in_case_only(spark, scratch_dir):
    lines = lambda name, *rows: spark.createDataFrame([(r,) for r in rows], "value string").write.parquet(f"{scratch_dir}/{name}.parquet")
    lines("price_lines", "Pa 1", "PA 1", "pb 2", "pb 2", "pc 3", "pc 4", "É 1")
    lines("stock_lines", "pa 9", "PA 9", "pb 1", "pc 1", "é 1")
    got = sorted(map(tuple, products.product_gaps(spark, scratch_dir).collect()))
    assert got == [("Pa", 1, 0, 1, "PA"), ("pa", 0, 1, 0, "PA"), ("pc", 2, 1, 2, None), ("É", 1, 0, 1, None), ("é", 0, 1, 0, None)]
    lines("bad/price_lines", "p1 x")
    lines("bad/stock_lines", "p1 1")
    with pytest.raises(Exception):
        products.product_gaps(spark, f"{scratch_dir}/bad").collect()
