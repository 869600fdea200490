import glob
import os

import pytest

from rillet.plans import products, supply
from tests.compare import assert_same


def _lines(spark, d, name, rows):
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))


def test_small_product_join_and_lookup(spark, scratch_dir):
    # Made-up price, stock and request lines.
    _lines(spark, scratch_dir, "price_lines", ["p1 5", "p2 6", "p3 7"])
    _lines(spark, scratch_dir, "stock_lines", ["p1 10", "p2 20", "p2 21 extra", "p4 40"])
    _lines(spark, scratch_dir, "lookup_ids", ["p2", "p3", "P1", "p1", " p1", "p1 x", ""])
    joined = sorted(tuple(r) for r in products.product_join_export(spark, scratch_dir).collect())
    assert joined == [("p1", 5, 10), ("p2", 6, 20), ("p2", 6, 21)]
    reloaded = sorted(tuple(r) for r in products.product_export_reload(spark, scratch_dir).collect())
    assert reloaded == joined
    answers = sorted(tuple(r) for r in products.product_lookup(spark, scratch_dir).collect())
    assert answers == [("p1", "p1", 5, 10), ("p2", "p2", 6, 20), ("p2", "p2", 6, 21)]


def test_malformed_price_line_fails(spark, scratch_dir):
    _lines(spark, scratch_dir, "price_lines", ["p1 5", "p2"])
    _lines(spark, scratch_dir, "stock_lines", ["p1 10"])
    with pytest.raises(Exception, match="malformed id/number line"):
        products.product_join_export(spark, scratch_dir).collect()


def test_product_join_matches_sql(spark, sf_dir, duck):
    assert_same(products.product_join_export(spark, sf_dir), duck, products.PRODUCT_JOIN_SQL)
    assert_same(products.stock_totals(spark, sf_dir), duck, products.STOCK_TOTALS_SQL)


def test_product_reload_round_trip(spark, sf_dir, duck):
    assert_same(products.product_export_reload(spark, sf_dir), duck, products.PRODUCT_JOIN_SQL)


def test_product_lookup_matches_sql_and_resumes(spark, sf_dir, duck, scratch_dir):
    work = os.path.join(scratch_dir, "lookup")
    assert_same(products.product_lookup(spark, sf_dir, work=work), duck, products.PRODUCT_LOOKUP_SQL)
    # A second run over the same progress folder answers nothing twice.
    assert_same(products.product_lookup(spark, sf_dir, work=work), duck, products.PRODUCT_LOOKUP_SQL)


def test_supply_chain_matches_sql(spark, sf_dir, duck):
    assert_same(supply.supply_chain(spark, sf_dir), duck, supply.SUPPLY_CHAIN_SQL)
    assert_same(supply.supply_chain_nation_pairs(spark, sf_dir), duck, supply.SUPPLY_CHAIN_NATION_PAIRS_SQL)


def test_supply_chain_filter_reaches_scan(spark, sf_dir):
    plan = supply.supply_chain(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "l_shipdate" in plan and "PushedFilters: [IsNotNull(l_shipdate), GreaterThanOrEqual(l_shipdate" in plan


def test_supply_chain_written_pipe_delimited(spark, sf_dir, scratch_dir):
    out = os.path.join(scratch_dir, "sc")
    supply.run_supply_chain(spark, sf_dir, out)
    first = spark.read.text(out).first().value
    assert first.count("|") == 12


def test_partsupp_parse_matches_sql(spark, sf_dir, duck):
    assert_same(supply.partsupp_parse(spark, sf_dir), duck, supply.PARTSUPP_PARSE_SQL)


def test_partsupp_bad_line_fails(spark, scratch_dir):
    _lines(spark, scratch_dir, "partsupp_lines", ["1|2|3|4.00|ok|", "x|2|3|4.00|bad key|"])
    with pytest.raises(Exception, match="malformed delimited line"):
        supply.partsupp_parse(spark, scratch_dir).collect()
    _lines(spark, os.path.join(scratch_dir, "b"), "partsupp_lines", ["1|2|3|4.00|"])
    with pytest.raises(Exception, match="malformed delimited line"):
        supply.partsupp_parse(spark, os.path.join(scratch_dir, "b")).collect()


def test_partsupp_range_export_laws(spark, sf_dir, duck, scratch_dir):
    got = supply.partsupp_range_export(spark, sf_dir, n=3).toPandas()
    want = duck.execute(supply.PARTSUPP_PARSE_SQL).df()
    assert len(got) == len(want) and not got.duplicated(["partkey", "suppkey"]).any()
    keys = got.assign(k=list(zip(got.supplycost.map(str.encode), got.partkey, got.availqty.map(str.encode))))
    b = keys.groupby("file_no")["k"].agg(["min", "max"]).sort_index()
    for a, c in zip(b.index[:-1], b.index[1:]):
        assert b.loc[a, "max"] < b.loc[c, "min"]
    out = os.path.join(scratch_dir, "ranges")
    supply.run_partsupp_range_export(spark, sf_dir, out, n=2)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 2


def test_cost_text_order(spark, scratch_dir):
    _lines(spark, scratch_dir, "partsupp_lines", ["1|1|5|20.00|x|", "2|1|5|100.00|y|"])
    got = supply.partsupp_range_export(spark, scratch_dir, n=2).orderBy("file_no").collect()
    assert [r.supplycost for r in got] == ["100.00", "20.00"]


def test_shipping_volume_matches_sql(spark, sf_dir, duck):
    assert_same(supply.shipping_volume(spark, sf_dir), duck, supply.SHIPPING_VOLUME_SQL)
