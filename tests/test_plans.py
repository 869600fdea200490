"""Shape of the physical plans: built-in jobs stay in the JVM, never pair all rows,
and read only what they need."""

import re

import pytest

from rillet.plans import  scores, students, supply, words


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_word_count_combines_before_shuffle(spark, sf_dir, capsys):
    plan = _plan(words.word_count(spark, sf_dir), capsys)
    assert "partial_count" in plan


def test_supply_chain_prunes_columns(spark, sf_dir, capsys):
    plan = _plan(supply.supply_chain(spark, sf_dir), capsys)
    assert "ReadSchema: struct<l_orderkey:bigint,l_suppkey:bigint,l_shipdate:timestamp_ntz>" in plan
    assert "ReadSchema: struct<o_orderkey:bigint,o_custkey:bigint>" in plan


def test_running_max_splits_a_key_over_chunks(spark, sf_dir, capsys):
    plan = _plan(students.running_max(spark, sf_dir), capsys)
    assert re.search(r"hashpartitioning\(__g#\d+, __chunk#\d+L?, ", plan)
    assert not re.search(r"windowspecdefinition\(school#\d+,", plan)
