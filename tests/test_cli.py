import os

import pytest

from rillet.__main__ import JOBS, main


def test_cli_writes_a_job_result(spark, sf_dir, scratch_dir, duck):
    out = os.path.join(scratch_dir, "wc")
    assert main(["word_count", "--data", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == duck.execute("SELECT count(DISTINCT lower(w)) FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS w FROM word_lines)").fetchone()[0]
    with pytest.raises(Exception, match="already exists"):
        main(["word_count", "--data", sf_dir, "--out", out])
    assert main(["word_count", "--data", sf_dir, "--out", out, "--overwrite", "--format", "csv"]) == 0


def test_cli_shows_rows(spark, sf_dir, capsys):
    assert main(["global_reduce", "--data", sf_dir, "--show", "5"]) == 0
    assert "total" in capsys.readouterr().out


def test_cli_knows_every_job():
    assert len(JOBS) == 66
