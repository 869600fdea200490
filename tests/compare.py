"""Comparing a Spark result with a DuckDB statement over the same tables."""

import decimal
import glob
import os

import duckdb
import pandas as pd


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v != v:
            return "<null>"
        if v.is_integer() and abs(v) < 2**53:
            return str(int(v))
        return repr(round(v, 6))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _canon(v.item())
    return str(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str).replace("NaT", "<null>")
        else:
            out[c] = s.astype(object).map(_canon)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_rows(spark_df)
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _normalise(got), _normalise(want)
    diff = (g != w).any(axis=1)
    if diff.any():
        i = int(diff.idxmax())
        raise AssertionError(f"first differing row {i}: spark={g.iloc[i].to_dict()} duckdb={w.iloc[i].to_dict()}")
