"""Helpers to compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame, columns) -> pd.DataFrame:
    out = df[list(columns)].copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same(spark_df, con, sql: str, keys=None, rtol: float = 1e-9, atol: float = 1e-6):
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == [c for c in got.columns if c in want.columns], (list(got.columns), list(want.columns))
    cols = list(got.columns)
    got, want = _normalise(got, cols), _normalise(want, cols)
    order = list(keys) if keys else cols
    got = got.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    want = want.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    assert len(got) == len(want), f"rows: spark {len(got)} vs reference {len(want)}"
    for c in cols:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            np.testing.assert_allclose(a, b, rtol=rtol, atol=atol, equal_nan=True, err_msg=c)
        else:
            a = a.astype(object).where(a.notna(), None).tolist()
            b = b.astype(object).where(b.notna(), None).tolist()
            if pd.api.types.is_datetime64_any_dtype(got[c]) or pd.api.types.is_datetime64_any_dtype(want[c]):
                a = [None if v is None else pd.Timestamp(v) for v in a]
                b = [None if v is None else pd.Timestamp(v) for v in b]
            assert a == b, f"column {c} differs"
