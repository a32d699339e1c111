"""Comparison helpers for tests."""

from __future__ import annotations

import numpy as np
import pandas as pd

NULL_KEY = "<NULL>"


def sort_frame(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for k in keys:
        out[k] = out[k].astype(object).where(out[k].notna(), NULL_KEY)
    return out.sort_values(keys).reset_index(drop=True)


def assert_frames_close(got: pd.DataFrame, exp: pd.DataFrame, keys: list[str], rtol=1e-9, atol=1e-9):
    """Same rows (by key) and values; doubles compared with a relative tolerance."""
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    g, e = sort_frame(got, keys), sort_frame(exp, keys)
    for c in got.columns:
        if c in keys:
            assert (g[c] == e[c]).all(), c
            continue
        gv, ev = g[c], e[c]
        if pd.api.types.is_numeric_dtype(ev) or pd.api.types.is_numeric_dtype(gv):
            a, b = gv.astype(float).to_numpy(), ev.astype(float).to_numpy()
            ok = np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.flatnonzero(~ok)[:5]
            assert ok.all(), (c, g.loc[bad, keys].to_dict("records"), a[bad], b[bad])
        else:
            gs = gv.astype(object).where(gv.notna(), None)
            es = ev.astype(object).where(ev.notna(), None)
            assert (gs.map(repr) == es.map(repr)).all(), c


def duck(tables: dict[str, str], sql: str) -> pd.DataFrame:
    """Run SQL in an in-process DuckDB with Parquet tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for name, path in tables.items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _canon(v):
    import datetime

    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sorted_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in r)

    return sorted(rows, key=key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return bool(np.isclose(float(a), float(b), rtol=1e-7, atol=1e-9))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return str(a) == str(b)


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame) -> None:
    """Equal as multisets of rows; doubles within a relative tolerance."""
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    for i, (a, b) in enumerate(zip(_sorted_rows(got), _sorted_rows(exp))):
        assert all(_close(x, y) for x, y in zip(a, b)), (i, a, b)


def duck_folder(folder: str, sql: str) -> pd.DataFrame:
    """Run SQL over every Parquet table of a folder, registered by name."""
    import glob
    import os

    tables = {
        os.path.basename(p)[: -len(".parquet")]: p for p in glob.glob(os.path.join(folder, "*.parquet"))
    }
    return duck(tables, sql)
