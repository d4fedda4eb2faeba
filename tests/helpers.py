"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype(float).round(6)
        else:
            out[c] = [_plain(v) for v in s]
    return out


def _plain(v):
    """Arrays and lists as tuples (doubles rounded), missing values as None."""
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return None if np.isnan(v) else round(v, 6)
    if isinstance(v, (np.floating,)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, atol: float = 1e-6) -> None:
    """Equal as multisets of rows (order free), doubles within ``atol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalise(actual)
    e = _normalise(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in keys:
        av, ev = a[c].to_numpy(), e[c].to_numpy()
        if a[c].dtype.kind == "f" or e[c].dtype.kind == "f":
            av = av.astype(float)
            ev = ev.astype(float)
            ok = np.isclose(av, ev, atol=atol, rtol=1e-9, equal_nan=True)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {av[bad[:5]]} vs {ev[bad[:5]]}"
        else:
            bad = [i for i in range(len(av)) if not (av[i] == ev[i] or (av[i] is None and ev[i] is None))]
            assert not bad, f"column {c}: {len(bad)} rows differ, first {[(av[i], ev[i]) for i in bad[:5]]}"


def spark_vs_sql(df, tables_dir: str, sql: str) -> None:
    actual = df.toPandas()
    expected = duck(tables_dir).sql(sql).df()
    assert_same_rows(actual, expected)
