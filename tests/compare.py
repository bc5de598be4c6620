"""Row-set comparison of a Spark DataFrame with a pandas frame from DuckDB."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.map(lambda v: isinstance(v, (bytes, bytearray))).any():
            out[c] = s.map(lambda v: bytes(v).hex() if isinstance(v, (bytes, bytearray)) else None)
    return out


def _key_columns(df: pd.DataFrame) -> list[str]:
    return [c for c in df.columns if not pd.api.types.is_float_dtype(df[c])]


def _sort(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    tmp = df.copy()
    order = []
    for k in keys:
        tmp[f"__null_{k}"] = tmp[k].isna()
        tmp[f"__val_{k}"] = tmp[k].astype(str)
        order += [f"__null_{k}", f"__val_{k}"]
    tmp = tmp.sort_values(order, kind="mergesort").reset_index(drop=True)
    return tmp[df.columns]


def same_values(a, b, rel: float = 1e-9) -> bool:
    if a is pd.NaT or b is pd.NaT:
        return (a is pd.NaT or a is None) and (b is pd.NaT or b is None)
    if isinstance(a, (datetime.date, pd.Timestamp)) and isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same number of rows, and equal rows after sorting by the key columns."""
    got, expected = _normalize(got), _normalize(expected)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    keys = _key_columns(expected)
    g, e = _sort(got, keys), _sort(expected, keys)
    bad = []
    for i in range(len(e)):
        for c in e.columns:
            gv, ev = g.at[i, c], e.at[i, c]
            gv = None if gv is pd.NA else gv
            ev = None if ev is pd.NA else ev
            if not same_values(gv, ev, rel):
                bad.append((i, c, gv, ev))
                break
        if len(bad) >= 5:
            break
    assert not bad, f"rows differ: {bad}"
