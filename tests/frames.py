"""Order-insensitive comparison of query results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Normalized rows, sorted, for a multiset comparison."""
    out = [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, limit: int = 10):
    """Rows only in one side, as (missing, extra) lists; empty when equal."""
    columns = columns or list(expected.columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    if g == e:
        return [], []
    from collections import Counter

    cg, ce = Counter(g), Counter(e)
    missing = list((ce - cg).elements())[:limit]
    extra = list((cg - ce).elements())[:limit]
    return missing, extra
