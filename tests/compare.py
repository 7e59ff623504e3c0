"""Order-insensitive comparison of two result tables with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of(records, columns, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 9) -> None:
    """Same multiset of rows (columns matched by name) up to ``digits`` decimals."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    got = rows_of([r.asDict() for r in spark_df.collect()], cols, digits)
    ref = rows_of(duck_df.astype(object).where(duck_df.notna(), None).to_dict("records"), cols, digits)
    assert len(got) == len(ref), f"{len(got)} rows, reference has {len(ref)}"
    bad = [(g, r) for g, r in zip(got, ref) if g != r]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
