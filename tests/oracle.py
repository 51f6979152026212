"""Compare a Spark result with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]


def assert_same(df, con, sql: str, digits: int = 6, allow_empty: bool = False):
    got = sorted(spark_rows(df, digits), key=_key)
    want = sorted(duck_rows(con, sql, digits), key=_key)
    if not allow_empty:
        assert want, "oracle returned no rows"
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
