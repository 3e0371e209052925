"""Order-insensitive comparison of a Spark result with an expected table."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return str(v)


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel=1e-7, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def assert_same(actual_rows, expected_rows, columns, rel=1e-7):
    """Both sides as lists of dict-like rows; raises with the first differing row."""
    a = rows_of(actual_rows, columns)
    e = rows_of(expected_rows, columns)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re in zip(a, e):
        assert _close(ra, re, rel), f"row differs:\n actual   {ra}\n expected {re}\n columns {columns}"
