"""Comparing a Spark result with an expected table, order-insensitively.

Rows are sorted on a canonical text form of every column; numbers compare with
a tolerance, arrays element by element.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _key(v, digits: int) -> str:
    if v is None:
        return "\x00"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return f"{round(v, digits):.{digits}f}"
    if isinstance(v, list):
        return "[" + ",".join(_key(x, digits) for x in v) + "]"
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def differences(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6, digits: int = 4, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the tables agree."""
    out = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    a = sorted(rows_of(actual), key=lambda r: tuple(_key(v, digits) for v in r))
    e = sorted(rows_of(expected), key=lambda r: tuple(_key(v, digits) for v in r))
    if len(a) != len(e):
        out.append(f"row counts differ: {len(a)} vs {len(e)}")
        sa = {tuple(_key(v, digits) for v in r) for r in a}
        se = {tuple(_key(v, digits) for v in r) for r in e}
        out += [f"only actual: {r}" for r in list(sa - se)[:limit]]
        out += [f"only expected: {r}" for r in list(se - sa)[:limit]]
        return out
    for ra, re_ in zip(a, e):
        if not all(same_value(x, y, tol) for x, y in zip(ra, re_)):
            out.append(f"actual {ra!r:.400}\n   expected {re_!r:.400}")
            if len(out) >= limit:
                break
    return out
