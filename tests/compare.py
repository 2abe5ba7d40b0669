"""Comparison of Spark results with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_equal(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def normalise(rows, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in rows], key=_key)


def diff(spark_rows, ref_rows, columns, limit=5) -> list[str]:
    """Differences between two row multisets over ``columns``; empty when they agree."""
    a = normalise(spark_rows, columns)
    b = normalise(ref_rows, columns)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != reference {len(b)}")
    for x, y in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(rows_equal(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != reference {y}")
    return problems
