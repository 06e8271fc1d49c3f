from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def _sort_key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, f"{v:.3g}") if isinstance(v, float) else (2, str(v)) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    return x == y


def same_rows(actual, expected) -> tuple[bool, str]:
    """Equal as multisets of rows; floats may differ in their last digits (summation order)."""
    left, right = rows_of(actual), rows_of(expected)
    a, b = Counter(left), Counter(right)
    if a == b:
        return True, ""
    if len(left) == len(right):
        pairs = zip(sorted(left, key=_sort_key), sorted(right, key=_sort_key))
        if all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in pairs):
            return True, ""
    return False, f"only actual: {list((a - b).elements())[:3]} only expected: {list((b - a).elements())[:3]}"
