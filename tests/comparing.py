"""Order-insensitive comparison of result rows from Spark and from DuckDB."""

from __future__ import annotations

import math


def _value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        f = float(v)
        if math.isnan(f):
            return None
        return int(f) if f == int(f) and abs(f) < 1e15 else round(f, 4)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return str(v)


def sorted_rows(rows) -> list[tuple]:
    """Rows (Spark ``Row`` objects or tuples) as comparable tuples, sorted."""
    out = [tuple(_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
