"""Order-free comparison of result rows with a float tolerance; NULL equals
NULL and NaN equals NaN."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, _sort_text(x)) for x in row)


def _sort_text(x) -> str:
    """Integral numbers sort exactly; other floats by 6 significant digits."""
    if isinstance(x, float):
        if x.is_integer() and abs(x) < 1e15:
            return f"{int(x):+020d}"
        return f"{x + 0.0:.5e}"
    return str(x)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def diff_rows(a_cols, a_rows, b_cols, b_rows) -> str | None:
    """None when both row sets are equal, else a short description."""
    if list(a_cols) != list(b_cols):
        return f"columns {list(a_cols)} != {list(b_cols)}"
    if len(a_rows) != len(b_rows):
        return f"row count {len(a_rows)} != {len(b_rows)}"
    a = sorted((tuple(_norm(x) for x in r) for r in a_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in b_rows), key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    return f"{len(bad)} rows differ, e.g. {bad[:2]}" if bad else None
