"""Order-free comparison of query results with a floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6 - int(math.floor(math.log10(abs(v)))) if v else 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-8):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(actual, expected, rel=1e-6, abs_=1e-8):
    """True when two lists of rows are equal as multisets, floats within tolerance.

    Returns ``(ok, message)``.
    """
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)):
            return False, f"row {i} differs: {ra} vs {re_}"
    return True, ""
