"""Comparing query results as multisets, exact for text, integers and decimals."""

import datetime
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, datetime.datetime):
        return ("t", v)
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v)[1]) if isinstance(v, float) else str(v)) for v in row)


def same_rows(actual, expected, rel=1e-9):
    """True when both row lists hold the same rows; doubles may differ by ``rel``."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"{len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{x} != {y}"
            elif isinstance(u, Decimal) or isinstance(v, Decimal):
                if u is None or v is None or Decimal(u) != Decimal(v):
                    if not (u is None and v is None):
                        return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
