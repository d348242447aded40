"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.8g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_rows(actual, expected, rel: float = 1e-6) -> tuple[bool, str]:
    a, e = normalised(actual), normalised(expected)
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re in zip(a, e):
        if len(ra) != len(re):
            return False, f"column counts differ: {ra} vs {re}"
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, (float, int)) and ve is not None:
                if not math.isclose(va, float(ve), rel_tol=rel, abs_tol=1e-6):
                    return False, f"{ra} != {re}"
            elif va != ve:
                return False, f"{ra} != {re}"
    return True, ""
