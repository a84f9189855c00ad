"""Comparison of result tables with a numeric tolerance."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd

# Reported amounts and averages are rounded to cents; an exact half-cent tie
# may round either way, so these columns may differ by one cent.
ROUNDED = {
    "avg_total_amount",
    "avg_tip",
    "total_revenue",
    "total_fare",
    "total_tips",
    "total_tolls",
    "avg_trip_distance_miles",
    "avg_trip_duration_min",
    "avg_speed_mph",
    "avg_fare_amount",
    "prev_total_revenue",
    "revenue_7d",
    "parts_sum",
    "difference",
}


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, np.generic):
        value = value.item()
        if isinstance(value, float) and math.isnan(value):
            return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime.combine(value, datetime.time())
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, column: str) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        tol = max(1e-9 * max(abs(a), abs(b)), 1e-9)
        if column in ROUNDED:
            tol = max(tol, 0.0100001)
        return abs(a - b) <= tol
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns=None, label: str = "") -> None:
    columns = list(columns or want.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns), (label, list(got.columns))
    g = sorted(rows_of(got, columns), key=_sort_key)
    w = sorted(rows_of(want, columns), key=_sort_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    bad = []
    for rg, rw in zip(g, w):
        for col, a, b in zip(columns, rg, rw):
            if not _close(a, b, col):
                bad.append((col, a, b, rg))
                break
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"
