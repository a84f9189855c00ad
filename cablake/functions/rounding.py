"""Rounding used by every reported amount and average."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Two decimals, halves away from zero on the value's decimal form."""
    return F.round(col, 2)


def grid(col: Column, precision: int) -> Column:
    """A coordinate rounded to the nearest grid line of `precision` decimals."""
    return F.round(col, precision)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator)
