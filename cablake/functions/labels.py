"""Lookups from codes to display labels, kept as literal maps.

A literal map is constant-folded by Catalyst, so a lookup costs one hash probe
per row and needs no join.  Unknown and NULL codes give a NULL label and the
row is kept.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cablake.config import PAYMENT_LABELS, WEEKDAY_LABELS


def literal_map(mapping: dict) -> Column:
    """A MapType literal built from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def label_of(code: Column, mapping: dict) -> Column:
    """The label of a code, NULL when the code is NULL or not in the mapping."""
    return F.try_element_at(literal_map(mapping), code)


def payment_label(code: Column) -> Column:
    return label_of(code, PAYMENT_LABELS)


def weekday_name(day: Column) -> Column:
    return label_of(day, WEEKDAY_LABELS)
