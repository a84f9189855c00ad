"""Naming and typing of delivered trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.config import COLUMN_ALIASES, DOUBLE_COLUMNS, INT_COLUMNS, TIME_COLUMNS, TYPED_COLUMNS
from cablake.functions.parsing import parse_double, parse_truncated_int, parse_utc_timestamp


def normalize_schema(df: DataFrame) -> DataFrame:
    """Rename vendor and rate-code columns to snake case, whatever their spelling.

    `VendorID` becomes `vendor_id`; `RatecodeID` and `RateCodeID` (any case)
    become `ratecode_id`.  Other columns keep their names and order, and a
    missing alias is simply not renamed.
    """
    renames = {c: COLUMN_ALIASES[c.lower()] for c in df.columns if c.lower() in COLUMN_ALIASES}
    return df.withColumnsRenamed(renames) if renames else df


def cast_types(df: DataFrame) -> DataFrame:
    """Type the text columns of a normalized delivery; bad text becomes NULL.

    Times parse as UTC wall-clock, amounts, distances and coordinates as
    finite doubles, codes and counts as truncated ints.  No row is dropped.
    Columns absent from the input are added as typed NULLs, so deliveries of
    any layout come out with one schema.
    """
    typed = {}
    for name in TIME_COLUMNS:
        typed[name] = parse_utc_timestamp(_text(df, name))
    for name in INT_COLUMNS:
        typed[name] = parse_truncated_int(_text(df, name))
    for name in DOUBLE_COLUMNS:
        typed[name] = parse_double(_text(df, name))
    if "store_and_fwd_flag" not in df.columns:
        typed["store_and_fwd_flag"] = F.lit(None).cast("string")
    out = df.withColumns(typed)
    extra = [c for c in df.columns if c not in TYPED_COLUMNS]
    return out.select(*TYPED_COLUMNS, *extra)


def _text(df: DataFrame, name: str):
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")
