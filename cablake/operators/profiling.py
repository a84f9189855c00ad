"""Profiles of delivered text and consistency checks of clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.config import CHARGE_COLUMNS, COLUMN_ALIASES, TRIP_VALUE_COLUMNS
from cablake.functions.parsing import parse_double, parse_truncated_int, parse_utc_timestamp
from cablake.functions.rounding import round2


def _typed_value(name: str):
    """The typed form of a delivered column, as cast_types computes it."""
    col = F.col(name)
    target = COLUMN_ALIASES.get(name.lower(), name)
    if target in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return parse_utc_timestamp(col)
    if target in ("vendor_id", "ratecode_id", "passenger_count", "payment_type"):
        return parse_truncated_int(col)
    if target == "store_and_fwd_flag":
        return F.when(F.trim(col).isin("Y", "N"), F.trim(col))
    return parse_double(col)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per delivered value column: rows, NULLs, unparsable values and longest value.

    One scan computes all columns' aggregates side by side; the wide row is
    then unpivoted into one row per column.
    """
    columns = [c for c in TRIP_VALUE_COLUMNS if c in raw.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c).isNotNull() & _typed_value(c).isNull()).alias(f"{c}__bad"),
            F.max(F.length(F.col(c))).alias(f"{c}__maxlen"),
        ]
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__nulls").alias("null_count"),
                    F.col(f"{c}__bad").alias("bad_count"),
                    F.col(f"{c}__maxlen").cast("int").alias("max_length"),
                )
                for c in columns
            ]
        )
    ).alias("p")
    return wide.select("rows", stacked).select(
        "p.column_name", "rows", "p.null_count", "p.bad_count", "p.max_length"
    )


def amount_reconciliation(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Clean trips whose total differs from the sum of their charges (NULL charges count 0)."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COLUMNS), F.lit(0.0))
    return (
        silver.withColumn("_parts", parts)
        .withColumn("_diff", F.col("total_amount") - F.col("_parts"))
        .where(F.abs(F.col("_diff")) > tolerance)
        .select(
            "source_file",
            "line_no",
            "total_amount",
            round2(F.col("_parts")).alias("parts_sum"),
            round2(F.col("_diff")).alias("difference"),
        )
    )
