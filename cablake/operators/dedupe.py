"""Removal of trips delivered more than once.

A trip is identified by vendor, pickup and drop-off times, distance and total
(NULLs equal each other).  The survivor is the copy with the smallest
(source_file, line_no), so results never depend on partitioning or order.

The first and the last operator are aggregations keyed by the trip, not windows: Spark combines
copies map-side before the shuffle, so even a key held by a large share of all
rows reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.config import DEDUPE_KEY, LINE_ID_COLUMNS


def dedupe_trips(rows: DataFrame, valid: Column | None = None, columns=None, within=()) -> DataFrame:
    """One row per trip key among valid rows: the copy with the smallest line id.

    `valid` marks the rows that may survive (all rows when omitted).  Passing
    it instead of filtering first keeps the validity test inside the same
    projection as the typing it depends on, so every value is parsed once
    and nothing is pushed back into the scan.  `columns` names those to carry
    along (all when omitted): the survivor travels as one value, which Spark
    cannot prune by itself.  `within` names columns that all valid copies of a
    trip share: rows that are already dealt by them are not shuffled again.
    """
    columns = list(columns or [c for c in rows.columns if not c.startswith("_")])
    rest = [c for c in columns if c not in LINE_ID_COLUMNS]
    ordered = F.struct(*LINE_ID_COLUMNS, *rest)
    candidate = ordered if valid is None else F.when(valid, ordered)
    return (
        rows.groupBy(*within, *DEDUPE_KEY)
        .agg(F.min(candidate).alias("_survivor"))
        .where(F.col("_survivor").isNotNull())
        .select(*[F.col(f"_survivor.{c}").alias(c) for c in columns])
    )


def without_keys(rows: DataFrame, others: DataFrame, keys) -> DataFrame:
    """Rows whose key (NULLs equal) is not among those of `others`."""
    found = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]
    return rows.join(found, reduce(Column.__and__, same), "left_anti")


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """Trip keys held by two or more valid rows, with the copy that was kept."""
    p = F.col("payment_type")
    return (
        valid.groupBy(*DEDUPE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min(F.struct(*LINE_ID_COLUMNS)).alias("_kept"),
            F.min(p).alias("_pmin"),
            F.max(p).alias("_pmax"),
            F.count(p).alias("_pset"),
        )
        .where(F.col("copies") >= 2)
        .select(
            *DEDUPE_KEY,
            "copies",
            "files",
            F.col("_kept.source_file").alias("kept_source_file"),
            F.col("_kept.line_no").alias("kept_line_no"),
            (
                F.coalesce(F.col("_pmin") != F.col("_pmax"), F.lit(False))
                | ((F.col("_pset") > 0) & (F.col("_pset") < F.col("copies")))
            ).alias("differing_payment"),
        )
    )
