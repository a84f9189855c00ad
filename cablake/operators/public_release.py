"""Trips for outside use, each placed only as finely as `k` trips share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions.rounding import grid

ENDS = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
CELLS = ("pickup_lat_grid", "pickup_lon_grid", "dropoff_lat_grid", "dropoff_lon_grid")
# Decimals of the cells and length of the period at each level, from fine to coarse.
LEVELS = ((2, "hour"), (1, "hour"), (1, "day"), (1, "month"))
COPIES = 10_000


def public_trip_release(trips: DataFrame, k: int = 5) -> DataFrame:
    """(level, period_start, four cell coordinates, total_amount) of each trip that can be released.

    A trip is released at the first level at which `k` trips or more, not
    released before, share its cells and period.  Trips that no level hides
    well enough are withheld.  Equal trips are counted before they are
    compared, so that a busy hour on one route is a few rows, and spread out
    again at the end.
    """
    fine, coarse = ([f"{name}_{decimals}" for name in CELLS] for decimals in (2, 1))
    cells = [grid(F.col(end), decimals).alias(f"{name}_{decimals}") for decimals in (2, 1) for end, name in zip(ENDS, CELLS, strict=True)]
    placed = trips.select(F.date_trunc("hour", "tpep_pickup_datetime").alias("hour"), *cells, F.round("total_amount", 0).alias("total_amount"))
    rows = placed.groupBy("hour", *fine, *coarse, "total_amount").agg(F.count("*").alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, (decimals, period) in enumerate(LEVELS, 1):
        # Released rows go elsewhere, so that a group holds few rows at the coarse levels.
        elsewhere = F.when(F.col("level").isNotNull(), F.xxhash64("hour", *fine))
        group = Window.partitionBy(F.date_trunc(period, "hour"), *(fine if decimals == 2 else coarse), elsewhere)
        rows = rows.withColumn("level", F.coalesce("level", F.when(F.sum("n").over(group) >= k, F.lit(level))))

    def by_level(values) -> F.Column:
        return F.element_at(F.array(*values), F.col("level"))

    released = rows.where("level is not null").select(
        "level",
        by_level([F.date_trunc(period, "hour") for _, period in LEVELS]).alias("period_start"),
        *[by_level([F.col(f"{name}_{decimals}") for decimals, _ in LEVELS]).alias(name) for name in CELLS],
        "total_amount",
        "n",
        F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES))).alias("first"),
    )
    copies = F.sequence(F.lit(1), F.least(F.lit(COPIES), F.col("n") - F.col("first")))
    return released.hint("rebalance").withColumn("copy", F.explode(copies)).drop("n", "first", "copy")
