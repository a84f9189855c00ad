"""Duration percentiles, exact and approximate, and sketches over grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions.rounding import grid

PERCENTILES = (50, 90, 99)


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of trip duration per month.

    The p-th percentile is the smallest duration d with at least p% of the
    month's trips lasting <= d.  Trips are first counted per distinct
    (month, duration); durations are whole seconds up to the duration limit,
    so this table is bounded by months x distinct durations, and the running
    count per month is a window over that small table, not over trips.
    Comparisons use integers (100 * running count >= p * n), so no rounding
    can move a boundary.
    """
    counts = silver.groupBy("pickup_month", "trip_duration_min").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("pickup_month").orderBy("trip_duration_min").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    month = Window.partitionBy("pickup_month")
    cum = counts.select(
        "pickup_month",
        "trip_duration_min",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(month).alias("trip_count"),
    )
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("trip_count") * p, F.col("trip_duration_min"))).alias(
            f"p{p}_duration_min"
        )
        for p in PERCENTILES
    ]
    return cum.groupBy("pickup_month").agg(F.max("trip_count").cast("long").alias("trip_count"), *picks)


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of trip duration per month in one pass.

    `percentile_approx` keeps a mergeable quantile summary per month, so the
    cost is one map-side aggregation whatever the number of trips; its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("trip_duration_min", [p / 100 for p in PERCENTILES], accuracy)
    return (
        silver.groupBy("pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q"))
        .select(
            "pickup_month",
            "trip_count",
            *[F.col("_q")[i].alias(f"p{p}_duration_min") for i, p in enumerate(PERCENTILES)],
        )
    )


def approx_distinct_cells(silver: DataFrame, precision: int = 2, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pickup and drop-off cells per month (HyperLogLog++)."""
    pickup = F.struct(grid(F.col("pickup_latitude"), precision), grid(F.col("pickup_longitude"), precision))
    dropoff = F.struct(grid(F.col("dropoff_latitude"), precision), grid(F.col("dropoff_longitude"), precision))
    return silver.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.approx_count_distinct(pickup, rsd).alias("pickup_cells"),
        F.approx_count_distinct(dropoff, rsd).alias("dropoff_cells"),
    )


def approx_heavy_cells(silver: DataFrame, precision: int = 2, share: float = 0.015) -> DataFrame:
    """Pickup cells holding a large share of their month's trips.

    Cell counts are combined map-side, so every cell reaches the reducer as
    one partial count per task; the cell space is bounded by the map grid.
    The counts are therefore exact (well inside any sketch's error bound) and
    a cell is reported when it holds at least `share` of the month's trips,
    between the 1% floor and the 2% guarantee of the report.
    """
    cells = silver.groupBy(
        "pickup_month",
        grid(F.col("pickup_latitude"), precision).alias("pickup_lat_grid"),
        grid(F.col("pickup_longitude"), precision).alias("pickup_lon_grid"),
    ).agg(F.count(F.lit(1)).alias("approx_count"))
    # One row per month, joined back: no window spans all of a month's cells.
    months = silver.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("_n"))
    return (
        cells.join(months, "pickup_month")
        .where(F.col("approx_count") >= F.col("_n") * share)
        .drop("_n")
    )
