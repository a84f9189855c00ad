"""The seven indicator (gold) tables and the additive measures behind them.

Every indicator is a grouping of additive measures: trip counts, sums and
non-NULL counts.  `trip_measures` gives each silver trip its measures, and
`rollup` adds them up over any keys.  Because the measures are additive, the
indicators can be computed from trips directly or from a pre-aggregated cube
of trips (see `gold_cube`): the gold build scans silver once, aggregates it
map-side into the cube, and derives all seven tables from that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions.labels import payment_label, weekday_name
from cablake.functions.rounding import grid, ratio, round2

# measure name -> source column; each gets a sum `s_<name>` and a count `c_<name>`.
SUMMED = {
    "total": "total_amount",
    "fare": "fare_amount",
    "tip": "tip_amount",
    "tolls": "tolls_amount",
    "dist": "trip_distance",
    "dur": "trip_duration_min",
    "speed": "avg_speed_mph",
}
MEASURE_COLUMNS = ["n"] + [f"{p}_{m}" for m in SUMMED for p in ("s", "c")]

# Grain of the cube that serves all seven indicator tables.
CUBE_KEYS = (
    "pickup_month",
    "pickup_hour",
    "pickup_dayofweek",
    "payment_type",
    "pickup_lat_grid",
    "pickup_lon_grid",
)


def trip_measures(silver: DataFrame, precision: int = 2) -> DataFrame:
    """Silver trips with pickup grid cells and one set of additive measures per trip.

    Cells and measures whose source column the trips lack are left out.
    """
    cols = {"n": F.lit(1).cast("long")}
    for cell, src in (("pickup_lat_grid", "pickup_latitude"), ("pickup_lon_grid", "pickup_longitude")):
        if src in silver.columns:
            cols[cell] = grid(F.col(src), precision)
    for m, src in SUMMED.items():
        if src not in silver.columns:
            continue
        cols[f"s_{m}"] = F.col(src).cast("double")
        cols[f"c_{m}"] = F.col(src).isNotNull().cast("long")
    return silver.withColumns(cols)


def rollup(measures: DataFrame, keys) -> DataFrame:
    """Measures summed over `keys`; the result is again a measure frame."""
    return measures.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MEASURE_COLUMNS])


def gold_cube(silver: DataFrame, precision: int = 2) -> DataFrame:
    """Silver reduced to the finest grain any indicator table needs."""
    return rollup(trip_measures(silver, precision), CUBE_KEYS)


def trip_count() -> Column:
    return F.sum("n").cast("long").alias("trip_count")


def mean(m: str) -> Column:
    return ratio(F.sum(f"s_{m}"), F.sum(f"c_{m}"))


def total(m: str) -> Column:
    """Sum over non-NULL values, NULL when there are none."""
    return F.when(F.sum(f"c_{m}") > 0, F.sum(f"s_{m}"))


def trips_by_hour(m: DataFrame) -> DataFrame:
    """Trips and average ticket per pickup month and hour."""
    return (
        m.groupBy("pickup_month", "pickup_hour")
        .agg(trip_count(), round2(mean("total")).alias("avg_total_amount"))
        .orderBy("pickup_month", "pickup_hour")
    )


def trips_by_weekday(m: DataFrame) -> DataFrame:
    """Trips per pickup month and weekday, with the weekday name."""
    return (
        m.groupBy("pickup_month", "pickup_dayofweek")
        .agg(trip_count())
        .withColumn("weekday_name", weekday_name(F.col("pickup_dayofweek")))
        .orderBy("pickup_month", "pickup_dayofweek")
    )


def revenue_aggregates(m: DataFrame) -> DataFrame:
    """Unrounded monthly revenue sums."""
    return m.groupBy("pickup_month").agg(
        trip_count(),
        total("total").alias("total_revenue"),
        total("fare").alias("total_fare"),
        total("tip").alias("total_tips"),
        total("tolls").alias("total_tolls"),
        mean("tip").alias("avg_tip"),
    )


def revenue_by_period(m: DataFrame) -> DataFrame:
    """Monthly trips, revenue, fares, tips, tolls and average tip."""
    money = ["total_revenue", "total_fare", "total_tips", "total_tolls", "avg_tip"]
    return (
        revenue_aggregates(m)
        .withColumns({c: round2(F.col(c)) for c in money})
        .orderBy("pickup_month")
    )


def distance_duration_stats(m: DataFrame) -> DataFrame:
    """Monthly mean distance, duration and per-trip speed."""
    return (
        m.groupBy("pickup_month")
        .agg(
            round2(mean("dist")).alias("avg_trip_distance_miles"),
            round2(mean("dur")).alias("avg_trip_duration_min"),
            round2(mean("speed")).alias("avg_speed_mph"),
        )
        .orderBy("pickup_month")
    )


def demand_by_region(m: DataFrame) -> DataFrame:
    """Trips and average ticket per pickup grid cell and month, busiest first."""
    keys = ["pickup_month", "pickup_lat_grid", "pickup_lon_grid"]
    return (
        m.groupBy(*keys)
        .agg(trip_count(), round2(mean("total")).alias("avg_total_amount"))
        .orderBy(F.desc("trip_count"), *keys)
    )


def payment_type_distribution(m: DataFrame) -> DataFrame:
    """Trips, average tip and revenue per payment code and month, with its label."""
    return (
        m.groupBy("pickup_month", "payment_type")
        .agg(
            trip_count(),
            round2(mean("tip")).alias("avg_tip"),
            round2(total("total")).alias("total_revenue"),
        )
        .withColumn("payment_type_label", payment_label(F.col("payment_type")))
        .orderBy("pickup_month", "payment_type")
    )


def ranked(counts: DataFrame, within, order, k: int) -> DataFrame:
    """Rows ranked 1..k inside each `within` group by `order` (no gaps)."""
    w = Window.partitionBy(*within).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def peak_hours(m: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest pickup hours of each month; ties go to the earlier hour."""
    counts = m.groupBy("pickup_month", "pickup_hour").agg(trip_count())
    return (
        ranked(counts, ["pickup_month"], [F.desc("trip_count"), F.asc("pickup_hour")], k)
        .select("pickup_month", "pickup_hour", "trip_count", "rank")
        .orderBy("pickup_month", "rank")
    )


GOLD_BUILDERS = {
    "trips_by_hour": trips_by_hour,
    "trips_by_weekday": trips_by_weekday,
    "revenue_by_period": revenue_by_period,
    "distance_duration_stats": distance_duration_stats,
    "demand_by_region": demand_by_region,
    "payment_type_distribution": payment_type_distribution,
    "peak_hours": peak_hours,
}

# Key columns of each indicator table, used for sorting exports and upserts.
GOLD_KEYS = {
    "trips_by_hour": ("pickup_month", "pickup_hour"),
    "trips_by_weekday": ("pickup_month", "pickup_dayofweek"),
    "revenue_by_period": ("pickup_month",),
    "distance_duration_stats": ("pickup_month",),
    "demand_by_region": ("pickup_month", "pickup_lat_grid", "pickup_lon_grid"),
    "payment_type_distribution": ("pickup_month", "payment_type"),
    "peak_hours": ("pickup_month", "rank"),
}
