"""Further indicators over silver trips: time series, shares, rankings, flows.

Functions take a measure frame (`indicators.trip_measures(silver)`) unless
they say otherwise.  Rankings and shares are computed on aggregates whose
size is bounded by the calendar, the code lists or the map grid, never on
trips, so their windows stay small however large the trip table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions.labels import payment_label, weekday_name
from cablake.functions.parsing import month_from_name
from cablake.functions.rounding import grid, ratio, round2
from cablake.operators.indicators import mean, ranked, total, trip_count

# Trip-distance bands in miles: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = (
    ("0-1", None, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20+", 20.0, None),
)


def hour_weekday_matrix(m: DataFrame) -> DataFrame:
    """Trips and average ticket per month, weekday and hour (the demand heat map)."""
    return (
        m.groupBy("pickup_month", "pickup_dayofweek", "pickup_hour")
        .agg(trip_count(), round2(mean("total")).alias("avg_total_amount"))
        .withColumn("weekday_name", weekday_name(F.col("pickup_dayofweek")))
    )


def daily_trip_counts(m: DataFrame) -> DataFrame:
    """Daily trips, revenue, tips and mean distance (UTC calendar days)."""
    return m.groupBy("pickup_date", "pickup_month").agg(
        trip_count(),
        round2(total("total")).alias("total_revenue"),
        round2(total("tip")).alias("total_tips"),
        round2(mean("dist")).alias("avg_trip_distance_miles"),
    )


def month_over_month_revenue(m: DataFrame) -> DataFrame:
    """Each month's revenue and trips beside the previous month that has trips."""
    monthly = m.groupBy("pickup_month").agg(trip_count(), total("total").alias("total_revenue"))
    # One row per month: the window orders a calendar-sized table.
    w = Window.orderBy("pickup_month")
    prev = monthly.select(
        "pickup_month",
        "trip_count",
        "total_revenue",
        F.lag("pickup_month").over(w).alias("prev_month"),
        F.lag("total_revenue").over(w).alias("prev_total_revenue"),
        F.lag("trip_count").over(w).alias("prev_trip_count"),
    )
    return prev.select(
        "pickup_month",
        "trip_count",
        round2(F.col("total_revenue")).alias("total_revenue"),
        "prev_month",
        round2(F.col("prev_total_revenue")).alias("prev_total_revenue"),
        ratio(F.col("total_revenue") - F.col("prev_total_revenue"), F.col("prev_total_revenue")).alias(
            "revenue_change"
        ),
        ratio(
            (F.col("trip_count") - F.col("prev_trip_count")).cast("double"),
            F.col("prev_trip_count").cast("double"),
        ).alias("trip_change"),
    )


def with_dropoff_grid(m: DataFrame, precision: int = 2) -> DataFrame:
    return m.withColumns(
        {
            "dropoff_lat_grid": grid(F.col("dropoff_latitude"), precision),
            "dropoff_lon_grid": grid(F.col("dropoff_longitude"), precision),
        }
    )


def top_demand_cells(m: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup cells of each month with their share of the month's trips.

    The ranking keeps k rows per month, which Spark applies map-side before
    the shuffle; the month's trip total comes from a one-row-per-month
    aggregate joined back, so no window spans all of a month's cells.
    """
    cells = m.groupBy("pickup_month", "pickup_lat_grid", "pickup_lon_grid").agg(
        trip_count(), round2(mean("total")).alias("avg_total_amount")
    )
    order = [
        F.desc("trip_count"),
        F.asc_nulls_last("pickup_lat_grid"),
        F.asc_nulls_last("pickup_lon_grid"),
    ]
    months = m.groupBy("pickup_month").agg(trip_count().alias("_month_trips"))
    top = ranked(cells, ["pickup_month"], order, k)
    return top.join(months, "pickup_month").select(
        "pickup_month",
        "rank",
        "pickup_lat_grid",
        "pickup_lon_grid",
        "trip_count",
        (F.col("trip_count") / F.col("_month_trips")).alias("share"),
        "avg_total_amount",
    )


def dropoff_demand_by_region(m: DataFrame, precision: int = 2) -> DataFrame:
    """Drop-off trips and average ticket per drop-off cell and pickup month."""
    return (
        with_dropoff_grid(m, precision)
        .groupBy("pickup_month", "dropoff_lat_grid", "dropoff_lon_grid")
        .agg(trip_count(), round2(mean("total")).alias("avg_total_amount"))
    )


def origin_destination_flows(m: DataFrame, precision: int = 2) -> DataFrame:
    """Trips between pickup and drop-off cells per month, with distance, duration and fare."""
    keys = ["pickup_month", "pickup_lat_grid", "pickup_lon_grid", "dropoff_lat_grid", "dropoff_lon_grid"]
    return (
        with_dropoff_grid(m, precision)
        .groupBy(*keys)
        .agg(
            trip_count(),
            round2(mean("dist")).alias("avg_trip_distance_miles"),
            round2(mean("dur")).alias("avg_trip_duration_min"),
            round2(mean("total")).alias("avg_total_amount"),
        )
    )


def peak_hours_by_weekday(m: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest hours of each weekday of each month."""
    counts = m.groupBy("pickup_month", "pickup_dayofweek", "pickup_hour").agg(trip_count())
    return ranked(
        counts, ["pickup_month", "pickup_dayofweek"], [F.desc("trip_count"), F.asc("pickup_hour")], k
    ).select(
        "pickup_month",
        "pickup_dayofweek",
        "rank",
        "pickup_hour",
        "trip_count",
        weekday_name(F.col("pickup_dayofweek")).alias("weekday_name"),
    )


def payment_share(m: DataFrame) -> DataFrame:
    """Each payment code's share of its month's trips and revenue."""
    groups = m.groupBy("pickup_month", "payment_type").agg(trip_count(), total("total").alias("_revenue"))
    month = Window.partitionBy("pickup_month")
    month_revenue = F.sum("_revenue").over(month)
    return groups.select(
        "pickup_month",
        "payment_type",
        payment_label(F.col("payment_type")).alias("payment_type_label"),
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(month)).alias("trip_share"),
        ratio(F.col("_revenue"), month_revenue).alias("revenue_share"),
    )


def vendor_monthly_summary(m: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and store-and-forward share per vendor and month."""
    stored = (F.col("store_and_fwd_flag") == "Y").cast("long")
    return m.groupBy("pickup_month", "vendor_id").agg(
        trip_count(),
        round2(total("total")).alias("total_revenue"),
        round2(mean("dist")).alias("avg_trip_distance_miles"),
        (F.sum(F.coalesce(stored, F.lit(0))) / F.sum("n")).alias("stored_share"),
    )


def ratecode_summary(m: DataFrame) -> DataFrame:
    """Trips, mean fare and distance and tolls per rate code and month."""
    return m.groupBy("pickup_month", "ratecode_id").agg(
        trip_count(),
        round2(mean("fare")).alias("avg_fare_amount"),
        round2(mean("dist")).alias("avg_trip_distance_miles"),
        round2(total("tolls")).alias("total_tolls"),
    )


def passenger_count_distribution(m: DataFrame) -> DataFrame:
    """Trips, share and mean ticket per passenger count and month."""
    groups = m.groupBy("pickup_month", "passenger_count").agg(
        trip_count(), round2(mean("total")).alias("avg_total_amount")
    )
    month = Window.partitionBy("pickup_month")
    return groups.select(
        "pickup_month",
        "passenger_count",
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(month)).alias("trip_share"),
        "avg_total_amount",
    )


def distance_band(distance) -> tuple:
    """(label, order) columns of the band a distance falls in."""
    label = None
    order = None
    for i, (name, low, high) in enumerate(DISTANCE_BANDS, start=1):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (distance >= low)
        if high is not None:
            cond = cond & (distance < high)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return label, order


def distance_bands(m: DataFrame) -> DataFrame:
    """Trips, ticket, duration and speed per distance band and month."""
    label, order = distance_band(F.col("trip_distance"))
    return (
        m.withColumns({"distance_band": label, "band_order": order})
        .groupBy("pickup_month", "distance_band", "band_order")
        .agg(
            trip_count(),
            round2(mean("total")).alias("avg_total_amount"),
            round2(mean("dur")).alias("avg_trip_duration_min"),
            round2(mean("speed")).alias("avg_speed_mph"),
        )
        .select(
            "pickup_month",
            "distance_band",
            F.col("band_order").cast("int").alias("band_order"),
            "trip_count",
            "avg_total_amount",
            "avg_trip_duration_min",
            "avg_speed_mph",
        )
    )


def speed_profile(m: DataFrame) -> DataFrame:
    """Mean per-trip speed and duration per weekday and hour over all months."""
    return (
        m.groupBy("pickup_dayofweek", "pickup_hour")
        .agg(
            trip_count(),
            round2(mean("speed")).alias("avg_speed_mph"),
            round2(mean("dur")).alias("avg_trip_duration_min"),
        )
        .withColumn("weekday_name", weekday_name(F.col("pickup_dayofweek")))
    )


def busiest_days(m: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the most trips in each month; ties go to the earlier date."""
    days = m.groupBy("pickup_month", "pickup_date").agg(
        trip_count(), round2(total("total")).alias("total_revenue")
    )
    return ranked(days, ["pickup_month"], [F.desc("trip_count"), F.asc("pickup_date")], k).select(
        "pickup_month", F.col("rank").cast("int").alias("rank"), "pickup_date", "trip_count", "total_revenue"
    )


def rolling_7day_trips(m: DataFrame) -> DataFrame:
    """Trips and revenue of the seven calendar days ending on each trip day."""
    days = m.groupBy("pickup_date").agg(trip_count(), total("total").alias("_revenue"))
    # One row per calendar day: a range frame over day numbers counts missing days as 0.
    w = Window.orderBy(F.unix_date(F.col("pickup_date"))).rangeBetween(-6, 0)
    return days.select(
        "pickup_date",
        "trip_count",
        F.sum("trip_count").over(w).cast("long").alias("trips_7d"),
        round2(F.sum("_revenue").over(w)).alias("revenue_7d"),
        (F.sum("trip_count").over(w) / F.lit(7.0)).alias("avg_daily_trips_7d"),
    )


def tip_rate_by_hour(m: DataFrame) -> DataFrame:
    """Tip over fare of card-paid trips per hour and month."""
    return (
        m.where(F.col("payment_type") == 1)
        .groupBy("pickup_month", "pickup_hour")
        .agg(
            trip_count(),
            ratio(total("tip"), total("fare")).alias("tip_rate"),
            round2(mean("tip")).alias("avg_tip"),
        )
    )


def trips_by_ref_vs_pickup_month(silver: DataFrame) -> DataFrame:
    """Trips per delivery month and pickup month, flagging late and early trips."""
    ref = month_from_name(F.col("source_file"))
    known = F.col("ref_month") != "unknown"
    return (
        silver.withColumn("ref_month", ref)
        .groupBy("ref_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .withColumns(
            {
                "is_late": F.when(known, F.col("pickup_month") < F.col("ref_month")),
                "is_early": F.when(known, F.col("pickup_month") > F.col("ref_month")),
            }
        )
    )


def demand_anomaly_hours(silver: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Pickup hours whose trip count is unusual for their weekday and hour.

    Hourly counts are compared with the mean and population standard deviation
    of the same weekday and hour over all dates present.  The profile has at
    most 7 x 24 rows, and joining it back lets adaptive execution broadcast it.
    """
    hourly = silver.groupBy("pickup_date", "pickup_hour", "pickup_dayofweek", "pickup_month").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    profile = hourly.groupBy("pickup_dayofweek", "pickup_hour").agg(
        F.avg("trip_count").alias("expected"), F.stddev_pop("trip_count").alias("_sd")
    )
    scored = hourly.join(profile, ["pickup_dayofweek", "pickup_hour"]).withColumn(
        "z", ratio(F.col("trip_count") - F.col("expected"), F.col("_sd"))
    )
    return scored.where(
        (F.col("_sd") > 0) & (F.abs(F.col("trip_count") - F.col("expected")) > F.lit(threshold) * F.col("_sd"))
    ).select("pickup_date", "pickup_hour", "pickup_month", "trip_count", "expected", "z")
