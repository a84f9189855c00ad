"""Fleet planning: trips under way at once, and trips that could share a ride.

Both reports first sum trips over short spans of time, which Spark does before
the shuffle, so that a busy hour or route never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cablake.functions.rounding import grid

HOUR = 3600
# Slots of a route that are compared together: a day of ten-minute slots.
BLOCK_SLOTS = 144


def trips_in_progress(silver: DataFrame) -> DataFrame:
    """Greatest and mean number of trips under way in each clock hour with any.

    A trip counts from its pickup to just before its drop-off, both cut to
    whole seconds, in every hour that it touches.
    """
    spans = silver.select(
        F.unix_seconds("tpep_pickup_datetime").alias("begin"), F.unix_seconds("tpep_dropoff_datetime").alias("end")
    ).where("begin < end")
    hours = F.sequence(F.floor(F.col("begin") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    parts = spans.select("begin", "end", F.explode(hours).alias("hour")).select(
        "hour",
        F.greatest(F.col("begin") - F.col("hour") * HOUR, F.lit(0)).alias("begin"),
        F.least(F.col("end") - F.col("hour") * HOUR, F.lit(HOUR)).alias("end"),
    )
    changes = F.explode(
        F.array(
            F.struct(F.col("begin").alias("second"), F.lit(1).alias("change"), (F.col("end") - F.col("begin")).alias("busy")),
            F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy")),
        )
    )
    seconds = (
        parts.select("hour", changes.alias("x"))
        .groupBy("hour", "x.second")
        .agg(F.sum("x.change").alias("change"), F.sum("x.busy").alias("busy"))
    )
    # At most one row per second of an hour.
    so_far = Window.partitionBy("hour").orderBy("second")
    return (
        seconds.withColumn("trips", F.sum("change").over(so_far))
        .groupBy("hour")
        .agg(F.max("trips").alias("peak_trips"), (F.sum("busy") / HOUR).alias("avg_trips"))
        .select(F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "peak_trips", "avg_trips")
    )


def shared_ride_potential(silver: DataFrame, precision: int = 2, window: int = 600) -> DataFrame:
    """Trips per month and hour that another trip on the same route could have taken along.

    Two trips match if they join the same map cells and start at most `window`
    seconds apart.  Time is cut into slots of that length: trips of one slot
    match each other, and a trip alone in its slot is compared with the last
    trip of the slot before and the first of the slot after.  A route's slots
    are compared in blocks, which also see the slots next to them: the rows of
    a block are bounded by its time, however busy the route.
    """
    width = max(1, window)
    route = ["from_lat", "from_lon", "to_lat", "to_lon"]
    second = F.unix_seconds("tpep_pickup_datetime")
    groups = (
        silver.select(
            grid(F.col("pickup_latitude"), precision).alias("from_lat"),
            grid(F.col("pickup_longitude"), precision).alias("from_lon"),
            grid(F.col("dropoff_latitude"), precision).alias("to_lat"),
            grid(F.col("dropoff_longitude"), precision).alias("to_lon"),
            F.floor(second / width).alias("slot"),
            second.alias("second"),
            "pickup_month",
            "pickup_hour",
        )
        .groupBy(*route, "slot", "pickup_month", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.min("second").alias("first"), F.max("second").alias("last"))
    )
    home = F.floor(F.col("slot") / BLOCK_SLOTS)
    seen_in = F.array_distinct(F.array(home, *[F.floor((F.col("slot") + step) / BLOCK_SLOTS) for step in (-1, 1)]))
    by_slot = Window.partitionBy(*route, "block").orderBy("slot")
    near = groups.withColumn("block", F.explode(seen_in)).withColumns(
        {
            "in_slot": F.sum("trips").over(by_slot.rangeBetween(0, 0)),
            "before": F.max("last").over(by_slot.rangeBetween(-1, -1)),
            "after": F.min("first").over(by_slot.rangeBetween(1, 1)),
        }
    )
    close = (F.col("first") - F.col("before") <= window) | (F.col("after") - F.col("last") <= window)
    matched = F.when((F.col("in_slot") > 1) | close, F.col("trips")).otherwise(0)
    return (
        near.where(F.col("block") == home)
        .groupBy("pickup_month", "pickup_hour")
        .agg(F.sum("trips").alias("trip_count"), F.sum(matched).alias("shareable_trips"))
        .withColumn("shareable_share", F.col("shareable_trips") / F.col("trip_count"))
    )
