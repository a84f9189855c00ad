"""Next week's pickups of every map cell, hour by hour."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.functions.rounding import grid
from cablake.session import checkpoint_root

CELL = ["pickup_lat_grid", "pickup_lon_grid"]
WEEK_HOURS = 168
# Half-lives of a week's weight, in weeks, and weeks of the city's own rhythm
# that a cell's rhythm starts with; the week before the forecast decides.
HALF_LIVES = (1.0, 3.0, 8.0)
PULLS = (5.0, 25.0)


def _smoothed(counts: DataFrame, cells: DataFrame, first_age: int, half_life: float, pull: float) -> DataFrame:
    """(cell, hour, predicted) for the week before those of age `first_age` and more.

    Older weeks weigh less.  Each cell's level is spread over the hours as the
    city's trips are, and its own trips of an hour move that the more of them
    there are.  Weeks without any trip in the city don't count.
    """
    weight = F.pow(F.lit(0.5), (F.col("age") - first_age) / half_life)
    past = counts.where(F.col("age") >= first_age).withColumn("weight", weight)
    weeks = past.select("age", "weight").distinct().agg(F.sum("weight").alias("weeks"))
    hours = past.groupBy("hour").agg(F.sum(F.col("trips") * F.col("weight")).alias("in_hour"))
    city = past.agg(F.sum(F.col("trips") * F.col("weight")).alias("in_city"))
    own = past.groupBy(*CELL, "hour").agg(F.sum(F.col("trips") * F.col("weight")).alias("own"))
    level = own.groupBy(*CELL).agg(F.sum("own").alias("in_cell"))
    every_hour = counts.sparkSession.range(WEEK_HOURS).select(F.col("id").alias("hour")).join(hours, "hour", "left")
    # One row each: the number of weeks and the city's sum.
    every_hour = every_hour.join(F.broadcast(weeks)).join(F.broadcast(city))
    spread = cells.join(level, CELL, "left").join(F.broadcast(every_hour)).join(own, [*CELL, "hour"], "left")
    of_city = F.coalesce(F.col("in_cell") * F.col("in_hour") / F.col("in_city"), F.lit(0.0)) / F.col("weeks")
    predicted = (F.coalesce("own", F.lit(0.0)) + pull * of_city) / (F.col("weeks") + pull)
    return spread.select(*CELL, "hour", F.coalesce(predicted, F.lit(0.0)).alias("predicted"))


def _with_counts(predicted: DataFrame, counts: DataFrame, age: int) -> DataFrame:
    actual = counts.where(F.col("age") == age).select(*CELL, "hour", "trips")
    return predicted.join(actual, [*CELL, "hour"], "left").withColumn("trip_count", F.coalesce("trips", F.lit(0)))


def hourly_demand_forecast(silver: DataFrame, start: str = "2016-03-25 00:00:00", precision: int = 2) -> DataFrame:
    """Predicted and real pickups of each cell for the 168 hours from `start` (UTC).

    Only trips before `start` are learnt from, and only cells with one of them
    are predicted.  How fast old weeks fade and how closely cells follow the
    city is chosen by the error for the last week before `start`, predicted
    from the weeks before it.  Trips are summed by cell, week and hour first.
    """
    checkpoint_root(silver.sparkSession)
    begin = int(datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp())
    hours = F.floor((F.unix_seconds("tpep_pickup_datetime") - begin) / 3600)
    place = [grid(F.col(f"pickup_{axis}"), precision).alias(name) for axis, name in zip(("latitude", "longitude"), CELL, strict=True)]
    week = -F.floor(F.col("since") / WEEK_HOURS)  # 0: the week from start, 1: the last one before it
    counts = silver.select(*place, hours.alias("since")).where(F.col("since") < WEEK_HOURS)
    counts = counts.groupBy(*CELL, week.alias("age"), F.pmod("since", F.lit(WEEK_HOURS)).alias("hour")).agg(F.count("*").alias("trips")).checkpoint()

    cells = counts.where("age >= 1").select(*CELL).distinct()
    error: Column = F.sum(F.pow(F.col("predicted") - F.col("trip_count"), F.lit(2)))
    settings = [(half_life, pull) for half_life in HALF_LIVES for pull in PULLS]
    earlier = counts.where("age >= 2").select(*CELL).distinct()
    missed = [_with_counts(_smoothed(counts, earlier, 2, *each), counts, 1).agg(error).first()[0] for each in settings]
    chosen = min(zip(missed, settings, strict=True), key=lambda x: (x[0] is None, x[0] or 0.0))[1]
    found = _with_counts(_smoothed(counts, cells, 1, *chosen), counts, 0)
    moment = F.timestamp_seconds(F.lit(begin) + F.col("hour") * 3600)
    return found.select(*CELL, moment.alias("hour_start"), F.col("predicted").alias("predicted_trips"), "trip_count")
