"""Trips delivered again with a slightly changed time or total."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.config import LINE_ID_COLUMNS

# What near copies have in common; nulls equal each other.
SAME = ("vendor_id", "trip_distance", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def near_duplicate_trips(silver: DataFrame, max_seconds: int = 120, max_amount: float = 1.0) -> DataFrame:
    """Trips with a near copy in an earlier line, and the first such copy.

    Near copies agree in vendor, distance and both points; their pickup and
    drop-off times differ by at most `max_seconds` and their totals by at most
    `max_amount`.  Most trips share points and distance with no other and drop
    out by an aggregate.  The others are cut into slots of time, time and money
    as wide as these limits, and each trip is compared with those in its own
    and the adjoining slots.  So trips that all share one faulty point are
    matched only where they are close in all three.
    """
    cents = F.col("total_amount").cast("decimal(22,6)")
    begin, end = F.unix_seconds("tpep_pickup_datetime"), F.unix_seconds("tpep_dropoff_datetime")
    place = F.xxhash64(*SAME)
    trips = silver.select(*LINE_ID_COLUMNS, *SAME, begin.alias("begin"), end.alias("end"), cents.alias("total"), place.alias("place"))
    shared = trips.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place")
    trips = trips.join(shared, "place", "left_semi")

    time, money = F.lit(max(1, max_seconds)), F.lit(max(Decimal(str(max_amount)), Decimal("0.01")))
    slots = {"begin_slot": F.floor(F.col("begin") / time), "end_slot": F.floor(F.col("end") / time), "total_slot": F.floor(F.col("total") / money)}
    slotted = trips.withColumns(slots)
    earlier = slotted.select(F.struct(*LINE_ID_COLUMNS, "begin", "total").alias("copy"), F.struct(*SAME).alias("as"), F.col("end").alias("copy_end"), "place", *slots)
    for name in slots:
        slotted = slotted.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))

    def close(value: Column, other: Column, limit: Column) -> Column:
        return F.abs(value - other) <= limit

    seconds, amount = F.lit(max_seconds), F.lit(Decimal(str(max_amount)))
    pairs = slotted.join(earlier, ["place", *slots]).where(
        (F.struct("copy.source_file", "copy.line_no") < F.struct(*LINE_ID_COLUMNS))
        & F.struct(*SAME).eqNullSafe(F.col("as"))
        & close(F.col("begin"), F.col("copy.begin"), seconds)
        & close(F.col("end"), F.col("copy_end"), seconds)
        & close(F.col("total"), F.col("copy.total"), amount)
    )
    first = pairs.groupBy(*LINE_ID_COLUMNS, "begin", "total").agg(F.min("copy").alias("copy"))
    return first.select(
        *LINE_ID_COLUMNS,
        F.col("copy.source_file").alias("first_source_file"),
        F.col("copy.line_no").alias("first_line_no"),
        (F.col("begin") - F.col("copy.begin")).alias("pickup_shift_sec"),
        (F.col("total") - F.col("copy.total")).cast("double").alias("total_change"),
    )
