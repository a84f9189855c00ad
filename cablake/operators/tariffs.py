"""Dates on which the fare per mile jumped to a new lasting level."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Choices whose costs differ by less are equally good.
TIE = 1e-9


def daily_fare_per_mile(silver: DataFrame, min_trips: int = 30, ratecode: int = 1) -> DataFrame:
    """(pickup_date, level): each date's median fare per mile, by nearest rank.

    Trips are counted by cents per mile first; only those of the cent that
    holds the median are then counted by exact value.  No task has to sort all
    trips of a date.
    """
    ratio = F.col("fare_amount") / F.col("trip_distance")
    rates = silver.where(F.col("ratecode_id") == ratecode).select("pickup_date", ratio.alias("level"), F.floor(ratio * 100).alias("cent")).where("level is not null")

    def median(counts: DataFrame, value: str, keep: list[str]) -> DataFrame:
        """The first row of each date at which half of all its trips are reached."""
        so_far = F.sum("n").over(Window.partitionBy("pickup_date").orderBy(value))
        reached = counts.withColumn("so_far", so_far + F.col("before")).where(F.col("so_far") * 2 >= F.col("trips"))
        return reached.groupBy("pickup_date").agg(F.min(F.struct(value, *keep)).alias("first")).select("pickup_date", "first.*")

    cents = rates.groupBy("pickup_date", "cent").agg(F.count("*").alias("n"))
    cents = cents.withColumns({"trips": F.sum("n").over(Window.partitionBy("pickup_date")), "before": F.lit(0)})
    middle = median(cents.where(F.col("trips") >= min_trips), "cent", ["trips", "so_far", "n"])
    middle = middle.select("pickup_date", "cent", "trips", (F.col("so_far") - F.col("n")).alias("before"))
    values = rates.join(middle, ["pickup_date", "cent"]).groupBy("pickup_date", "level", "trips", "before").agg(F.count("*").alias("n"))
    return median(values, "level", [])


def best_cuts(levels: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared differences from segment means plus `penalty` for each cut are least.

    Among equally good choices the fewest cuts win, then the earliest.
    """
    size = len(levels)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (levels - levels.mean(), (levels - levels.mean()) ** 2)) if size else ([0.0], [0.0])
    cost, cuts, after = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64), np.full(size + 1, size)
    for start in range(size - 1, -1, -1):
        end = np.arange(start + 1, size + 1)
        inner = end < size
        total = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + cost[end] + penalty * inner
        good = np.flatnonzero(total <= total.min() + TIE)
        number = cuts[end[good]] + inner[good]
        best = good[np.argmin(number)]
        cost[start], cuts[start], after[start] = total[best], number.min(), end[best]
    found, place = [], int(after[0]) if size else 0
    while place < size:
        found.append(place)
        place = int(after[place])
    return found


def tariff_change_dates(silver: DataFrame, min_trips: int = 30, penalty: float = 0.5) -> DataFrame:
    """(change_date, old_fare_per_mile, new_fare_per_mile) of each lasting jump of the standard fare.

    The dates' levels come from Spark; the calendar bounds them, so that the
    driver can search the best cuts of the whole series.
    """
    days = daily_fare_per_mile(silver, min_trips).orderBy("pickup_date").collect()
    levels = np.array([day["level"] for day in days])
    cuts = best_cuts(levels, penalty)
    means = [float(part.mean()) for part in np.split(levels, cuts)] if len(levels) else []
    rows = [(days[cut]["pickup_date"], means[i], means[i + 1]) for i, cut in enumerate(cuts)]
    return silver.sparkSession.createDataFrame(rows, "change_date date, old_fare_per_mile double, new_fare_per_mile double")
