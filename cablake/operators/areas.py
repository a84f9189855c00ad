"""Areas of the map by demand: dispatch areas of similar volume, and significant hotspots.

Trips are summed by small map cells first; everything after that works on
tables that the map bounds, however many trips there are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.config import DEFAULT_RULES, QualityRules
from cablake.functions.rounding import grid


def _place(value: Column, low: float, high: float, parts: int) -> Column:
    """Which of `parts` equal parts of low..high holds a value; the upper edge is in the last part.

    Limits have at most four decimals.  All steps are exact: values are turned
    into decimals and the last division is one of whole numbers.
    """
    span = round((high - low) * 10_000)
    beyond = value.cast("decimal(22,16)") - F.lit(Decimal(str(low))).cast("decimal(6,4)")
    scaled = F.floor(beyond.cast("decimal(20,16)") * F.lit(parts * 10_000).cast("decimal(9,0)")).cast("long")
    part = F.call_function("div", scaled, F.lit(span).cast("long"))
    return F.least(part, F.lit(parts - 1).cast("long"))


def adaptive_demand_areas(silver: DataFrame, share: float = 0.01, cuts: int = 12, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Cut the city's box into four until no area holds more than `share` of all trips.

    An area is named by one digit for each cut from the box down: 0 south-west,
    1 south-east, 2 north-west, 3 north-east; a point on an inner line belongs
    to the north or east.  After `cuts` cuts an area stays as it is.  Trips are
    summed by the smallest possible areas, those by every larger area around
    them, and an area is final if it is small enough and the one around it is
    not.  At most 1 / `share` areas of each size are cut, which is what the
    last join sends to all tasks.
    """
    parts = 2**cuts
    row = _place(F.col("pickup_latitude"), rules.lat_min, rules.lat_max, parts)
    column = _place(F.col("pickup_longitude"), rules.lon_min, rules.lon_max, parts)
    cells = silver.select(row.alias("row"), column.alias("column")).groupBy("row", "column").agg(F.count("*").alias("trips"))

    depth = F.explode(F.sequence(F.lit(0), F.lit(cuts))).alias("depth")
    levels = cells.select("row", "column", "trips", depth)
    shift = F.pow(F.lit(2), F.lit(cuts) - F.col("depth")).cast("long")
    levels = levels.select("depth", F.floor(F.col("row") / shift).alias("row"), F.floor(F.col("column") / shift).alias("column"), "trips")
    areas = levels.groupBy("depth", "row", "column").agg(F.sum("trips").alias("trip_count"))
    total = cells.agg(F.sum("trips").alias("total"))
    areas = areas.join(F.broadcast(total)).withColumn("large", F.col("trip_count") > F.lit(Decimal(str(share))) * F.col("total"))

    cut = areas.where(F.col("large") & (F.col("depth") < cuts)).select((F.col("depth") + 1).alias("depth"), F.col("row").alias("above"), F.col("column").alias("left"))
    final = areas.where(~F.col("large") | (F.col("depth") == cuts)).withColumns({"above": F.floor(F.col("row") / 2), "left": F.floor(F.col("column") / 2)})
    # The whole box has nothing around it.
    final = final.join(F.broadcast(cut), ["depth", "above", "left"], "left_semi").unionByName(final.where("depth = 0"))

    digit = lambda step: _bit("row", F.col("depth") - step) * 2 + _bit("column", F.col("depth") - step)
    digits = F.transform(F.sequence(F.lit(1), F.greatest("depth", F.lit(1))), lambda step: digit(step).cast("string"))
    area = F.when(F.col("depth") > 0, F.array_join(digits, "")).otherwise("")
    # Halving adds a decimal, so that rounding to that many gives the exact line.
    edge = lambda low, high, place: F.round(F.lit(low) + F.lit(high - low) * place / F.pow(F.lit(2.0), "depth"), cuts + 2)
    return final.select(
        area.alias("area"),
        edge(rules.lat_min, rules.lat_max, F.col("row")).alias("south"),
        edge(rules.lat_min, rules.lat_max, F.col("row") + 1).alias("north"),
        edge(rules.lon_min, rules.lon_max, F.col("column")).alias("west"),
        edge(rules.lon_min, rules.lon_max, F.col("column") + 1).alias("east"),
        "trip_count",
    )


def _bit(name: str, place: Column) -> Column:
    return F.floor(F.col(name) / F.pow(F.lit(2), place)).cast("long") % 2


def demand_hotspot_significance(silver: DataFrame, min_z: float = 2.58, precision: int = 2, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Map cells around which a month's pickups concentrate more than chance would explain.

    A cell's neighbourhood is itself and the cells around it within the city's
    box.  z compares the neighbourhood's pickups with those of as many cells
    drawn at random from the whole box (Getis and Ord's local statistic).  Each
    cell with pickups tells its neighbours about them, so that empty cells next
    to busy ones are found too.
    """
    scale = 10**precision
    low = [round(rules.lat_min * scale), round(rules.lon_min * scale)]
    high = [round(rules.lat_max * scale), round(rules.lon_max * scale)]
    cells = (high[0] - low[0] + 1) * (high[1] - low[1] + 1)

    place = [F.round(grid(F.col(f"pickup_{axis}"), precision) * scale).cast("long") for axis in ("latitude", "longitude")]
    counts = silver.groupBy("pickup_month", place[0].alias("row"), place[1].alias("column")).agg(F.count("*").alias("trips"))
    months = counts.groupBy("pickup_month").agg((F.sum("trips") / cells).alias("mean"), F.sum(F.col("trips") * F.col("trips")).alias("squares"))
    months = months.select("pickup_month", "mean", F.sqrt(F.col("squares") / cells - F.col("mean") * F.col("mean")).alias("deviation")).where("deviation > 0")

    step = lambda name: F.explode(F.array(*[F.lit(x) for x in (-1, 0, 1)])).alias(name)
    told = counts.select("*", step("up")).select("*", step("right"))
    told = told.select("pickup_month", (F.col("row") + F.col("up")).alias("row"), (F.col("column") + F.col("right")).alias("column"), "trips", F.when((F.col("up") == 0) & (F.col("right") == 0), F.col("trips")).alias("own"))
    told = told.where(F.col("row").between(low[0], high[0]) & F.col("column").between(low[1], high[1]))
    around = told.groupBy("pickup_month", "row", "column").agg(F.sum("trips").alias("near"), F.coalesce(F.sum("own"), F.lit(0)).alias("trip_count"))

    span = lambda name, i: F.least(F.col(name) + 1, F.lit(high[i])) - F.greatest(F.col(name) - 1, F.lit(low[i])) + 1
    size = span("row", 0) * span("column", 1)
    z = (F.col("near") - F.col("mean") * size) / (F.col("deviation") * F.sqrt((cells * size - size * size) / F.lit(cells - 1)))
    scored = around.join(months, "pickup_month").withColumn("z", z).where(F.col("z") >= min_z)
    return scored.select("pickup_month", (F.col("row") / scale).alias("pickup_lat_grid"), (F.col("column") / scale).alias("pickup_lon_grid"), "trip_count", "z")
