"""Travel between map cells: times also where no trip ran, and flows that match known totals.

Trips are summed by pairs of cells first.  The map has some thousands of cells,
which bounds every table after that, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablake.config import DEFAULT_RULES, QualityRules
from cablake.functions.rounding import grid
from cablake.operators.dedupe import dedupe_trips
from cablake.operators.quality import RULES
from cablake.session import checkpoint_root

FROM, TO = ["pickup_lat_grid", "pickup_lon_grid"], ["dropoff_lat_grid", "dropoff_lon_grid"]


def _route(precision: int) -> list[Column]:
    """The cells of a trip's ends."""
    return [grid(F.col(f"{end}_{axis}"), precision).alias(f"{end}_{short}_grid") for end in ("pickup", "dropoff") for axis, short in (("latitude", "lat"), ("longitude", "lon"))]


def route_times(silver: DataFrame, min_trips: int = 3, precision: int = 2) -> DataFrame:
    """The median duration, by nearest rank, of every pair of cells with `min_trips` trips or more.

    Trips are counted by duration first, so that a busy route has as many rows
    as there are seconds in the longest trip.
    """
    route = [*FROM, *TO]
    counts = silver.select(*_route(precision), "trip_duration_min").groupBy(*route, "trip_duration_min").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*route).orderBy("trip_duration_min"))
    ranked = counts.withColumns({"so_far": so_far, "trips": F.sum("n").over(Window.partitionBy(*route))})
    return ranked.where((F.col("trips") >= min_trips) & (F.col("so_far") * 2 >= F.col("trips"))).groupBy(*route).agg(F.min("trip_duration_min").alias("travel_min"))


def cell_travel_times(silver: DataFrame, min_trips: int = 3, precision: int = 2) -> DataFrame:
    """Typical minutes between any two cells that a route or a chain of routes joins.

    A pair with a route of its own keeps that route's median; any other pair
    gets the least sum of medians over all chains.  A cell is paired with itself
    only if trips ran within it.  Each round lengthens by one route the chains
    that the round before found or made quicker, until none is; there are as
    many rounds as the longest of the quickest chains has routes.
    """
    checkpoint_root(silver.sparkSession)
    routes = route_times(silver, min_trips, precision).checkpoint()
    further = routes.select(*[F.col(name).alias(f"via_{axis}") for name, axis in zip(FROM, ("lat", "lon"), strict=True)], *TO, F.col("travel_min").alias("more_min"))
    found = routes.withColumns({"direct": F.lit(True), "before": F.lit(None).cast("double")})
    while True:
        changed = found.where("before is null or travel_min < before")
        if changed.isEmpty():
            return found.join(routes.withColumnRenamed("travel_min", "own_min"), [*FROM, *TO], "left").select(*FROM, *TO, "direct", F.coalesce("own_min", "travel_min").alias("travel_min"))
        ends = changed.select(*FROM, *[F.col(name).alias(f"via_{axis}") for name, axis in zip(TO, ("lat", "lon"), strict=True)], "travel_min")
        longer = ends.join(further, ["via_lat", "via_lon"]).where(F.struct(*FROM) != F.struct(*TO))
        longer = longer.select(*FROM, *TO, (F.col("travel_min") + F.col("more_min")).alias("travel_min"), F.lit(False).alias("direct"), F.lit(None).cast("double").alias("before"))
        known = found.withColumn("before", F.col("travel_min"))
        least = F.min("travel_min").alias("travel_min"), F.max("direct").alias("direct"), F.min("before").alias("before")
        found = known.unionByName(longer).groupBy(*FROM, *TO).agg(*least).checkpoint()


def _inside(end: str, rules: QualityRules) -> Column:
    """Whether a trip's end has a known position in the city's box."""
    lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
    return F.coalesce(lat.between(rules.lat_min, rules.lat_max) & lon.between(rules.lon_min, rules.lon_max), F.lit(False))


def balanced_od_matrix(typed: DataFrame, rounds: int = 20, precision: int = 2, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Flows between cells, scaled in one or more rounds to match what is known of each cell.

    Many trips lost the position of one end.  They still tell how many trips
    begin or end in a cell: its share of all trips whose position is known at
    that end.  Starting from the trips with both ends known, each round scales
    the flows of every pickup cell to its total, then those of every drop-off
    cell.  Only one factor for each cell changes from round to round.
    """
    checkpoint_root(typed.sparkSession)
    known = {end: _inside(end, rules) for end in ("pickup", "dropoff")}
    valid = known["pickup"] | known["dropoff"]
    for name in ("distance", "duration", "passengers", "amounts"):
        valid = valid & RULES[name](rules)
    lines = dedupe_trips(typed, valid, [f"{end}_{axis}" for end in known for axis in ("latitude", "longitude")])
    # An end without a known position has no cell.
    cells = [F.when(known[end], cell).alias(name) for end, cell, name in zip(("pickup", "pickup", "dropoff", "dropoff"), _route(precision), FROM + TO, strict=True)]
    pairs = lines.select(*cells).groupBy(*FROM, *TO).agg(F.count("*").alias("trip_count")).checkpoint()
    begun, ended = F.col(FROM[0]).isNotNull(), F.col(TO[0]).isNotNull()
    flows = pairs.where(begun & ended)
    every = pairs.agg(F.sum("trip_count")).first()[0] or 0

    def totals(known: Column, cell: list[str]) -> DataFrame:
        seen = pairs.where(known)
        share = every / max(1, seen.agg(F.sum("trip_count")).first()[0] or 0)
        return seen.groupBy(*cell).agg((F.sum("trip_count") * share).alias("total")).checkpoint()

    begun, ended = totals(begun, FROM), totals(ended, TO)
    scale = ended.select(*TO, F.lit(1.0).alias("into"))
    for _ in range(rounds):
        out = flows.join(scale, TO).groupBy(*FROM).agg(F.sum(F.col("trip_count") * F.col("into")).alias("now"))
        out = out.join(begun, FROM).select(*FROM, (F.col("total") / F.col("now")).alias("out")).checkpoint()
        scale = flows.join(out, FROM).groupBy(*TO).agg(F.sum(F.col("trip_count") * F.col("out")).alias("now"))
        scale = scale.join(ended, TO).select(*TO, (F.col("total") / F.col("now")).alias("into")).checkpoint()
    balanced = flows.join(out, FROM).join(scale, TO)
    return balanced.select(*FROM, *TO, "trip_count", (F.col("trip_count") * F.col("out") * F.col("into")).alias("estimated_trips"))
