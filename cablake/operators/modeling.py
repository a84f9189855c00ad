"""Models fitted on clean trips: the metered fare and pickup hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.session import checkpoint_root

# Miles beyond which a trip's distance gains no more influence on a robust fit.
LONG_TRIP = 20.0
# Dollars by which a metered fare may miss the fit before it loses influence.
FARE_NOISE = 2.0


def fare_model(silver: DataFrame, ratecode: int = 1, by=()) -> DataFrame:
    """Ordinary least squares of fare on distance and duration for one rate code.

    One aggregation gathers the first and second moments; centred sums of
    squares and cross-products follow from them, and the 2 x 2 normal
    equations are solved in closed form as column expressions.  The fit is a
    single map-side-combined pass with one row per group of `by` (one row
    when `by` is empty).
    """
    return _least_squares(_metered_trips(silver, ratecode), by)


def robust_fare_model(silver: DataFrame, ratecode: int = 1, by=("pickup_month",), passes: int = 6) -> DataFrame:
    """The fare model of each group of `by`, little moved by absurd distances and fares.

    Every trip counts, but one that misses the last fit by more than
    `FARE_NOISE`, or is longer than `LONG_TRIP`, weighs less the further off it
    is.  `by` names columns with few values, such as months: each pass sends
    one row per group to all tasks and reads the trips once.
    """
    checkpoint_root(silver.sparkSession)
    trips = _metered_trips(silver, ratecode).select(*by, "fare_amount", "trip_distance", "trip_duration_min").checkpoint()
    distance = F.col("trip_distance")
    reach = F.when(distance > LONG_TRIP, F.pow(F.lit(LONG_TRIP) / distance, F.lit(2.0))).otherwise(1.0)
    fitted = _least_squares(trips, by, reach)
    for _ in range(passes):
        rates = F.broadcast(fitted.select(*by, "intercept", "per_mile", "per_minute"))
        expected = F.col("intercept") + F.col("per_mile") * distance + F.col("per_minute") * F.col("trip_duration_min")
        miss = F.abs(F.col("fare_amount") - expected)
        fitted = _least_squares(trips.join(rates, list(by)), by, reach * F.when(miss > FARE_NOISE, FARE_NOISE / miss).otherwise(1.0))
    return fitted


def _metered_trips(silver: DataFrame, ratecode: int) -> DataFrame:
    known = F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull() & F.col("trip_duration_min").isNotNull()
    return silver.where((F.col("ratecode_id") == ratecode) & known)


def _least_squares(trips: DataFrame, by, weight: Column | None = None) -> DataFrame:
    """Fare on distance and duration for each group of `by`, each trip with its weight (1 if omitted)."""
    y, x1, x2 = F.col("fare_amount"), F.col("trip_distance"), F.col("trip_duration_min")
    if weight is not None:
        trips = trips.withColumn("_weight", weight)
    total = lambda x: F.sum(x if weight is None else F.col("_weight") * x)
    m = trips.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(F.lit(1)).cast("double") if weight is None else F.sum("_weight")).alias("w"),
        total(x1).alias("s1"),
        total(x2).alias("s2"),
        total(y).alias("sy"),
        total(x1 * x1).alias("s11"),
        total(x2 * x2).alias("s22"),
        total(x1 * x2).alias("s12"),
        total(x1 * y).alias("s1y"),
        total(x2 * y).alias("s2y"),
        total(y * y).alias("syy"),
    )
    n = F.col("w")
    c = {
        "a11": F.col("s11") - F.col("s1") * F.col("s1") / n,
        "a22": F.col("s22") - F.col("s2") * F.col("s2") / n,
        "a12": F.col("s12") - F.col("s1") * F.col("s2") / n,
        "b1": F.col("s1y") - F.col("s1") * F.col("sy") / n,
        "b2": F.col("s2y") - F.col("s2") * F.col("sy") / n,
        "tyy": F.col("syy") - F.col("sy") * F.col("sy") / n,
    }
    centred = m.select(*by, "n", "w", "s1", "s2", "sy", *[v.alias(k) for k, v in c.items()])
    det = F.col("a11") * F.col("a22") - F.col("a12") * F.col("a12")
    solved = centred.select(
        "*",
        F.when(det != 0, (F.col("b1") * F.col("a22") - F.col("b2") * F.col("a12")) / det).alias("per_mile"),
        F.when(det != 0, (F.col("b2") * F.col("a11") - F.col("b1") * F.col("a12")) / det).alias("per_minute"),
    )
    nn = F.col("w")
    return solved.select(
        *by,
        F.col("n").cast("long").alias("n"),
        (
            F.col("sy") / nn - F.col("per_mile") * F.col("s1") / nn - F.col("per_minute") * F.col("s2") / nn
        ).alias("intercept"),
        "per_mile",
        "per_minute",
        F.when(
            F.col("tyy") != 0,
            F.lit(1.0) - (F.col("tyy") - F.col("per_mile") * F.col("b1") - F.col("per_minute") * F.col("b2"))
            / F.col("tyy"),
        ).alias("r2"),
    )


def pickup_hotspot_clusters(silver: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Pickup points grouped into k hotspots by k-means (Spark ML, distributed).

    Each iteration of Spark's k-means is one distributed pass that sums the
    points of each centre; only the k centres travel to the driver.  Returns
    one row per hotspot: its centre, the trips it serves, their mean ticket
    and the mean distance of its pickups from the centre in degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = silver.select("pickup_latitude", "pickup_longitude", "total_amount").where(
        F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull()
    )
    features = VectorAssembler(
        inputCols=["pickup_latitude", "pickup_longitude"], outputCol="features"
    ).transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="hotspot").fit(
        features
    )
    centres = model.clusterCenters()
    centre_lat = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("hotspot") + 1)
    centre_lon = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("hotspot") + 1)
    assigned = model.transform(features).withColumns({"centre_lat": centre_lat, "centre_lon": centre_lon})
    offset = F.sqrt(
        F.pow(F.col("pickup_latitude") - F.col("centre_lat"), 2)
        + F.pow(F.col("pickup_longitude") - F.col("centre_lon"), 2)
    )
    return assigned.groupBy(F.col("hotspot").cast("int").alias("hotspot"), "centre_lat", "centre_lon").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.avg("total_amount"), 2).alias("avg_total_amount"),
        F.avg(offset).alias("mean_offset_deg"),
    )
